"""Input tables and written layers.

Inputs are Parquet tables in a folder, one ``<name>.parquet`` each, read with a
declared schema so a drifting export fails loudly instead of changing types.
Written layers go to a folder the caller names; by default a fresh folder under
the session's checkpoint directory, which on a cluster is shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from pricelake.sources.schemas import TABLE_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(data_dir, name))


def lake_root(spark: SparkSession) -> str:
    """Shared folder for written layers: the session's checkpoint directory.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing layers")
    root = tempfile.mkdtemp(prefix="pricelake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the lake root for one run of one job."""
    return f"{lake_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` ended: its success marker is written last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def one_row(spark: SparkSession, values: dict[str, Column]) -> DataFrame:
    """A table of one row. Unlike ``createDataFrame``, it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in values.items()])


def saved_report(report: DataFrame, label: str) -> tuple[DataFrame, str]:
    """The report as a written table, and its folder, for errors to name."""
    path = fresh_dir(report.sparkSession, label)
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path), path


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table is readable at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
