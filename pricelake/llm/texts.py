"""Column expressions and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in path, which agrees there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def fresh_name(frame: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `frame` has it (Spark compares names without case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_path(folder: str | None, file: str) -> str:
    """A vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, which all machines of a cluster share.

    A session without one (a local one) gets a folder beside its warehouse.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def saved(frame: DataFrame) -> DataFrame:
    """`frame` written to the shared folder, so that a lost executor costs no recomputation."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about `most` bytes of text each: (slice, its UTF-8 bytes, row offsets into them).

    A null text has no bytes. A longer text comes whole, in a slice of its own. Nothing is copied.
    """
    for batch in batches:
        text = batch.column(column)
        if text.null_count:
            text = text.fill_null("")
        kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
        offsets = np.frombuffer(text.buffers()[1], kind)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, kind)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(offsets, int(offsets[start]) + most, "right")) - 1)
            own = offsets[start : stop + 1].astype(np.int64)
            yield batch.slice(start, stop - start), data[own[0] : own[-1]], own - own[0]
            start = stop
        del batch, text, data, offsets
        pa.default_memory_pool().release_unused()  # idle workers would keep it


def sent_if_small(frame: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A saved frame of narrow rows, marked for broadcast if it is counted at `most_rows` or fewer; else as it is."""
    return F.broadcast(frame) if frame.limit(most_rows + 1).count() <= most_rows else frame
