"""The manifest: one row per configured object, carrying its feed's settings.

Feeds (``integrations``) and objects (``feed_objects``) are configuration, a few
rows each, so validating them on the driver is cheap. Columns are matched by
name, never by position, and no credential column is ever carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.keys import split_key_list
from pricelake.sources.tables import saved_report

OBJECT_COLUMNS = ["source_system", "source_table", "target_table", "primary_key", "load_type", "incremental_key"]
MANIFEST_COLUMNS = [
    "source_system",
    "target_schema",
    "source_database",
    "source_table",
    "target_table",
    "pk_list",
    "load_type",
    "incremental_key",
]
FEED_SETTINGS = ["source_system", "target_schema", "source_database"]


class ConfigurationError(ValueError):
    """The feed or object configuration is inconsistent; nothing is written."""


def configuration_problems(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """One row (source_system, source_table, problem) for every object without a feed
    and every object listed twice differently."""
    listed = objects.select(*OBJECT_COLUMNS).distinct()
    orphans = listed.join(feeds.select("source_system").distinct(), "source_system", "left_anti").select(
        "source_system", "source_table", F.lit("names no configured feed").alias("problem")
    )
    listings = listed.groupBy("source_system", "source_table").agg(F.count(F.lit(1)).alias("listings"))
    conflicts = listings.where(F.col("listings") > 1).select(
        "source_system", "source_table", F.format_string("is listed %d times with different settings", "listings").alias("problem")
    )
    return orphans.unionByName(conflicts)


def build_manifest(feeds: DataFrame, objects: DataFrame, validate: bool = True) -> DataFrame:
    """Join every distinct object to its feed's settings and parse its key list.

    Problems in the configuration are written as a table, which the error names.
    """
    if validate and (first := configuration_problems(feeds, objects).first()):
        problems, path = saved_report(configuration_problems(feeds, objects), "configuration-problems")
        raise ConfigurationError(
            f"{problems.count()} problem(s), one is: object {first.source_system}/{first.source_table} {first.problem}; all are in {path}"
        )
    listed = objects.select(*OBJECT_COLUMNS).distinct()
    settings = feeds.select(*FEED_SETTINGS)
    return listed.join(settings, "source_system", "inner").select(
        "source_system",
        "target_schema",
        "source_database",
        "source_table",
        "target_table",
        split_key_list("primary_key").alias("pk_list"),
        "load_type",
        "incremental_key",
    )


def read_manifest(manifest: DataFrame, feed: str) -> DataFrame:
    """One feed's objects."""
    return manifest.where(F.col("source_system") == F.lit(feed))


def feed_settings(manifest: DataFrame) -> DataFrame:
    """Each feed's settings once, for feeds with at least one object."""
    return manifest.select(*FEED_SETTINGS).distinct()


def incremental_objects(manifest: DataFrame) -> DataFrame:
    """Objects loaded incrementally: load type ``incremental`` (any case) keyed on ``date``."""
    cond = (F.lower(F.col("load_type")) == F.lit("incremental")) & (F.col("incremental_key") == F.lit("date"))
    return manifest.where(F.coalesce(cond, F.lit(False))).select("source_system", "source_table")
