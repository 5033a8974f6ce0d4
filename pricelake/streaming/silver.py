"""Silver kept current while bronze loads stream in, with gold views on top.

State is one table of current versions, partitioned by (feed, series bucket): the
latest version of every key with its indicators and a validity flag. A micro-batch
touches only the partitions of the series it carries: it merges its rows with the
stored versions there, recomputes those series' indicators and rewrites the
partitions. Invalid newest versions stay in the table flagged invalid, so a
partition never empties; silver is the valid rows. Restated bars therefore update
the indicators of every later row of their series.

Gold views are keyed by stock name, which is the ticker, so the same bucket
identifies the stocks a batch can change; their rows are recomputed from the
stored silver of those buckets (every feed) and swapped into small snapshot tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.indicators import with_indicators
from pricelake.operators.movement import conform, latest_bar, movement
from pricelake.operators.segments import DEFAULT_HOT_ROWS, hot_groups
from pricelake.operators.summaries import monthly_summary, trailing_years
from pricelake.operators.versions import latest_version, valid_price_condition
from pricelake.plans.gold import alert_rows
from pricelake.plans.silver import BUCKET, default_buckets, series_bucket, stored_buckets, write_layout
from pricelake.sources.schemas import BRONZE_COLUMNS, INDICATOR_COLUMNS, SILVER_COLUMNS
from pricelake.streaming.store import Snapshots, read_partitions, replace_partitions, staged, stream_partitions

VALID = "_valid"
VIEWS = ("latest_bar", "monthly_summary", "price_alerts")


class SilverUpdater:
    """``foreachBatch`` function maintaining current versions, silver and gold views."""

    def __init__(
        self,
        root: str,
        buckets: int | None = None,
        views: Sequence[str] = (),
        as_of_year: int | None = None,
        run_at=None,
    ):
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.views = tuple(views)
        self.as_of_year = as_of_year
        self.run_at = run_at
        self.current_path = f"{self.root}/current"

    def view(self, name: str) -> Snapshots:
        return Snapshots(f"{self.root}/{name}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self.buckets is None:
            self.buckets = stored_buckets(spark, self.current_path) or default_buckets(spark)
        rows = batch.select(*BRONZE_COLUMNS).withColumn(BUCKET, series_bucket(self.buckets))
        touched = [r.asDict() for r in rows.select("source_system", BUCKET).distinct().collect()]
        if not touched:
            return
        stored = read_partitions(spark, self.current_path, touched)
        if stored is None:  # before the first rows, so that a stop can't leave these without it
            write_layout(spark, self.current_path, self.buckets)
        merged = rows if stored is None else stored.select(*BRONZE_COLUMNS, BUCKET).unionByName(rows)
        place = ["source_system", BUCKET]
        # Stored once and read from there: the table can't be overwritten while its own rows are being merged.
        versions = staged(latest_version(merged, key=[*place, "lakehouse_pk"]), f"{self.root}/_staging/versions-{epoch_id}")
        series = [*place, "source_table", VALID]
        marked = versions.withColumn(VALID, valid_price_condition())
        # No series has more rows than all together, and those are counted from file footers alone.
        hot = hot_groups(marked, series, DEFAULT_HOT_ROWS) if versions.count() > DEFAULT_HOT_ROWS else []
        # Dealt by partition, so that each is written as one file. Invalid versions get windows of their own
        # and lose the result, so that one pass serves both.
        bars = with_indicators(marked.repartition(len(touched), *place), series=series, hot=hot)
        replace_partitions(bars.withColumns({c: F.when(F.col(VALID), F.col(c)) for c in INDICATOR_COLUMNS}), self.current_path, place)
        if self.views:
            self._refresh_views(spark, sorted({t[BUCKET] for t in touched}), epoch_id)

    def _refresh_views(self, spark, buckets: list[int], epoch_id: int) -> None:
        silver = spark.read.parquet(self.current_path).where(F.col(BUCKET).isin(buckets) & F.col(VALID))
        touched = spark.range(self.buckets).select(F.col("id").cast("int").alias(BUCKET)).where(F.col(BUCKET).isin(buckets))
        conformed = conform(silver)
        if "latest_bar" in self.views:
            fresh = latest_bar(conformed).withColumn(BUCKET, series_bucket(self.buckets, "stock_name"))
            self.view("latest_bar").replace_groups(touched, fresh, [BUCKET], epoch_id)
        if "monthly_summary" in self.views:
            rows = trailing_years(conform(silver, keep_feed=False), self.as_of_year)
            fresh = monthly_summary(rows).withColumn(BUCKET, series_bucket(self.buckets, "stock_name"))
            self.view("monthly_summary").replace_groups(touched, fresh, [BUCKET], epoch_id)
        if "price_alerts" in self.views:
            moves = movement(conformed)
            fresh = alert_rows(moves).withColumn(BUCKET, series_bucket(self.buckets, "stock_name"))
            self.view("price_alerts").replace_groups(touched, fresh, [BUCKET], epoch_id)

    def silver(self, spark) -> DataFrame:
        """Stored silver: the valid current versions in silver column order."""
        return spark.read.parquet(self.current_path).where(F.col(VALID)).select(*[F.col(f"`{c}`") for c in SILVER_COLUMNS])

    def view_rows(self, spark, name: str) -> DataFrame | None:
        snap = self.view(name).current(spark)
        return None if snap is None else snap.drop(BUCKET)


def run_silver_stream(
    bronze_stream: DataFrame,
    root: str,
    checkpoint: str,
    buckets: int | None = None,
    views: Sequence[str] = (),
    as_of_year: int | None = None,
    trigger_once: bool = True,
) -> SilverUpdater:
    """Run the silver stream over ``bronze_stream`` until it has consumed what is there."""
    updater = SilverUpdater(root, buckets, views, as_of_year)
    writer = bronze_stream.writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint)
    with stream_partitions(bronze_stream.sparkSession):
        query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    query.awaitTermination() if trigger_once else query.processAllAvailable()
    return updater
