"""Results do not depend on the session time zone."""

import pytest

from pricelake.jobs import bronze, gold


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_jobs_agree_across_session_zones(spark, small_dir, zone):
    jobs = [
        lambda: bronze.ingest_history(spark, small_dir),
        lambda: bronze.bronze_lineage(spark, small_dir).select("source_system", "lakehouse_pk", "date"),
        lambda: gold.monthly_summary(spark, small_dir),
    ]
    utc = [canon(job()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = [canon(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
