"""The physical plans have the shape the design relies on."""

import contextlib
import io

from pricelake.jobs import gold, quality, silver
from pricelake.operators import movement as mv
from pricelake.operators.summaries import monthly_summary, trailing_years
from pricelake.operators.versions import latest_version
from pricelake.plans.silver import build_silver, build_silver_bucketed, read_silver, write_silver
from pricelake.sources.tables import read_input

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_analytics_stay_in_the_jvm_and_never_use_one_partition(spark, small_dir):
    for df in (silver.silver(spark, small_dir), gold.monthly_summary(spark, small_dir, as_of_year=2026),
               gold.price_alert_job(spark, small_dir), quality.quality_verdict(spark, small_dir)):
        text = plan(df)
        assert "SinglePartition" not in text
        assert not any(node in text for node in PYTHON_NODES)


def test_versions_combine_before_the_shuffle(spark, small_dir):
    text = plan(latest_version(read_input(spark, small_dir, "bronze_bars")))
    assert "partial_max" in text


def test_movement_cuts_each_stock_before_the_shuffle(spark, small_dir):
    text = plan(mv.movement(mv.conform(silver.silver(spark, small_dir))))
    assert text.count("WindowGroupLimit") >= 2


def test_stored_silver_date_cutoff_reaches_the_scan(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/silver"
    write_silver(build_silver_bucketed(read_input(spark, small_dir, "bronze_bars"), 16), path, 16)
    rows = trailing_years(mv.conform(read_silver(spark, path), keep_feed=False), as_of_year=2026)
    text = plan(monthly_summary(rows))
    assert "PushedFilters" in text and "GreaterThanOrEqual(date" in text


def test_projection_reaches_the_scan(spark, small_dir):
    text = plan(silver.daily_return(spark, small_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and "dividends" not in read_schema[0]


def test_silver_windows_share_one_sort(spark, small_dir):
    text = plan(build_silver(read_input(spark, small_dir, "bronze_bars")))
    assert text.count("Window (") == 1 or text.count("+- Window") == 1
