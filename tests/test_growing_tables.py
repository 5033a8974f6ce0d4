"""Work and memory of one task stay bounded while tables grow."""

from pyspark.sql import functions as F

from pricelake.operators import reports
from pricelake.operators.indicators import SERIES_KEY
from pricelake.plans.silver import build_silver_bucketed, refresh_changed_series, write_silver
from tests.helpers import bar, bronze_df, days


def test_restated_bars_are_compared_in_more_parts_as_bronze_grows(spark, monkeypatch):
    monkeypatch.setattr(reports, "TASK_ROWS", 1)
    bronze = bronze_df(spark, [bar(day=d) for d in days(23)])
    plan = reports.restatements(bronze)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert ", 23)" in plan


def test_changed_series_are_found_once(spark, scratch_dir):
    bronze, seen = bronze_df(spark, [bar()]), spark.sparkContext.accumulator(0)

    def changed(_):
        seen.add(1)
        return True

    path = f"{scratch_dir}/silver"
    write_silver(build_silver_bucketed(bronze, 16), path, 16)
    series = bronze.select(*SERIES_KEY).where(F.udf(changed, "boolean").asNondeterministic()("source_table"))
    assert refresh_changed_series(spark, path, bronze, series, f"{scratch_dir}/staging", 16) == 1
    assert seen.value == 1
