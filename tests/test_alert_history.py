"""The alert history grows run by run and keeps what it holds."""

import datetime as dt

from pricelake.jobs import gold
from pricelake.operators.alert_history import alert_history
from pricelake.sources.schemas import TABLE_SCHEMAS
from pricelake.sources.tables import read_input
from tests.helpers import T0, bar, bronze_df, days

DAY = int(T0.timestamp()) // 86_400


def stock(name, change, load, n=41, close=100.0):
    """`n` flat bars, the last one with a return of `change` percent."""
    return [bar(name, d, close / (1 + change / 100) if i == n - 1 else close, close, load=load) for i, d in enumerate(days(n))]


def rows(df):
    return sorted((r.stock_name, r.run_at.replace(tzinfo=dt.timezone.utc).timestamp() // 86_400 - DAY, r.status, r.triggered) for r in df.collect())


def test_alerts_start_continue_and_stop(spark):
    at = lambda n: T0 + dt.timedelta(days=n)
    bars = stock("UP", 5, at(0)) + stock("CALM", 1, at(0)) + stock("LATE", -3, at(1) + dt.timedelta(microseconds=1))
    bars += stock("UP", 0, at(2))[-1:]  # a corrected bar ends the alert
    bars += [bar("LATE", d, 0.0, 0.0, load=at(3)) for d in days(41)]  # no valid bar is left
    label, low = ["1-day positive (5.0)"], ["1-day negative (-3.0)"]
    expected = [("LATE", 2, "started", low), ("LATE", 3, "stopped", []), ("UP", 0, "started", label), ("UP", 1, "continued", label), ("UP", 2, "stopped", [])]
    bronze = bronze_df(spark, bars)
    assert rows(alert_history(bronze, DAY, DAY + 4)) == expected
    one_by_one, before = [], None
    for run in range(DAY, DAY + 5):
        before = alert_history(bronze, run, run, before).checkpoint()
        one_by_one += rows(before)
    assert sorted(one_by_one) == expected


def test_recorded_runs_stay(spark, small_dir, scratch_dir):
    for name in ("bronze_bars",):
        read_input(spark, small_dir, name).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    until = lambda day: gold.alert_history(spark, f"{scratch_dir}/in", last_run=f"2026-{day}T00:00:00+00:00", history_dir=f"{scratch_dir}/history")
    first = rows(until("03-01"))
    whole = rows(gold.alert_history(spark, small_dir))
    assert first and rows(until("03-01")) == first
    assert rows(until("07-01")) == whole
    spark.createDataFrame([], TABLE_SCHEMAS["bronze_bars"]).write.parquet(f"{scratch_dir}/none/bronze_bars.parquet")
    kept = gold.alert_history(spark, f"{scratch_dir}/none", history_dir=f"{scratch_dir}/history")
    assert rows(kept) == whole
