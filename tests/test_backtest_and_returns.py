"""Replayed alerts, month-end returns, changed months and betas on bars made up for each rule."""

import datetime as dt

from pricelake.jobs.gold import alert_backtest as backtest_job
from pricelake.operators.backtest import alert_backtest, replayed_changes
from pricelake.operators.beta import benchmark_beta
from pricelake.operators.summaries import MONTHLY_MEASURES, monthly_changes, monthly_returns
from pricelake.plans.silver import build_silver
from pricelake.sources.tables import read_input
from tests.helpers import bar, bronze_df, days


def test_alerts_count_from_the_41st_bar_and_are_followed_for_ten(spark):
    closes = [100.0] * 39 + [200.0, 200.0] + [210.0] * 10  # bar 40 doubles but has only 39 bars before it
    bars = [bar("UP", d, c, c) for d, c in zip(days(51), closes)]
    got = {r.rule: r for r in alert_backtest(replayed_changes(build_silver(bronze_df(spark, bars)), hot=[])).collect()}
    assert set(got) == {"10-day positive", "30-day positive"}
    ten = got["10-day positive"]
    # Bars 41 to 49 stand over 10 % above the close ten bars before; only bar 41 has ten bars after it.
    assert (ten.alerts, ten.stocks, ten.followed, ten.continued, ten.avg_change_next_10d) == (9, 1, 1, 1, 5.0)
    assert got["30-day positive"].alerts == 11


def test_backtest_does_not_depend_on_chunk_size(spark, mid_dir):
    silver = build_silver(read_input(spark, mid_dir, "bronze_bars"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = rows(backtest_job(spark, mid_dir))
    assert whole
    for chunk_rows in (31, 64):
        assert rows(alert_backtest(replayed_changes(silver, hot_rows=0, chunk_rows=chunk_rows, segments=5))) == whole


def test_month_ends_carry_over_months_without_rows(spark):
    ends = [(dt.date(2023, 11, 30), 100.0), (dt.date(2024, 3, 1), 50.0), (dt.date(2024, 3, 28), 110.0), (dt.date(2024, 4, 2), 99.0)]
    got = monthly_returns(build_silver(bronze_df(spark, [bar("AAA", d, c, c) for d, c in ends]))).collect()
    assert sorted((r.year, r.month, r.base_close, r.compounded_return) for r in got) == [(2023, 11, None, None), (2024, 3, 100.0, 10.0), (2024, 4, 110.0, -10.0)]


def test_beta_keeps_its_digits_beside_a_large_mean(spark):
    market = [1e7, 1e7 + 1, 1e7 + 3]
    series = {"ZXI": market, "TWICE": [2 * r for r in market], "FLAT": [5.0] * 3, "ONE": [1.0]}
    data = [("feed_a", s, d, r) for s, returns in series.items() for d, r in zip(days(3), returns)] + [("feed_a", "TWICE", dt.date(2024, 5, 1), 9.0)]
    returns = spark.createDataFrame(data, "source_system string, source_table string, date date, percentage_change_1d double")
    for bound in (3, 10**9):
        got = {r.source_table: (r.days, r.beta, r.correlation) for r in benchmark_beta(returns, "feed_a", "ZXI", bound).collect()}
        assert got == {"ZXI": (3, 1.0, 1.0), "TWICE": (3, 2.0, 1.0), "FLAT": (3, 0.0, None), "ONE": (1, None, None)}


def test_changed_months_name_their_measures(spark):
    names = [name for name, *_ in MONTHLY_MEASURES]
    schema = "stock_name string, year int, month int, " + ", ".join(f"{n} double" for n in names)
    month = lambda stock, **other: (stock, 2024, 1, *[other.get(n, 1.0) for n in names])
    nan = float("nan")
    before = [month("SAME", avg_open=None, max_high=nan), month("GONE"), month("MOVED", avg_volume=None)]
    after = [month("SAME", avg_open=None, max_high=nan), month("NEW"), month("MOVED", avg_close=2.0)]
    got = monthly_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert sorted((r.stock_name, r.change, r.changed_columns, r.avg_close_before, r.avg_close_after) for r in got) == [
        ("GONE", "removed", [], 1.0, None), ("MOVED", "changed", ["avg_close", "avg_volume"], 1.0, 2.0), ("NEW", "added", [], None, 1.0),
    ]
