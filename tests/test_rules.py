"""Hand-worked cases for the rules of each layer."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricelake.functions.keys import row_key_expr, split_key_list
from pricelake.functions.labels import short_decimal
from pricelake.functions.numeric import round_half_away
from pricelake.operators import alerts, movement as mv, quality as q
from pricelake.operators.summaries import monthly_summary, trailing_years
from pricelake.operators.versions import latest_version, valid_prices
from pricelake.plans.silver import build_silver
from tests.helpers import T0, bar, bronze_df, days


def silver_rows(spark, rows):
    return build_silver(bronze_df(spark, rows)).orderBy("source_system", "source_table", "date").collect()


def test_return_average_and_volatility_worked_example(spark):
    d = days(3)
    out = silver_rows(spark, [bar(day=d[0], close=110.0), bar(day=d[1], close=90.0), bar(day=d[2], close=103.0)])
    assert [r.percentage_change_1d for r in out] == [10.0, -10.0, 3.0]
    assert [r["7_day_moving_avg"] for r in out] == pytest.approx([110.0, 100.0, 101.0])
    vol = [r["30_day_volatility"] for r in out]
    assert vol[0] is None
    assert vol[1] == pytest.approx(14.142136, abs=1e-6)
    assert vol[2] == pytest.approx(10.148892, abs=1e-6)


def test_moving_average_counts_rows_not_days(spark):
    d = days(8, step=3)
    out = silver_rows(spark, [bar(day=x, open_=float(i + 1), close=float(i + 1)) for i, x in enumerate(d)])
    assert out[-1]["7_day_moving_avg"] == pytest.approx(5.0)


def test_interleaved_tickers_match_each_alone(spark):
    d = days(40)
    a = [bar("AAA", x, 100.0, 100.0 + (i % 7)) for i, x in enumerate(d)]
    b = [bar("BBB", x, 50.0, 50.0 - (i % 5)) for i, x in enumerate(d)]
    together = {(r.source_table, r.date): r for r in silver_rows(spark, a + b)}
    for alone in (silver_rows(spark, a), silver_rows(spark, b)):
        for r in alone:
            assert together[(r.source_table, r.date)] == r


def test_reload_replaces_and_invalid_reload_removes_day(spark):
    later = T0 + dt.timedelta(days=1)
    out = silver_rows(spark, [bar(close=10.0), bar(close=11.0, load=later)])
    assert [r.close for r in out] == [11.0]
    assert silver_rows(spark, [bar(close=10.0), bar(close=0.0, load=later)]) == []


def test_ties_in_one_load_prefer_greater_values_nulls_last(spark):
    rows = [bar(open_=None, close=5.0), bar(open_=9.0, close=5.0), bar(open_=8.0, close=5.0)]
    out = latest_version(bronze_df(spark, rows)).collect()
    assert [r.open for r in out] == [9.0]


def test_price_validity(spark):
    d = days(5)
    rows = [
        bar(day=d[0], open_=None, close=1.0),
        bar(day=d[1], open_=0.0, close=1.0),
        bar(day=d[2], open_=1.0, close=0.0),
        bar(day=d[3], open_=-5.0, close=1.0),
        bar(day=d[4], open_=1.0, close=1.0, volume=0.0),
        bar(day=d[4] + dt.timedelta(days=1), open_=float("nan"), close=1.0),
    ]
    kept = valid_prices(bronze_df(spark, rows)).orderBy("date").collect()
    assert [r.date for r in kept] == [d[3], d[4]]


def conformed(spark, closes, ticker="AAA"):
    rows = [bar(ticker, x, c, c) for x, c in zip(days(len(closes)), closes)]
    return mv.conform(build_silver(bronze_df(spark, rows)))


def test_movement_needs_forty_one_rows(spark):
    out = mv.movement(conformed(spark, [float(c) for c in range(101, 142)])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.prev_close_10d, r.price_change_10d, r.percentage_change_10d) == (131.0, 10.0, 7.63)
    assert (r.prev_close_30d, r.price_change_30d, r.percentage_change_30d) == (111.0, 30.0, 27.03)
    assert mv.movement(conformed(spark, [float(c) for c in range(101, 141)])).count() == 0


def test_movement_other_horizons(spark):
    closes = [float(c) for c in range(1, 27)]
    out = mv.movement(conformed(spark, closes), horizons=(5, 20)).collect()
    assert len(out) == 1 and out[0].prev_close_5d == 21.0 and out[0].prev_close_20d == 6.0
    assert mv.movement(conformed(spark, closes[:-1]), horizons=(5, 20)).count() == 0


def test_horizon_change_and_min_history(spark):
    c = conformed(spark, [float(x) for x in range(101, 142)])
    last = mv.horizon_change(c, 10).orderBy(F.col("date").desc()).first()
    assert (last.prev_close, last.price_change, last.percentage_change) == (131.0, 10.0, 7.63)
    kept = mv.min_history(c).collect()
    assert [r.position for r in kept] == [41]


def test_latest_bar_prefers_greater_feed_on_same_day(spark):
    d = dt.date(2024, 5, 1)
    rows = [bar("AAA", d, 1.0, 2.0, feed="feed_b"), bar("AAA", d, 1.0, 3.0, feed="feed_c"),
            bar("AAA", d - dt.timedelta(days=1), 1.0, 9.0, feed="feed_c")]
    out = mv.latest_bar(mv.conform(build_silver(bronze_df(spark, rows)))).collect()
    assert [(r.date, r.close) for r in out] == [(d, 3.0)]


def test_trailing_years_cutoff(spark):
    rows = [bar(day=x) for x in (dt.date(2013, 12, 31), dt.date(2014, 1, 1), dt.date(2025, 1, 1))]
    kept = trailing_years(mv.conform(build_silver(bronze_df(spark, rows))), as_of_year=2024).orderBy("date").collect()
    assert [r.date for r in kept] == [dt.date(2014, 1, 1), dt.date(2025, 1, 1)]


def test_monthly_means_skip_nulls_and_keep_zero_low(spark):
    d = days(3, start=dt.date(2024, 3, 4))
    rows = [bar(day=d[0], volume=10.0, low=5.0), bar(day=d[1], volume=None, low=0.0), bar(day=d[2], volume=20.0, low=7.0)]
    out = monthly_summary(mv.conform(build_silver(bronze_df(spark, rows)), keep_feed=False)).collect()
    assert len(out) == 1 and out[0].avg_volume == 15.0 and out[0].min_low == 0.0


def test_alert_thresholds_are_strict(spark):
    df = spark.createDataFrame([("AAA", 1.5, -10.0, 15.0)], "stock_name string, percentage_change_1d double, "
                               "percentage_change_10d double, percentage_change_30d double")
    assert alerts.price_alerts(df).count() == 0


def test_alert_labels_and_message(spark):
    df = spark.createDataFrame([("AAA", -1.51, 10.5, 0.0), ("BBB", None, 10.0, -15.01)],
                               "stock_name string, percentage_change_1d double, percentage_change_10d double, "
                               "percentage_change_30d double")
    out = {r.stock_name: r for r in alerts.alert_messages(alerts.price_alerts(df)).collect()}
    assert out["AAA"].message == "Stock: AAA, Triggered Thresholds: 10-day positive (10.5), 1-day negative (-1.51)"
    assert out["BBB"].triggered == ["30-day negative (-15.01)"]


def test_short_decimal(spark):
    df = spark.createDataFrame([(10.0,), (10.5,), (-1.51,), (12.07,), (0.1,)], "v double")
    assert [r.s for r in df.select(short_decimal("v").alias("s")).collect()] == ["10.0", "10.5", "-1.51", "12.07", "0.1"]


def test_row_key(spark):
    df = spark.createDataFrame([("AAA", dt.date(2024, 1, 2)), ("AAA", None)], "source_table string, date date")
    df = df.withColumn("pk_list", split_key_list(F.lit(" source_table ,  date")))
    keys = [r.k for r in df.select(row_key_expr("pk_list", [["source_table", "date"]], df.columns).alias("k")).collect()]
    assert keys == ["AAA_2024-01-02", "AAA"]


def test_quality_counts_nan_as_null(spark):
    d = days(4)
    rows = [bar(day=d[0], volume=None), bar(day=d[1], volume=0.0), bar(day=d[2], volume=-0.0), bar(day=d[3], volume=5.0)]
    rows.append(bar("NEG", d[0], -1.0, -2.0))
    nan_row = bar("NAN", d[0], float("nan"), 1.0, high=1.0, low=1.0)
    counts = q.defect_counts(bronze_df(spark, rows + [nan_row]))
    verdict = {r.source_table: r for r in q.verdict(counts).collect()}
    assert verdict["AAA"].failed_columns == ["volume"] and not verdict["AAA"].passed
    assert verdict["NEG"].passed
    assert verdict["NAN"].failed_columns == ["open"]
    prof = {(r.source_table, r.column_name): (r.null_count, r.zero_count) for r in q.profile(counts).collect()}
    assert prof[("AAA", "volume")] == (1, 2)


def test_gate_reports_every_feed(spark):
    verdicts = spark.createDataFrame([("feed_a", "AAA", False), ("feed_a", "BBB", True)],
                                     "source_system string, source_table string, passed boolean")
    feeds = spark.createDataFrame([("feed_a",), ("feed_b",)], "source_system string")
    out = {r.source_system: r for r in q.gate(verdicts, feeds).collect()}
    assert (out["feed_a"].series_checked, out["feed_a"].series_failed, out["feed_a"].passed) == (2, 1, False)
    assert (out["feed_b"].series_checked, out["feed_b"].series_failed, out["feed_b"].passed) == (0, 0, True)
    with pytest.raises(q.QualityGateFailed):
        q.raise_if_failed(q.gate(verdicts, feeds))


@pytest.mark.parametrize("value,scale,expected", [(1.005, 2, 1.01), (-2.675, 2, -2.68), (0.125, 2, 0.13), (2.5, 0, 3.0)])
def test_round_half_away(spark, value, scale, expected):
    got = spark.createDataFrame([(value,)], "v double").select(round_half_away("v", scale).alias("r")).first().r
    assert got == expected


def test_round_keeps_nan(spark):
    got = spark.createDataFrame([(float("nan"),)], "v double").select(round_half_away("v", 2).alias("r")).first().r
    assert math.isnan(got)
