"""Splitting hot groups gives exactly the whole-group window results."""

from pricelake.operators import movement as mv
from pricelake.operators.segments import POSITION, windowed_by_rows
from pricelake.plans.silver import build_silver, build_silver_bucketed
from pricelake.sources.tables import read_input
from pyspark.sql import functions as F


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_split_silver_equals_whole(spark, mid_dir):
    bronze = read_input(spark, mid_dir, "bronze_bars")
    whole = build_silver(bronze)
    split = build_silver(bronze, hot_rows=0, chunk_rows=45, segments=7)
    assert canon(split) == canon(whole)


def test_split_bucketed_silver_equals_whole(spark, mid_dir):
    bronze = read_input(spark, mid_dir, "bronze_bars")
    whole = build_silver_bucketed(bronze, 16)
    split = build_silver_bucketed(bronze, 16, hot_rows=500)
    assert canon(split) == canon(whole)


def test_split_horizons_and_positions_equal_whole(spark, mid_dir):
    conformed = mv.conform(build_silver(read_input(spark, mid_dir, "bronze_bars")))
    assert canon(mv.horizon_change(conformed, 10, hot_rows=0, chunk_rows=23, segments=5)) == canon(
        mv.horizon_change(conformed, 10)
    )
    assert canon(mv.min_history(conformed, hot_rows=0, chunk_rows=23, segments=5)) == canon(mv.min_history(conformed))


def test_positions_are_exact_when_chunks_are_tiny(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 301).alias("v"))
    out = windowed_by_rows(df, ["g"], ["v"], 2, lambda w: [F.lag("v", 2).over(w).alias("lag2")],
                           hot_rows=0, chunk_rows=3, segments=4)
    rows = sorted(out.collect(), key=lambda r: (r.g, r.v))
    for g in range(3):
        group = [r for r in rows if r.g == g]
        assert [r[POSITION] for r in group] == list(range(1, len(group) + 1))
        assert [r.lag2 for r in group] == [None, None] + [r.v for r in group[:-2]]


def test_windows_that_look_ahead_cross_chunk_borders(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 301).alias("v"))
    both = lambda w: [F.lag("v", 2).over(w).alias("before"), F.lead("v", 3).over(w).alias("after")]
    whole = windowed_by_rows(df, ["g"], ["v"], 2, both, hot=[], lookahead=3)
    for chunk_rows in (4, 7, 100):
        split = windowed_by_rows(df, ["g"], ["v"], 2, both, hot_rows=0, chunk_rows=chunk_rows, segments=4, lookahead=3)
        assert canon(split) == canon(whole)
