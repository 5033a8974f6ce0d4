"""Named tables that change together, and appends to a named table."""

import uuid

import pytest
from pyspark.sql import functions as F

from pricelake.jobs.publish import publish_layers
from pricelake.sources import catalog, publication
from pricelake.sources.publication import Publication


@pytest.fixture()
def group():
    return f"group_{uuid.uuid4().hex[:8]}"


def publish(spark, group, value, **more):
    new = Publication(spark, group)
    for table in ("one", "two"):
        new.stage(group, table, spark.range(value).select(F.lit(value).alias("v"), F.col("id").alias("a.b"), *[F.lit(x).alias(c) for c, x in more.items()]))
    return new


def seen(spark, group):
    return [sorted({r.v for r in spark.table(f"{group}.{t}").collect()}) for t in ("one", "two")]


def test_a_stop_never_shows_a_mix(spark, group, monkeypatch):
    publish(spark, group, 1).switch()
    half = Publication(spark, group)
    half.stage(group, "one", spark.range(2).select(F.lit(2).alias("v"), F.col("id").alias("a.b")))
    assert seen(spark, group) == [[1], [1]]
    with pytest.raises(ValueError, match="not staged"):
        half.switch()
    # Stopped right after the switch, before any other change to the catalog.
    real, calls = catalog.set_view, []

    def stop_after_first(*args):
        if calls:
            raise KeyboardInterrupt
        calls.append(args)
        real(*args)

    monkeypatch.setattr(publication, "set_view", stop_after_first)
    with pytest.raises(KeyboardInterrupt):
        publish(spark, group, 3, extra=1.5).switch()
    assert seen(spark, group) == [[3], [3]]
    monkeypatch.undo()
    publish(spark, group, 4, extra=1.5).switch()
    assert seen(spark, group) == [[4], [4]]
    assert spark.table(f"{group}.two").columns == ["v", "a.b", "extra"]
    assert spark.table(f"{group}.two").count() == 4


def test_published_tables_read_only_their_own_files_and_columns(spark, group, capsys):
    publish(spark, group, 5).switch()
    spark.table(f"{group}.one").where("v > 3").select("v").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and "GreaterThan(v,3)" in plan and "ReadSchema: struct<v:int>" in plan


def test_publishing_again_replaces(spark, small_dir, group):
    first = sorted(map(tuple, publish_layers(spark, small_dir, lake=group).collect()))
    assert first == sorted(map(tuple, publish_layers(spark, small_dir, lake=group).collect()))


def test_append_matches_names_and_keeps_earlier_rows(spark, group, scratch_dir):
    add = lambda rows, n: catalog.write_table(rows, group, "t", f"{scratch_dir}/{n}", mode="append")
    first = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    assert add(first.limit(0), 0).columns == ["a", "b"]
    files = set(add(first, 1).inputFiles())
    got = add(spark.createDataFrame([("y", None)], "b string, a int"), 2)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "x"), (1, "x"), (None, "y")]
    assert files < set(got.inputFiles())
    with pytest.raises(Exception, match="(?i)column"):
        add(spark.createDataFrame([(1,)], "a int"), 3)
    assert got.count() == 3
