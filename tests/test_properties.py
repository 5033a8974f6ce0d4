"""Properties of versioning and silver over generated bars."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.operators.versions import latest_version
from pricelake.plans.silver import build_silver
from tests.helpers import T0, bar, bronze_df

price = st.one_of(st.none(), st.just(0.0), st.floats(min_value=-5, max_value=500, allow_nan=False))
row = st.tuples(
    st.sampled_from(["AAA", "BBB", "C.B"]),
    st.integers(min_value=0, max_value=40),
    price,
    price,
    st.integers(min_value=0, max_value=3),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_rows(items):
    return [
        bar(t, dt.date(2024, 1, 1) + dt.timedelta(days=d), o, c, high=500.0, low=1.0,
            load=T0 + dt.timedelta(hours=h))
        for t, d, o, c, h in items
    ]


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60), st.randoms())
def test_silver_ignores_row_order_and_partitioning(spark, items, rnd):
    rows = to_rows(items)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = build_silver(bronze_df(spark, rows))
    b = build_silver(bronze_df(spark, shuffled).repartition(5))
    assert canon(a) == canon(b)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60))
def test_versioning_is_idempotent(spark, items):
    df = bronze_df(spark, to_rows(items))
    once = latest_version(df)
    assert canon(latest_version(once)) == canon(once)
    assert canon(latest_version(df.unionByName(df))) == canon(once)
