"""Approximate statistics against exact answers computed by brute force in DuckDB."""

import math
from pathlib import Path

import pytest

from pricelake.jobs import reports
from tests.compare import duck_frame


@pytest.fixture(params=["mid_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rank_ok(values, v, target, slack):
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= slack for p in positions)


def test_key_cardinality_within_five_percent(spark, data_dir):
    rows = {r.source_system: r for r in reports.approx_key_cardinality(spark, data_dir).collect()}
    truth = duck_frame(
        "SELECT source_system, count(*) AS n, count(DISTINCT lakehouse_pk) AS k, count(DISTINCT lakehouse_load_ts) AS l "
        "FROM bronze_bars GROUP BY ALL",
        data_dir,
    )
    assert len(rows) == len(truth)
    for t in truth.itertuples():
        r = rows[t.source_system]
        assert r.rows == t.n
        assert abs(r.keys_estimate - t.k) <= 0.05 * t.k
        assert abs(r.loads_estimate - t.l) <= 0.05 * t.l
