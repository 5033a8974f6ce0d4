"""The logical instant of a run.

Jobs stamp loads and gold refreshes with one run instant ``T``. A scheduler passes
it; when it does not, a data folder's run instant is the first UTC midnight after
its latest bronze load, the moment the daily run is due. Reruns then reuse the
same ``T``, which keeps restarted runs reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def as_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, ISO string or epoch micros."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, str):
        return as_instant(dt.datetime.fromisoformat(value))
    if isinstance(value, int):
        return dt.datetime.fromtimestamp(value / 1_000_000, tz=dt.timezone.utc)
    raise TypeError(f"not an instant: {value!r}")


def next_midnight_after_latest_load(bronze: DataFrame, load_ts: str = "lakehouse_load_ts") -> dt.datetime:
    micros = bronze.agg(
        ((F.floor(F.max(F.unix_micros(load_ts)) / F.lit(_DAY_MICROS)) + 1) * F.lit(_DAY_MICROS)).alias("t")
    ).first()["t"]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return as_instant(int(micros))


def resolve_run_instant(bronze: DataFrame, run_at=None) -> dt.datetime:
    return as_instant(run_at) if run_at is not None else next_midnight_after_latest_load(bronze)
