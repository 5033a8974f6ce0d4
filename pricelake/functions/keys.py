"""Row keys: the values of an object's key columns joined by ``_``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key_list(c: Column | str) -> Column:
    """Split a configured key string on commas, trim white space off each part, drop empty parts."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(col, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != F.lit(""))


def _joined(columns: Sequence[str]) -> Column:
    # concat_ws skips NULL parts and renders a DATE as yyyy-MM-dd.
    return F.concat_ws("_", *[F.col(f"`{name}`").cast("string") for name in columns])


def row_key_expr(pk_list: Column | str, key_lists: Iterable[Sequence[str]], available: Sequence[str]) -> Column:
    """Build the row key from each row's own list of key columns.

    ``key_lists`` are the distinct key lists in use (configuration, so few). Each
    becomes one ``CASE`` branch, so the key is computed in generated code without
    any per-row Python. A key column missing from the data is a configuration error.
    """
    col = F.col(pk_list) if isinstance(pk_list, str) else pk_list
    expr: Column | None = None
    for keys in key_lists:
        keys = list(keys)
        missing = [k for k in keys if k not in available]
        if missing:
            raise ValueError(f"key columns {missing} are not columns of the bars ({list(available)})")
        cond = col == F.array(*[F.lit(k) for k in keys])
        expr = F.when(cond, _joined(keys)) if expr is None else expr.when(cond, _joined(keys))
    return expr if expr is not None else F.lit(None).cast("string")
