"""Column-level helpers: rounding, NaN handling, name cleaning, row keys and labels."""

from pricelake.functions.numeric import nan_to_null, round_half_away, is_missing
from pricelake.functions.keys import row_key_expr, split_key_list
from pricelake.functions.labels import short_decimal

__all__ = [
    "nan_to_null",
    "round_half_away",
    "is_missing",
    "row_key_expr",
    "split_key_list",
    "short_decimal",
]
