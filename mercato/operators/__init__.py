"""Reusable relational operators over DataFrames."""

from mercato.operators.cleaning import coerce_numerics, coerce_timestamps, impute_median, normalize_text
from mercato.operators.dedupe import drop_null_keys, first_row_per_key
from mercato.operators.ranking import global_position, ntile_of_position, running_totals
from mercato.operators.selection import Place, keys_at, medians, with_tiles
from mercato.operators.shares import with_share
from mercato.operators.spread import join_spread

__all__ = [
    "coerce_numerics", "coerce_timestamps", "impute_median", "normalize_text", "drop_null_keys", "first_row_per_key",
    "global_position", "ntile_of_position", "running_totals", "Place", "keys_at", "medians", "with_tiles", "with_share", "join_spread",
]
