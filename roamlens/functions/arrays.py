"""Helpers for ordered arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, size, sort_array


def collapse_consecutive_duplicates(array_col: str) -> Column:
    """Collapse each run of consecutive equal elements into a single element."""
    return F.filter(
        array_col, lambda value, index: ~value.eqNullSafe(get(array_col, index - 1))
    )


def array_median(values: Column | str) -> Column:
    """Return the median of a non-empty array, averaging the middle two for an even length."""
    sorted_values = sort_array(values)
    last_idx = size(values) - 1
    return (
        get(sorted_values, shiftright(last_idx, 1))
        + get(sorted_values, shiftright(last_idx + 1, 1))
    ) / 2
