"""Column expressions for arrays."""

import math

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    array_size,
    coalesce,
    from_json,
    lit,
    try_divide,
    when,
    zip_with,
)

from songlab.functions.values import as_column, is_finite


def is_non_empty(items: Column | str) -> Column:
    """Return true if the array has at least one element, false if it is empty or null."""
    return coalesce(array_size(items), lit(0)) > 0


def has_null_or_non_finite(items: Column | str) -> Column:
    """Return true if an array of doubles is null or contains a null, NaN or infinite element.

    Unlike ``exists``, ``array_contains`` supports codegen. It returns null when there is no match
    and the array contains a null.
    """
    nan, pos_inf, neg_inf = (
        array_contains(items, x) for x in (math.nan, math.inf, -math.inf)
    )
    return coalesce(nan | pos_inf | neg_inf, lit(True))


def array_sum(items: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(items, lit(0.0), _add)


def add_lists(left: Column, right: Column) -> Column:
    """Add two equal-length arrays element-wise."""
    return zip_with(left, right, _add)


def subtract_lists(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` element-wise. The arrays must have equal length."""
    return zip_with(left, right, lambda total, item: total - item)


def finite_mean(items: Column | str) -> Column:
    """Return the mean of an array's finite elements, or null if there are none.

    A finite unfiltered sum implies that every element is finite, so such arrays need only one pass.
    """
    items = as_column(items)
    finite_items = F.filter(items, is_finite)
    filtered_mean = try_divide(array_sum(finite_items), array_size(finite_items))

    def finalise_mean(total: Column) -> Column:
        unfiltered_mean = try_divide(total, array_size(items))
        return when(is_finite(total), unfiltered_mean).otherwise(filtered_mean)

    return aggregate(items, lit(0.0), _add, finalise_mean)


def argmax(items: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of an array's maximum."""
    return (array_position(items, array_max(items)) - 1).cast("int")


def _add(total: Column, item: Column) -> Column:
    return total + item


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
