"""Scalar predicates and conversions: finite numbers, missing values, codes and dates."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    date_from_unix_date,
    floor,
    isnan,
    lit,
    map_from_arrays,
    try_element_at,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField

# Placeholders that upstream exporters write to string fields for missing values.
MISSING_MARKERS = ("None", "NULL")
SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(value).cast("double")) < math.inf


def is_infinite(value: Column | str) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(as_column(value)) == math.inf


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value).cast("double"))


def is_absent(field: StructField) -> Column:
    """Return true if the value is null or NaN."""
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def is_missing(field: StructField, positive: bool = False) -> Column:
    """Return true if the value counts as missing for its data type.

    This covers null, NaN, empty arrays, empty strings and strings containing a missing marker.
    With ``positive`` (e.g. for years), numbers <= 0 also count as missing.
    """
    value = col(field.name)
    missing = is_absent(field)
    if isinstance(field.dataType, ArrayType):
        missing |= array_size(value) == 0
    elif isinstance(field.dataType, StringType):
        missing |= value == ""
        for marker in MISSING_MARKERS:
            missing |= value.contains(marker)
    elif positive:
        missing |= value <= 0
    return missing


def code_to_name(code: Column | str, names: Mapping[int, str]) -> Column:
    """Look up a code's name in a small map literal. Unknown codes return null."""
    lookup = map_from_arrays(
        lit(list(names)).cast("array<bigint>"), lit(list(names.values()))
    )
    return try_element_at(lookup, as_column(code).cast("bigint")).cast("string")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
