"""Missing-value profiling in a single pass over the data, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField

from songlab.functions.values import is_missing
from songlab.operators.columns import reshape

SPARSE_THRESHOLD = 0.5
MOSTLY_ZERO_THRESHOLD = 0.5


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-array columns."""
    return [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]


def profile_missing_values(
    df: DataFrame, columns: Sequence[str], positive: Sequence[str] = ()
) -> DataFrame:
    """Return column_name, n_rows, n_null, n_missing, n_zero and the missing fraction per column.

    For columns listed in ``positive``, values of 0 or less also count as missing. Zeros are
    counted only in double columns.
    """
    count_structs = [
        _column_counts(df.schema[name], name in positive) for name in columns
    ]
    counts = df.agg(array(*count_structs).alias("counts")).select(inline("counts"))
    return counts.withColumn("fraction", try_divide("n_missing", "n_rows"))


def column_decisions(
    df: DataFrame,
    sparse_threshold: float = SPARSE_THRESHOLD,
    mostly_zero_threshold: float = MOSTLY_ZERO_THRESHOLD,
) -> DataFrame:
    """Classify scalar columns as 'sparse', 'mostly_zero' or 'keep' by missing and zero fraction."""
    decision = (
        when(col("missing_fraction") >= sparse_threshold, "sparse")
        .when(col("zero_fraction") > mostly_zero_threshold, "mostly_zero")
        .otherwise("keep")
    )
    return (
        profile_missing_values(df, scalar_columns(df))
        .select(
            "column_name",
            col("fraction").alias("missing_fraction"),
            try_divide("n_zero", "n_rows").alias("zero_fraction"),
        )
        .withColumn("decision", decision)
    )


def apply_column_decisions(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop columns not marked 'keep' in the ``column_decisions`` output (one row per column)."""
    columns_to_drop = (
        decisions.filter(col("decision") != "keep").select("column_name").collect()
    )
    return reshape(df, drop=[name for (name,) in columns_to_drop])


def _column_counts(field: StructField, positive: bool) -> Column:
    is_double = isinstance(field.dataType, DoubleType)
    n_zero = count_if(col(field.name) == 0) if is_double else lit(None).cast("long")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(isnull(field.name)).alias("n_null"),
        count_if(is_missing(field, positive)).alias("n_missing"),
        n_zero.alias("n_zero"),
    )
