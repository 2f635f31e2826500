"""Row numbers, running totals and top-N selection for groups of any size.

A standard window sorts an entire group in one task. This module range-partitions each group into
slices (a group's rows within one partition) that are processed in parallel. The group-level window
then runs over just one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint

# For rank limits up to this threshold, Spark prunes each task's rows before the window shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_N_SALT_BUCKETS = 256
_OVERFETCH_FACTOR = 5


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, in the given order."""
    ordered = _range_partition(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned = checkpoint(
        ordered.withColumn("_serial", monotonically_increasing_id())
    )
    offsets = _partition_totals(
        partitioned, group_cols, count("*"), F.min("_serial").alias("_first")
    ).select("_slice", (col("_before") - col("_first")).alias("_shift"))
    joined = Lookup.measure(offsets, "_slice").attach(partitioned, "inner")
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned = checkpoint(_range_partition(df, group_cols, order_by))
    offsets = _partition_totals(partitioned, group_cols, F.sum(value_col)).select(
        "_slice", "_before"
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (col("_before") + F.sum(value_col).over(running_window)).alias(output_col)
    return (
        Lookup.build(offsets, "_slice")
        .attach(partitioned, "inner")
        .select(*df.columns, total)
    )


def exact_quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute exact quantiles from per-group counts of each distinct value.

    Each entry in ``probabilities`` maps an output column name to a probability p. That column holds
    the value at one-based sorted position ceil(p * n). Only slices with such a position are sorted.
    """
    partitioned = checkpoint(_range_partition(value_counts, group_cols, [value_col]))
    positions = {
        name: greatest(ceil(col("_total") * probability), lit(1))
        for name, probability in probabilities.items()
    }
    first_pos = col("_before") + 1
    last_pos = col("_before") + col("_size")
    target_slices = (
        _partition_totals(partitioned, group_cols, F.sum(count_col))
        .filter(
            exists(
                array(*positions.values()), lambda pos: pos.between(first_pos, last_pos)
            )
        )
        .select("_slice", "_before", "_total")
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Lookup.measure(target_slices, "_slice")
        .attach(partitioned, "inner")
        .withColumn("_reached", col("_before") + F.sum(count_col).over(running_window))
        .groupBy(*group_cols)
        .agg(
            *[
                F.min(when(col("_reached") >= position, col(value_col))).alias(name)
                for name, position in positions.items()
            ]
        )
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group in the given order, ranked from 1."""

    def select_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(output_col, rank).filter(col(output_col) <= k)

    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = pmod(F.hash(*df.columns), lit(_N_SALT_BUCKETS))
        df = select_top_k(df, *group_cols, salt).drop(output_col)
    return select_top_k(df, *group_cols)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows in the given order, ranked from 1. Intended for small ``n``.

    Each task keeps only its local top ``n``, and the window processes at most ``n`` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(output_col), "*")


def top_n_distinct(df: DataFrame, key: str, n: int, output_col: str) -> DataFrame:
    """Return one row for each of the ``n`` smallest keys, ranked from 1. Keys must be non-null.

    A key-only scan almost always finds the cutoff key, so only rows up to that key are read and
    shuffled. If heavy duplication prevents finding the cutoff, all rows are read and shuffled.
    """
    salted_keys = df.select(
        key, (spark_partition_id() % _N_SALT_BUCKETS).alias("_heat")
    )
    candidates = top_per_group(
        salted_keys, ["_heat"], [key], _OVERFETCH_FACTOR * n, "_place"
    )
    key_rows = candidates.select(key).orderBy(key).take(_OVERFETCH_FACTOR * n)
    smallest_keys = list(dict.fromkeys(value for (value,) in key_rows))
    if 0 < n <= len(smallest_keys):
        df = df.filter(col(key) <= smallest_keys[n - 1])
    return top_n_rows(df.dropDuplicates([key]), [key], n, output_col)


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and add ``_slice``. Bounds are sampled, so checkpoint before reuse."""
    slice_key = struct(spark_partition_id().alias("_number"), *group_cols)
    return df.repartitionByRange(*group_cols, *order_by).withColumn("_slice", slice_key)


def _partition_totals(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    size_agg: Column,
    *extra_aggs: Column
) -> DataFrame:
    """Return each slice's size, the total of its group's preceding slices, and the group total."""
    group_window = Window.partitionBy(*[col("_slice")[name] for name in group_cols])
    cumulative_size = F.sum("_size").over(group_window.orderBy("_slice._number"))
    return (
        partitioned.groupBy("_slice")
        .agg(size_agg.alias("_size"), *extra_aggs)
        .withColumns(
            {
                "_before": cumulative_size - col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
    )
