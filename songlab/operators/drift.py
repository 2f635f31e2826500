"""Measure distribution drift between the numeric columns of two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide

from songlab.operators.ranking import with_running_total
from songlab.operators.statistics import unpivot_finite_values
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df


def distribution_distances(measures: Sequence[str], **datasets: DataFrame) -> DataFrame:
    """Compare the finite values of two named datasets, returning one row per measure.

    Each dataset gets ``n_<name>`` and ``mean_<name>``. ``distance`` is the exact Kolmogorov-Smirnov
    statistic, the maximum difference between the empirical CDFs; it is null if either dataset has
    no values. Duplicate values are pre-aggregated, and no single task sorts an entire measure.
    """
    (first_name, first_df), (second_name, second_df) = datasets.items()
    values_df = unpivot_finite_values(first_df, measures).withColumn(
        "side", lit(first_name)
    )
    values_df = values_df.union(
        unpivot_finite_values(second_df, measures).withColumn("side", lit(second_name))
    )
    counts = [count_if(col("side") == name).alias(name) for name in datasets]
    value_counts_df = checkpoint(values_df.groupBy("measure", "value").agg(*counts))

    sample_sizes = {f"n_{name}": F.sum(name) for name in datasets}
    means = {
        f"mean_{name}": try_divide(F.sum(col("value") * col(name)), F.sum(name))
        for name in datasets
    }
    agg_exprs = [expr.alias(name) for name, expr in (sample_sizes | means).items()]
    stats_df = broadcast(checkpoint(value_counts_df.groupBy("measure").agg(*agg_exprs)))

    # Scale the CDF difference by the product of the sample sizes so it sums exactly as an integer.
    n_first, n_second = (col(name).cast("decimal(18, 0)") for name in sample_sizes)
    step = (col(first_name) * n_second - col(second_name) * n_first).alias("step")
    steps_df = value_counts_df.join(stats_df, "measure").select(
        "measure", "value", step
    )
    max_gap_df = (
        with_running_total(steps_df, ["measure"], ["value"], "step", "gap")
        .groupBy("measure")
        .agg(F.max(F.abs("gap")).cast("double").alias("gap"))
    )
    ks_statistic = try_divide("gap", (n_first * n_second).cast("double"))
    return (
        create_local_df(value_counts_df.sparkSession, zip(measures), "measure string")
        .join(stats_df, "measure", "left")
        .join(max_gap_df, "measure", "left")
        .select("measure", *sample_sizes, *means, ks_statistic.alias("distance"))
        .fillna(0, list(sample_sizes))
    )
