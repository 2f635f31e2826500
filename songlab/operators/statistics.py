"""Summary statistics, correlations and binned distributions of numeric columns.

All functions ignore non-finite values, so a NaN or infinity cannot propagate into a result.
Multiple columns are processed in one pass by unpivoting them into rows, which are aggregated
map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from songlab.functions.values import finite, is_finite
from songlab.operators.ranking import exact_quantiles
from songlab.session import MAX_SKETCHES
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 20_000
BINS = 20

Extremes = dict[str, tuple[float | None, float | None]]


def unpivot_finite_values(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with the ``by`` columns, measure and value."""
    doubles = df.select(*by, *[col(name).cast("double") for name in measures])
    return doubles.unpivot(list(by), list(measures), "measure", "value").filter(
        is_finite("value")
    )


def summarise(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and approximate quartiles per measure."""
    placeholders = create_local_df(
        df.sparkSession,
        [(name, None) for name in measures],
        "measure string, value double",
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        unpivot_finite_values(df, measures)
        .coalesce(MAX_SKETCHES)
        .union(placeholders)
        .groupBy("measure")
        .agg(
            *_summary_aggregates(),
            stddev_samp("value").alias("stddev"),
            quartiles.alias("quartiles"),
        )
        .withColumns({name: col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .select(
            "measure", "n", "mean_value", "stddev", "min_value", *QUARTILES, "max_value"
        )
    )


def group_ranges(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """Compute the count, min, mean and max for each group and measure that has a finite value."""
    return (
        unpivot_finite_values(df, measures, [by])
        .groupBy(by, "measure")
        .agg(*_summary_aggregates())
    )


def group_distribution(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """Compute ``group_ranges`` plus exact quartiles, without loading a whole group in one task."""
    group_cols = [by, "measure"]
    value_counts = checkpoint(
        unpivot_finite_values(df, measures, [by]).groupBy(*group_cols, "value").count()
    )
    ranges = value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_value"),
    )
    quartiles = exact_quantiles(value_counts, group_cols, "value", "count", QUARTILES)
    return ranges.join(quartiles, group_cols).select(
        *group_cols, "n", "min_value", *QUARTILES, "max_value", "mean_value"
    )


def correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of measures, over the rows where both are finite.

    x comes after y in ``measures``. r is null if either measure is constant. This is checked with
    min and max, because merging partial aggregates can give a constant column a tiny variance.
    """
    both_vary = (F.min("x_value") < F.max("x_value")) & (
        F.min("y_value") < F.max("y_value")
    )
    stddev_product = stddev_pop("x_value") * stddev_pop("y_value")
    pearson_r = when(
        both_vary, try_divide(covar_pop("x_value", "y_value"), stddev_product)
    )
    pair_stats = (
        _measure_pairs(df, [finite(name) for name in measures])
        .groupBy("pair")
        .agg(count("*").alias("n"), pearson_r.alias("r"))
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), "r"))
    return (
        _build_measure_pairs(df, measures)
        .join(pair_stats, "pair", "left")
        .select("x", "y", "n", when(is_finite("r"), clamped).alias("r"))
        .fillna({"n": 0})
    )


def extremes_of(df: DataFrame, measures: Sequence[str]) -> Extremes:
    """Return each measure's finite (min, max), or (None, None) if it has no finite values."""
    bounds_df = (
        unpivot_finite_values(df, measures)
        .groupBy("measure")
        .agg(F.min("value"), F.max("value"))
    )
    bounds_by_measure = {
        measure: (low, high) for measure, low, high in bounds_df.collect()
    }
    return {name: bounds_by_measure.get(name, (None, None)) for name in measures}


def histograms(
    df: DataFrame, extremes: Extremes, bins: int = BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Count each measure's values in equal-width bins: ``by``, measure, bin, n, low, high."""
    bounds_df = create_local_df(
        df.sparkSession,
        [
            (position, name, *bounds)
            for position, (name, bounds) in enumerate(extremes.items())
        ],
        "position int, measure string, low double, high double",
    )
    return (
        df.select(
            *by,
            posexplode(array(*_bin_indices(extremes, bins))).alias("position", "bin"),
        )
        .filter(isnotnull("bin"))
        .groupBy(*by, "position", "bin")
        .agg(count("*").alias("n"))
        .join(bounds_df, "position")
        .select(*by, "measure", "bin", "n", "low", "high")
    )


def pair_densities(df: DataFrame, extremes: Extremes, bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram per pair of measures, with x listed after y: x, y, bin_x, bin_y, n."""
    return (
        _measure_pairs(df, _bin_indices(extremes, bins))
        .groupBy("pair", col("x_value").alias("bin_x"), col("y_value").alias("bin_y"))
        .agg(count("*").alias("n"))
        .join(_build_measure_pairs(df, list(extremes)), "pair")
        .select("x", "y", "bin_x", "bin_y", "n")
    )


def _summary_aggregates() -> list[Column]:
    return [
        count("value").alias("n"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    ]


def _bin_indices(extremes: Extremes, bins: int) -> list[Column]:
    """Return each measure's bin index, or null if non-finite. The maximum goes in the last bin."""
    columns = []
    for name, (low, high) in extremes.items():
        bin_index = lit(0)
        if low != high:
            scaled = (col(name).cast("double") - low) / (high - low)
            bin_index = least(floor(scaled * bins), lit(bins - 1)).cast("int")
        columns.append(when(is_finite(name), bin_index))
    return columns


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i)]


def _measure_pairs(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Explode each row into its pairs of non-null values: pair index, x_value and y_value."""
    if len(values) < 2:
        raise ValueError("pairs need at least two measures")
    x_indices, y_indices = (
        lit(list(indices)) for indices in zip(*_lower_triangle(len(values)))
    )
    return (
        df.select(array(*values).alias("values"))
        .select("values", posexplode(x_indices).alias("pair", "later"))
        .select(
            "pair",
            get("values", "later").alias("x_value"),
            get("values", get(y_indices, "pair")).alias("y_value"),
        )
        .dropna()
    )


def _build_measure_pairs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    pairs = [
        (pair_index, measures[i], measures[j])
        for pair_index, (i, j) in enumerate(_lower_triangle(len(measures)))
    ]
    return create_local_df(df.sparkSession, pairs, "pair int, x string, y string")
