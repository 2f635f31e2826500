"""Completeness rules and cleaning transformations for raw songs."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    element_at,
    inline,
    lit,
    struct,
)

from songlab import schemas
from songlab.functions.lists import is_non_empty
from songlab.functions.music import DERIVED_COLUMNS, density, variability
from songlab.functions.values import is_absent
from songlab.operators.columns import reshape

# Missing in about half of all songs or more, so requiring them would drop most of the dataset.
SPARSE_COLUMNS = (
    "artist_latitude",
    "artist_location",
    "artist_longitude",
    "song_hotttnesss",
)

# Nearly always 0, which stands for "not analysed".
UNANALYSED_COLUMNS = ("danceability", "energy")

# Array columns that must be non-empty. A song without segments is valid and gets density 0.
REQUIRED_LISTS = tuple(
    name for name in schemas.LIST_COLUMNS if name != "segments_start"
)
REQUIRED_COLUMNS = tuple(
    name for name in schemas.SONGS.names if name not in SPARSE_COLUMNS
)


def cleaning_rules() -> dict[str, Column]:
    """Return predicates by rule name: no empty required array and no null or NaN required value."""
    # Avoid ``dropna``: from its single multi-column predicate, Spark's optimiser infers a set of
    # constraints that doubles with every column renamed afterwards.
    presence_checks = [~is_absent(schemas.SONGS[name]) for name in REQUIRED_COLUMNS]
    non_empty_checks = {name: is_non_empty(name) for name in REQUIRED_LISTS}
    return {**non_empty_checks, "null_or_nan": reduce(operator.and_, presence_checks)}


def filter_complete_songs(songs: DataFrame) -> DataFrame:
    """Keep the songs that meet every cleaning rule."""
    return songs.filter(reduce(operator.and_, cleaning_rules().values()))


def select_measures(songs: DataFrame, *columns: str) -> DataFrame:
    """Select columns by name, computing any derived columns that are not yet present."""
    missing_cols = [
        name
        for name in columns
        if name in DERIVED_COLUMNS and name not in songs.columns
    ]
    return songs.withColumns(
        {name: DERIVED_COLUMNS[name]() for name in missing_cols}
    ).select(*columns)


def with_derived_columns(songs: DataFrame) -> DataFrame:
    """Add all derived columns.

    Array means run outside whole-stage codegen, which must first copy every array still in use.
    A single-row generator computes the lengths of the largest arrays first to avoid copying them.
    """
    length_features = struct(
        density().alias("density"), variability().alias("variability")
    )
    enriched_df = songs.select("*", inline(array(length_features)))
    return select_measures(enriched_df, *songs.columns, *DERIVED_COLUMNS)


def condense_songs(songs: DataFrame) -> DataFrame:
    """Add the derived columns and truncate each onset array to its first element.

    Onset arrays make up 90% of the raw table, and truncating them does not change the results of
    profiling or cleaning.
    """
    first_onsets = {name: F.slice(name, 1, 1) for name in schemas.ONSET_COLUMNS}
    return with_derived_columns(songs).withColumns(first_onsets)


def clean_songs(derived_df: DataFrame) -> DataFrame:
    """Keep complete songs and drop the sparse and onset columns. Expects the derived columns."""
    return reshape(
        filter_complete_songs(derived_df),
        drop=[*SPARSE_COLUMNS, *schemas.ONSET_COLUMNS],
    )


def prepare_songs(songs: DataFrame) -> DataFrame:
    """Build the prepared table, keeping year and columns beyond the raw 28. Supports streaming."""
    return reshape(clean_songs(with_derived_columns(songs)), drop=UNANALYSED_COLUMNS)


def count_dropped_by_rule(songs: DataFrame) -> DataFrame:
    """For each cleaning rule, count the rows that fail it, fail it first, and remain after it."""
    failures = {name: ~rule for name, rule in cleaning_rules().items()}
    flags_df = songs.select(array(*failures.values()).alias("fails"))
    flags_df = flags_df.withColumn("first", array_position("fails", True))
    first_failure = col("first")
    rule_stats = [
        struct(
            lit(step).alias("step"),
            lit(rule).alias("rule"),
            count_if(element_at("fails", step)).alias("n_failing"),
            count_if(first_failure == step).alias("n_removed"),
            count_if(~first_failure.between(1, step)).alias("n_left"),
        )
        for step, rule in enumerate(failures, start=1)
    ]
    return flags_df.agg(array(*rule_stats).alias("steps")).select(inline("steps"))
