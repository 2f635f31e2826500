"""Summarize topics by their top-weighted terms and evaluate those terms against the catalog."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    ln,
    size,
    try_divide,
    when,
)

from songlab.functions.lists import finite_mean
from songlab.functions.music import leading_terms
from songlab.operators.joins import Lookup
from songlab.operators.ranking import top_per_group
from songlab.topics.model import filter_valid_weights

TOP_TERM_COUNT = 5


def top_terms(
    topic_terms_df: DataFrame,
    group_cols: Sequence[str] = ("topic",),
    n: int = TOP_TERM_COUNT,
) -> DataFrame:
    """Return each topic's top ``n`` terms by weight: group columns, rank, term and probability."""
    valid_df = filter_valid_weights(topic_terms_df)
    totals_df = valid_df.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    return (
        top_per_group(valid_df, group_cols, [desc("weight"), "term"], n)
        .join(totals_df, list(group_cols), "left")
        .select(
            *group_cols,
            "rank",
            "term",
            (col("weight") / col("total")).alias("probability")
        )
    )


def with_track_counts(top_terms_df: DataFrame, songs_df: DataFrame) -> DataFrame:
    """Add n_tracks, the number of distinct tracks whose leading terms include the row's term."""
    term_lookup = Lookup.build(top_terms_df.select("term").distinct(), "term")
    track_terms_df = songs_df.select("track_id", explode(leading_terms()).alias("term"))
    counts_df = (
        term_lookup.attach(track_terms_df, "inner")
        .groupBy("term")
        .agg(count_distinct("track_id").alias("n_tracks"))
    )
    return (
        top_terms_df.join(counts_df, "term", "left")
        .select(*top_terms_df.columns, "n_tracks")
        .fillna({"n_tracks": 0})
    )


def coherence(
    topic_terms_df: DataFrame, songs_df: DataFrame, n: int = TOP_TERM_COUNT
) -> DataFrame:
    """Score the co-occurrence of each topic's top terms, returning topic, n_pairs and coherence.

    Uses the measure from Mimno et al., "Optimizing Semantic Coherence in Topic Models", 2011,
    averaged over term pairs. Each track is encoded as a bitmask with one bit per top term, so
    pairs are counted with an aggregation instead of a self-join.
    """
    term_bit = expr("shiftleft(1L, rank - 1)").alias("bit")
    term_lookup = Lookup.build(
        top_terms(topic_terms_df, n=n).select("topic", "term", term_bit), "term"
    )
    bitmasks_df = (
        term_lookup.attach(
            songs_df.select("track_id", explode("artist_terms").alias("term")), "inner"
        )
        .groupBy("track_id", "topic")
        .agg(bit_or("bit").alias("bits"))
        .select("topic", "bits", lit(1).alias("n_tracks"))
        .union(term_lookup.table.select("topic", "bit", lit(0)))
    )

    def count_tracks(mask: int) -> Column:
        return F.sum(
            when(col("bits").bitwiseAND(mask) == mask, col("n_tracks")).otherwise(0)
        )

    pair_scores = [
        when(
            bit_or("bits") >= lower_ranked_bit,
            ln(
                try_divide(
                    count_tracks(higher_ranked_bit | lower_ranked_bit) + 1,
                    count_tracks(higher_ranked_bit),
                )
            ),
        )
        for higher_ranked_bit, lower_ranked_bit in combinations(
            [1 << i for i in range(n)], 2
        )
    ]
    scores_df = bitmasks_df.groupBy("topic").agg(
        array_compact(array(*pair_scores)).alias("scores")
    )
    return scores_df.select(
        "topic",
        size("scores").alias("n_pairs"),
        finite_mean("scores").alias("coherence"),
    )
