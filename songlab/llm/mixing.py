"""Mix sources to target weights by Pareto order sampling, using only built-in functions.

A source whose target is 2.4 times its size first contributes two full copies of every document. The
remaining 0.4 is sampled without replacement (Rosén, "On Sampling with Probability Proportional to
Size"): documents are ranked by the ratio of their random odds to their inclusion odds, and selected
in that order until the sample reaches a fixed size. Like the target, that size is measured in words.

A plan stores one cutoff rank per source, so it can be applied without shuffling any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from songlab.errors import InvalidInputError
from songlab.functions import draws
from songlab.llm import columns
from songlab.operators.joins import Lookup
from songlab.operators.ranking import with_row_number, with_running_total
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table

# Prevents floating-point error from rounding a whole number of copies down.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling parameters for a source mix.

    The mix contains ``share`` times the corpus word count, with at most ``max_copies`` per document.
    Within a source, inclusion probability is proportional to size ** ``size_exponent``. The default
    favours shorter documents, so that one very long text rarely uses up a source's remainder.
    """

    share: float = 1.0
    max_copies: int = 3
    size_exponent: float = -0.5
    seed: int = draws.DEFAULT_SEED

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1:
            raise InvalidInputError(
                f"the share must be 0 or more, copies 1 or more: {self}"
            )

    def rank(self) -> Column:
        """Return the Pareto rank: random odds divided by inclusion odds, or 0 if inclusion is certain."""
        inclusion_prob = least(
            col("scale") * F.pow("size", self.size_exponent), lit(1.0)
        )
        draw = draws.uniform(struct("doc_id", "size"), self.seed, "mix")
        return try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)


@dataclass(frozen=True)
class MixPlan:
    """The target word count, number of full copies and sampling cutoff rank for each source."""

    quotas: Lookup
    recipe: MixConfig

    def allocate(self, doc_sizes: DataFrame) -> DataFrame:
        """Add or replace the columns source_size, target, copies and taken (in words)."""
        rows = self.quotas.attach(
            doc_sizes.select(
                _null_safe_source_key(), "doc_id", "size", columns.pack_row()
            )
        )
        is_sampled = coalesce(self.recipe.rank() <= col("last_rank"), lit(False))
        copies = when(
            col("size") > 0, col("whole") + is_sampled.cast("long")
        ).otherwise(0)
        rows = rows.withColumns({"copies": copies, "taken": copies * col("size")})
        return columns.unpack_row(rows, "source_size", "target", "copies", "taken")


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with one row for each copy that ``plan_mix`` allocates.

    The ``copy`` column numbers the copies from 1 and replaces any existing column of that name.
    """
    doc_sizes = with_word_counts(
        documents.select("doc_id", "source", "text", columns.pack_row())
    )
    plan = plan_mix(
        stage_table(doc_sizes.select("doc_id", "source", "size")), weights, config
    )
    allocated = plan.allocate(doc_sizes.drop("text"))
    replicated = allocated.withColumn(
        "copy", explode(columns.sequence_from_one(col("copies")))
    )
    return columns.unpack_row(replicated, "copy")


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of whitespace-separated words (0 for null text)."""
    size = columns.count_matches(columns.text_or_empty())
    return columns.expand_struct(documents, struct(size.alias("size")))


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(documents.select("source").distinct())
    numbered = with_row_number(sources, [], [asc_nulls_last("source")], "position")
    weight = lit([float(weight) for weight in weights])[col("position") % len(weights)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a mix plan from ``doc_sizes`` (doc_id, source, size) and ``weights`` (source, weight).

    The word budget is split across sources by weight. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed until no target exceeds its cap. The words
    selected from a source are within half a document of its target. ``doc_sizes`` is read twice.

    Null is treated as a regular source. Sources without a positive weight get no allocation, and
    multiple weights for a source are summed. Documents without words are never selected. Rows in a
    source with the same doc_id (including null) and size have the same rank: all of them count, and
    they are selected or skipped together. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    doc_sizes = doc_sizes.select(_null_safe_source_key(), "doc_id", "size")
    weighted_size = when(col("size") > 0, F.pow("size", 1 + config.size_exponent))
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sum(weighted_size.cast("decimal(28, 9)"))
        .cast("double")
        .alias("preferred_size"),
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, ["weight"])
    )

    target = col("target")
    size = col("source_size")
    full_copies = coalesce(
        floor(try_divide(target, size) + _ROUNDING_TOLERANCE), lit(0)
    )
    remainder = greatest(target - full_copies * size, lit(0.0))
    scale = coalesce(try_divide(remainder, "preferred_size"), lit(0.0))
    quotas = _with_targets(sources, config).withColumns(
        {"whole": full_copies, "remainder": remainder, "scale": scale}
    )
    cutoff_ranks = _find_cutoff_ranks(
        doc_sizes, Lookup.measure(quotas.filter("remainder > 0"), "origin"), config
    )
    return MixPlan(
        Lookup.build(quotas.join(cutoff_ranks, "origin", "left"), "origin"), config
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to use it as a null-safe join key."""
    return struct("source").alias("origin")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, solving for words per unit of weight in one pass rather than iteratively.

    Sources reach their caps in order of limit / weight. Assuming that all sources before a given one
    are capped gives a lower bound on words per unit of weight. The largest bound is the exact value.
    """
    limit = col("source_size").cast("double") * config.max_copies
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ordered = sources.filter("weight > 0").select(
        "origin", "weight", limit.alias("limit")
    )
    order_by = [col("limit") / col("weight"), "origin"]
    for col_name in ("limit", "weight"):
        ordered = with_running_total(
            ordered, [], order_by, col_name, f"{col_name}_so_far"
        )
    remaining_words = (
        config.share * (total_size or 0) - col("limit_so_far") + col("limit")
    )
    remaining_weight = (total_weight or 0) - col("weight_so_far") + col("weight")
    (words_per_weight,) = ordered.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()
    return sources.withColumn(
        "target", least(col("weight") * (words_per_weight or 0.0), limit)
    )


def _find_cutoff_ranks(
    doc_sizes: DataFrame, quotas: Lookup, config: MixConfig
) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to its remainder."""
    ranked = checkpoint(
        quotas.attach(doc_sizes.filter("size > 0"), "inner")
        .groupBy("origin", "remainder", config.rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_total(ranked, ["origin"], ["rank"], "size", "so_far")
        .filter(col("so_far") - col("size") / 2 <= col("remainder"))
        .groupBy("origin")
        .agg(F.max("rank").alias("last_rank"))
    )
