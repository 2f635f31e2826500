"""Cluster near-duplicate documents with a chosen-path set similarity join.

The join follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join". Each
tree node selects MinHash tokens at random and splits its documents by their values for those
tokens, until nodes are small enough to compare exhaustively. Independent trees increase recall.

Only connected components are needed, so the full list of similar pairs is never materialized. Each
document is first verified against its closest earlier candidate, which connects most clusters. Full
shingle sets are then compared exhaustively only where candidates are still in different components.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from songlab.errors import InvalidInputError
from songlab.functions import draws
from songlab.llm import columns, minhash
from songlab.llm.components import EDGES_SCHEMA, connected_components
from songlab.llm.workers import map_batches
from songlab.operators.bloom import attach_with_bloom_filter
from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table

# Fraction of the false-negative budget allocated to the sketch filter; the trees get the rest.
_SKETCH_MISS_FRACTION = 0.1


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the chosen-path join.

    ``recall`` is the minimum probability of finding a pair exactly at the ``similarity`` threshold;
    more similar pairs are more likely to be found. A node of up to ``leaf_size`` documents is a leaf.
    A larger node at ``max_depth`` is compared in blocks of that size, with no loss of recall.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    leaf_size: int = 128
    max_depth: int = 5
    seed: int = draws.DEFAULT_SEED

    def __post_init__(self):
        columns.to_threshold_fraction(self.similarity)
        if (
            not 0 < self.recall < 1
            or min(self.shingle_words, self.leaf_size, self.max_depth) < 1
        ):
            raise InvalidInputError(
                f"recall must lie between 0 and 1, sizes above 0: {self}"
            )

    @property
    def fork_chance(self) -> float:
        """The probability that a node selects a second token, so a similar pair keeps one shared path."""
        return 1 / self.similarity - 1

    @property
    def n_trees(self) -> int:
        """The number of trees needed to reach the target recall, even for pairs at maximum depth."""
        survival_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - self.similarity * survival_prob
            survival_prob = 1 - miss_prob * (
                1 - self.fork_chance + self.fork_chance * miss_prob
            )
        if survival_prob == 1:
            return 1
        return math.ceil(
            math.log((1 - self.recall) * (1 - _SKETCH_MISS_FRACTION), 1 - survival_prob)
        )


def near_duplicate_groups(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row.

    Each document is represented by its set of word shingles, split on whitespace with A to Z
    lower-cased; a text shorter than a shingle counts as one. Documents are linked if the Jaccard
    similarity of their full sets, stored as 64-bit hashes, meets the threshold. component_id is the
    smallest doc_id in the connected component, and only that document is kept.

    Texts that are null or have no words have an empty set, are never linked and are kept. Rows with
    a null doc_id are also unlinked and kept, with a null component_id. Rows with the same doc_id are
    treated as copies of one document and get the same result. Other columns are ignored.
    """
    sketches, components = _sketch_and_cluster(documents, config)
    clustered = components.attach(
        sketches.select("doc_id", "n_shingles", "fingerprint")
    )
    component_id = when(isnotnull("doc_id"), coalesce("component_id", "doc_id"))
    is_representative = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, deduplicated by doc_id, with all columns.

    Only ids that are dropped or occur more than once are joined back to the documents.
    """
    groups = near_duplicate_groups(documents, config).filter("doc_id IS NOT NULL")
    by_id = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = Lookup.build(by_id.filter("NOT kept OR n > 1").drop("n"), "doc_id")
    packed = documents.select(col("doc_id").cast("long"), columns.pack_row())
    deduplicated = attach_with_bloom_filter(packed, affected_ids).filter("kept IS NULL")
    repeated_ids = Lookup.measure(affected_ids.table.filter("kept"), "doc_id")
    if repeated_ids.n_rows:
        deduplicated = deduplicated.union(
            attach_with_bloom_filter(packed, repeated_ids, "inner").dropDuplicates(
                ["doc_id"]
            )
        )
    return columns.unpack_row(deduplicated)


def _sketch_and_cluster(
    documents: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, Lookup]:
    """Return every row's sketch and a fingerprint-to-component lookup that excludes singletons."""
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketch_batches = partial(
        minhash.sketch_documents, config.shingle_words, config.seed
    )
    sketches = stage_table(map_batches(texts, sketch_batches, minhash.SKETCHES_SCHEMA))
    distinct_sets = stage_table(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "tokens", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    clustered = _find_components(texts, distinct_sets, config).attach(
        distinct_sets.select("fingerprint", "doc_id", "copies")
    )
    components = clustered.filter("copies > 1 OR component_id IS NOT NULL").select(
        "fingerprint", coalesce("component_id", "doc_id").alias("component_id")
    )
    return sketches, Lookup.build(components, "fingerprint")


def _find_components(
    texts: DataFrame, distinct_sets: DataFrame, config: ChosenPathConfig
) -> Lookup:
    """Find connected components of the distinct shingle sets, each represented by its smallest doc_id."""
    leaves, oversized_nodes = _build_trees(
        distinct_sets.select("doc_id", "tokens"), config
    )
    candidates = _find_candidates(leaves, distinct_sets, config)

    candidate_ids = (
        candidates.select("doc_id").union(oversized_nodes.select("doc_id")).distinct()
    )
    candidate_texts = attach_with_bloom_filter(
        texts, Lookup.build(candidate_ids, "doc_id"), "inner"
    ).distinct()
    shingle_batches = partial(minhash.full_sets, config.shingle_words)
    shingle_sets = stage_table(
        map_batches(candidate_texts, shingle_batches, minhash.SHINGLE_SETS_SCHEMA)
    )

    initial_components = Lookup.measure(
        connected_components(
            _verify_candidates(
                _pair_closest_candidates(candidates), shingle_sets, config
            )
        ),
        "doc_id",
    )
    cells = _find_multi_component_cells(
        _with_component_id(candidates.select("cell", "doc_id"), initial_components)
    )
    cells = cells.unionByName(
        _build_oversized_node_cells(
            checkpoint(_with_component_id(oversized_nodes, initial_components)), config
        )
    )
    edges = initial_components.table.union(
        _verify_candidates(cells, shingle_sets, config)
    )
    return Lookup.measure(connected_components(edges), "doc_id")


def _build_trees(
    tokens: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all leaves and the members of nodes still oversized at maximum depth.

    Each oversized node is split into blocks by a hash salt, and each block is included as a leaf.
    """
    roots = explode(sequence(lit(1).cast("long"), lit(config.n_trees)))
    frontier = tokens.withColumn("node", roots)
    leaves = []
    for depth in range(1, config.max_depth + 1):
        members = stage_table(_expand_frontier(frontier, config))
        block_counts = members.groupBy("node").agg(
            ceil(count("*") / config.leaf_size).alias("blocks")
        )
        oversized_nodes = Lookup.build(block_counts.filter("blocks > 1"), "node")
        leaves.append(
            oversized_nodes.attach(members)
            .filter("blocks IS NULL")
            .select("doc_id", "node")
        )
        oversized_members = Lookup.build(
            oversized_nodes.attach(members, "inner"), "doc_id"
        )
        if not oversized_members.n_rows:
            break
        if depth < config.max_depth:
            frontier = attach_with_bloom_filter(tokens, oversized_members, "inner")
    leaves.append(
        oversized_members.table.select("doc_id", xxhash64("node", _hash_salt("blocks")))
    )
    return (
        reduce(DataFrame.union, leaves).toDF("doc_id", "leaf"),
        oversized_members.table,
    )


def _expand_frontier(frontier: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each document to one child node for every token that its current node selects."""
    should_fork = draws.uniform("node", config.seed, "fork") < config.fork_chance
    first_index = pmod(
        draws.seeded_hash("node", config.seed, "token"), lit(minhash.N_TOKENS)
    )
    step = (
        pmod(draws.seeded_hash("node", config.seed, "step"), lit(minhash.N_TOKENS - 1))
        + 1
    )
    second_index = (first_index + step) % minhash.N_TOKENS
    token_indices = when(should_fork, array(first_index, second_index)).otherwise(
        array(first_index)
    )
    selected = frontier.withColumn("token", explode(token_indices))
    offset = (col("token") * minhash.TOKEN_BYTES + 1).cast("int")
    token_value = substring("tokens", offset, minhash.TOKEN_BYTES)
    return selected.select(
        "doc_id", xxhash64("node", "token", token_value).alias("node")
    )


def _find_candidates(
    leaves: DataFrame, distinct_sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    max_mismatches = minhash.allowed_mismatches(
        config.similarity, (1 - config.recall) * _SKETCH_MISS_FRACTION
    )
    filter_batches = partial(
        minhash.screen_leaves,
        columns.to_threshold_fraction(config.similarity),
        max_mismatches,
    )
    return stage_table(
        leaves.join(distinct_sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "doc_id")
        .transform(map_batches, filter_batches, minhash.CANDIDATES_SCHEMA)
    )


def _pair_closest_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each document with its closest earlier candidate across all trees, one cell per pair."""
    return (
        candidates.filter("partner IS NOT NULL")
        .groupBy(col("doc_id").alias("cell"))
        .agg(min_by("partner", "mismatches").alias("partner"))
        .select("cell", explode(array("cell", "partner")).alias("doc_id"))
        .withColumn("component_id", col("doc_id"))
    )


def _with_component_id(df: DataFrame, components: Lookup) -> DataFrame:
    return components.attach(df).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _find_multi_component_cells(candidates: DataFrame) -> DataFrame:
    """Return the cells that span multiple components. Cell size is bounded by the leaf size."""
    members = collect_set(struct("doc_id", "component_id")).alias("members")
    spans_components = size(array_distinct("members.component_id")) > 1
    return (
        candidates.groupBy("cell")
        .agg(members)
        .filter(spans_components)
        .select("cell", inline("members"))
    )


def _build_oversized_node_cells(
    oversized_nodes: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Build cells that pair documents outside a node's largest component with each of its blocks."""
    component_sizes = oversized_nodes.groupBy("node", "component_id").count()
    node_stats = component_sizes.groupBy("node").agg(
        max_by("component_id", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / config.leaf_size).alias("shares"),
    )
    members = Lookup.build(node_stats.filter("shares > 0"), "node").attach(
        oversized_nodes, "inner"
    )

    def assign_cells(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        salted = df.select("*", block.alias("block"), shard.alias("share"))
        cell = xxhash64("node", "block", "share").alias("cell")
        return salted.select(cell, "doc_id", "component_id")

    block_cells = assign_cells(
        members, _hash_salt("blocks"), columns.explode_range("shares")
    )
    outside_largest = members.filter("component_id != largest")
    return block_cells.union(
        assign_cells(
            outside_largest, columns.explode_range("blocks"), _hash_salt("shares")
        )
    )


def _hash_salt(bucket_count_col: str) -> Column:
    return pmod(xxhash64("node", "doc_id"), bucket_count_col)


def _verify_candidates(
    cells: DataFrame, shingle_sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    verify_batches = partial(
        minhash.confirm_cells, columns.to_threshold_fraction(config.similarity)
    )
    return (
        attach_with_bloom_filter(shingle_sets, Lookup.build(cells, "doc_id"), "inner")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .transform(map_batches, verify_batches, EDGES_SCHEMA)
    )
