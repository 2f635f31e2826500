"""Expectation-maximisation (EM) of topic weights, one Spark job per iteration.

This is the smoothed maximum a posteriori estimate of latent Dirichlet allocation (Asuncion et al.,
"On Smoothing and Inference for Topic Models", 2009). Spark ML's LDA is not used because it cannot
warm-start from stored weights, weight documents by duplicate count or fit several models at once.

Only per-term sums are shuffled, not the documents. If the model is too large to broadcast, only its
hot terms are broadcast and the rest are joined to the documents, which gives the same result.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from songlab.session import BROADCAST_BYTES, HOT_KEY_ROWS, task_count
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table
from songlab.topics import tasks
from songlab.topics.inference import group_items_by_document
from songlab.topics.model import TERM_PRIOR, elementwise_sum, term_probabilities
from songlab.topics.tasks import EMUpdater

# Number of iterations between checkpoints of the document mixtures. In between, tasks recompute
# them from the last checkpoint, which is cheaper than writing or caching them on every iteration.
CHECKPOINT_INTERVAL = 5

# Up to this many tasks, partial term sums are collected directly; above it, a shuffle merges them.
UNCOMBINED_TASKS = 4

# Maximum number of hot terms to broadcast in the join strategy. Any term beyond this limit
# accounts for less than 1/10,000 of the items.
MAX_HOT_TERMS = 10_000

_log = logging.getLogger(__name__)


def estimate_weights(
    documents: DataFrame, start: DataFrame, updater: EMUpdater, iterations: int
) -> DataFrame:
    """Run EM for the given number of iterations and return term, idf and topic_weights.

    ``documents`` has copies, term_ids and weights. ``start`` has term, idf, a contiguous zero-based
    term_id, and the initial topic_weights, which must be positive. Mixtures start out uniform.
    """
    spark = documents.sparkSession
    start = checkpoint(start)
    n_terms = start.count()
    if n_terms == 0 or iterations == 0:
        return start.drop("term_id")
    documents = checkpoint(
        documents.filter(size("term_ids") > 0).select("copies", "term_ids", "weights")
    )
    initial_theta = lit(updater.even_mixtures(1).ravel().tolist())
    n_documents = documents.count()
    _log.info(
        "fitting %s topics to %d documents with %d terms",
        updater.sizes,
        n_documents,
        n_terms,
    )
    n_tasks = task_count(n_documents)
    partitioned = documents.repartition(n_tasks, "term_ids")
    state = checkpoint(
        partitioned.sortWithinPartitions("term_ids").withColumn("theta", initial_theta)
    )

    weights = start.select("term_id", "topic_weights")
    if n_terms * updater.width * np.dtype(float).itemsize <= BROADCAST_BYTES.of(spark):
        weights = _iterate_by_broadcast(state, weights, updater, iterations, n_tasks)
    else:
        weights = _iterate_by_join(state, weights, updater, iterations)
    return checkpoint(
        start.drop("topic_weights").join(weights, "term_id").drop("term_id")
    )


def _iterate_by_broadcast(
    state: DataFrame,
    start: DataFrame,
    updater: EMUpdater,
    iterations: int,
    n_tasks: int,
) -> DataFrame:
    spark = state.sparkSession
    initial_weights = start.toArrow()
    weights = _sum_to_matrix(initial_weights, (updater.width, len(initial_weights)))
    history: list[Broadcast] = []
    for _ in range(iterations):
        if len(history) == CHECKPOINT_INTERVAL:
            update_mixtures = partial(tasks.advance_mixtures, updater, history)
            state = checkpoint(state.mapInArrow(update_mixtures, tasks.STATE_SCHEMA))
            _destroy_broadcasts(history)
        history.append(
            spark.sparkContext.broadcast(weights / weights.sum(axis=1, keepdims=True))
        )
        counts = state.mapInArrow(
            partial(tasks.sum_units, updater, history), tasks.TERM_UNITS_SCHEMA
        )
        if n_tasks > UNCOMBINED_TASKS:
            counts = counts.groupBy("term_id").agg(
                elementwise_sum("units", updater.width)
            )
        weights = TERM_PRIOR + _sum_to_matrix(counts.toArrow(), weights.shape)
    _destroy_broadcasts(history)
    term_ids = np.arange(weights.shape[1], dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"term_id": term_ids, "topic_weights": tasks.to_list_array(weights)})
    )


def _iterate_by_join(
    state: DataFrame, weights: DataFrame, updater: EMUpdater, iterations: int
) -> DataFrame:
    n_topics = updater.width
    priors = weights.select(
        "term_id", array_repeat(lit(TERM_PRIOR), n_topics).alias("units")
    )
    zipped_items = arrays_zip(
        col("term_ids").alias("term_id"), col("weights").alias("weight")
    )
    term_counts = F.slice("units", col("position") * n_topics + 1, n_topics)
    state = checkpoint(state.withColumn("document", monotonically_increasing_id()))
    keys = ["document", "copies", "theta"]
    hot_terms = broadcast(_find_hot_terms(state))
    for _ in range(iterations):
        phi = term_probabilities(weights, "term_id")
        items = state.select(*keys, inline(zipped_items))
        hot_items = items.join(
            broadcast(phi.join(hot_terms, "term_id", "left_semi")), "term_id"
        )
        tail_items = items.join(hot_terms, "term_id", "left_anti").join(phi, "term_id")
        grouped = group_items_by_document(hot_items.union(tail_items), keys, "term_id")
        updated = grouped.mapInArrow(
            partial(tasks.step_joined, updater), tasks.JOINED_STATE_SCHEMA
        )
        state = checkpoint(updated)
        counts = state.select(
            "units", posexplode("term_ids").alias("position", "term_id")
        )
        # A checkpoint would keep the planner's size estimate, which each join then squares until
        # planning takes hours. A staged table gets its estimate from its file sizes instead.
        weights = stage_table(
            priors.union(counts.select("term_id", term_counts))
            .groupBy("term_id")
            .agg(elementwise_sum("units", n_topics).alias("topic_weights"))
        )
    return weights


def _find_hot_terms(state: DataFrame) -> DataFrame:
    """Return the terms that would skew a join. Document terms never change, so this runs once."""
    term_counts = (
        state.select(explode("term_ids").alias("term_id")).groupBy("term_id").count()
    )
    hot_terms = term_counts.filter(col("count") > HOT_KEY_ROWS.of(state.sparkSession))
    return checkpoint(
        hot_terms.orderBy(desc("count"), "term_id").limit(MAX_HOT_TERMS).drop("count")
    )


def _sum_to_matrix(rows: pa.Table, shape: tuple[int, int]) -> np.ndarray:
    """Sum (term id, array) rows into a (topic, term) matrix, with zeros for missing terms."""
    matrix = np.zeros(shape)
    if len(rows):
        np.add.at(
            matrix.T, rows[0].to_numpy(), tasks.pad_lists(rows[1].combine_chunks()).T
        )
    return matrix


def _destroy_broadcasts(history: list[Broadcast]) -> None:
    while history:
        history.pop().destroy()
