"""Inference of document topic mixtures under a fixed model."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from songlab.functions.lists import argmax
from songlab.operators.joins import Lookup
from songlab.topics.model import ITERATIONS, TopicModel
from songlab.topics.tasks import EMUpdater, to_list_array, pad_lists, pad_phi


def infer_mixtures(
    items: DataFrame,
    keys: Sequence[str],
    model: TopicModel,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Infer each document's topic ``mixture`` from rows of keys, term and weight.

    Out-of-vocabulary terms are ignored, and a document with no known terms gets a uniform mixture.
    Documents are independent, so all iterations run in a single pass over the data.
    """
    updater = EMUpdater([len(model.topics)], model.document_prior)

    @arrow_udf("array<double>")
    def compute_mixture(weight_lists: pa.Array, phi_lists: pa.Array) -> pa.Array:
        weights = pad_lists(weight_lists)
        theta = updater.even_mixtures(len(weight_lists))
        if weights.size:
            phi = pad_phi(phi_lists, updater.width)
            for _ in range(iterations):
                theta = updater.next_mixtures(updater.share_out(theta, phi, weights))
        return to_list_array(theta)

    # Mark the UDF nondeterministic, or the optimiser may inline it into a filter and run it twice.
    mixture_udf = compute_mixture.asNondeterministic()
    documents = group_items_by_document(model.probabilities.attach(items), keys, "term")
    return documents.select(*keys, mixture_udf("weights", "phi").alias("mixture"))


def predict_topics(documents: DataFrame, model: TopicModel) -> Lookup:
    """Return a lookup from ``terms`` to the most probable topic, using only the model.

    Ties go to the lowest topic. Documents with no terms in the model's vocabulary are omitted.
    """
    items = (
        documents.select("terms").distinct().select("*", explode("terms").alias("term"))
    )
    weights = Lookup.measure(
        model.terms.select("term", col("idf").alias("weight")), "term"
    )
    mixtures = infer_mixtures(weights.attach(items, "inner"), ["terms"], model)
    topic = model.topic_at(argmax("mixture")).alias("topic")
    return Lookup.build(mixtures.select("terms", topic), "terms")


def group_items_by_document(
    items: DataFrame, keys: Sequence[str], term_col: str
) -> DataFrame:
    """Group items into one row per document: ``known`` terms (non-null phi), weights and phi."""
    entry = when(isnotnull("phi"), struct(term_col, "weight", "phi"))
    return (
        items.groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *keys,
            col("entries")[term_col].alias("known"),
            col("entries.weight").alias("weights"),
            flatten("entries.phi").alias("phi"),
        )
    )


def explode_mixtures(mixtures: DataFrame, key: str, model: TopicModel) -> DataFrame:
    """Return one row per key and topic, with the topic's probability."""
    exploded = mixtures.select(key, posexplode("mixture").alias("slot", "probability"))
    return exploded.select(key, model.topic_at("slot").alias("topic"), "probability")
