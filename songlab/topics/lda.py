"""Latent Dirichlet allocation over TF-IDF weighted documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    explode_outer,
    lit,
    ln,
    size,
    try_divide,
    zip_with,
)

from songlab import schemas
from songlab.errors import InvalidInputError
from songlab.functions.draws import uniform
from songlab.functions.lists import argmax, array_sum
from songlab.operators import terms
from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint
from songlab.topics.em import estimate_weights
from songlab.topics.inference import infer_mixtures
from songlab.topics.model import ITERATIONS, TopicModel
from songlab.topics.tasks import EMUpdater

TOPIC_COUNTS = (3, 5, 8, 10)
TOPIC_SEED = 1

# Topics start almost identical and the prior keeps mixtures near uniform. Topics then diverge along
# the strongest co-occurrences first, which fits better than a high-variance random initialisation.
INIT_NOISE = 0.01
FITTING_PRIOR = 1.0


@dataclass(frozen=True)
class Corpus:
    """Deduplicated documents with their duplicate counts, and the vocabulary of their terms.

    Identical documents get identical updates, so each is processed once and weighted by its count.
    This is exact, and it reduces the artist with a third of all songs to a single row.
    """

    documents: DataFrame
    vocabulary: Lookup

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Build a corpus from a DataFrame with a ``terms`` column."""
        deduplicated = checkpoint(terms.deduplicate_documents(documents))
        return cls(deduplicated, terms.fit_vocabulary(deduplicated))

    def fit(
        self,
        topic_counts: Sequence[int],
        iterations: int = ITERATIONS,
        seed: int = TOPIC_SEED,
    ) -> dict[int, TopicModel]:
        """Fit one model per topic count, sharing each pass over the documents.

        Each model is independent of the others fitted with it.
        """
        if min(topic_counts) < 1:
            raise InvalidInputError("a topic model needs at least one topic")
        initial_weights = [
            1 + INIT_NOISE * uniform("term", seed, f"topic {topic} of {k}")
            for k in topic_counts
            for topic in range(k)
        ]
        initial_terms = self.vocabulary.table.withColumn(
            "topic_weights", array(*initial_weights)
        )
        vectors = terms.build_term_vectors(
            self.documents, self.vocabulary, ["terms", "copies"]
        )
        updater = EMUpdater(topic_counts, FITTING_PRIOR)
        fitted = estimate_weights(vectors, initial_terms, updater, iterations)
        models = {}
        for k, start_pos in zip(topic_counts, accumulate(topic_counts, initial=1)):
            model_terms = fitted.withColumn(
                "topic_weights", F.slice("topic_weights", start_pos, k)
            )
            models[k] = TopicModel(range(k), model_terms, FITTING_PRIOR)
        return models

    def mixtures(self, model: TopicModel) -> DataFrame:
        """Return the terms and topic mixture of each distinct document."""
        items = self.weigh(
            self.documents.select("terms", explode_outer("terms").alias("term"))
        )
        return infer_mixtures(items, ["terms"], model)

    def best_topics(self, model: TopicModel) -> Lookup:
        """Return a lookup from ``terms`` to the most probable topic. Ties go to the lowest."""
        predictions = self.mixtures(model).select(
            "terms", argmax("mixture").alias("topic")
        )
        return Lookup.build(predictions, "terms")

    def weigh(self, items: DataFrame) -> DataFrame:
        """Add a ``weight`` to each ``term`` occurrence: its idf, or null if out of vocabulary."""
        return self.vocabulary.attach(items).select(
            *items.columns, col("idf").alias("weight")
        )


def union_model_tables(models: dict[int, TopicModel]) -> DataFrame:
    """Union several models into one table of k, topic, term and weight."""
    columns = schemas.TOPIC_TERMS.names
    tables = [
        model.to_table().select(lit(k).alias("k"), *columns)
        for k, model in models.items()
    ]
    return reduce(DataFrame.union, tables)


def evaluate_held_out(
    corpus: Corpus, models: dict[int, TopicModel], held_out: DataFrame
) -> DataFrame:
    """Score models on held-out documents: k, n_items, log_likelihood and per-item perplexity.

    Uses leave-one-out: each known term is masked in turn and predicted from the mixture of the
    document's other terms. Scoring terms the mixture has seen would always favour the largest model.
    """
    keys = ["terms", "copies", "hidden"]
    hidden_term = explode(array_distinct("terms")).alias("hidden")
    context_term = explode_outer(array_remove("terms", col("hidden"))).alias("term")
    term_pairs = (
        terms.deduplicate_documents(held_out)
        .select("*", hidden_term)
        .select("*", context_term)
    )
    items = checkpoint(corpus.weigh(term_pairs))

    occurrences = col("copies") * size(
        F.filter("terms", lambda term: term == col("term"))
    )
    likelihood = array_sum(zip_with("mixture", "phi", lambda theta, phi: theta * phi))
    scores = []
    for k, model in models.items():
        mixtures = infer_mixtures(items, keys, model).withColumnRenamed(
            "hidden", "term"
        )
        hidden_terms = items.select(col("hidden").alias("term"))
        scores.append(
            model.probabilities.attach(mixtures, "inner", keys=hidden_terms).agg(
                lit(k).alias("k"),
                coalesce(F.sum(occurrences), lit(0)).alias("n_items"),
                F.sum(occurrences * ln(likelihood)).alias("log_likelihood"),
            )
        )
    perplexity = exp(try_divide(-col("log_likelihood"), "n_items"))
    return reduce(DataFrame.union, scores).withColumn("perplexity", perplexity)
