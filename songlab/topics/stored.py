"""Label songs with a stored topic model, and adapt the model to a newer catalogue."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    col,
    get,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from songlab.functions.lists import add_lists, array_sum
from songlab.functions.music import N_TOP_TERMS
from songlab.operators import terms
from songlab.operators.joins import Lookup
from songlab.operators.ranking import with_row_number
from songlab.sources.storage import checkpoint
from songlab.topics.em import estimate_weights
from songlab.topics.model import ITERATIONS, TERM_PRIOR, TopicModel
from songlab.topics.tasks import EMUpdater

# Scores within this tolerance are tied, so floating-point summation order cannot decide the topic.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VotingLabeller:
    """Labels songs by soft voting, without fitting: each top term splits one vote across topics."""

    model: TopicModel

    def label(self, songs: DataFrame) -> DataFrame:
        """Add topic, strength and genre; all null if none of a song's top terms is in the model.

        Each position in the term array is looked up with a separate join, so song rows are never
        shuffled as long as the model is broadcast.
        """
        vote_cols = [f"_votes_{position}" for position in range(N_TOP_TERMS)]
        joined = songs
        for position, vote_col in enumerate(vote_cols):
            term = get("artist_terms", position).alias("_term")
            joined = self._votes.attach(
                joined.select("*", term), keys=songs.select(term)
            )
            joined = joined.withColumnRenamed("_votes", vote_col).drop("_term")

        zeros = array_repeat(lit(0.0), len(self.model.topics))
        scores = aggregate("_cast", zeros, add_lists)
        near_best = transform(
            "_scores", lambda score: score >= col("_best") - TIE_TOLERANCE
        )
        best_index = when(size("_cast") > 0, array_position(near_best, True) - 1).cast(
            "int"
        )
        return (
            joined.withColumn("_cast", array_compact(array(*vote_cols)))
            .withColumn("_scores", scores)
            .withColumn("_best", array_max("_scores"))
            .withColumn("_slot", best_index)
            .select(
                *songs.columns,
                self.model.topic_at("_slot").alias("topic"),
                try_divide(get("_scores", "_slot"), size("_cast")).alias("strength"),
            )
            .withColumn("genre", self.model.genre_of("topic"))
        )

    @cached_property
    def _votes(self) -> Lookup:
        total = array_sum("topic_weights")
        normalised = transform("topic_weights", lambda weight: weight / col("total"))
        votes = self.model.terms.withColumn("total", total).select(
            col("term").alias("_term"), normalised.alias("_votes")
        )
        return Lookup.measure(votes, "_term")


def adapt_model(
    model: TopicModel, documents: DataFrame, iterations: int = ITERATIONS
) -> TopicModel:
    """Refit a model on new documents, warm-starting from its weights so topics keep their meaning.

    Genre names, prior, vocabulary and idf are preserved; out-of-vocabulary terms are ignored.
    """
    indexed_terms = checkpoint(with_row_number(model.terms, [], ["term"], "term_id"))
    term_id = col("term_id").cast("int")
    smoothed = transform("topic_weights", lambda weight: weight + TERM_PRIOR)
    initial_terms = indexed_terms.select(
        "term", "idf", term_id, smoothed.alias("topic_weights")
    )
    vocabulary = Lookup.measure(indexed_terms.select("term", term_id, "idf"), "term")
    vectors = terms.build_term_vectors(
        terms.deduplicate_documents(documents), vocabulary, ["terms", "copies"]
    )
    updater = EMUpdater([len(model.topics)], model.document_prior)
    return replace(
        model, terms=estimate_weights(vectors, initial_terms, updater, iterations)
    )
