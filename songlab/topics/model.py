"""A topic model represented as a table with one row per term."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)

from songlab import schemas
from songlab.functions.lists import array_literal
from songlab.functions.music import GENRES, genre_name
from songlab.functions.values import is_finite
from songlab.operators.columns import require_columns
from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint
from songlab.sources.tables import read_table

# Smoothing pseudo-counts for the topic-term and document-topic distributions.
TERM_PRIOR = 0.1
DOCUMENT_PRIOR = 0.1
ITERATIONS = 50


@dataclass(frozen=True)
class TopicModel:
    """A model whose ``terms`` has term, idf and unnormalised ``topic_weights`` in ``topics`` order.

    ``genres`` maps topic ids to genre names; topics missing from it are unnamed.
    """

    topics: Sequence[int]
    terms: DataFrame
    document_prior: float = DOCUMENT_PRIOR
    genres: Mapping[int, str] = field(default_factory=lambda: dict(enumerate(GENRES)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model from the table at ``path``."""
        topic_terms = read_table(spark, path)
        require_columns(topic_terms, schemas.TOPIC_TERMS.names)
        return cls.from_table(topic_terms)

    @classmethod
    def from_table(cls, topic_terms: DataFrame) -> "TopicModel":
        """Build a model from rows of topic, term and weight; missing pairs get weight 0.

        The extra columns written by ``to_table`` are optional. They default to the built-in
        genres, an idf of 1 and the default document prior.
        """
        defaults = {
            "genre": genre_name("topic"),
            "idf": lit(1.0),
            "document_prior": lit(DOCUMENT_PRIOR),
        }
        valid = filter_valid_weights(topic_terms).withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in topic_terms.columns
            }
        )
        topic_metadata = valid.groupBy("topic").agg(
            F.max("genre"), F.max("document_prior")
        )
        topic_rows = sorted(topic_metadata.collect())
        topics = [topic for topic, _, _ in topic_rows]
        by_topic = map_from_entries(collect_list(struct("topic", "weight")))
        dense_weights = transform(
            array_literal(topics, "bigint"),
            lambda topic: coalesce(try_element_at("by_topic", topic), lit(0.0)),
        )
        terms = valid.groupBy("term").agg(
            by_topic.alias("by_topic"), F.max("idf").alias("idf")
        )
        return cls(
            topics,
            checkpoint(
                terms.select("term", "idf", dense_weights.alias("topic_weights"))
            ),
            max((prior for _, _, prior in topic_rows if prior), default=DOCUMENT_PRIOR),
            {topic: genre for topic, genre, _ in topic_rows if genre is not None},
        )

    def to_table(self) -> DataFrame:
        """Return one row per (topic, term) pair, with its weight, genre, idf and priors."""
        exploded = self.terms.select(
            "*", posexplode("topic_weights").alias("slot", "weight")
        )
        return exploded.withColumn("topic", self.topic_at("slot")).select(
            *schemas.TOPIC_TERMS.names,
            self.genre_of("topic").alias("genre"),
            "idf",
            lit(self.document_prior).alias("document_prior"),
            lit(TERM_PRIOR).alias("term_prior"),
        )

    def named(self, genres: Sequence[str]) -> "TopicModel":
        """Return a copy of the model with ``genres`` assigned to its topics in order."""
        return replace(self, genres=dict(zip(self.topics, genres, strict=True)))

    def genre_of(self, topic: Column | str) -> Column:
        """Return the topic's genre name, or null if it has none."""
        map_arrays = array_literal(self.genres, "bigint"), array_literal(
            self.genres.values(), "string"
        )
        return try_element_at(map_from_arrays(*map_arrays), topic)

    def topic_at(self, index: Column | str) -> Column:
        """Return the topic id at a zero-based index into this model's arrays."""
        return get(array_literal(self.topics, "bigint"), index)

    @cached_property
    def probabilities(self) -> Lookup:
        """A lookup from term to ``phi``, the term's probability under each topic."""
        return Lookup.measure(term_probabilities(self.terms, "term"), "term")


def filter_valid_weights(topic_terms: DataFrame) -> DataFrame:
    """Return the rows of a stored model whose weight is finite and positive."""
    return topic_terms.filter(is_finite("weight") & (col("weight") > 0))


def with_probability(
    topic_terms: DataFrame, group_cols: Sequence[str] = ("topic",)
) -> DataFrame:
    """Add a ``probability`` column: each weight divided by its topic's total."""
    keyed = topic_terms.withColumn("_topic", struct(*group_cols))
    totals = Lookup.measure(
        keyed.groupBy("_topic").agg(F.sum("weight").alias("_total")), "_topic"
    )
    probability = (col("weight") / col("_total")).alias("probability")
    return totals.attach(keyed).select(*topic_terms.columns, probability)


def term_probabilities(terms: DataFrame, term_col: str) -> DataFrame:
    """Normalise ``topic_weights`` into ``phi``, so that each topic sums to 1 over the terms."""
    exploded = terms.select(posexplode("topic_weights").alias("slot", "weight"))
    totals = [
        total for _, total in sorted(exploded.groupBy("slot").sum("weight").collect())
    ]
    phi = zip_with("topic_weights", array_literal(totals, "double"), try_divide)
    return terms.select(term_col, phi.alias("phi"))


def elementwise_sum(column: str, length: int) -> Column:
    """Sum numeric arrays of the given length element-wise across rows."""
    sums = ", ".join(f"sum({column}[{index}])" for index in range(length))
    return expr(f"array({sums})").cast("array<double>")
