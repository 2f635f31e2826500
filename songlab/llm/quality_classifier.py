"""Score document quality with a k-nearest-neighbours classifier.

The features are the frequencies of a text's hashed words and word shapes. Latent semantic analysis
of the whole corpus reduces these TF-IDF vectors to a few dimensions. A bounded sample of labelled
vectors is broadcast, and every document is compared with all of them in an exact, blockwise
search. Only the sampled texts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from songlab.errors import InvalidInputError
from songlab.functions.draws import DEFAULT_SEED
from songlab.llm import arrays
from songlab.llm.examples import sample_labelled_documents
from songlab.llm.tokens import Words, chunk_texts
from songlab.llm.workers import Batches, make_arrow_udf, map_batches

MAX_EXAMPLES = 8_192
DIMENSIONS = 48
NEIGHBOURS = 9
WORD_SLOTS = 512

# A word shape combines the character classes of the first and last byte, the length class, and
# whether the word repeats the previous one.
# Character classes: other symbols; lowercase and non-ASCII; uppercase; digits; punctuation.
_CHAR_CLASSES = np.zeros(256, np.int64)
_CHAR_CLASSES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = 2
_CHAR_CLASSES[ord("0") : ord("9") + 1] = 3
_CHAR_CLASSES[list(b".,;:!?'\"()-")] = 4
_LENGTH_CLASSES = np.searchsorted([1, 4, 16], np.arange(18))
_WORD_SHAPE_DIMS = (5, 5, 4, 2)
_N_WORD_SHAPES = int(np.prod(_WORD_SHAPE_DIMS))

# Term frequencies are quantized to multiples of 1 / _RESOLUTION. This makes their sums exact, so
# the model does not depend on the order in which tasks finish.
_RESOLUTION = 1_024

# Vote weight of the prior (the overall positive rate). Empty texts are scored by the prior alone.
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class QualityModel:
    """The projection from term frequencies to latent vectors, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the similarity-weighted fraction of label 1 among the text's nearest neighbours.

        All examples tied with the k-th neighbour are included. A text that is null or has no words
        gets the positive rate of all examples. If there are no examples, every text gets 0.5.
        """
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        def score_texts(texts: pa.Array) -> pa.Array:
            model = QualityModel(**broadcast_model.value)
            scores = [
                model.vote(embeddings) for embeddings in _embed(texts, model.projection)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return make_arrow_udf(spark, score_texts, "double")(text)

    def vote(self, embeddings: np.ndarray) -> np.ndarray:
        """Score a block of unit vectors by their cosine similarity to every example."""
        if not len(self.labels):
            return np.full(len(embeddings), 0.5)
        similarities = embeddings @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.partition(similarities, kth_index, axis=1)[:, kth_index].clip(
            min=np.finfo(np.float32).tiny
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_indices].astype(np.float64)
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(embeddings)
        )
        total_weight = np.bincount(rows, weights, len(embeddings))
        return (
            (positive_weight + _PRIOR_WEIGHT * self.labels.mean())
            / (total_weight + _PRIOR_WEIGHT)
        ).round(6)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    word_slots: int = WORD_SLOTS,
) -> QualityModel:
    """Fit the latent space on all texts and embed at most ``max_examples`` labelled documents.

    For ``labels`` (doc_id, label), see ``sample_labelled_documents``. The model size is bounded by
    ``max_examples`` times ``dimensions`` values, regardless of corpus size.

    Words are hashed into ``word_slots`` buckets, and colliding words count as one term. More buckets
    reduce collisions, but per-task memory during fitting grows quadratically with their number.
    """
    if word_slots < 1:
        raise InvalidInputError(f"words need at least one slot, not {word_slots}")
    projection = _fit_latent_projection(
        documents.select("text"), dimensions, word_slots
    )

    def embed_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            vectors = arrays.to_binary(
                np.vstack(list(_embed(batch["text"], projection)))
            )
            yield pa.record_batch({"vector": vectors, "label": batch["label"]})

    sample = sample_labelled_documents(documents, labels, max_examples, seed)
    examples = sorted(
        map_batches(sample, embed_batches, "vector binary, label int").collect()
    )
    vectors = np.frombuffer(b"".join(vector for vector, _ in examples), np.float32)
    example_labels = np.array([label for _, label in examples], np.float64)
    return QualityModel(
        projection, vectors.reshape(-1, projection.shape[1]), example_labels, neighbours
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the text."""
    return documents.withColumn(
        "score", model.score(documents.sparkSession, col("text"))
    )


def _fit_latent_projection(
    texts: DataFrame, dimensions: int, word_slots: int
) -> np.ndarray:
    """Compute the term Gram matrix and document frequencies in one pass, then derive the SVD."""
    n_terms = word_slots + _N_WORD_SHAPES

    def accumulate_term_stats(batches: Batches) -> np.ndarray:
        sums = np.zeros((n_terms + 2, n_terms))
        for batch in batches:
            for frequencies in _term_frequencies(batch["text"], word_slots):
                sums[:n_terms] += frequencies.T @ frequencies
                sums[-2] += np.count_nonzero(frequencies, axis=0)
                sums[-1] += len(frequencies)
        return sums.ravel()

    sums = arrays.sum_over_partitions(
        texts, accumulate_term_stats, (n_terms + 2) * n_terms
    ).reshape(-1, n_terms)
    idf = 1 + np.log((1 + sums[-1]) / (1 + sums[-2]))
    _, eigenvectors = np.linalg.eigh(sums[:n_terms] * idf * idf[:, None])
    return idf[:, None] * eigenvectors[:, -dimensions:]


def _embed(texts: pa.Array, projection: np.ndarray) -> Iterator[np.ndarray]:
    for frequencies in _term_frequencies(texts, len(projection) - _N_WORD_SHAPES):
        vectors = frequencies @ projection
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        yield (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _term_frequencies(texts: pa.Array, word_slots: int) -> Iterator[np.ndarray]:
    """Yield quantized square roots of relative term frequencies, in blocks of at most 256 texts."""
    n_terms = word_slots + _N_WORD_SHAPES
    for rows in chunk_texts(texts, 1 << 21, 1 << 13):
        words = Words.of(texts[rows])
        hashes = words.hashes()
        shape_features = (
            _CHAR_CLASSES[words.data[words.starts]],
            _CHAR_CLASSES[words.data[words.ends - 1]],
            _LENGTH_CLASSES.take(words.ends - words.starts, mode="clip"),
            ~arrays.run_starts(hashes)
            & ~arrays.run_starts(arrays.parent_indices(words.counts)),
        )
        buckets = (hashes % np.uint64(word_slots)).view(np.int64)
        term_ids = np.stack(
            [
                buckets,
                word_slots + np.ravel_multi_index(shape_features, _WORD_SHAPE_DIMS),
            ]
        )
        flat_indices = term_ids + arrays.parent_indices(words.counts) * n_terms
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(words.counts) * n_terms
        )
        frequencies = counts.reshape(-1, n_terms) / np.maximum(words.counts, 1)[:, None]
        yield np.rint(np.sqrt(frequencies) * _RESOLUTION)
