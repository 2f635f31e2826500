"""Executor-side EM updates that compute the expected topic counts of each document's items.

Arrays have shape (topic, item, document), with short documents padded by zero-weight items.
Documents hold only a few top terms, so the padding is small and the inner loops are long.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

# Pickle this module with the task closure, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = (
    "copies long, term_ids array<int>, weights array<double>, theta array<double>"
)
JOINED_STATE_SCHEMA = f"document long, {STATE_SCHEMA}, units array<double>"
TERM_UNITS_SCHEMA = "term_id int, units array<double>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class EMUpdater:
    """EM updates for one or more models stacked on the topic axis, with ``sizes`` topics each."""

    sizes: Sequence[int]
    document_prior: float

    @property
    def width(self) -> int:
        """The total number of topics across all models."""
        return sum(self.sizes)

    def even_mixtures(self, n_documents: int) -> np.ndarray:
        """Return a theta that is uniform over each model's topics."""
        return self._normalise(np.ones((self.width, n_documents)))

    def share_out(
        self, theta: np.ndarray, phi: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """E-step: split item weights over each model's topics in proportion to theta * phi."""
        return self._normalise(phi * theta[:, None, :], weights)

    def next_mixtures(self, counts: np.ndarray) -> np.ndarray:
        """M-step: return theta proportional to the prior plus each document's expected counts."""
        return self._normalise(self.document_prior + counts.sum(axis=1))

    def _normalise(
        self, values: np.ndarray, total: np.ndarray | float = 1.0
    ) -> np.ndarray:
        for model_values in np.split(values, np.cumsum(self.sizes)[:-1]):
            sums = model_values.sum(axis=0)
            model_values *= np.divide(
                total, sums, out=np.zeros_like(sums), where=sums > 0
            )
        return values


def sum_units(
    step: EMUpdater, history: Sequence[Broadcast], batches: Batches
) -> Batches:
    """Sum each term's expected topic counts over the partition, using the latest phi."""
    phi = history[-1].value
    totals = np.zeros_like(phi)
    for batch in batches:
        term_ids = pad_lists(batch["term_ids"])
        weights = pad_lists(batch["weights"]) * batch["copies"].to_numpy()
        theta = _recompute_theta(step, history[:-1], batch)
        counts = step.share_out(theta, phi.take(term_ids, axis=1), weights)
        for topic_totals, topic_counts in zip(totals, counts):
            np.add.at(topic_totals, term_ids.ravel(), topic_counts.ravel())
    seen_term_ids = np.flatnonzero(totals.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"term_id": seen_term_ids, "units": to_list_array(totals[:, seen_term_ids])}
    )


def advance_mixtures(
    step: EMUpdater, history: Sequence[Broadcast], batches: Batches
) -> Batches:
    """Update each document's theta by replaying all iterations in ``history``."""
    for batch in batches:
        theta = to_list_array(_recompute_theta(step, history, batch))
        yield batch.drop_columns("theta").append_column("theta", theta)


def step_joined(step: EMUpdater, batches: Batches) -> Batches:
    """Run one EM iteration on documents already joined with their terms' phi."""
    for batch in batches:
        phi = pad_phi(batch["phi"], step.width)
        counts = step.share_out(
            pad_lists(batch["theta"]), phi, pad_lists(batch["weights"])
        )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "copies": batch["copies"],
                "term_ids": batch["known"],
                "weights": batch["weights"],
                "theta": to_list_array(step.next_mixtures(counts)),
                "units": to_list_array(counts * batch["copies"].to_numpy()),
            }
        )


def pad_lists(lists: pa.ListArray) -> np.ndarray:
    """Convert one list per document into a zero-padded (item, document) array."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    padded = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return np.ascontiguousarray(padded.T)


def pad_phi(lists: pa.ListArray, n_topics: int) -> np.ndarray:
    """Zero-pad lists with ``n_topics`` values per item into a (topic, item, document) array."""
    return np.ascontiguousarray(
        pad_lists(lists).reshape(-1, n_topics, len(lists)).swapaxes(0, 1)
    )


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert an array whose last axis is the document into one flat list per document."""
    n_documents = values.shape[-1]
    length = int(np.prod(values.shape[:-1]))
    offsets = np.arange(n_documents + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(offsets, values.T.ravel())


def _recompute_theta(
    step: EMUpdater, history: Sequence[Broadcast], batch: pa.RecordBatch
) -> np.ndarray:
    term_ids, weights, theta = (
        pad_lists(batch[name]) for name in ("term_ids", "weights", "theta")
    )
    for phi in history:
        theta = step.next_mixtures(
            step.share_out(theta, phi.value.take(term_ids, axis=1), weights)
        )
    return theta
