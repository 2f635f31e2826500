"""NumPy and Arrow helpers for executor-side processing."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from songlab.llm.workers import Batches, map_batches

_SUM_BLOCK_SIZE = 4_096


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flattened array, including the end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) into one flat array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices of total weight <= ``limit``; a heavier item gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Serialise matrix rows, or flat-array segments of length ``counts``, to Arrow binary."""
    counts = np.full(len(values), values.shape[1]) if counts is None else counts
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Read a string or binary column as a flat array and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start > 0 or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending, batch = [], batch[last_key_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def sum_over_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Aggregate each partition to a vector of ``length`` integers and sum the vectors.

    Partial sums are merged block-wise on the executors, so the driver collects at most ``length``
    values.
    """

    def encode_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = [block.astype(np.int64).tobytes() for block in blocks.values()]
        return pa.record_batch(
            {
                "start": pa.array(list(blocks), pa.int64()),
                "sums": pa.array(sums, pa.binary()),
            }
        )

    def decode_blocks(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            yield start, np.frombuffer(sums.as_buffer(), np.int64)

    def emit_blocks(batches: Batches) -> Batches:
        totals = aggregate_partition(batches)
        blocks = {
            start: totals[start:][:_SUM_BLOCK_SIZE]
            for start in range(0, length, _SUM_BLOCK_SIZE)
        }
        yield encode_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def merge_blocks(batches: Batches) -> Batches:
        blocks = defaultdict(int)
        for batch in batches:
            for start, block in decode_blocks(batch):
                blocks[start] += block
        yield encode_blocks(blocks)

    schema = "start long, sums binary"
    merged_df = map_batches(
        map_batches(df, emit_blocks, schema).repartition("start"), merge_blocks, schema
    )
    result = np.zeros(length, np.int64)
    for start, block in decode_blocks(merged_df.toArrow()):
        result[start : start + len(block)] = block
    return result
