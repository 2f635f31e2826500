"""Executor-side near-duplicate detection: MinHash sketching, candidate search and verification."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from songlab.llm import arrays
from songlab.llm.components import local_connected_components, build_star_edges
from songlab.llm.tokens import Words, split_batches
from songlab.llm.workers import Batches

SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, tokens binary, sketch binary"
)
CANDIDATES_SCHEMA = "cell long, doc_id long, partner long, mismatches int"
SHINGLE_SETS_SCHEMA = "doc_id long, shingles binary"

# Number of MinHash values (tokens) per document. The sketch keeps four bits of each.
N_TOKENS = 128
TOKEN_BYTES = 4
_SKETCH_BITS = 4

_MAX_CELLS_PER_CHUNK = 1 << 22


def sketch_documents(width: int, seed: int, batches: Batches) -> Batches:
    """Compute each text's shingle set size, 128-bit set fingerprint, MinHash values and sketch."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=N_TOKENS, dtype=np.uint32)
        | 1
    )
    for batch in split_batches(batches):
        shingles, sizes = _shingle_sets(batch, width)
        non_empty, starts = sizes > 0, arrays.counts_to_offsets(sizes)[:-1][sizes > 0]

        fingerprints = np.zeros((len(batch), 2), np.uint64)
        fingerprints[non_empty, 0] = np.add.reduceat(shingles, starts)
        fingerprints[non_empty, 1] = np.add.reduceat(arrays.mix64(shingles), starts)

        hashes32 = shingles.astype(np.uint32) | 1
        minhashes = np.zeros((len(batch), N_TOKENS), np.uint32)
        minhashes[non_empty] = np.stack(
            [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers], 1
        )

        mixed = arrays.mix64(minhashes.astype(np.uint64)).astype(np.uint8)
        bit_planes = [
            np.packbits(mixed & (1 << bit), axis=1) for bit in range(_SKETCH_BITS)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": arrays.to_binary(fingerprints),
                "tokens": arrays.to_binary(minhashes),
                "sketch": arrays.to_binary(np.hstack(bit_planes)),
            }
        )


def allowed_mismatches(similarity: float, miss_rate: float) -> int:
    """Return the sketch mismatch count a similar pair exceeds with probability <= ``miss_rate``."""
    p_mismatch = (1 - similarity) * (1 - 2.0**-_SKETCH_BITS)
    cdf = 0.0
    for n in range(N_TOKENS):
        cdf += (
            math.comb(N_TOKENS, n) * p_mismatch**n * (1 - p_mismatch) ** (N_TOKENS - n)
        )
        if cdf >= 1 - miss_rate:
            return n
    return N_TOKENS


def screen_leaves(threshold: Fraction, allowed: int, batches: Batches) -> Batches:
    """Filter all pairs in each leaf by size and sketch. Input must be sorted by leaf and doc_id.

    Emits one row per document that has a candidate, rather than one per pair. The row holds the
    closest earlier document, if any, and its cell: its connected component within the leaf. A cell
    ID depends only on its members, so trees that find the same cell assign it the same ID.
    """
    for batch in arrays.rebatch_by_key(batches, "leaf"):
        ids = batch["doc_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        rows = np.arange(len(batch))
        leaf_starts = np.maximum.accumulate(
            rows * arrays.run_starts(batch["leaf"].to_numpy())
        )
        later = np.repeat(rows, rows - leaf_starts)
        earlier = arrays.concat_ranges(leaf_starts, rows - leaf_starts)
        size_mask = np.minimum(
            sizes[later], sizes[earlier]
        ) * threshold.denominator >= (
            np.maximum(sizes[later], sizes[earlier]) * threshold.numerator
        )
        later = later[size_mask]
        earlier = earlier[size_mask]
        mismatches = _count_mismatches(batch["sketch"], later, earlier)
        sketch_mask = mismatches <= allowed
        later = later[sketch_mask]
        earlier = earlier[sketch_mask]
        mismatches = mismatches[sketch_mask]

        roots = local_connected_components(len(batch), later, earlier)
        cells = np.zeros(len(batch), np.uint64)
        np.add.at(cells, roots, arrays.mix64(~ids.view(np.uint64)))
        closest = np.full(len(batch), (allowed + 1) * len(batch))
        np.minimum.at(closest, later, mismatches * len(batch) + earlier)
        min_mismatches, closest_indices = np.divmod(closest, len(batch))
        yield pa.record_batch(
            {
                "cell": cells[roots].view(np.int64),
                "doc_id": ids,
                "partner": pa.array(
                    ids[closest_indices], mask=min_mismatches > allowed
                ),
                "mismatches": min_mismatches.astype(np.int32),
            }
        ).filter(np.bincount(roots)[roots] > 1)


def full_sets(width: int, batches: Batches) -> Batches:
    """Compute the 64-bit hashes of all distinct shingles in each text."""
    for batch in split_batches(batches):
        shingles = arrays.to_binary(*_shingle_sets(batch, width))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})


def confirm_cells(threshold: Fraction, batches: Batches) -> Batches:
    """Verify all pairs in each cell on full shingle sets; emit edges between matching components."""
    for batch in arrays.rebatch_by_key(batches, "cell"):
        shingles, offsets = arrays.from_binary(batch["shingles"], np.uint64)
        labels = batch["component_id"].to_numpy()
        starts = np.flatnonzero(arrays.run_starts(batch["cell"].to_numpy())).tolist()
        root_indices = []
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            sizes = np.diff(offsets[start : stop + 1])
            intersections = _intersection_sizes(
                shingles[offsets[start] : offsets[stop]], sizes
            )
            unions = sizes[:, None] + sizes - intersections
            matches = (
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            roots = local_connected_components(
                len(sizes), *np.nonzero(np.tril(matches, -1))
            )
            root_indices.append(start + roots)
        yield build_star_edges(labels, labels[np.concatenate(root_indices)])


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.of(pc.ascii_lower(batch["text"])).shingle_sets(width)


def _count_mismatches(
    sketches: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    bits = arrays.from_binary(sketches, np.uint64)[0].reshape(
        len(sketches), _SKETCH_BITS, -1
    )
    counts = np.zeros(len(left), np.int64)
    for bit_planes in np.ascontiguousarray(bits.T):
        counts += np.bitwise_count(
            np.bitwise_or.reduce([p[left] ^ p[right] for p in bit_planes])
        )
    return counts


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes with a blockwise product of the incidence matrix.

    Only off-diagonal entries are valid.
    """
    order = np.argsort(shingles, kind="stable")
    is_first = arrays.run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = arrays.parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_size = _MAX_CELLS_PER_CHUNK // len(sizes)
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (len(sizes), min(block_size, n_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
