"""Executor-side line deduplication: compute line signatures and filter pairs that share a word.

The prefix, length and positional filters are from Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection". The parity bitmap is from Sandes et al., "Bitmap Filter". Each filter
only rejects pairs that are provably below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from songlab.llm import arrays
from songlab.llm.tokens import Words, split_batches
from songlab.llm.workers import Batches

LINE_SIGNATURES_SCHEMA = (
    "doc_id long, line_no int, n_worded int, "
    "digest long, size int, bitmap binary, prefix array<int>, n_rare int"
)
BUNDLES_SCHEMA = "bucket long, postings binary, bitmaps binary"
CANDIDATES_SCHEMA = (
    "doc_id long, line_no int, earlier_id long, earlier_no int, distance int"
)

# Number of hash slots for word counts. Collisions overestimate frequencies, which costs time but
# never loses a match: the filters are exact under any fixed word order.
COUNT_SLOTS = 1 << 21

# A sort key packs a word's line index within its chunk, its frequency class and part of its hash.
# Chunk size is capped so that the index one past the last line still fits in a key.
_LINE_SHIFT = np.uint64(48)
_CLASS_SHIFT = np.uint64(40)
_MAX_LINES_PER_CHUNK = (1 << (64 - int(_LINE_SHIFT))) - 1

# Distinct words per 64-bit bitmap lane. The lane count is rounded up to a power of two.
_WORDS_PER_LANE = 72
_MAX_LANES = 64

# A posting records the position of a cell's word in a line's prefix. "asks" flags probe postings.
_LINE_FIELDS = {"doc_id": "<i8", "line_no": "<i4", "size": "<i4", "asks": "?"}
_POSTING_DTYPE = np.dtype([("cell", "<i8"), ("position", "<i4"), *_LINE_FIELDS.items()])

_MAX_BYTES_PER_CHUNK = 1 << 22
_MAX_LANES_PER_CHUNK = 1 << 17
_FIRST_ROUND_SIZE = 64


def count_words(batches: Batches) -> np.ndarray:
    """Count the words in a partition by hash slot."""
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for batch in split_batches(batches):
        np.add.at(
            counts, _hash_to_slots(Words.of(pc.ascii_lower(batch["text"])).hashes()), 1
        )
    return counts


def quantise_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantise counts into order-preserving, one-byte frequency classes, four per doubling."""
    return np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def describe_lines(
    threshold: Fraction, classes: Broadcast, hot_count: int, batches: Batches
) -> Batches:
    """Compute the digest, set size, bitmap and prefix of rarest words for each non-blank line.

    The first ``n_rare`` words of the prefix occur at most ``hot_count`` times in the corpus.
    ``n_worded`` is the number of non-blank lines in the line's document.
    """
    for batch in split_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]).fill_null(""), "\n")
        words = Words.of(lines.flatten())
        n_lines = lines.value_lengths().to_numpy()
        hashes = words.hashes()
        has_words = words.counts > 0
        counts = words.counts[has_words]
        doc_indices = arrays.parent_indices(n_lines)[has_words]
        metadata = {
            "doc_id": batch["doc_id"].to_numpy()[doc_indices],
            "line_no": arrays.concat_ranges(0, n_lines)[has_words].astype(np.int32),
            "n_worded": np.bincount(doc_indices)[doc_indices].astype(np.int32),
        }
        offsets = arrays.counts_to_offsets(counts)
        for rows in arrays.slice_by_weight(np.ones_like(counts), _MAX_LINES_PER_CHUNK):
            chunk_hashes = hashes[offsets[rows.start] : offsets[rows.stop]]
            signatures = _compute_set_signatures(
                chunk_hashes, counts[rows], threshold, classes.value, hot_count
            )
            yield pa.record_batch(
                {name: values[rows] for name, values in metadata.items()} | signatures
            )


def bundle_postings(n_buckets: int, batches: Batches) -> Batches:
    """Emit a posting for each of a line's ``cells``, which map to its prefix from ``position`` on.

    Postings for the same bucket are packed into a single row. This removes most of the shuffle
    cost, which scales with the number of rows and fields rather than bytes.
    """
    for batch in batches:
        counts = batch["cells"].value_lengths().to_numpy().astype(np.int64)
        n_bytes = counts * (
            _POSTING_DTYPE.itemsize + pc.binary_length(batch["bitmap"]).to_numpy()
        )
        for rows in arrays.slice_by_weight(n_bytes, _MAX_BYTES_PER_CHUNK):
            if counts[rows].any():
                yield _build_bundle_batch(batch[rows], counts[rows], n_buckets)


def are_similar(
    threshold: Fraction, lines: pa.Array, other_lines: pa.Array
) -> pa.Array:
    """Check whether each pair of lines (as bytes) meets the Jaccard threshold on its word sets."""

    def is_match(line: pa.Scalar, other: pa.Scalar) -> bool:
        left, right = (
            set((value.as_py() or b"").lower().split()) for value in (line, other)
        )
        return (
            len(left & right) * threshold.denominator
            >= len(left | right) * threshold.numerator
        )

    return pa.array(map(is_match, lines, other_lines), pa.bool_())


def find_candidates(threshold: Fraction, quota: int, batches: Batches) -> Batches:
    """Find earlier lines that may match each probe line. Bundles must be sorted by bucket.

    Each posting stops after ``quota`` candidates, so a large near-duplicate cluster takes linear
    time. A posting whose candidates are all later lines yields a row with a null ``earlier_id``.
    """
    for postings in map(_Postings.of, _rebatch_by_bucket(batches)):
        for lanes in np.unique(postings.lanes).tolist():
            for probe, earlier, distance in postings.search(threshold, lanes, quota):
                yield pa.record_batch(
                    {
                        "doc_id": postings.doc_id[probe],
                        "line_no": postings.line_no[probe],
                        "earlier_id": pa.array(
                            postings.doc_id[earlier], mask=probe == earlier
                        ),
                        "earlier_no": postings.line_no[earlier],
                        "distance": distance.astype(np.int32),
                    }
                )


@dataclass(frozen=True)
class _Postings:
    """One row per line and prefix word, sorted by ``key``: the cell, then the line's set size.

    Ties are broken by doc_id and line_no, so a retried task finds the same candidates regardless of
    input order. Otherwise, mixed output from two attempts could make an exhausted quota look unused.
    """

    key: np.ndarray
    size: np.ndarray
    doc_id: np.ndarray
    line_no: np.ndarray
    position: np.ndarray
    asks: np.ndarray
    lanes: np.ndarray
    first_lane: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Postings":
        postings = arrays.from_binary(batch["postings"], _POSTING_DTYPE)[0]
        sizes = postings["size"].astype(np.int64)
        lanes = _lane_counts(postings["size"])
        keys = (np.unique(postings["cell"], return_inverse=True)[1] << 32) + sizes
        passthrough = [
            postings[name] for name in ("doc_id", "line_no", "position", "asks")
        ]
        fields = keys, sizes, *passthrough, lanes, arrays.counts_to_offsets(lanes)[:-1]
        order = np.lexsort((postings["line_no"], postings["doc_id"], keys))
        bits = arrays.from_binary(batch["bitmaps"], np.uint64)[0]
        return cls(*(values[order] for values in fields), bits)

    def search(self, threshold: Fraction, lanes: int, quota: int) -> Iterator[tuple]:
        """Yield (row, earlier row, distance) for pairs whose narrower bitmap has ``lanes`` lanes.

        A row that has only later candidates is paired with itself.
        """
        num = threshold.numerator
        denom = threshold.denominator
        rows = np.flatnonzero(self.lanes >= lanes)
        keys = self.key[rows]
        sizes = self.size[rows]
        bitmaps = self._folded(rows, lanes)
        # The length and positional filters bound candidate sizes, giving a contiguous row range.
        max_sizes = (sizes - self.position[rows]) * (num + denom) // num - sizes
        is_wider = self.lanes[rows] > lanes
        max_sizes[is_wider] = np.minimum(max_sizes[is_wider], lanes * _WORDS_PER_LANE)
        start = np.searchsorted(keys, keys - sizes + _min_match_size(sizes, threshold))
        stop = np.searchsorted(keys, keys - sizes + max_sizes, "right")
        max_distance = (sizes + max_sizes) * (denom - num) // (num + denom)
        max_distance = np.minimum(max_distance, 64 * lanes).astype(np.uint16)

        active = np.flatnonzero(self.asks[rows] & (start < stop))
        round_size = _FIRST_ROUND_SIZE
        quota_left = np.full(len(rows), quota)
        has_candidate = np.zeros(len(rows), bool)
        while len(active):
            counts = np.minimum(stop[active] - start[active], round_size)
            for chunk in arrays.slice_by_weight(counts * lanes, _MAX_LANES_PER_CHUNK):
                probe = np.repeat(active[chunk], counts[chunk])
                candidate = arrays.concat_ranges(start[active[chunk]], counts[chunk])
                distance = np.zeros(len(probe), np.uint16)
                for lane in bitmaps:
                    distance += np.bitwise_count(lane[probe] ^ lane[candidate])
                hits = np.flatnonzero(
                    (distance <= max_distance[probe]) & (probe != candidate)
                )
                pairs = rows[probe[hits]], rows[candidate[hits]], distance[hits]
                hits = hits[self._may_match(threshold, *pairs)]
                has_candidate[probe[hits]] = True
                hits = hits[self._is_earlier(rows[candidate[hits]], rows[probe[hits]])]
                if len(hits):
                    hits = hits[np.lexsort((distance[hits], probe[hits]))]
                    ranks = np.arange(len(hits)) - np.searchsorted(
                        probe[hits], probe[hits]
                    )
                    hits = hits[ranks < quota_left[probe[hits]]]
                    np.subtract.at(quota_left, probe[hits], 1)
                    yield rows[probe[hits]], rows[candidate[hits]], distance[hits]
            start[active] += counts
            active = active[(start[active] < stop[active]) & (quota_left[active] > 0)]
            round_size = 4 * round_size
        earliest = rows[has_candidate & (quota_left == quota)]
        yield earliest, earliest, np.zeros(len(earliest))

    def _may_match(
        self,
        threshold: Fraction,
        probe: np.ndarray,
        candidate: np.ndarray,
        distance: np.ndarray,
    ) -> np.ndarray:
        """Check whether the positional and bitmap upper bounds on overlap meet the threshold."""
        total = self.size[probe] + self.size[candidate]
        max_overlap = np.minimum(
            self.size[candidate] - self.position[candidate], (total - distance) // 2
        )
        return (
            max_overlap * threshold.denominator
            >= (total - max_overlap) * threshold.numerator
        )

    def _is_earlier(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(
            self.doc_id[left] == self.doc_id[right],
            self.line_no[left] < self.line_no[right],
            self.doc_id[left] < self.doc_id[right],
        )

    def _folded(self, rows: np.ndarray, lanes: int) -> np.ndarray:
        """XOR-fold the rows' parity bitmaps to ``lanes`` lanes, indexed by (lane, row)."""
        folded = np.empty((lanes, len(rows)), np.uint64)
        widths = self.lanes[rows]
        for width in np.flatnonzero(np.bincount(widths)):
            indices = np.flatnonzero(widths == width)
            bitmaps = self.bits[
                np.arange(width)[:, None] + self.first_lane[rows[indices]]
            ]
            folded[:, indices] = np.bitwise_xor.reduce(
                bitmaps.reshape(-1, lanes, len(indices))
            )
        return folded


def _compute_set_signatures(
    hashes: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
    classes: np.ndarray,
    hot_count: int,
) -> dict:
    """Compute the signature columns for a chunk of lines from word hashes and per-line counts."""
    keys = arrays.parent_indices(counts).view(np.uint64) << _LINE_SHIFT
    keys |= classes[_hash_to_slots(hashes)].astype(np.uint64) << _CLASS_SHIFT
    keys |= hashes >> (np.uint64(64) - _CLASS_SHIFT)
    keys.sort()
    keys = keys[arrays.run_starts(keys)]
    offsets = np.searchsorted(
        keys, np.arange(len(counts) + 1, dtype=np.uint64) << _LINE_SHIFT
    )
    sizes = np.diff(offsets)

    lengths = sizes - _min_match_size(sizes, threshold) + 1
    prefixes = keys[arrays.concat_ranges(offsets[:-1], lengths)]
    prefix_offsets = arrays.counts_to_offsets(lengths)
    is_rare = (prefixes >> _CLASS_SHIFT).astype(np.uint8) < quantise_counts(hot_count)
    return {
        "digest": np.add.reduceat(hashes, arrays.counts_to_offsets(counts)[:-1]).view(
            np.int64
        ),
        "size": sizes.astype(np.int32),
        "bitmap": _build_bitmaps(keys.view(np.int64), sizes),
        "prefix": pa.ListArray.from_arrays(prefix_offsets, prefixes.astype(np.int32)),
        "n_rare": np.diff(arrays.counts_to_offsets(is_rare)[prefix_offsets]).astype(
            np.int32
        ),
    }


def _build_bundle_batch(
    lines: pa.RecordBatch, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    cells = lines["cells"].flatten().to_numpy().astype(np.int64)
    buckets = (arrays.mix64(cells.view(np.uint64)) % np.uint64(n_buckets)).view(
        np.int64
    )
    order = np.argsort(buckets, kind="stable")
    postings = np.empty(len(order), _POSTING_DTYPE)
    line_indices = arrays.parent_indices(counts)[order]
    postings["cell"] = cells[order]
    postings["position"] = arrays.concat_ranges(lines["position"].to_numpy(), counts)[
        order
    ]
    for name in _LINE_FIELDS:
        postings[name] = np.asarray(lines[name])[line_indices]
    bits, bitmap_offsets = arrays.from_binary(
        lines["bitmap"].take(line_indices), np.uint64
    )
    bucket_offsets = np.append(
        np.flatnonzero(arrays.run_starts(buckets[order])), len(order)
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_offsets[:-1]]],
            "postings": arrays.to_binary(postings, np.diff(bucket_offsets)),
            "bitmaps": arrays.to_binary(bits, np.diff(bitmap_offsets[bucket_offsets])),
        }
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        offsets = np.append(
            np.flatnonzero(arrays.run_starts(batch["bucket"].to_numpy())), len(batch)
        )
        n_bytes = np.add.reduceat(
            pc.binary_length(batch["postings"]).to_numpy(), offsets[:-1]
        )
        for buckets in arrays.slice_by_weight(n_bytes, _MAX_BYTES_PER_CHUNK):
            yield batch[offsets[buckets.start] : offsets[buckets.stop]]


def _lane_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.ceil(
        np.log2(np.clip(sizes / _WORDS_PER_LANE, 1, _MAX_LANES))
    ).astype(np.int64)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (COUNT_SLOTS - 1)


def _min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build parity bitmaps by flipping one bit per word.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
    """
    n_bits = 64 * _lane_counts(sizes)
    offsets = arrays.counts_to_offsets(n_bits)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        hashes & np.repeat(n_bits - 1, sizes)
    )
    parities = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return arrays.to_binary(np.packbits(parities), n_bits // 8)
