"""Vectorised tokenisation and word hashing that avoids creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from songlab.llm import arrays
from songlab.llm.workers import Batches

# Process texts in chunks of about 1 MB to keep the working arrays in the CPU cache.
# Each row adds a fixed overhead to its text size, which also bounds the rows per chunk.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_texts(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[slice]:
    """Return row slices that split a text column into chunks of about ``n_bytes``."""
    return arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, n_bytes
    )


def split_batches(batches: Batches, n_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks by the byte size of their text column."""
    for batch in batches:
        for rows in chunk_texts(batch["text"], n_bytes):
            yield batch[rows]


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII bytes except Latin-1 and general punctuation."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    mask |= data >= 0x80
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        lead_offsets = np.flatnonzero(data == lead_byte)
        mask[lead_offsets[:, None] + np.arange(length)] = False
    return mask


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` words; a null text has none.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ) -> "Words":
        """Tokenise texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, offsets = arrays.from_binary(terminated, np.uint8)
        data = np.concatenate([data, np.full(8, ord("\n"), np.uint8)])
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
                n_remaining, mode="clip"
            )
            return arrays.mix64(blocks + n_remaining.view(np.uint64) * _HASH_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_blocks)
        offsets = 8 * arrays.concat_ranges(1, n_extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, extra_hashes)
        hashes[long_indices] = arrays.mix64(hashes[long_indices])
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes, and each word's index into that vocabulary."""
        indices, unique_hashes = pd.factorize(self.hashes())
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[indices] = np.arange(len(indices))
        lengths = self.ends[representatives] - self.starts[representatives]
        word_bytes = self.data[
            arrays.concat_ranges(self.starts[representatives], lengths)
        ]
        return arrays.to_binary(word_bytes, lengths), indices

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct ``width``-word shingles and the count per text.

        A text with at least one word but fewer than ``width`` has one shingle of all its words.
        """
        offsets = arrays.counts_to_offsets(self.counts + width - 1)
        padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
        padded_hashes[arrays.concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        shingles = arrays.mix64(
            rolling_hashes[arrays.concat_ranges(offsets[:-1], counts)]
        )
        offsets = arrays.counts_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first = arrays.run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], np.diff(arrays.counts_to_offsets(is_first)[offsets])
