"""Test vectorised helpers against a Python reference for arbitrary texts and batch sizes."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from songlab.llm import arrays
from songlab.llm.tokens import Words
from tests.llm import brute_force

PARTS = st.sampled_from([*"aAé𝄞\x00 \n\t\x1c\xa0", "abcdefgh", "hgfedcba"])
TEXTS = st.lists(
    st.none() | st.lists(PARTS, max_size=30).map("".join), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_match_brute_force(texts, width):
    words = Words.of(pc.ascii_lower(pa.array(["skipped", *texts], pa.string()))[1:])
    vocabulary, indices = words.vocabulary()
    actual = vocabulary.cast(pa.string()).take(indices).to_pylist()
    assert actual == [word for text in texts for word in brute_force.words(text)]

    hashes, sizes = words.shingle_sets(width)
    shingle_sets = [
        hashes[start:stop] for start, stop in pairwise(arrays.counts_to_offsets(sizes))
    ]
    expected = [brute_force.shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    overlaps = [len({*a} & {*b}) for a, b in pairwise(shingle_sets)]
    assert overlaps == [len(a & b) for a, b in pairwise(expected)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    batch_keys = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(batch_keys, []) == keys and all(
        a[-1] != b[0] for a, b in pairwise(batch_keys)
    )
