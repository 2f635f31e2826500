"""Prefilter rows against a large key set with a Bloom filter, without shuffling the rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from songlab.operators.joins import Lookup, coerce_join_key
from songlab.session import FILTER_BYTES
from songlab.sources.storage import checkpoint

# Each key sets a few bits in one 64-bit word. These values give a false positive rate of about 1%.
_BITS_PER_KEY, _PROBES = 12, 5
_WORDS_PER_ROW = 64


def split_by_keys(df: DataFrame, keys: Lookup) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match one of the keys and those that definitely do not.

    A key set too large to broadcast is replaced by a size-capped Bloom filter. Hitting the cap
    increases false positives but never causes false negatives.
    """
    if keys.is_small:
        return keys.attach(df, "left_semi"), keys.attach(df, "left_anti")
    n_bytes = min(keys.n_rows * _BITS_PER_KEY / 8, FILTER_BYTES.of(df.sparkSession))
    n_rows = max(1, math.ceil(n_bytes / (8 * _WORDS_PER_ROW)))
    row_index, word_index, bitmask = _bloom_address(
        coerce_join_key(df, keys.table, keys.on), n_rows
    )

    bits_by_word = map_from_entries(collect_list(struct("word", "bits")))
    word_indices = sequence(lit(0), lit(_WORDS_PER_ROW - 1))
    dense_words = transform(
        word_indices, lambda i: zeroifnull(try_element_at("by_word", i))
    )
    bloom_df = checkpoint(
        keys.table.groupBy(row_index.alias("_row"), word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .groupBy("_row")
        .agg(bits_by_word.alias("by_word"))
        .select("_row", dense_words.alias("_words"))
    )
    probed_df = df.join(broadcast(bloom_df), row_index == col("_row"), "left")
    might_match = get("_words", word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).select(df.columns), probed_df.filter(
        ~might_match
    ).select(df.columns)


def attach_with_bloom_filter(
    df: DataFrame, lookup: Lookup, how: str = "left"
) -> DataFrame:
    """Join like ``Lookup.attach``, optimised for wide rows of which only some have a match.

    If the table is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    For a left join, this comes at the cost of scanning the input twice.
    """
    if lookup.is_small:
        return lookup.attach(df, how)
    candidate_df, unmatched_df = split_by_keys(df, lookup)
    joined_df = lookup.attach(candidate_df, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def _bloom_address(key: Column, n_rows: int) -> tuple[Column, Column, Column]:
    """Return a key's Bloom filter row index, word index within that row, and bitmask."""
    key_hash = xxhash64(lit("bits"), key)
    word_index, *bit_positions = [
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(1 + _PROBES)
    ]
    bitmask = lit(0).cast("long")
    for position in bit_positions:
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), position)
        )
    return pmod(xxhash64(key), lit(n_rows)), word_index, bitmask
