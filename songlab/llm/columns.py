"""Text column expressions, and helpers for adding result columns without name collisions."""

import string
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from songlab.errors import InvalidInputError
from songlab.operators.bloom import attach_with_bloom_filter
from songlab.operators.joins import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenise the text into an array of words."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of ``pattern`` in the text."""
    return regexp_count(text, lit(pattern)).cast("long")


def sequence_from_one(n: Column) -> Column:
    """Return [1, ..., n], or an empty array if n < 1, where ``sequence`` would count down."""
    return when(n >= 1, sequence(lit(1), n)).otherwise(array())


def explode_range(count_col: str) -> Column:
    """Explode into one row per index from 0 to ``count_col`` - 1. The count must be positive."""
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it is evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    The struct is evaluated once per row, regardless of downstream filters and projections.
    """
    field_names = rows.select(struct_col).schema[0].dataType.names
    prefix = "_"
    while any(column.startswith(prefix) for column in rows.columns):
        prefix += "_"
    rename_map = {prefix + name: name for name in field_names}
    expanded_df = rows.select("*", inline(array(struct_col)).alias(*rename_map))
    return expanded_df.drop(*field_names).withColumnsRenamed(rename_map)


def add_findings(documents: DataFrame, findings: DataFrame, key: Column) -> DataFrame:
    """Left-join ``findings`` (one row per ``key``), replacing any columns with the same names.

    If its measured size is small enough, ``findings`` is broadcast and no text is shuffled.
    Otherwise a Bloom filter keeps nearly all unmatched documents out of the shuffle.
    """
    packed_df = documents.select(key.alias("key"), pack_row())
    joined_df = attach_with_bloom_filter(packed_df, Lookup.build(findings, "key"))
    return unpack_row(joined_df, *findings.drop("key").columns)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo ``pack_row`` and append ``extra_cols``, replacing any columns with the same names."""
    row = col("row").dropFields(*extra_cols) if extra_cols else col("row")
    return rows.select(row.alias("row"), *extra_cols).select("row.*", *extra_cols)


def to_threshold_fraction(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction for exact integer comparison at the boundary."""
    if not 0.5 <= similarity <= 1:
        raise InvalidInputError(
            f"the similarity must be from 0.5 to 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)
