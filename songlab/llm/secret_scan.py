"""Detect credentials in documents and score each by its estimated guessing entropy.

Matches of the three base patterns are reported regardless of entropy. A much broader set of context
patterns yields further candidates. Those are mostly placeholders and prose ("password: required"),
so they are reported only if they are hard to guess. The attack dictionary is built from the most
common words in the corpus. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    desc,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from songlab.llm.guessing import MAX_WORD_LENGTH, guess_bits
from songlab.llm.tokens import Words, letter_or_digit, split_batches
from songlab.llm.workers import Batches, make_arrow_udf, map_batches
from songlab.operators.ranking import with_row_number

MIN_GUESS_BITS = 33.0
DICTIONARY_SIZE = 30_000

# Well-known weak passwords and placeholder words, roughly in descending order of frequency.
WEAK_WORDS = tuple(
    "password admin secret test example changeme letmein welcome default root user guest login "
    "pass passwd token key api your here none null true false required hidden redacted dummy "
    "sample placeholder iloveyou monkey dragon master hunter football sunshine princess".split()
)

_FLAGS = re.ASCII | re.IGNORECASE
_MIN_LENGTH = 6

# Group 1 of each pattern captures the secret.
BASE_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _FLAGS,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
GUESSED_KIND = "credential"

_SECRET_NAME_PATTERN = r"(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key)"
_SECRET_VALUE_PATTERN = r"""([^\s"'`]*[^\s"'`.,;:)])"""
_CONTEXT_PATTERNS = (
    re.compile(
        rf"""{_SECRET_NAME_PATTERN}\w{{0,20}}["']?(?: *(?:=>|:=|[:=]) *| +is +)["'`]?{_SECRET_VALUE_PATTERN}""",
        _FLAGS,
    ),
    re.compile(
        rf"""(?:--{_SECRET_NAME_PATTERN}|\bbearer) +["']?{_SECRET_VALUE_PATTERN}""",
        _FLAGS,
    ),
    re.compile(r"://[^\s:/@]+:([^\s/@]+)@"),
)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{.*|\$[A-Z_]+|\{\{.*|<.*>|%\(.*|[\w.]+[(\[].*")

# Prefilter with Arrow's much faster regex engine to skip texts that no pattern can match.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN}|bearer)|AKIA|[0-9a-f]{{24}}|://[^ /@]+:[^ /@]+@"
)

_SPANS_TYPE = "array<struct<kind string, start long, end long, value_start long, guess_bits double>>"


def get_most_common_words(
    documents: DataFrame, size: int = DICTIONARY_SIZE
) -> list[str]:
    """Return the ``size`` most frequent words across all texts, breaking ties by code point.

    Ranks by row number because a sort with a limit would fetch ``size`` words from every task.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, 1 << 23):
            words, indices = Words.of(
                pc.ascii_lower(batch["text"]), letter_or_digit
            ).vocabulary()
            yield pa.record_batch(
                {"word": words.cast(pa.string()), "n": np.bincount(indices)}
            )

    counts = map_batches(documents.select("text"), count_words, "word string, n long")
    totals = (
        counts.where(length("word").between(3, MAX_WORD_LENGTH))
        .groupBy("word")
        .sum("n")
    )
    ranked = with_row_number(totals.toDF("word", "n"), [], [desc("n"), "word"], "rank")
    top_words = ranked.where(col("rank") < size).select("rank", "word")
    return [word for _, word in sorted(top_words.collect())]


def find_secrets(
    documents: DataFrame,
    dictionary: Sequence[str] = (),
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Add or replace ``secrets``, an array of (kind, start, end, value_start, guess_bits) spans.

    Offsets are zero-based code points with an exclusive end. An assignment's span begins at its
    keyword; the secret itself begins at ``value_start``. Spans are ordered by start, then by kind:
    assign, access, hex, credential. Spans of different kinds may overlap. A credential is a value
    of at least ``min_bits`` that no other span covers. ``dictionary`` lists words that an attacker
    tries after the well-known weak ones, most likely first.

    A null or empty text yields an empty array. Each row's result depends only on its own text.
    """
    spark = documents.sparkSession
    words = dict.fromkeys([*WEAK_WORDS, *dictionary])
    ranks = spark.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(words, 1)}
    )
    spans_arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))

    def scan_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            spans = _find_secret_spans(texts[row].as_py(), ranks.value, min_bits)
            spans_by_row[row] = sorted(spans, key=lambda span: span[1])
        return pa.array(spans_by_row, spans_arrow_type)

    return documents.withColumn(
        "secrets", make_arrow_udf(spark, scan_texts, _SPANS_TYPE)("text")
    )


def redact_secrets(scanned: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace the values detected by ``find_secrets`` with ``marker``, merging overlapping ones."""
    text = col("text")

    def make_accumulator(output: Column, offset: Column) -> Column:
        return struct(output.alias("done"), offset.cast("int").alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc.reached + 1, (span.start - acc.reached).cast("int"))
        output = when(span.start >= acc.reached, concat(acc.done, gap, lit(marker)))
        return make_accumulator(
            output.otherwise(acc.done), greatest(acc.reached, span.end)
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.reached + 1))

    value_spans = transform(
        "secrets", lambda s: struct(s.value_start.alias("start"), s.end)
    )
    redacted = aggregate(
        sort_array(value_spans),
        make_accumulator(lit(""), lit(0)),
        redact_span,
        append_remainder,
    )
    return scanned.withColumn("text", redacted)


def _find_secret_spans(
    text: str, ranks: Mapping[str, int], min_bits: float
) -> Iterator[tuple]:
    covered = np.zeros(len(text), bool)
    for kind, pattern in BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= _MIN_LENGTH:
                covered[slice(*match.span(1))] = True
                yield kind, *match.span(), match.start(1), guess_bits(match[1], ranks)
    for match in (
        match for pattern in _CONTEXT_PATTERNS for match in pattern.finditer(text)
    ):
        value = match[1]
        value_slice = slice(*match.span(1))
        if (
            len(value) < _MIN_LENGTH
            or covered[value_slice].all()
            or _PLACEHOLDER_PATTERN.fullmatch(value)
        ):
            continue
        if (bits := guess_bits(value, ranks)) >= min_bits:
            covered[value_slice] = True
            yield GUESSED_KIND, *match.span(1), match.start(1), bits
