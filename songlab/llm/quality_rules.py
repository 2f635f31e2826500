"""Check documents against heuristic quality rules and flag hosts with high failure rates.

Two failures in three documents are weaker evidence than six hundred in a thousand. Each host's
failure rate is therefore shrunk towards the corpus rate, using a beta prior whose strength is
estimated from the between-host variance. Only built-in functions are used, and no text is
shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from songlab.llm import columns
from songlab.operators.joins import Lookup
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Bounds on the prior strength, expressed as an equivalent number of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds and the smoothed failure rate above which a host is rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 60
    word_lengths: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the text metric columns."""
        n_words, (min_length, max_length) = col("n_words"), self.word_lengths
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the doc_id, host, text metrics, ``failed_rules`` and filter results for every row.

    ``host_failure_rate`` is the smoothed fraction of the host's rows that fail any rule. A row is
    ``kept`` if it fails no rule and ``host_rejected`` is false; a rate equal to the threshold passes.

    Null text has no words and fails as too short. Rows with a null host are not grouped: their rate
    is null and only the per-document rules apply. Duplicate rows and rows with a null doc_id are
    counted like any other. Other columns are ignored.
    """
    texts = documents.select("doc_id", col(host_col).alias("host"), "text")
    failed_rules = [
        when(condition, name) for name, condition in thresholds.failures().items()
    ]
    metrics = stage_table(with_text_metrics(texts).drop("text")).withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    )
    rates = host_failure_rates(metrics.withColumn("failed", size("failed_rules") > 0))
    host_rejected = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    return (
        Lookup.measure(rates.select("host", "host_failure_rate"), "host")
        .attach(metrics)
        .select(
            *metrics.columns, "host_failure_rate", host_rejected.alias("host_rejected")
        )
        .withColumn("kept", (size("failed_rules") == 0) & ~col("host_rejected"))
    )


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, replacing any columns with the same names.

    The metrics are n_words, word_chars (code points in words), n_symbols, n_lines (non-blank lines),
    n_dup_lines (duplicates of an earlier line) and n_repeat_words (words in an 8-word window that
    occurs more than once). All are 0 for null text.
    """
    text = columns.text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": columns.count_matches(text, SYMBOL_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN))
    parts = struct(columns.extract_words(text).alias("words"), lines.alias("lines"))
    return columns.expand_struct(
        documents, columns.let(parts, lambda p: build_metrics(p.words, p.lines))
    )


def host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate (host, failed) rows into per-host counts and posterior mean failure rates."""
    host_counts = checkpoint(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    mean, strength = estimate_beta_prior(host_counts)
    rate = (col("n_failed") + mean * strength) / (col("n_documents") + strength)
    return host_counts.withColumn("host_failure_rate", rate)


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the beta prior on host failure rates.

    Uses Kleinman's method of moments: the variance of the observed rates minus the expected sampling
    variance. If hosts differ by no more than sampling noise, they all get the corpus rate.
    """
    n = col("n_documents").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, n_documents, n_failed, squared_rates, squared_sizes = host_counts.agg(
        count("*"), F.sum(n), F.sum(failed), F.sum(failed * failed / n), F.sum(n * n)
    ).first()
    if not n_hosts:
        return 0.0, _MAX_STRENGTH
    mean = n_failed / n_documents
    variance = mean * (1 - mean)
    excess_dispersion = squared_rates - n_documents * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_documents - squared_sizes / n_documents - (n_hosts - 1))
    if excess_dispersion <= 0 or max_excess <= 0:
        return mean, _MAX_STRENGTH
    return mean, min(
        max(max_excess / excess_dispersion - 1, _MIN_STRENGTH), _MAX_STRENGTH
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out most texts. Only windows with duplicate hashes are compared as strings.
    """

    def key_by_text(start: Column) -> Column:
        window = concat_ws(" ", *[words[start + n] for n in range(REPEAT_WINDOW)])
        return struct(window.alias("key"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda key, i: struct(key.alias("key"), i.alias("start"))
        )
        n_words = columns.let(
            _duplicate_window_starts(
                transform(_duplicate_window_starts(windows), key_by_text)
            ),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_words).otherwise(0)

    return columns.let(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash each window from its bigram hashes. Slicing an array inside a lambda is much slower."""

    def hash_windows(bigrams: Column) -> Column:
        leading_bigrams = F.slice(
            bigrams, 1, greatest(size(bigrams) - REPEAT_WINDOW + 1, lit(0))
        )
        offsets = range(2, REPEAT_WINDOW, 2)
        return transform(
            leading_bigrams,
            lambda bigram, i: F.hash(bigram, *[bigrams[i + n] for n in offsets]),
        )

    bigram_hashes = transform(words, lambda word, i: F.hash(word, get(words, i + 1)))
    return columns.let(bigram_hashes, hash_windows)


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate keys in an array of (key, start) structs."""

    def find_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == get(sorted_windows, i - 1).key) | (
                window.key == get(sorted_windows, i + 1).key
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    return columns.let(sort_array(windows), find_starts)
