"""Test quality metrics against a Python reference, and host filtering by smoothed failure rate."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from songlab.llm import quality_rules, queries
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_sorted_rows,
    settings,
    stored,
)
from tests.llm import corpora


def expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], [6, 2, 1], k=n))
        for n in range(0, 90, 3)
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "x\nx\r\nx\n \n \n<#>",
        corpora.generate_text(rng, 30_000) * 2,
    ]
    documents = [
        (n % 40 or None, text, None, None, None) for n, text in enumerate(texts)
    ]
    verdicts = queries.quality_verdicts(
        spark, corpora.write(tmp_path, documents=documents)
    )
    expected = [(row[0], *expected_metrics(row[1])) for row in documents]
    assert_same_rows(verdicts.select(verdicts.columns[:7]), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_keeps_high_quality_documents_in_sample_corpus(spark, small_catalog):
    rows = queries.quality_verdicts(spark, small_catalog).collect()
    texts = dict(
        to_sorted_rows(stored(small_catalog, "documents").select(["doc_id", "text"]))
    )
    assert {row.doc_id: row[1:7] for row in rows} == {
        n: expected_metrics(texts[n]) for n in texts
    }
    quality = dict(
        to_sorted_rows(stored(small_catalog, "labels").select(["doc_id", "quality"]))
    )
    kept_flags = [
        row.kept for row in rows if quality.get(row.doc_id) and not row.base_failed
    ]
    assert np.mean(kept_flags) >= 0.99


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_rejects_host_only_with_sufficient_failures(spark, tuning):
    hosts = {"farm": (90, 10), "unlucky": (2, 1), None: (50, 1)}
    hosts |= {f"site {i}": (i % 4, 20) for i in range(30)}
    good_text = corpora.generate_text(random.Random(2), 40)
    rows = [
        (1, text, host)
        for host, (n_bad, n_good) in hosts.items()
        for text in ["too short"] * n_bad + [good_text] * n_good
    ]
    documents = corpora.table(spark, rows, "doc_id long, text string, domain string")
    with settings(spark, tuning):
        verdicts = quality_rules.apply_quality_rules(
            corpora.with_conflicting_columns(documents), "domain"
        ).collect()
    kept_by_host = Counter(row.host for row in verdicts if row.kept)
    assert kept_by_host == {
        host: n_good for host, (_, n_good) in hosts.items() if host != "farm"
    }
    assert len(verdicts) == len(rows)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 80, 4_000)
    counts = zip(sizes, rng.binomial(sizes, rng.beta(2, 8, len(sizes))))
    hosts = corpora.table(spark, counts, "n_documents long, n_failed long")
    assert quality_rules.estimate_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.1)
