"""Test secret detection, guessability scoring and redaction. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songlab.llm import guessing, queries, secret_scan
from tests.checks import assert_same_rows, stored
from tests.llm import corpora

RANKS = {"password": 1, "summer": 50, "sum": 900}
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def find_base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, small_catalog, tmp_path):
    rng = random.Random(1)
    parts = [
        *"𝄞 é='\":\n",
        "Token",
        "API_KEY",
        "paſſword",
        "secret=",
        "AKIA",
        "Z9" * 4,
        "0f" * 6,
    ]
    texts = [
        "".join(rng.choices(parts, k=25)) for _ in range(600)
    ] + corpora.EDGE_CASE_TEXTS
    texts += [*stored(small_catalog, "documents")["text"].to_pylist(), "ab" * 20_000]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows = queries.document_secrets(
        spark, corpora.write(tmp_path, documents=documents)
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        spans = find_base_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in BASE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s.startswith(tuple(BASE_PATTERNS))
        ] == spans


def test_redacts_only_base_matches_and_hard_to_guess_values(spark):
    cases = {
        "My passphrase is k7#Qz!m2Xv.": "My passphrase is [SECRET].",
        "é db://ann:Zr8$kq1Lp0@host": "é db://ann:[SECRET]@host",
        "password=abcdef!Q9#zk, token="
        + "0f" * 12: "password=[SECRET], token=[SECRET]",
        "AKIA" + "Z9" * 8: "[SECRET]",
    }
    ignored = [
        "pwd: Summer2019",
        "pwd=qwertyuiop",
        "pwd: ${DB_PWD_1}",
        "The token is unavailable.",
    ]
    cases |= {text: text for text in ignored + corpora.EDGE_CASE_TEXTS}
    documents = corpora.with_conflicting_columns(
        corpora.table(spark, [(None, text) for text in cases] * 2)
    )
    scanned = secret_scan.find_secrets(documents, ["summer", "unavailable"])
    corpora.assert_conflicting_columns_preserved(scanned, "secrets")
    assert_same_rows(
        secret_scan.redact_secrets(scanned).select("text"), [*zip(cases.values())] * 2
    )


def test_most_common_words_counts_all_texts_and_breaks_ties_alphabetically(spark):
    documents = corpora.table(
        spark, enumerate(["Pear, pear; fig of", "plum apple of", None])
    )
    assert secret_scan.get_most_common_words(documents, 3) == ["pear", "apple", "fig"]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("summer24.12.1987", ["word", "date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("asdfghjk#", ["walk", "brute_force"]),
        ("1qazxcvb", ["walk"]),
        ("", []),
    ],
)
def test_segmentation_selects_lowest_cost_patterns(value, kinds):
    assert [
        segment.kind for segment in guessing.find_min_cost_segmentation(value, RANKS)
    ] == kinds


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["Sum", "mer", "1999", "qwe", "aa", "7", "é"]), max_size=5)
)
def test_guess_bits_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    candidates = list(guessing.pieces(value, RANKS))

    def costs_from(start: int) -> list[float]:
        costs = [
            p.bits + rest
            for p in candidates
            if p.start == start
            for rest in costs_from(p.end)
        ]
        return costs or [0.0]

    assert guessing.guess_bits(value, RANKS) == pytest.approx(min(costs_from(0)))
