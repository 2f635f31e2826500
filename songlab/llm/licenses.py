"""Detect licence notices by sentence matching, using only built-in Spark functions.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files". A text is split into sentences, which are normalised and
mapped to the IDs of the licence sentence patterns they match. Ordered rules then consume sequences
of IDs, which distinguishes licences that share most of their wording. No shuffle is required.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from songlab.llm import columns

# Placeholder ID for a sentence that matches no known pattern.
OTHER = "other"

# Ordered from least to most restrictive. A document gets the most restrictive category it matches.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Regex replacements that normalise spelling variants in lowercase, single-spaced text.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(?:v|ver|version) ?(?=\d)": "",
    r"(?<=gpl)v(?=\d)": " ",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

_GPL_PATTERN = r"(?:gnu general public license|gpl)(?: as published by the free software foundation)?"

# Patterns for public licences and their standard notices, applied to normalised sentences.
# If two match at the same word, the one listed first takes precedence.
SENTENCE_PATTERNS = {
    "apache_2": r"apache(?: software)?(?: license)? 2 0",
    "mit_named": r"mit license|(?:license|identifier) mit",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "isc_named": r"isc license",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"be used to endorse or promote products",
    "bsd_2_named": r"bsd 2 clause|2 clause bsd",
    "bsd_3_named": r"bsd 3 clause|3 clause bsd",
    "agpl": r"affero general public license|agpl \d",
    "lgpl": r"(?:lesser|library) general public license|lgpl \d",
    "gpl_2": rf"{_GPL_PATTERN}(?: either)? 2",
    "gpl_3": rf"{_GPL_PATTERN}(?: either)? 3",
    "gpl": r"gnu general public license",
    "mpl_2": r"(?:mozilla public license|mpl) 2 0",
    "cc_by_nc": r"cc by nc",
    "cc_by_nd": r"cc by nd",
    "cc_by_sa": r"cc by sa",
    "cc_by": r"cc by (?:\d|license)",
    "cc_zero": r"cc0|creative commons zero",
    "public_domain": r"(?:released into|dedicated to|placed in) the public domain",
    "denial": r"(?:not|no longer) (?:licensed|released|available|distributed) under",
    "all_rights": r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados",
}

# Prefilter: every known sentence contains one of these keywords before normalisation, so texts
# without any skip sentence splitting.
KEYWORD_PATTERN = (
    r"licen|apache|identifier|permission|redistrib|advertising|endorse|clause|gpl|mpl|commons"
    r"|\bcc|domain|under|reserv|vorbehalten|droits"
)


@dataclass(frozen=True)
class LicenseRule:
    """A pattern over sentence IDs and the licence it identifies, if any."""

    sentences: str
    license: str | None
    category: str | None


_BSD_CLAUSES = "bsd_grant bsd_source bsd_binary"

# Rules apply in order. Each consumes the sentences it matches, so later rules cannot match them.
RULES = (
    LicenseRule(r"denial \w+", None, None),
    LicenseRule(
        f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement", "BSD-4-Clause", "permissive"
    ),
    LicenseRule(
        f"{_BSD_CLAUSES} bsd_endorsement|bsd_3_named", "BSD-3-Clause", "permissive"
    ),
    LicenseRule(f"{_BSD_CLAUSES}|bsd_2_named", "BSD-2-Clause", "permissive"),
    LicenseRule("mit_grant mit_notice|mit_named", "MIT", "permissive"),
    LicenseRule("isc_grant|isc_named", "ISC", "permissive"),
    LicenseRule("apache_2", "Apache-2.0", "permissive"),
    LicenseRule("agpl", "AGPL", "copyleft"),
    LicenseRule("lgpl", "LGPL", "copyleft"),
    LicenseRule("gpl_3(?:(?: other){0,3} gpl){0,2}", "GPL-3.0", "copyleft"),
    LicenseRule("gpl_2(?:(?: other){0,3} gpl){0,2}", "GPL-2.0", "copyleft"),
    LicenseRule("gpl", "GPL", "copyleft"),
    LicenseRule("mpl_2", "MPL-2.0", "copyleft"),
    LicenseRule("cc_by_nc", "CC-BY-NC", "restricted"),
    LicenseRule("cc_by_nd", "CC-BY-ND", "restricted"),
    LicenseRule("cc_by_sa", "CC-BY-SA", "copyleft"),
    LicenseRule("cc_by", "CC-BY", "permissive"),
    LicenseRule("cc_zero", "CC0", "public_domain"),
    LicenseRule("public_domain", "Public-Domain", "public_domain"),
    LicenseRule("all_rights", "All-Rights-Reserved", "proprietary"),
)

_SENTENCE_END = r"(?<!\b[vV])[.!?]\s|\n[^\S\n]*\n"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Add or replace the license_sentences, licenses and license_category columns.

    ``license_sentences`` lists the sentence IDs in text order, and ``licenses`` lists the distinct
    matched licences in rule order. "All rights reserved" immediately before a licence is treated
    as part of that licence. The category is the most restrictive one matched, "unknown" if known
    sentences match no licence, or "none" if there are no known sentences (including null or empty
    text). Each row is classified independently.
    """
    identify = partial(_identify_sentence, sentences)
    normalised = transform(split("text", _SENTENCE_END), _normalise)
    with_words = F.filter(normalised, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    sequence = flatten(transform(with_words, lambda sentence: identify(sentence)))
    sequence = when(col("text").rlike(f"(?i){keywords}"), sequence).otherwise(array())
    return columns.expand_struct(
        documents, columns.let(sequence, partial(_match_license_rules, rules))
    )


def _normalise(sentence: Column) -> Column:
    """Lowercase, strip punctuation, comment markers and line breaks, and normalise spelling."""
    sentence = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLING_REPLACEMENTS.items():
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _identify_sentence(sentences: Mapping[str, str], sentence: Column) -> Column:
    def get_sentence_id(phrase: Column) -> Column:
        return coalesce(
            *[
                when(phrase.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in sentences.items()
            ]
        )

    phrases = columns.extract_words(
        sentence, rf"(?<![^ ])(?:{'|'.join(sentences.values())})(?![^ ])"
    )
    return columns.let(
        transform(phrases, get_sentence_id),
        lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(OTHER))),
    )


def _match_license_rules(rules: Sequence[LicenseRule], sequence: Column) -> Column:
    all_rules = array(*[_rule_to_struct(rule) for rule in rules])

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc.rest, rule.pattern, lit(OTHER))
        updated = build_state(remaining, array_append(acc.matched, rule))
        return when(rlike(acc.rest, rule.pattern), updated).otherwise(acc)

    def build_result(matched: Column) -> Column:
        known_ids = array_remove(sequence, OTHER)
        strictest = get(lit(list(CATEGORIES)), array_max(matched.strictness))
        category = coalesce(
            strictest, when(size(known_ids) > 0, "unknown"), lit("none")
        )
        return struct(
            known_ids.alias("license_sentences"),
            array_distinct(array_compact(matched.license)).alias("licenses"),
            category.alias("license_category"),
        )

    no_rules = F.slice(all_rules, 1, 0)
    active_rules = when(
        exists(sequence, lambda name: name != OTHER), all_rules
    ).otherwise(no_rules)
    initial_state = build_state(array_join(sequence, " "), no_rules)
    return columns.let(
        aggregate(active_rules, initial_state, apply_rule).matched, build_result
    )


def _rule_to_struct(rule: LicenseRule) -> Column:
    strictness = CATEGORIES.index(rule.category) if rule.category else None
    return struct(
        lit(rf"\b(?:all_rights )?(?:{rule.sentences})\b").alias("pattern"),
        lit(rule.license).cast("string").alias("license"),
        lit(strictness).cast("int").alias("strictness"),
    )
