"""Score documents for toxicity using a lexicon with fuzzy matching for misspelt terms.

The lexicon is either supplied or learned from labelled documents. Levenshtein automata match words
against its trie. A context window around each hit distinguishes quotations and reported speech from
abuse, and hits are combined as independent evidence (noisy-OR). Scoring requires no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from songlab.functions.draws import DEFAULT_SEED
from songlab.llm import arrays
from songlab.llm.examples import sample_labelled_documents
from songlab.llm.fuzzy import MAX_TERM_LENGTH, Trie
from songlab.llm.near_dedup import ChosenPathConfig, near_duplicate_groups
from songlab.llm.tokens import Words, letter_or_digit, split_batches, chunk_texts
from songlab.llm.workers import Batches, make_arrow_udf, map_batches
from songlab.operators.bloom import attach_with_bloom_filter
from songlab.operators.joins import Lookup
from songlab.sources.tables import stage_table

MAX_EXAMPLES = 40_000
THRESHOLD = 0.5

# The prior probability that a word is abusive, and the assumed probability that a document with
# such a word is toxic. Words below the minimum weight are excluded from the lexicon.
_TERM_PRIOR = 0.001
_MIN_TERM_PRECISION = 0.95
_MIN_WEIGHT = 0.25

# A word is redundant if each of its toxic examples has a term at least this many times as frequent.
_DOMINANCE_FACTOR = 4

# Multipliers on a hit's weight: per edit, inside quotation marks, and near a reporting word.
_PER_EDIT, _QUOTED, _REPORTED = 0.85, 0.3, 0.45

# Cue words for reported or discussed insults, and for insults directed at someone, in English,
# German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term slur insult "
    "sagte schrieb nannte zitat wort beleidigung écrit traité citation mot insulte "
    "dijo escribió llamó palabra insulto".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

CUE_WINDOW, QUOTE_WINDOW = 4, 12
_OPENING_QUOTE_PATTERN = re.compile(
    r"""(?:(?<![^\s(:])"|[“„«])[^"“”«»\n]*\Z|(?<!\S)['‘]\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""[^"“”„«»\n]*["”“»](?!\w)|[.,!?]?['’](?!\w)""")

# Each distinct word is matched once per chunk, so larger chunks repeat less work.
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms, each weighted by the probability that it indicates abuse.

    ``harmless`` is an allowlist of words that fuzzy-match a term but are ignored. For terms with
    such matches, ``trust`` discounts other misspellings. ``alone`` is the fraction of its weight
    that an ambiguous term retains when no other hit supports it. Both factors default to 1.
    """

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    trust: Mapping[str, float] = field(default_factory=dict)
    alone: Mapping[str, float] = field(default_factory=dict)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that at least one hit is abusive.

        Texts without hits, including null and empty ones, score 0. A repeated word counts once,
        in its highest-scoring context.
        """
        broadcast_fields = spark.sparkContext.broadcast(vars(self))

        def toxicity(texts: pa.Array) -> pa.Array:
            lexicon = Lexicon(**broadcast_fields.value)
            trie = Trie.of(lexicon.weights)
            chunks = chunk_texts(texts, _CHUNK_BYTES)
            scores = [lexicon._score_all(trie, _words(texts[rows])) for rows in chunks]
            return pa.array(np.concatenate([[], *scores]))

        return make_arrow_udf(spark, toxicity, "double")(text)

    def _score_all(self, trie: Trie, words: Words) -> np.ndarray:
        vocabulary, indices = words.vocabulary()
        vocabulary = vocabulary.cast(pa.string())
        best_matches = {}
        for index, term, edits in trie.matches(vocabulary):
            if weight := self._weight(vocabulary[index].as_py(), term, edits):
                best_matches[index] = max(
                    best_matches.get(index, ()), (weight, self.alone.get(term, 1.0))
                )

        offsets = arrays.counts_to_offsets(words.counts)
        hits_by_text = defaultdict(dict)
        hits = np.flatnonzero(np.isin(indices, list(best_matches)))
        for hit_index, text_index in zip(
            hits.tolist(), (np.searchsorted(offsets, hits, "right") - 1).tolist()
        ):
            index = indices[hit_index]
            text_hits = hits_by_text[text_index]
            weight, standalone_factor = best_matches[index]
            weight = adjust_for_context(
                weight, *_get_hit_context(words, hit_index, text_index, offsets)
            )
            text_hits[index] = max(
                text_hits.get(index, ()), (weight, standalone_factor)
            )
        scores = np.zeros(len(words.counts))
        for text_index, text_hits in hits_by_text.items():
            scores[text_index] = _combine_hit_scores(text_hits.values())
        return scores

    def _weight(self, word: str, term: str, edits: int) -> float:
        if edits and (word in self.harmless or word in self.weights):
            return 0.0
        apply_trust = edits and not any(map(str.isdigit, word))
        return (
            self.weights[term]
            * _PER_EDIT**edits
            * (self.trust.get(term, 1) if apply_trust else 1)
        )


def adjust_for_context(weight: float, before: str, after: str) -> float:
    """Lower a hit's weight if it is quoted or reported, or raise it if directed at someone."""
    context_words = {
        *re.findall(r"\w+", before)[-CUE_WINDOW:],
        *re.findall(r"\w+", after)[:CUE_WINDOW],
    }
    reported_factor = _REPORTED if context_words & REPORTING_WORDS else 1
    if _OPENING_QUOTE_PATTERN.search(before) and _CLOSING_QUOTE_PATTERN.match(after):
        return weight * _QUOTED * reported_factor
    return (
        1 - (1 - weight) ** 1.5
        if context_words & SECOND_PERSON_WORDS
        else weight * reported_factor
    )


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``score``, a toxicity score from 0 to 1 that depends only on the text."""
    return documents.withColumn(
        "score", lexicon.score(documents.sparkSession, col("text"))
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Rows without text score 0."""
    return documents.filter(
        lexicon.score(documents.sparkSession, col("text")) < threshold
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> Lexicon:
    """Learn a lexicon of all terms found in at most ``max_examples`` labelled documents.

    A term is a word more strongly associated with toxic examples than chance would explain.
    Near-duplicates with the same label count as one example with the union of their words. See
    ``sample_labelled_documents`` for ``labels`` (doc_id, label). The lexicon is empty unless there
    are both clean and toxic examples.
    """
    examples = _with_example_ids(
        sample_labelled_documents(documents, labels, max_examples, seed), seed
    )
    counts = stage_table(_count_examples(examples))
    candidates = Lookup.build(_find_candidate_terms(counts), "word")
    if not candidates.n_rows:
        return Lexicon({})
    terms = _prune_redundant_terms(
        _with_examples(candidates, examples).toLocalIterator()
    )
    weights = {term.word: term.weight for term in terms}
    harmless, trust = _classify_fuzzy_matches(counts, Trie.of(weights))
    return Lexicon(weights, harmless, trust, _estimate_single_term_toxicity(terms))


def _combine_hit_scores(hits: Iterable[tuple[float, float]]) -> float:
    """Combine hits with a noisy-OR, using the strongest other hit as support for each one."""
    hits = sorted(hits, reverse=True)
    clean_probability = 1.0
    support_weights = [
        hits[1][0] if len(hits) > 1 else 0.0,
        *[hits[0][0]] * (len(hits) - 1),
    ]
    for (weight, standalone_factor), support in zip(hits, support_weights):
        clean_probability *= 1 - weight * (
            standalone_factor + (1 - standalone_factor) * support
        )
    return 1 - clean_probability


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), letter_or_digit)


def _get_hit_context(
    words: Words, hit_index: int, text_index: int, offsets: np.ndarray
) -> tuple[str, str]:
    """Return the text before and after a hit, clipped to the context window and the document."""
    first = hit_index - QUOTE_WINDOW
    last = hit_index + QUOTE_WINDOW
    start = (
        words.starts[first]
        if first > offsets[text_index]
        else words.text_bounds[text_index]
    )
    end = (
        words.ends[last]
        if last < offsets[text_index + 1] - 1
        else words.text_bounds[text_index + 1]
    )
    context = (
        words.data[start : words.starts[hit_index]],
        words.data[words.ends[hit_index] : end],
    )
    return context[0].tobytes().decode(), context[1].tobytes().decode()


def _with_example_ids(sample: DataFrame, seed: int) -> DataFrame:
    """Add ``has_copies`` and ``example``, an id shared by near-duplicates with the same label."""
    texts = stage_table(sample.withColumn("doc_id", xxhash64("text", "label")))
    duplicates = near_duplicate_groups(texts, ChosenPathConfig(seed=seed)).filter(
        "NOT kept"
    )
    member_id = explode(array("doc_id", "component_id")).alias("doc_id")
    component_lookup = Lookup.build(
        duplicates.select(member_id, "component_id").distinct(), "doc_id"
    )
    return attach_with_bloom_filter(texts, component_lookup).select(
        "text",
        "label",
        isnotnull("component_id").alias("has_copies"),
        xxhash64(coalesce("component_id", "doc_id"), "label").alias("example"),
    )


def _iter_word_occurrences(batches: Batches) -> Iterator[tuple]:
    """Yield (chunk, vocabulary, row indices, word indices), with row-word pairs deduplicated."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        words = _words(batch["text"])
        vocabulary, indices = words.vocabulary()
        pairs = np.sort((arrays.parent_indices(words.counts) << 32) + indices)
        pairs = pairs[arrays.run_starts(pairs)]
        yield batch, vocabulary.cast(pa.string()), pairs >> 32, pairs & 0xFFFFFFFF


def _count_documents(batches: Batches) -> Batches:
    for batch, vocabulary, rows, indices in _iter_word_occurrences(batches):
        is_toxic = batch["label"].to_numpy()[rows] == 1
        n_toxic = np.bincount(indices[is_toxic], minlength=len(vocabulary))
        n_clean = np.bincount(indices[~is_toxic], minlength=len(vocabulary))
        yield pa.record_batch(
            {"word": vocabulary, "n_toxic": n_toxic, "n_clean": n_clean}
        )


def _build_postings(examples: DataFrame) -> DataFrame:
    """Return one (example, label, word) row for each distinct word of each text."""

    def list_words(batches: Batches) -> Batches:
        for batch, vocabulary, rows, indices in _iter_word_occurrences(batches):
            offsets = arrays.counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            words = pa.ListArray.from_arrays(offsets, vocabulary.take(indices))
            yield batch.select(["example", "label"]).append_column("words", words)

    word_lists = map_batches(
        examples, list_words, "example long, label int, words array<string>"
    )
    return word_lists.select("example", "label", explode("words").alias("word"))


def _count_examples(examples: DataFrame) -> DataFrame:
    """Count toxic and clean examples per word. Only near-duplicates need a deduplication shuffle."""
    schema = "word string, n_toxic long, n_clean long"
    singleton_counts = map_batches(
        examples.filter("NOT has_copies"), _count_documents, schema
    )
    distinct_postings = _build_postings(examples.filter("has_copies")).distinct()
    return (
        singleton_counts.union(
            distinct_postings.select("word", "label", 1 - col("label"))
        )
        .groupBy("word")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
    )


def _find_candidate_terms(counts: DataFrame) -> DataFrame:
    """Return the words likely to be abusive, with their posterior ``log_odds`` and ``weight``."""
    n_toxic, n_clean = counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    if (
        not n_toxic
        or not n_clean
        or n_toxic >= _MIN_TERM_PRECISION * (n_toxic + n_clean)
    ):
        return counts.select("word").filter(lit(False))
    base_rate = n_toxic / (n_toxic + n_clean)
    log_odds = (
        math.log(_TERM_PRIOR)
        + col("n_toxic") * math.log(_MIN_TERM_PRECISION / base_rate)
        + col("n_clean") * math.log((1 - _MIN_TERM_PRECISION) / (1 - base_rate))
    )
    weight = _MIN_TERM_PRECISION / (1 + exp(-log_odds))
    candidates = counts.filter(
        (weight >= _MIN_WEIGHT) & (length("word") <= MAX_TERM_LENGTH)
    )
    return candidates.select("word", log_odds.alias("log_odds"), weight.alias("weight"))


def _with_examples(candidates: Lookup, examples: DataFrame) -> DataFrame:
    """Return candidates with their ``toxic`` and ``clean`` example ids, by descending log odds.

    Among words with identical toxic examples only the top-ranked one is kept, since the others
    add no independent evidence.
    """

    def collect_example_ids(label: int) -> Column:
        return sort_array(collect_set(when(col("label") == label, col("example"))))

    top_candidate = F.min(
        struct((-col("log_odds")).alias("doubt"), "word", "weight", "clean")
    )
    return (
        attach_with_bloom_filter(_build_postings(examples), candidates, "inner")
        .groupBy("word", "log_odds", "weight")
        .agg(
            collect_example_ids(1).alias("toxic"), collect_example_ids(0).alias("clean")
        )
        .groupBy("toxic")
        .agg(top_candidate.alias("strongest"))
        .select("strongest.*", "toxic")
        .orderBy("doubt", "word")
    )


def _prune_redundant_terms(candidates: Iterable[Row]) -> list[Row]:
    """Drop words that only co-occur with stronger terms, as in variants of one toxic text.

    Candidates are streamed, and only the accepted terms are held in memory.
    """
    terms = []
    terms_by_example = defaultdict(set)
    max_doc_freq = Counter()
    for term in candidates:
        n_toxic = len(term.toxic)
        is_dominated = all(
            max_doc_freq[example] >= _DOMINANCE_FACTOR * n_toxic
            for example in term.toxic
        )
        if is_dominated or set.intersection(
            *(terms_by_example[example] for example in term.toxic)
        ):
            continue
        terms.append(term)
        for example in term.toxic:
            terms_by_example[example].add(term.word)
            max_doc_freq[example] = max(max_doc_freq[example], n_toxic)
    return terms


def _estimate_single_term_toxicity(terms: list[Row]) -> dict[str, float]:
    """Estimate, for each term, the probability that an example with only that term is toxic.

    Such examples are sparse, so counts are pooled across co-occurring terms.
    """
    n_terms = Counter(example for term in terms for example in term.toxic + term.clean)
    n_single_term, n_toxic = Counter(), Counter()
    for term in terms:
        toxic, clean = (
            sum(n_terms[e] == 1 for e in example_ids)
            for example_ids in (term.toxic, term.clean)
        )
        n_single_term.update(dict.fromkeys(term.toxic, toxic + clean))
        n_toxic.update(dict.fromkeys(term.toxic, toxic))

    def pool_counts(counts: Counter, term: Row) -> float:
        return 1 + sum(counts[example] for example in term.toxic) / len(term.toxic)

    return {
        term.word: pool_counts(n_toxic, term) / pool_counts(n_single_term, term)
        for term in terms
    }


def _classify_fuzzy_matches(
    counts: DataFrame, trie: Trie
) -> tuple[frozenset[str], dict[str, float]]:
    """Return the harmless fuzzy matches (those seen in clean examples) and trust factors by term."""

    def find_fuzzy_matches(batches: Batches) -> Batches:
        for batch in batches:
            matches = [
                (row, term) for row, term, edits in trie.matches(batch["word"]) if edits
            ]
            if matches:
                rows, terms = zip(*matches)
                matched_rows = batch.select(["word", "n_clean"]).take(list(rows))
                yield matched_rows.append_column("term", pa.array(terms))

    harmless = defaultdict(set)
    n_abusive = defaultdict(int)
    fuzzy_matches = map_batches(
        counts, find_fuzzy_matches, "word string, n_clean long, term string"
    )
    for word, n_clean, term in fuzzy_matches.collect():
        if n_clean:
            harmless[term].add(word)
        else:
            n_abusive[term] += 1
    trust = {
        term: (1 + n_abusive[term]) / (1 + n_abusive[term] + 3 * len(words))
        for term, words in harmless.items()
    }
    return frozenset().union(*harmless.values()), trust
