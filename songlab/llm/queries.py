"""Queries that apply each corpus operator to a data directory, as functions of (spark, data_dir)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from songlab.llm import (
    columns,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
    url_filters,
)
from songlab.llm.url_filters import ALLOW, BLOCK, UrlRule
from songlab.sources.tables import read_table, stage_table, table_path


@dataclass(frozen=True)
class EvaluationConfig:
    """The target column in ``labels``, the held-out fold and the score threshold for label 1."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether a row is in the held-out fold, based on the CRC-32 of its doc_id string."""
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return doc_id and label for the rows in the training folds."""
        labels = load(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def report(self, scored: DataFrame) -> DataFrame:
        """Return doc_id, held_out, score and predicted for each scored document."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY_EVALUATION = EvaluationConfig(
    "quality", folds=4, held_out_fold=2, threshold=0.7
)
TOXICITY_EVALUATION = EvaluationConfig(
    "toxic", folds=5, held_out_fold=0, threshold=toxicity.THRESHOLD
)
NEAR_DEDUP_CONFIG = near_dedup.ChosenPathConfig(shingle_words=3, similarity=0.85)
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables: documents, labels, benchmark or pages."""
    return read_table(spark, table_path(data_dir, table_name))


def learn_toxic_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the labelled documents outside the held-out fold."""
    labels = TOXICITY_EVALUATION.training_labels(spark, data_dir)
    return toxicity.learn_lexicon(load(spark, data_dir, "documents"), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 0.8 similarity to an earlier line from each document."""
    deduplicated = line_dedup.remove_repeated_lines(load(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    marked = decontamination.mark_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        columns.count_matches(
            columns.text_or_empty(), decontamination.WORD_PATTERN
        ).alias("n_words"),
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the k-NN classifier, holding out a quarter of the labels."""
    documents = load(spark, data_dir, "documents")
    labels = QUALITY_EVALUATION.training_labels(spark, data_dir)
    model = quality_classifier.fit_quality_model(documents, labels)
    return QUALITY_EVALUATION.report(quality_classifier.score_quality(documents, model))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    return near_dedup.near_duplicate_groups(
        load(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their category and the matching sentences."""
    scanned = licenses.scan_licenses(load(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word allocations for round-robin source weights 1, 2, 3 and up to 3 copies."""
    doc_sizes = mixing.with_word_counts(load(spark, data_dir, "documents"))
    doc_sizes = stage_table(doc_sizes.select("doc_id", "source", "size"))
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return plan.allocate(doc_sizes).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a learned lexicon, holding out a fifth of the labels."""
    lexicon = learn_toxic_lexicon(spark, data_dir)
    return TOXICITY_EVALUATION.report(
        toxicity.score_toxicity(load(spark, data_dir, "documents"), lexicon)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus counts and a digest of base pattern matches."""
    documents = load(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(
        documents, secret_scan.get_most_common_words(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    base_kinds = list(secret_scan.BASE_PATTERNS)
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        col("secrets.guess_bits"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to templates learned from weak labels."""
    pages = load(spark, data_dir, "pages")
    label = url_filters.weak_label(col("url"), col("html"))
    return url_filters.classify_urls(pages.withColumn("bad", label), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using its source as the host."""
    results = quality_rules.apply_quality_rules(load(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        *("kept", "failed_rules", "host_failure_rate", "host_rejected"),
    )
