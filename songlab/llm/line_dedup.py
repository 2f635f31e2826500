"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join with prefix filtering. Words are ordered by corpus frequency,
and two similar lines must share one of their rarest words (their prefix). Lines are grouped by
prefix word, cheap filters prune nearly all pairs, and the rest are verified on the actual words.

A line needs only one earlier match, so the join runs in passes and never enumerates all pairs. The
first pass verifies each line's top two candidates, which resolves nearly all lines, including large
near-duplicate clusters. A line that exhausts its candidate quota without a match is retried with a
much larger quota, until it matches or runs out of candidates.
"""

import math
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from songlab.llm import arrays, columns, line_search
from songlab.llm.workers import make_arrow_udf, map_batches
from songlab.operators.bloom import attach_with_bloom_filter
from songlab.operators.joins import Lookup, balanced_join
from songlab.operators.ranking import top_per_group
from songlab.session import HOT_KEY_ROWS
from songlab.sources.storage import checkpoint
from songlab.sources.tables import stage_table

SIMILARITY_THRESHOLD = 0.8

_FIRST_QUOTA, _QUOTA_GROWTH = 2, 32

# A cell is the join key: a prefix word, salted if it is hot. The first pass hashes cells into
# buckets of about this many postings; later passes give each cell its own bucket.
_BUCKET_POSTINGS, _OWN_BUCKETS = 1 << 16, 1 << 62
_LINE_COLUMNS = ("place.*", "size", "bitmap")


def remove_repeated_lines(
    documents: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``similarity``.

    Lines are split on line feeds and ordered by doc_id, then by position. Each line is compared as
    a set of whitespace-separated, ASCII-lowercased words. The earlier line may itself be removed.

    All rows are returned, with ``text`` deduplicated and the columns ``n_lines`` (original count)
    and ``removed_lines`` (0-based) added or replaced. Blank lines are always kept. A null text
    stays null and has zero lines; a text with every line removed becomes empty. Rows with the same
    doc_id are treated as copies of one document and get the same result. Rows with a null doc_id
    cannot be ordered, so their text is unchanged and never causes removals elsewhere.
    """
    threshold = columns.to_threshold_fraction(similarity)
    doc_id = col("doc_id").cast("long")
    texts = documents.select(doc_id, "text").filter("doc_id IS NOT NULL")
    kept_lines = _find_unmatched_lines(
        _get_distinct_lines(texts, threshold), texts, threshold
    )

    # Store the kept line numbers in removed_lines temporarily; the result overwrites that column.
    kept_by_doc = _group_kept_lines(kept_lines, texts).toDF("key", "removed_lines")
    joined = columns.add_findings(documents, kept_by_doc, doc_id)
    return columns.expand_struct(
        joined, _filter_text_lines(col("text"), col("removed_lines"))
    )


def _get_distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute line signatures and deduplicate them, keeping the first location as ``place``."""
    spark = texts.sparkSession
    counts = arrays.sum_over_partitions(
        texts.select("text"), line_search.count_words, line_search.COUNT_SLOTS
    )
    classes = spark.sparkContext.broadcast(line_search.quantise_counts(counts))
    compute_signatures = partial(
        line_search.describe_lines, threshold, classes, HOT_KEY_ROWS.of(spark)
    )
    return stage_table(
        map_batches(texts, compute_signatures, line_search.LINE_SIGNATURES_SCHEMA)
        .groupBy("digest", "size", "bitmap", "prefix", "n_rare")
        .agg(F.min(struct("doc_id", "line_no", "n_worded")).alias("first"))
        .select(
            "*", "first.n_worded", col("first").dropFields("n_worded").alias("place")
        )
        .drop("digest", "first")
    )


def _find_unmatched_lines(
    lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``place`` and ``n_worded`` for the distinct lines that match no earlier line."""
    unmatched = lines.select("place", "n_worded")
    lines = lines.drop("n_worded")
    hot_words = _find_hot_words(lines)
    quota = _FIRST_QUOTA
    results = _run_join_pass(
        _build_within_salt_cells(lines, hot_words, threshold), texts, threshold, quota
    )
    unmatched = (
        results.attach(unmatched)
        .filter("matched IS NOT TRUE")
        .select(unmatched.columns)
    )

    # Later passes only need lines that had a candidate or searched just one salt of a hot word.
    candidate_lines = attach_with_bloom_filter(
        lines, results, "left" if hot_words.n_rows else "inner"
    )
    postings = _build_postings(candidate_lines, hot_words).filter(
        "n_tried IS NOT NULL OR pieces > 1"
    )
    probes = postings.filter(
        f"matched IS NOT TRUE AND (n_tried >= {quota} OR pieces > 1)"
    )
    while (probes := checkpoint(probes.drop("matched", "n_tried"))).count():
        quota *= _QUOTA_GROWTH
        bundles = _build_cross_salt_cells(probes, postings.drop("matched", "n_tried"))
        results = _run_join_pass(bundles, texts, threshold, quota)
        unmatched = (
            results.attach(unmatched)
            .filter("matched IS NOT TRUE")
            .select(unmatched.columns)
        )
        probes = results.attach(probes, "inner").filter(
            f"NOT matched AND n_tried >= {quota}"
        )
    return unmatched


def _find_hot_words(lines: DataFrame) -> Lookup:
    """Return the prefix words with too many postings for one task, and their salt counts."""
    frequent_words = F.slice("prefix", col("n_rare") + 1, size("prefix"))
    salt_counts = _compute_salt_counts(
        lines.select(explode(frequent_words).alias("word")), "pieces"
    )
    return Lookup.build(salt_counts.filter("pieces > 1"), "word")


def _compute_salt_counts(postings: DataFrame, name: str) -> DataFrame:
    n_salts = ceil(count("*") / HOT_KEY_ROWS.of(postings.sparkSession))
    return postings.groupBy("word").agg(n_salts.alias(name))


def _build_postings(lines: DataFrame, hot_words: Lookup) -> DataFrame:
    """Explode lines into one row per prefix word, with the word's salt count in ``pieces``."""
    postings = lines.select("*", posexplode("prefix").alias("position", "word")).drop(
        "prefix"
    )
    return hot_words.attach(postings).fillna(1, ["pieces"])


def _build_within_salt_cells(
    lines: DataFrame, hot_words: Lookup, threshold: Fraction
) -> DataFrame:
    """Build cells where every line probes only its own salt. Rare words skip the salt lookup."""
    unsalted = (
        F.slice("prefix", 1, col("n_rare")) if hot_words.n_rows else col("prefix")
    )
    rows = lines.select(
        *_LINE_COLUMNS, lit(0).alias("position"), unsalted.alias("cells")
    )
    if hot_words.n_rows:
        cell = shiftleft(_hash_salt("pieces"), 32) + col("word")
        frequent_postings = _build_postings(lines, hot_words).filter(
            "position >= n_rare"
        )
        rows = rows.union(
            frequent_postings.select(*_LINE_COLUMNS, "position", array(cell))
        )
    (n_postings,) = lines.agg(F.sum(col("size") * float(1 - threshold) + 1)).first()
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil((n_postings or 0) / _BUCKET_POSTINGS), 8 * n_partitions)
    return _bundle_by_bucket(rows.withColumn("asks", lit(True)), n_buckets)


def _bundle_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return map_batches(
        rows,
        partial(line_search.bundle_postings, n_buckets),
        line_search.BUNDLES_SCHEMA,
    )


def _build_cross_salt_cells(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Build a cell for every combination of a word's probe-side and index-side salts."""
    probe_salt_counts = Lookup.build(_compute_salt_counts(probes, "shares"), "word")

    def assign_cells(
        rows: DataFrame, is_probe: bool, index_salt: Column, probe_salt: Column
    ) -> DataFrame:
        salted = probe_salt_counts.attach(rows, "inner").select(
            "*", index_salt.alias("i"), probe_salt.alias("j")
        )
        cells = array(xxhash64("word", "i", "j")).alias("cells")
        return salted.select(
            *_LINE_COLUMNS, "position", cells, lit(is_probe).alias("asks")
        )

    probe_side = assign_cells(
        probes, True, columns.explode_range("pieces"), _hash_salt("shares")
    )
    index_side = assign_cells(
        postings, False, _hash_salt("pieces"), columns.explode_range("shares")
    )
    return _bundle_by_bucket(probe_side.union(index_side), _OWN_BUCKETS)


def _hash_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("place"), salt_count_col)


def _run_join_pass(
    bundles: DataFrame, texts: DataFrame, threshold: Fraction, quota: int
) -> Lookup:
    """Find and verify up to ``quota`` earlier candidates per probe line.

    Each probe line with any candidate gets ``n_tried`` (the number of earlier lines verified) and
    ``matched`` (whether any of them matched).
    """
    search = partial(line_search.find_candidates, threshold, quota)
    earlier = struct(
        col("earlier_id").alias("doc_id"), col("earlier_no").alias("line_no")
    )
    candidates = (
        bundles.repartition("bucket")
        .sortWithinPartitions("bucket")
        .transform(map_batches, search, line_search.CANDIDATES_SCHEMA)
        .groupBy(
            struct("doc_id", "line_no").alias("place"),
            when(isnotnull("earlier_id"), earlier).alias("earlier"),
        )
        .agg(F.min("distance").alias("distance"))
    )
    order = [isnull("earlier"), "distance", "earlier"]
    top_candidates = checkpoint(
        top_per_group(candidates, ["place"], order, quota).select("place", "earlier")
    )
    verified = _verify_pairs(
        top_candidates.filter("earlier IS NOT NULL"), texts, threshold
    )
    unpaired = top_candidates.filter("earlier IS NULL").select("place", lit(None))
    aggregations = bool_or("matches").alias("matched"), count("matches").alias(
        "n_tried"
    )
    return Lookup.build(
        verified.union(unpaired).groupBy("place").agg(*aggregations), "place"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify each pair on its actual words, without shuffling unreferenced documents."""
    locations = pairs.select(inline(array("place", "earlier")))
    line_numbers_by_doc = locations.groupBy("doc_id").agg(
        collect_set("line_no").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform("numbers", lambda n: struct(n, get(lines, n)))

    selected_lines = inline(columns.let(split("text", "\n"), select_lines)).alias(
        "line_no", "line"
    )
    lines = checkpoint(
        attach_with_bloom_filter(
            texts, Lookup.build(line_numbers_by_doc, "doc_id"), "inner"
        )
        .select("doc_id", selected_lines)
        .distinct()
        .select(struct("doc_id", "line_no").alias("place"), col("line").cast("binary"))
    )

    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return line_search.are_similar(threshold, left, right)

    joined = balanced_join(pairs, lines.toDF("earlier", "other"), "earlier").join(
        lines, "place"
    )
    are_similar_udf = make_arrow_udf(texts.sparkSession, are_similar, "boolean")
    return joined.select("place", are_similar_udf("line", "other").alias("matches"))


def _group_kept_lines(kept_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect kept line numbers per document, omitting documents that keep every non-blank line."""
    return (
        kept_lines.select("place.*", "n_worded")
        .unionByName(texts.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list("line_no").alias("numbers"),
            F.max("n_worded").alias("n_worded"),
        )
        .filter("size(numbers) IS DISTINCT FROM n_worded")
        .drop("n_worded")
    )


def _filter_text_lines(text: Column, kept_indices: Column) -> Column:
    """Remove non-blank lines not listed in ``kept_indices``. If it is null, keep all lines."""
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1

    def build_result(output_text: Column, removed: Column) -> Column:
        return struct(
            output_text.alias("text"),
            zeroifnull(n_lines).cast("long").alias("n_lines"),
            removed.alias("removed_lines"),
        )

    def filter_lines(lines: Column) -> Column:
        indices = transform(lines, lambda _, n: n)

        def drop_lines(removed: Column) -> Column:
            remaining = transform(array_except(indices, removed), lambda n: lines[n])
            return build_result(array_join(remaining, "\n"), removed)

        to_remove = F.filter(
            array_except(indices, kept_indices),
            lambda n: lines[n].rlike(columns.WORD_PATTERN),
        )
        return columns.let(to_remove, drop_lines)

    unchanged = when(
        isnull(kept_indices) | isnull(text),
        build_result(text, array().cast("array<int>")),
    )
    return unchanged.otherwise(columns.let(split(text, "\n"), filter_lines))
