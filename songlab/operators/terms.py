"""Build documents, vocabularies and TF-IDF weights from artist terms.

A document is a row with ``terms``, a sorted array with no null elements. Sorting makes songs with
the same terms compare equal, and makes duplicate terms adjacent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from songlab.functions.music import leading_terms
from songlab.operators.joins import Lookup
from songlab.operators.ranking import with_row_number
from songlab.session import min_partition_count


def to_document(terms: Column | str) -> Column:
    """Sort a term array and drop null elements. A null array becomes an empty document."""
    return coalesce(sort_array(array_compact(terms)), array()).alias("terms")


def leading_terms_document() -> Column:
    """Return a song's leading terms as a document."""
    return to_document(leading_terms())


def build_leading_term_documents(songs: DataFrame, key: str = "track_id") -> DataFrame:
    """Build one document per key from the song's leading terms."""
    return songs.select(key, leading_terms_document()).dropDuplicates([key])


def build_full_documents(songs: DataFrame, key: str = "track_id") -> DataFrame:
    """Build one document per key from all of the song's terms."""
    return songs.select(key, to_document("artist_terms")).dropDuplicates([key])


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents and count their ``copies``. Songs by the same artist share terms."""
    return documents.groupBy("terms").agg(count("*").alias("copies"))


def compute_term_totals(documents: DataFrame) -> DataFrame:
    """Compute n_occurrences and document frequency (df) per term, weighted by any ``copies``.

    The result includes a sentinel row with a null term. It is counted once per document, so its df
    gives the total number of documents without a separate pass.
    """
    copies = col("copies") if "copies" in documents.columns else lit(1)
    terms_with_sentinel = concat(array(lit(None).cast("string")), "terms")
    is_duplicate = col("term") == get("items", col("position") - 1)
    return (
        documents.select(terms_with_sentinel.alias("items"), copies.alias("copies"))
        .select("*", posexplode("items").alias("position", "term"))
        .groupBy("term")
        .agg(
            F.sum("copies").alias("n_occurrences"),
            F.sum(when(is_duplicate, 0).otherwise(col("copies"))).alias("df"),
        )
    )


def with_idf(totals: DataFrame) -> DataFrame:
    """Add smoothed IDF to the output of ``compute_term_totals`` and drop the sentinel row."""
    n_documents = totals.filter(isnull("term")).select("df").scalar()
    idf = ln((n_documents + 1) / (col("df") + 1))
    return totals.filter(isnotnull("term")).withColumn("idf", idf)


def vocabulary(documents: DataFrame, vocab_size: int | None = None) -> DataFrame:
    """Build a vocabulary with term, zero-based term_id, n_occurrences, df and idf.

    If ``vocab_size`` is set, keep only that many of the most frequent terms. All terms are numbered
    and then filtered, because a sort with such a large limit would send nearly all to one task.
    """
    order_by = [isnull("term"), desc("n_occurrences"), "term"]
    indexed_terms = with_idf(
        with_row_number(compute_term_totals(documents), [], order_by, "term_id")
    )
    selected_terms = (
        indexed_terms
        if vocab_size is None
        else indexed_terms.filter(col("term_id") < vocab_size)
    )
    return selected_terms.select(
        "term", col("term_id").cast("int"), "n_occurrences", "df", "idf"
    )


def fit_vocabulary(documents: DataFrame, vocab_size: int | None = None) -> Lookup:
    """Build a vocabulary lookup of term, term_id and idf for joining to documents."""
    return Lookup.build(
        vocabulary(documents, vocab_size).select("term", "term_id", "idf"), "term"
    )


def compute_term_weights(
    documents: DataFrame, vocab: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Return keys, term, tf and tfidf for each distinct vocabulary term in each document."""
    return _compute_tfidf(documents, vocab, keys, "inner").select(
        *keys, "term", "tf", "tfidf"
    )


def build_term_vectors(
    documents: DataFrame, vocab: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Build one sparse TF-IDF vector per document: keys, ascending term_ids and their weights."""
    entry = when(isnotnull("term_id"), struct("term_id", "tfidf"))
    return (
        _compute_tfidf(documents, vocab, keys, "left")
        .groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *keys,
            col("entries.term_id").alias("term_ids"),
            col("entries.tfidf").alias("weights"),
        )
    )


def _compute_tfidf(
    documents: DataFrame, vocab: Lookup, keys: Sequence[str], how: str
) -> DataFrame:
    term_counts = (
        _repartition_by_term_count(documents, keys)
        .select(*keys, explode_outer("terms").alias("term"))
        .groupBy(*keys, "term")
        .agg(count("*").cast("int").alias("tf"))
    )
    return vocab.attach(term_counts, how).withColumn("tfidf", col("tf") * col("idf"))


def _repartition_by_term_count(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to bound the number of exploded term rows that each task aggregates.

    Spark sizes partitions by the compressed documents, which are much smaller than those rows.
    """
    (n_rows,) = documents.agg(F.sum(greatest(size("terms"), lit(1)))).first()
    n_partitions = min_partition_count(n_rows or 0)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if n_partitions == 1
        else documents.repartition(max(n_partitions, n_cores), *keys)
    )
