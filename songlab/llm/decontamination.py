"""Detect and remove benchmark contamination in training documents, using only built-in functions.

Each word window (n-gram) of a document is hashed and joined against the benchmark's window hashes,
which are broadcast if their measured size allows. Only the few hits are shuffled. They are then
verified word for word against the document, so a hash collision cannot cause a removal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from songlab.errors import InvalidInputError
from songlab.llm import columns
from songlab.operators.joins import Lookup

WINDOW_WORDS = 10

# Word characters are ASCII letters and digits, plus all non-ASCII characters.
_WORD_CHARS = r"\p{Alnum}\P{ASCII}"
WORD_PATTERN = f"[{_WORD_CHARS}]+"

# Long texts are scanned in blocks of this many windows, limiting how many rows copy their words.
_WINDOWS_PER_BLOCK = 512


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``hit_words`` and ``item_ids`` to every row, replacing any columns with those names.

    A window is ``window_words`` consecutive words of a benchmark item (item_id, text), with A-Z
    lowercased; a shorter item forms a single window. ``hit_words`` lists the 1-based positions of
    the document's words covered by any matching window, and ``item_ids`` the items those windows
    come from. Both arrays are sorted and never null.

    Texts that are null or have no words never match, on either side. Duplicate items count once.
    An item with a null id still matches but is omitted from ``item_ids``. Each document row is
    checked against its own text, even if its doc_id is null or duplicated.
    """
    if window_words < 1:
        raise InvalidInputError(f"a window needs at least one word, not {window_words}")
    windows = Lookup.build(_windows(benchmark, window_words), "hash")
    hashes = Lookup.build(windows.table.select("hash").distinct(), "hash")
    lengths = sorted(
        length for (length,) in windows.table.select("length").distinct().collect()
    )

    join_key = xxhash64("doc_id", "text")
    hits_df = hashes.attach(
        _hash_windows(documents.select(join_key.alias("key"), "text"), lengths), "inner"
    )
    hit = struct("start", "length", "words", "item_ids")
    # Store the unverified hits in ``hit_words`` so that the verified result overwrites them.
    candidates_df = (
        windows.attach(hits_df, "inner")
        .groupBy("key")
        .agg(collect_set(hit).alias("hit_words"))
    )
    marked_df = columns.add_findings(documents, candidates_df, join_key)
    return columns.expand_struct(
        marked_df, columns.let(_verify_hits(col("hit_words")), _summarise_hits)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and return the rest unchanged."""
    packed_df = documents.select("doc_id", "text", columns.pack_row())
    marked_df = mark_contamination(packed_df, benchmark, window_words)
    return columns.unpack_row(marked_df.filter(size("hit_words") == 0))


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from the text, keeping all rows."""

    def join_clean_tokens(tokens: Column) -> Column:
        clean_positions = array_except(
            columns.sequence_from_one(size(tokens)), "hit_words"
        )
        return array_join(
            transform(clean_positions, lambda pos: element_at(tokens, pos)), ""
        )

    prefix = regexp_extract("text", f"^[^{_WORD_CHARS}]*", 0)
    tokens = columns.extract_words(col("text"), f"{WORD_PATTERN}[^{_WORD_CHARS}]*")
    text = when(
        size("hit_words") > 0, concat(prefix, columns.let(tokens, join_clean_tokens))
    )
    row = col("row").withField("text", text.otherwise(col("text")))
    packed_df = documents.select("doc_id", "text", columns.pack_row())
    marked_df = mark_contamination(packed_df, benchmark, window_words)
    return columns.unpack_row(marked_df.withColumn("row", row))


def _words() -> Column:
    return columns.extract_words(
        columns.ascii_lower(columns.text_or_empty()), WORD_PATTERN
    )


def _window_starts(words: Column, length: Column) -> Column:
    return columns.sequence_from_one(size(words) - length + 1)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark window with its hash, length and item ids."""

    def extract_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))
        return transform(
            _window_starts(words, length), lambda start: F.slice(words, start, length)
        )

    return (
        benchmark.select(
            "item_id", explode(columns.let(_words(), extract_windows)).alias("words")
        )
        .filter(size("words") > 0)
        .groupBy(
            xxhash64("words").alias("hash"),
            size("words").alias("length"),
            array_join("words", " ").alias("words"),
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _hash_windows(texts_df: DataFrame, lengths: list[int]) -> DataFrame:
    """Hash every word window of the given lengths.

    Higher-order array functions are interpreted, whereas these generators and the hash use codegen.
    Hashing a window's words as separate arguments gives the same result as hashing the array.
    """
    words = col("words")
    block = col("block")
    max_length = max(lengths, default=1)
    offsets = sequence(lit(0), size(words), lit(_WINDOWS_PER_BLOCK))
    block_words = F.slice(
        words, col("offset") + 1, _WINDOWS_PER_BLOCK + col("length") - 1
    )
    window = [
        when(col("length") > n, get(block, col("i") + n - 1)) for n in range(max_length)
    ]
    start = (col("offset") + col("i")).alias("start")
    return (
        texts_df.select("key", explode(array(_words())).alias("words"))
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .withColumn("offset", explode(offsets))
        .select("key", "length", "offset", explode(array(block_words)).alias("block"))
        .withColumn("i", explode(_window_starts(block, col("length"))))
        .select("key", start, xxhash64(*window).alias("hash"))
    )


def _verify_hits(hits: Column) -> Column:
    def filter_exact_matches(words: Column) -> Column:
        return F.filter(
            hits,
            lambda hit: array_join(F.slice(words, hit.start, hit.length), " ")
            == hit.words,
        )

    return when(isnull(hits), array()).otherwise(
        columns.let(_words(), filter_exact_matches)
    )


def _summarise_hits(hits: Column) -> Column:
    spans = transform(hits, lambda hit: sequence(hit.start, hit.start + hit.length - 1))
    return struct(
        sort_array(array_distinct(flatten(spans))).alias("hit_words"),
        sort_array(array_distinct(flatten(hits.item_ids))).alias("item_ids"),
    )
