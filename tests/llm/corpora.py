"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from songlab.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE",
    "É é",
    "é É",
    "𝄞 \x00 a\xa0b",
    "x" * 5_000,
]

# Names that the operators use for output or temporary columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "row key kept score size copy target hit_words item_ids removed_lines n_lines n_words licenses "
    "secrets origin host component_id _hash _salt _text words hash label a.b"
).split()

INSULTS = ("nincompoop", "dunderhead", "numbskull", "dolt")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 2_000) -> str:
    """Generate synthetic words with a skewed distribution: a few are common and most are rare."""
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[i : i + 1] = rng.choice(
            [[new_word], [words[i], new_word], [] if words[1:] else [new_word]]
        )
    return " ".join(words)


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for insult in rng.sample(INSULTS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples or from a mapping of IDs to texts."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *output_columns: str
) -> None:
    """Assert that each conflicting column appears once and only `output_columns` are overwritten."""
    actual = result_df.toArrow()
    assert actual.num_rows and len(set(actual.column_names)) == actual.num_columns
    for name in CONFLICTING_COLUMNS:
        assert (actual[name].to_pylist() == ["mine"] * actual.num_rows) == (
            name not in output_columns
        )


def write(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to a data directory as Parquet. Omitted tables are written empty."""
    string_type, long_type = pa.string(), pa.int64()
    schemas = {
        "documents": dict(
            doc_id=long_type,
            text=string_type,
            lang=string_type,
            source=string_type,
            n_chars=long_type,
        ),
        "labels": dict(doc_id=long_type, quality=pa.int32(), toxic=pa.int32()),
        "benchmark": dict(item_id=long_type, text=string_type),
        "pages": dict(page_id=long_type, url=string_type, html=string_type),
    }
    for name, fields in schemas.items():
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        arrow_table = pa.Table.from_pylist(records, pa.schema(fields))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
