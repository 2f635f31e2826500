"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage is a function of (spark, docs, data_dir), where docs is the previous stage's output.
The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Rows with null
or empty text pass through the four cleaning stages but contribute nothing to the mix. Columns
outside the ``documents`` schema are preserved. See each stage's operator for tie-breaking and
duplicate row handling.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from songlab.llm import (
    columns,
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    queries,
    toxicity,
)
from songlab.session import start_session
from songlab.sources.resume import ResumableFolder
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import OutputFolder, read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the ``labels`` table."""
    return toxicity.drop_toxic(docs, queries.learn_toxic_lexicon(spark, data_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents that lose all their words."""
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", columns.pack_row())
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(
        is_unchanged | col("text").rlike(columns.WORD_PATTERN)
    )
    return columns.unpack_row(filtered_df.withColumn("row", updated_row))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, with up to 3 copies per document, indexed by ``copy``."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training mix.

    Each stage writes a ``documents`` table for the next stage to read, in a directory named after
    the stage under ``output`` (scratch space by default). On restart, the job resumes after the
    last completed stage.
    """
    job = ResumableFolder(
        spark, output or scratch_folder(spark, "corpus"), data=data_dir
    )

    def write_stage_output(stage_fn, docs: DataFrame, stage_dir: str) -> None:
        OutputFolder(spark, stage_dir).write(
            "documents", stage_fn(spark, docs, data_dir)
        )

    docs = queries.load(spark, data_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = job.stage(stage_name, partial(write_stage_output, stage_fn, docs))
        docs = read_table(spark, table_path(stage_dir, "documents"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the stages' tables")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data_dir, arguments.output)
