"""Parse external label files: a header followed by tab-separated track_id, genre and confidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, monotonically_increasing_id, size, split

from songlab.functions.text import empty_as_null, parse_decimal
from songlab.operators.ranking import with_row_number

FIELD_COUNT = 3
HEADER_LINE = 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as file_name, line_no and line, numbering lines from 1 across file splits."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("part_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    numbered_df = with_row_number(
        lines_df, ["file_name"], ["part_start", "read_order"], "lines_before"
    )
    return numbered_df.select(
        "file_name", (col("lines_before") + 1).alias("line_no"), "line"
    )


def parse_label_fields(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into raw track_id, genre and confidence strings."""
    fields = col("fields")
    return (
        _split_lines(lines_df)
        .filter(size(fields) == FIELD_COUNT)
        .select(
            "file_name",
            "line_no",
            get(fields, 0).alias("track_id"),
            get(fields, 1).alias("genre"),
            get(fields, 2).alias("confidence"),
        )
    )


def parse_typed_labels(lines_df: DataFrame) -> DataFrame:
    """Parse labels, converting empty fields to null and confidence to a number or null."""
    return parse_label_fields(lines_df).withColumns(
        {
            "track_id": empty_as_null("track_id"),
            "genre": empty_as_null("genre"),
            "confidence": parse_decimal("confidence"),
        }
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines with the wrong number of fields, adding the count as n_fields."""
    counts_df = _split_lines(lines_df).select(
        *lines_df.columns, size("fields").alias("n_fields")
    )
    return counts_df.filter(col("n_fields") != FIELD_COUNT)


def _split_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") > HEADER_LINE).withColumn(
        "fields", split("line", "\t")
    )
