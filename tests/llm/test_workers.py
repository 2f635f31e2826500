"""Test size limits on the Arrow batches passed to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lpad

from songlab.llm import workers

ROW_BYTES, N_ROWS = 100_000, 300


@pytest.fixture
def wide_rows(spark):
    spark.conf.unset(workers.BATCH_BYTES_CONF)
    yield spark.range(0, N_ROWS, 1, 1).select(lpad("id", ROW_BYTES, "x").alias("text"))
    spark.conf.unset(workers.BATCH_BYTES_CONF)


def batch_lengths(df) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    return [n for (n,) in workers.map_batches(df, count_rows, "n long").collect()]


def test_batches_respect_byte_limit_and_preserve_row_count(wide_rows):
    lengths = batch_lengths(wide_rows)
    assert sum(lengths) == N_ROWS
    assert (max(lengths) - 1) * ROW_BYTES <= workers.BATCH_BYTES


def test_arrow_udf_batches_respect_byte_limit(spark, wide_rows):
    def batch_length(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    length_col = workers.make_arrow_udf(spark, batch_length, "long")("text")
    lengths = [n for (n,) in wide_rows.select(length_col).collect()]
    assert len(lengths) == N_ROWS
    assert (max(lengths) - 1) * ROW_BYTES <= workers.BATCH_BYTES


def test_rows_exceeding_user_configured_limit_are_batched_individually(
    spark, wide_rows
):
    spark.conf.set(workers.BATCH_BYTES_CONF, ROW_BYTES // 2)
    assert batch_lengths(wide_rows) == [1] * N_ROWS
