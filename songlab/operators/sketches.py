"""Approximate counts. Each task shuffles a small sketch instead of its distinct values."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, desc, explode, lit, pmod
from pyspark.sql.types import ArrayType

from songlab.operators.ranking import top_n_rows
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df

# Values are hashed into buckets whose distinct counts can be summed, so tasks merge only small
# sketches regardless of scan size. Per-bucket standard errors average out to under 1% in the sum.
DISTINCT_BUCKETS = 64
BUCKET_RSD = 0.05

# With this many counters, each item's count error is less than 0.0001 of the total item count.
TRACKED_ITEMS = 10_000


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, exact n_values and approx_distinct per string or string array column."""
    values = create_local_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value string",
    )
    array_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    ]
    string_cols = [name for name in columns if name not in array_cols]
    if string_cols:
        values = values.union(df.unpivot([], string_cols, "column_name", "value"))
    for name in array_cols:
        values = values.union(df.select(lit(name), explode(name)))
    bucket = pmod(F.hash("value"), lit(DISTINCT_BUCKETS))
    estimate = approx_count_distinct("value", BUCKET_RSD).alias("estimate")
    return (
        values.groupBy("column_name", bucket)
        .agg(count("value").alias("n_values"), estimate)
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("estimate").alias("approx_distinct"),
        )
    )


def frequent_items(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent items in string arrays: rank, item, approx_count, n_total.

    Each task keeps a Misra-Gries summary with ``max(TRACKED_ITEMS, k)`` counters. Summaries are
    merged by summing counts, and each retains ``k`` candidates even if the distribution is uniform.
    """
    capacity = max(TRACKED_ITEMS, k)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pd.DataFrame({"n": [], "missed": []}, dtype="int64")
        n_items = 0
        error_bound = 0
        for batch in batches:
            items, counts = batch[0].flatten().drop_null().value_counts().flatten()
            batch_counts = pd.Series(counts.to_numpy(), items.to_pandas())
            updated_counts = summary["n"].add(batch_counts, fill_value=0)
            summary = pd.DataFrame(
                {"n": updated_counts, "missed": summary["missed"]}
            ).fillna(error_bound)
            n_items += batch_counts.sum()
            if len(summary) > capacity:
                upper_bounds = (summary["n"] + summary["missed"]).nlargest(capacity + 1)
                summary = summary.loc[upper_bounds.index[:capacity]]
                error_bound = upper_bounds.iloc[capacity]
        # A sentinel row with a null item holds the exact total.
        items = [*summary.index, None]
        counts = [*summary["n"].astype("int64"), n_items]
        yield pa.record_batch({"item": pa.array(items, pa.string()), "n": counts})

    summaries = df.select(column).mapInArrow(summarise_partition, "item string, n long")
    merged = checkpoint(summaries.groupBy("item").agg(F.sum("n").alias("approx_count")))
    n_total = merged.where("item IS NULL").select("approx_count").scalar()
    ranked = top_n_rows(merged.dropna(), [desc("approx_count"), "item"], k, "rank")
    return ranked.withColumn("n_total", n_total)
