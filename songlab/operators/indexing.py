"""Index string columns by descending frequency.

The indices match Spark ML's ``StringIndexer``. That class holds every distinct value in one
process, which does not scale to columns such as title and track_id; here the mapping is a DataFrame.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
)

from songlab.operators.joins import Lookup
from songlab.operators.ranking import with_row_number
from songlab.session import run_concurrently
from songlab.sources.tables import stage_table

UNSEEN_POLICIES = ("keep", "skip", "error")


def learn_indices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, value, n and a zero-based value_index per column and non-null value."""
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    return with_row_number(
        value_counts_df, ["column_name"], [desc("n"), "value"], "value_index"
    )


def apply_indices(
    df: DataFrame, indices: DataFrame, columns: Sequence[str], unseen: str = "keep"
) -> DataFrame:
    """Add ``<column>_index`` for each column, and n_unseen.

    With ``unseen="keep"``, null and unseen values get the column's highest index plus one;
    'skip' drops the row and 'error' fails the job. Each column is joined separately, so
    low-cardinality columns avoid a shuffle regardless of the size of the others.
    """
    if unseen not in UNSEEN_POLICIES:
        raise ValueError(f"unseen must be one of {UNSEEN_POLICIES}, not {unseen!r}")
    staged_df = stage_table(indices.select("column_name", "value", "value_index"))

    def build_lookup(name: str) -> Lookup:
        column_indices_df = staged_df.filter(col("column_name") == name).drop(
            "column_name"
        )
        return Lookup.measure(column_indices_df.toDF(name, f"{name}_index"), name)

    lookups = run_concurrently(
        df.sparkSession, [partial(build_lookup, name) for name in columns]
    )
    indexed_df = df
    for lookup in lookups:
        indexed_df = lookup.attach(indexed_df, keys=df)
    cardinalities = {f"{lookup.on}_index": lookup.n_rows for lookup in lookups}
    n_unseen = len(cardinalities) - size(array_compact(array(*cardinalities)))
    indexed_df = indexed_df.select(
        *df.columns, *cardinalities, n_unseen.alias("n_unseen")
    ).fillna(cardinalities)

    all_seen = col("n_unseen") == 0
    if unseen == "skip":
        return indexed_df.filter(all_seen)
    if unseen == "error":
        error_message = concat(lit("unseen value in "), to_json(struct(*columns)))
        return indexed_df.filter(isnull(assert_true(all_seen, error_message)))
    return indexed_df
