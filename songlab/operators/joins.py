"""Broadcast and salted joins that handle skewed join keys."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from songlab.session import BROADCAST_BYTES, HOT_KEY_ROWS
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df

# Only the hottest keys are salted. Each remaining key produces under 0.1% of the output and goes
# through the same join unsalted.
MAX_SPLIT_KEYS = 1_000
MAX_SALT_BUCKETS = 4_096
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialised once, sized, and broadcast in joins if small enough."""

    table: DataFrame
    on: str
    n_rows: int
    n_bytes: int

    @classmethod
    def build(cls, table: DataFrame, on: str) -> "Lookup":
        """Checkpoint the table and measure its size."""
        return cls.measure(checkpoint(table), on)

    @classmethod
    def measure(cls, table: DataFrame, on: str) -> "Lookup":
        """Count rows and estimate bytes for a table that is cheap to rescan, such as a stored one."""
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in table.schema
        )
        n_rows, n_bytes = table.agg(count("*"), F.sum(lit(row_bytes))).first()
        return cls(table, on, n_rows, n_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def attach(
        self, rows: DataFrame, how: str = "left", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``rows``. See ``balanced_join`` for ``keys``."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.on, how)
        return balanced_join(rows, self.table, self.on, how, keys)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread them across tasks.

    A scan of the join keys finds those that produce the most rows. For each, the larger side (the
    left in a left join) is split into salt buckets and the other is replicated to every bucket.
    Spark's built-in skew handling uses compressed input size, so it misses highly duplicated rows
    and keys with a large fan-out.

    ``keys`` is an optional DataFrame with the same key values as ``left`` that is cheaper to count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    key = coerce_join_key(left, right, on)
    hot_keys = _find_hot_keys(left if keys is None else keys, right, key, how)
    if not hot_keys:
        return left.join(right, on, how)
    hot_keys_df = create_local_df(
        left.sparkSession, hot_keys, "_hash long, _pieces int, _deal_left boolean"
    )
    left = _salt(left, key, hot_keys_df, dealt=col("_deal_left"))
    right = _salt(right, key, hot_keys_df, dealt=~col("_deal_left"))
    return left.join(right, [on, "_salt"], how).drop("_salt")


def coerce_join_key(left: DataFrame, right: DataFrame, on: str) -> Column:
    """Cast the join key to a common type, as equal values of different types hash differently."""
    return col(on).cast(left.select(on).union(right.select(on)).schema[0].dataType)


def merge_with_suffixes(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Inner-join two DataFrames, keeping one join key column and suffixing overlapping columns."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - {on}
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    non_key_cols = [name for name in (*left.columns, *right.columns) if name != on]
    if len(set(non_key_cols)) < len(non_key_cols):
        raise ValueError(
            f"the suffixes {suffixes} leave ambiguous columns: {sorted(non_key_cols)}"
        )
    return balanced_join(left, right, on)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key: Column, how: str
) -> list[tuple[int, int, bool]]:
    """Return each hot key's hash, salt bucket count and whether to split the left side."""
    threshold = HOT_KEY_ROWS.of(left.sparkSession)
    key_hash = xxhash64(key).alias("hash")
    key_hashes_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.filter(isnotnull(key)).select(key_hash, lit(False))
    )
    splittable_counts = ["n_left"] if how == "left" else ["n_left", "n_right"]
    join_cost = greatest(
        col("n_left").cast("double") * col("n_right"), *splittable_counts
    )
    hot_keys = (
        key_hashes_df.groupBy("hash")
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        .withColumn("work", join_cost)
        .filter(col("work") > threshold)
        .orderBy(desc("work"), "hash")
        .take(MAX_SPLIT_KEYS)
    )
    return [
        (
            key.hash,
            min(math.ceil(key.work / threshold), MAX_SALT_BUCKETS),
            how == "left" or key.n_left >= key.n_right,
        )
        for key in hot_keys
    ]


def _salt(
    rows: DataFrame, key: Column, hot_keys_df: DataFrame, dealt: Column
) -> DataFrame:
    # Derive the salt from the row's values and input partition ID. Both are stable across task
    # retries, and the partition ID spreads exact duplicates across buckets.
    salt_bucket = pmod(F.hash(*rows.columns, spark_partition_id()), "_pieces")
    salts = (
        when(isnull("_pieces"), array(lit(0)))
        .when(dealt, array(salt_bucket))
        .otherwise(sequence(lit(0), col("_pieces") - 1))
    )
    return (
        rows.withColumn("_hash", xxhash64(key))
        .join(broadcast(hot_keys_df), "_hash", "left")
        .withColumn("_salts", salts)
        .select(*rows.columns, explode("_salts").alias("_salt"))
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size in Spark's row format, returning an int for fixed-width types."""
    if isinstance(kind, StructType):
        return 2 * _WORD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, AtomicType):
        return _WORD_BYTES
    else:
        raise TypeError(f"cannot measure a column of type {kind.simpleString()}")
    return coalesce(payload_bytes, lit(0)).cast("long") + 2 * _WORD_BYTES
