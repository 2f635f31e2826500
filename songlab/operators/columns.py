"""Validated column operations. Spark's ``drop`` and renames silently ignore misspelt names."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from songlab.errors import InvalidInputError


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InvalidInputError`` listing any required columns that are missing."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise InvalidInputError(f"missing columns {missing_cols}; found {df.columns}")


def reshape(
    df: DataFrame, *, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns; every name given must exist."""
    rename = dict(rename or {})
    require_columns(df, [*drop, *rename])
    projected_df = df.drop(*drop)
    return projected_df.toDF(*[rename.get(name, name) for name in projected_df.columns])


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns, including numeric strings, to double; malformed strings become null."""
    require_columns(df, columns)
    return df.withColumns({name: col(name).try_cast("double") for name in columns})
