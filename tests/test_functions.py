"""Test column expressions and column operations on hand-picked values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import StructType

from songlab.functions import lists, text, values
from songlab.operators.cleaning import prepare_songs
from songlab.operators.columns import cast_numeric, reshape
from songlab.sources.tables import create_local_df
from tests.catalogs import INF, NAN, to_arrow_table, song
from tests.checks import assert_same_rows


def evaluate(spark, data_type: str, inputs: list, expression) -> list:
    df = create_local_df(spark, [[value] for value in inputs], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_finite_mean_skips_null_and_non_finite_values(spark):
    inputs = [
        [1.0, 2.0],
        [1.0, None, 5.0],
        [NAN, 4.0],
        [INF, -INF, 7.0],
        [-INF],
        [],
        None,
    ]
    means = evaluate(spark, "array<double>", inputs, lists.finite_mean("x"))
    assert means == [1.5, 3.0, 4.0, 7.0, None, None, None]
    is_invalid = evaluate(
        spark, "array<double>", inputs, lists.has_null_or_non_finite("x")
    )
    assert is_invalid == [False, True, True, True, True, False, True]


def test_argmax_returns_first_index_on_ties(spark):
    inputs = [[0.1, 0.4, 0.4], [0.5, 0.5], []]
    assert evaluate(spark, "array<double>", inputs, lists.argmax("x")) == [1, 0, None]


@pytest.mark.parametrize(
    ("kind", "missing", "present"),
    [
        ("string", [None, "", "Nonesuch", "a NULL"], ["null", " ", "none"]),
        ("double", [None, NAN], [0.0, INF]),
        ("long", [None], [0, -1]),
        ("array<string>", [None, []], [[None]]),
    ],
)
def test_detects_missing_values_by_data_type(spark, kind, missing, present):
    is_missing = values.is_missing(StructType.fromDDL(f"x {kind}")["x"])
    actual = evaluate(spark, kind, missing + present, is_missing)
    assert actual == [True] * len(missing) + [False] * len(present)


def test_only_plain_decimals_are_parsed(spark):
    inputs = [" 0.5 ", "-1e2", "0,85", "0.91d", "NaN", ".5", "1\n", ""]
    assert evaluate(spark, "string", inputs, text.parse_decimal("x")) == [
        0.5,
        -100.0,
        *[None] * 6,
    ]


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 500_000, timezone.utc)
        for year in (1969, 2024)
    ]
    dates = evaluate(spark, "timestamp", timestamps, values.to_utc_date("x"))
    assert dates == [date(1969, 12, 31), date(2024, 12, 31)]


def test_prepare_songs_computes_derived_columns(spark):
    songs = [
        song("plain"),
        song("silent", segments_start=[], mode=0, key=11),
        song("instant", duration=0.0, key=12),
        song("no beats", beats_start=[]),
        song("no tempo", tempo=NAN),
    ]
    prepared = prepare_songs(spark.createDataFrame(to_arrow_table("songs", songs)))
    columns = [
        "track_id",
        "density",
        "fadedness",
        "variability",
        "tonality",
        "avg_bars_start",
    ]
    expected = [
        ("plain", 0.1, 3.0, 2, "SOL maj", 2.0),
        ("silent", 0.0, 3.0, 2, "SI min", 2.0),
        ("instant", None, -37.0, 2, None, 2.0),
    ]
    assert_same_rows(prepared.select(columns), expected)


def test_casts_numeric_strings_and_rejects_unknown_columns(spark):
    df = create_local_df(spark, [("1.5", 1), ("n/a", 2)], "x string, y int")
    assert_same_rows(cast_numeric(df, ["x", "y"]), [(1.5, 1.0), (None, 2.0)])
    assert reshape(df, drop=["x"], rename={"y": "label"}).columns == ["label"]
    with pytest.raises(ValueError, match=r"missing columns \['z'\]"):
        reshape(df, drop=["z"])
