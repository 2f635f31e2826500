"""Tests that training reuses or skips redundant work without changing the fitted models."""

import re

import numpy as np
import pytest
from pyspark import SparkContext

from songlab import schemas
from songlab.operators.joins import Lookup
from songlab.plans import training
from songlab.sources.storage import checkpoint


@pytest.fixture(scope="module")
def tracks(spark):
    """Return synthetic tracks whose genre is strongly correlated with the artist."""
    numeric_exprs = [
        f"hash(id, '{name}') / 1e9 AS {name}" for name in schemas.NUMERIC_FEATURES
    ]
    tonal_exprs = [
        f"string(pmod(hash(id, '{name}'), 12)) AS {name}"
        for name in schemas.TONAL_COLUMNS
    ]
    tracks_df = spark.range(0, 900, 1, 2).selectExpr(
        "string(id) AS track_id",
        "string(if(id % 7 < 2, pmod(hash(id), 4), id % 4)) AS genre",
        "string(id % 120) AS artist_name",
        "string(id % 240) AS release",
        *numeric_exprs,
        *tonal_exprs,
    )
    return checkpoint(tracks_df)


@pytest.fixture
def twelve_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)


def predictions(classifier, songs_df):
    return classifier.predict(songs_df).select(
        "track_id", "predicted_genre", "probability"
    )


def test_comparison_joins_each_name_lookup_once_for_fitting_and_once_for_scoring(
    spark, tracks, tmp_path, monkeypatch
):
    join_keys, original_attach = [], Lookup.attach

    def attach_spy(lookup, *args, **kwargs):
        join_keys.append(lookup.on)
        return original_attach(lookup, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    assert training.run_comparison(spark, tracks, str(tmp_path)).count() == 8
    assert join_keys.count("artist_name") == join_keys.count("release") == 2
