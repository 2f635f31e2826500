"""Logistic regression fitted for interpretable coefficients rather than for prediction."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from songlab.models.encoding import (
    class_label,
    count_genres,
    learn_scales,
    standardise_columns,
)
from songlab.session import task_count
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df

L2_PENALTY = 0.05

# A genre contributes to the objective in proportion to its share of the tracks, so the tolerance is
# scaled by the smallest share. The objective is convex and converges well before MAX_ITERATIONS.
TOLERANCE = 1e-5
MAX_ITERATIONS = 1_000


def fit_genre_coefficients(
    tracks: DataFrame, features: Sequence[str], l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a multinomial logistic regression to convergence on standardised features.

    Returns (genre, feature, coefficient) rows, including an 'intercept' row for each genre.
    """
    spark = tracks.sparkSession
    tracks = checkpoint(tracks.select("genre", *features))
    genre_counts = count_genres(tracks)
    n_tracks = sum(genre_counts.values())
    coefficient_matrix = np.zeros((len(genre_counts), len(features) + 1))
    if len(genre_counts) > 1:
        feature_vector = array_to_vector(
            array(*standardise_columns(learn_scales(tracks, features)))
        )
        training_data = tracks.select(
            feature_vector.alias("features"), class_label(list(genre_counts))
        )
        model = LogisticRegression(
            family="multinomial",
            regParam=l2_penalty,
            standardization=False,
            tol=TOLERANCE * min(genre_counts.values()) / n_tracks,
            maxIter=MAX_ITERATIONS,
        ).fit(training_data.coalesce(task_count(n_tracks)))
        coefficient_matrix[:, :-1] = model.coefficientMatrix.toArray()
        coefficient_matrix[:, -1] = model.interceptVector.toArray()
    rows = [
        (genre, feature, coefficient)
        for genre, coefficients in zip(genre_counts, coefficient_matrix.tolist())
        for feature, coefficient in zip([*features, "intercept"], coefficients)
    ]
    return create_local_df(
        spark, rows, "genre string, feature string, coefficient double"
    )
