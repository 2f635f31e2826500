"""Assemble the feature matrix and tune classifiers on it with user-defined parameter grids."""

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when, xxhash64

from songlab.errors import InvalidInputError
from songlab.functions.draws import DEFAULT_SEED, N_FOLDS, assign_fold, assign_split
from songlab.functions.lists import array_literal
from songlab.models import families, search
from songlab.models.classifier import dealt_out
from songlab.models.encoding import as_label
from songlab.models.families import Family, Parameters, Problem
from songlab.operators import labels
from songlab.operators.columns import require_columns
from songlab.plans.features import build_feature_matrix
from songlab.plans.training import load_labelled_tracks
from songlab.session import run_concurrently, task_count
from songlab.sources.storage import cached, checkpoint, scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    Source,
    open_source,
    read_table,
    table_path,
)

# Small models from all four families, for a quick check of which family suits a feature matrix.
BASELINE_FAMILIES = (
    families.Logistic().with_grid(max_iterations=[20], l2_penalty=[0.1, 0.01]),
    families.Perceptron().with_grid(hidden_layers=["12"], max_iterations=[100]),
    families.DecisionTree().with_grid(max_depth=[6], min_leaf_rows=[1]),
    families.RandomForest().with_grid(max_depth=[6], n_trees=[15]),
)

# Maps each 1-based candidate ID to its classifier family and hyperparameters.
Candidates = dict[int, tuple[Family, Parameters]]


def run_assembly(
    spark: SparkSession, labelled: Source, output: str, *, replace: bool = False
) -> DataFrame:
    """Write ``matrix``: track_id, 23 features and a numeric label for each usable track."""
    folder = OutputFolder(spark, output, replace=replace)
    return folder.write("matrix", build_feature_matrix(open_source(spark, labelled)))


def run_tuning(
    spark: SparkSession,
    matrix_path: str,
    output: str,
    grids: Sequence[Family],
    *,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    replace: bool = False,
) -> DataFrame:
    """Cross-validate classifiers of any family on a saved matrix, then refit and test the best.

    Each grid point is a candidate, numbered from 1. All candidates use the same split and folds.
    The one with the highest mean weighted F1 is selected, with ties going to the first.

    Writes and returns ``predictions``: every candidate's out-of-fold predictions and the best
    candidate's test set predictions. Also writes ``report``, with the best hyperparameters and the
    refitted model's train and test scores.
    """
    if folds < 2 or not grids:
        raise InvalidInputError("tuning needs a candidate and at least two folds")
    folder = OutputFolder(spark, output, replace=replace)
    grid_points = [
        (family, parameters) for family in grids for parameters in family.candidates()
    ]
    candidates = dict(enumerate(grid_points, start=1))
    matrix = _with_folds(read_table(spark, matrix_path), folds, seed)
    train_df = matrix.filter("split = 'train'")

    def validate_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return _fit_and_predict(
            candidates,
            train_df.filter(~is_held_out),
            train_df.filter(is_held_out),
            seed,
        )

    parallelism = search.folds_at_once(spark, train_df.count(), folds, grids)
    jobs = [partial(validate_fold, fold) for fold in range(folds)]
    cv_predictions = reduce(DataFrame.union, run_concurrently(spark, jobs, parallelism))
    mean_scores = _compute_mean_scores(cv_predictions)
    best_id = max(
        candidates, key=lambda candidate_id: mean_scores.get(candidate_id, 0.0)
    )

    refit_predictions = _fit_and_predict(
        {best_id: candidates[best_id]}, train_df, matrix, seed
    )
    family, parameters = candidates[best_id]
    model_columns = lit(family.name).alias("model"), lit(json.dumps(parameters)).alias(
        "parameters"
    )
    mean_f1 = array_literal(map(mean_scores.get, candidates), "double")[
        col("candidate") - 1
    ]
    predictions = cv_predictions.union(
        refit_predictions.filter("split = 'test'")
    ).withColumns({"mean_f1": mean_f1, "is_best": col("candidate") == best_id})
    report = _scores(refit_predictions, ["candidate", "split"]).select(
        *model_columns, "*"
    )
    return folder.write_all(predictions=predictions.drop("split"), report=report)[
        "predictions"
    ]


def tune_on_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for five baseline models and test predictions for the best."""
    matrix_dir = scratch_folder(spark, "matrix")
    output = scratch_folder(spark, "tune")
    run_assembly(spark, load_labelled_tracks(spark, data_dir), matrix_dir)
    return run_tuning(
        spark, table_path(matrix_dir, "matrix"), output, BASELINE_FAMILIES
    )


def _with_folds(matrix: DataFrame, folds: int, seed: int) -> DataFrame:
    require_columns(matrix, ["track_id", "features", "label"])
    (max_label,) = matrix.agg(F.max("label")).first()
    split = assign_split("track_id", seed)
    return matrix.select(
        "track_id",
        split.alias("split"),
        when(split == "train", assign_fold("track_id", seed, folds)).alias("fold"),
        as_label(col("label"), max(int(max_label or 0) + 1, 2)),
        array_to_vector("features").alias("numbers"),
    )


def _fit_and_predict(
    candidates: Candidates, train_df: DataFrame, eval_df: DataFrame, seed: int
) -> DataFrame:
    """Fit the scaler and each candidate on ``train_df``, then predict on ``eval_df``.

    If ``train_df`` is empty, every candidate predicts label 0.
    """

    def checkpoint_predictions(candidate_id: int, scored: DataFrame) -> DataFrame:
        output_columns = ["track_id", "split", "fold", "label", "prediction"]
        return checkpoint(
            scored.select(lit(candidate_id).alias("candidate"), *output_columns)
        )

    n_rows = train_df.count()
    if not n_rows:
        fallback_df = eval_df.withColumn("prediction", lit(0.0))
        return reduce(
            DataFrame.union,
            [
                checkpoint_predictions(candidate_id, fallback_df)
                for candidate_id in candidates
            ],
        )
    scaler = StandardScaler(
        withMean=True, inputCol="numbers", outputCol="features"
    ).fit(train_df)
    n_classes = train_df.schema["label"].metadata["ml_attr"]["num_vals"]
    partitioned_df = dealt_out(
        scaler.transform(train_df), xxhash64("track_id"), task_count(n_rows)
    )
    with cached(partitioned_df) as cached_df:
        problem = Problem(cached_df, len(scaler.std), n_classes, seed)
        scaled_eval_df = scaler.transform(eval_df)
        predictions = [
            checkpoint_predictions(
                candidate_id, family.fit(problem, parameters).transform(scaled_eval_df)
            )
            for candidate_id, (family, parameters) in candidates.items()
        ]
    return reduce(DataFrame.union, predictions)


def _scores(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return labels.overall_scores(
        labels.genre_scores(predictions, "label", "prediction", group_by), group_by
    )


def _compute_mean_scores(cv_predictions: DataFrame) -> dict[int, float]:
    """Return each candidate's mean weighted F1, rounded so summation order cannot break ties."""
    by_candidate = _scores(cv_predictions, ["candidate", "fold"]).groupBy("candidate")
    return dict(by_candidate.agg(F.round(avg("weighted_f1"), 12)).collect())
