"""Train, compare and apply genre classifiers.

The jobs read a labelled table: prepared songs with a ``genre`` column, written either by the
labelling job or by ``run_genre_join`` from external labels.
"""

import json
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnotnull, isnull, lit, try_divide

from songlab import schemas
from songlab.functions.draws import DEFAULT_SEED, N_FOLDS, assign_split
from songlab.functions.lists import has_null_or_non_finite
from songlab.models import families, search
from songlab.models.classifier import GenreClassifier, TrainingSet
from songlab.models.coefficients import fit_genre_coefficients
from songlab.models.encoding import FEATURE_COLUMNS, TEXT_FEATURES
from songlab.models.families import Family, Parameters
from songlab.models.rule_tree import fit_rule_tree
from songlab.operators import labels
from songlab.operators.cleaning import prepare_songs
from songlab.operators.columns import cast_numeric, require_columns
from songlab.plans.features import stage_usable_tracks
from songlab.session import run_concurrently
from songlab.sources import storage
from songlab.sources.label_files import parse_label_fields
from songlab.sources.resume import ResumableFolder
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    Source,
    has_success_marker,
    load,
    create_local_df,
    open_source,
    read_table,
    write_scratch_table,
    stage_table,
    table_path,
    write_table,
)

INPUT_COLUMNS = ("track_id", "genre", *FEATURE_COLUMNS)


def run_genre_join(
    spark: SparkSession,
    prepared_path: str,
    genres_path: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Left-join prepared tracks to their unambiguous genre labels and write ``labelled``."""
    folder = OutputFolder(spark, output, replace=replace)
    genres = labels.get_unambiguous_genres(read_table(spark, genres_path))
    labelled = labels.with_genre(read_table(spark, prepared_path), genres, "left")
    return folder.write("labelled", labelled)


def run_training(
    spark: SparkSession,
    labelled: Source,
    output: str,
    family: Family,
    *,
    tune: bool = True,
    folds: int = N_FOLDS,
    key: str = "track_id",
    split_by: str = "track_id",
    seed: int = DEFAULT_SEED,
    replace: bool = False,
) -> DataFrame:
    """Train a classifier using an 80:20 train/test split and evaluate it on both sets.

    With ``tune``, hyperparameters are selected by cross-validation on the training set; otherwise
    the family's defaults are used. Rows with the same ``split_by`` value share a split and a fold.
    Writes ``predictions`` (one row per ``key``), ``report``, ``genre_scores``, ``model`` and, when
    tuning, the ``search`` scores. Returns the predictions.
    """
    folder = OutputFolder(spark, output, replace=replace)
    inputs = select_model_inputs(
        open_source(spark, labelled), [split_by, *family.extra_columns], key
    )
    tracks = _assign_split(inputs, seed, split_by)
    training_set = TrainingSet.of(
        tracks.filter("split = 'train'"), seed, folds, family.extra_columns, split_by
    )
    parameters, extra_tables = family.default, {}
    if tune:
        scores = search.cross_validate(training_set, family)
        parameters = search.best_parameters(scores, family)
        extra_tables["search"] = search.search_summary(spark, scores, family)
    classifier = training_set.fit(family, parameters)
    parameter_columns = {name: lit(value) for name, value in parameters.items() if tune}
    scored = _predict(classifier, tracks, key).withColumns(parameter_columns)
    predictions, _ = run_concurrently(
        spark,
        [
            partial(folder.write, "predictions", scored),
            partial(classifier.save, spark, f"{output}/model"),
        ],
    )
    genre_scores = folder.write("genre_scores", _compute_genre_scores(predictions))
    folder.write_all(
        report=_build_report(genre_scores, family, parameters), **extra_tables
    )
    return predictions


def run_comparison(
    spark: SparkSession, labelled: Source, output: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train all four classifier families on the same split and return this run's metrics.

    Each model's predictions are written to a new directory under ``runs``. The metrics are
    appended to the ``metrics`` table, which retains earlier runs.
    """
    run_id = storage.generate_unique_name()
    folder = OutputFolder(spark, f"{output}/runs/{run_id}")
    tracks = _assign_split(select_model_inputs(open_source(spark, labelled)), seed)
    training_set = TrainingSet.of(tracks.filter("split = 'train'"), seed)

    def evaluate(
        family: Family, shared_set: TrainingSet, encoded: DataFrame
    ) -> DataFrame:
        predictions = folder.write(
            family.name, _predict(shared_set.fit(family), encoded)
        )
        return _build_report(_compute_genre_scores(predictions), family, family.default)

    with training_set.shared() as shared_set, storage.cached(
        training_set.encoder.with_names(tracks)
    ) as encoded:
        encoded.count()
        jobs = [
            partial(evaluate, family, shared_set, encoded)
            for family in families.COMPARED_FAMILIES
        ]
        reports = run_concurrently(spark, jobs)
    run_columns = {"run_id": lit(run_id), "seed": lit(seed).cast("long")}
    metrics = folder.write(
        "metrics", reduce(DataFrame.union, reports).withColumns(run_columns).coalesce(1)
    )
    metrics.write.parquet(table_path(output, "metrics"), mode="append")
    return metrics


def run_grid_search(
    spark: SparkSession,
    labelled_path: str,
    output: str,
    family: Family,
    *,
    folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a resumable, cross-validated grid search for a family on all labelled tracks.

    Each fit's scores are appended to the ``scores`` table immediately, so a restart skips completed
    fits. Writes and returns ``summary``, which adds mean scores and flags the best candidate.
    """
    settings = {"model": family.name, "grid": family.grid, "folds": folds, "seed": seed}
    folder = ResumableFolder(spark, output, labelled=labelled_path, **settings)
    scores_path = table_path(output, "scores")

    def save_scores(scores: list[search.FoldScore]) -> None:
        write_table(
            search.score_table(spark, scores, family),
            f"{scores_path}/fit={uuid.uuid4()}",
        )

    def complete_search(stage_dir: str) -> None:
        fit_paths = [
            f"{scores_path}/{name}" for name in storage.list_names(spark, scores_path)
        ]
        completed_paths = [
            path for path in fit_paths if has_success_marker(spark, path)
        ]
        for path in set(fit_paths) - {
            *completed_paths,
            f"{scores_path}/{storage.REPLACED_FOLDER}",
        }:
            storage.archive_path(spark, path)
        saved_scores = spark.read.schema(search.score_schema(family)).parquet(
            *completed_paths
        )
        training_set = _build_full_training_set(
            read_table(spark, labelled_path), family, seed, folds
        )
        scores = search.cross_validate(
            training_set, family, search.scores_in(saved_scores, family), save_scores
        )
        OutputFolder(spark, stage_dir).write(
            "summary", search.search_summary(spark, scores, family)
        )

    return read_table(
        spark, table_path(folder.stage("result", complete_search), "summary")
    )


def run_fitting(
    spark: SparkSession,
    labelled: Source,
    output: str,
    family: Family,
    *,
    seed: int = DEFAULT_SEED,
    replace: bool = False,
) -> None:
    """Fit a family's default classifier on all labelled tracks and save it as ``model``."""
    folder = OutputFolder(spark, output, replace=replace)
    training_set = _build_full_training_set(open_source(spark, labelled), family, seed)
    training_set.fit(family).save(spark, f"{folder.folder}/model")


def run_scoring(
    spark: SparkSession,
    model_path: str,
    prepared: Source,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Predict a genre for each unlabelled prepared track using a saved classifier.

    Writes ``predictions`` with track_id, predicted_genre and probability.
    """
    folder = OutputFolder(spark, output, replace=replace)
    songs = cast_numeric(open_source(spark, prepared), schemas.NUMERIC_FEATURES)
    if "genre" in songs.columns:
        songs = songs.filter(isnull("genre"))
    scored = GenreClassifier.load(spark, model_path).predict(
        songs.dropDuplicates(["track_id"])
    )
    return folder.write(
        "predictions", scored.select("track_id", "predicted_genre", "probability")
    )


def run_rule_tree(
    spark: SparkSession,
    labelled: Source,
    output: str,
    *,
    max_depth: int = 10,
    min_leaf_rows: int = 25,
    replace: bool = False,
) -> DataFrame:
    """Fit a genre decision tree, treating string features as categorical, and write ``rules``.

    Each row holds one node's track counts and its split condition, expressed with column names and
    the original string values.
    """
    folder = OutputFolder(spark, output, replace=replace)
    tracks = stage_usable_tracks(open_source(spark, labelled))
    rules = fit_rule_tree(
        tracks, schemas.NUMERIC_FEATURES, TEXT_FEATURES, max_depth, min_leaf_rows
    )
    return folder.write("rules", rules)


def select_model_inputs(
    labelled: DataFrame, extra_columns: Sequence[str] = (), key: str = "track_id"
) -> DataFrame:
    """Select the model input columns from rows that have a genre, deduplicated by key."""
    columns = list(dict.fromkeys([key, *INPUT_COLUMNS, *extra_columns]))
    require_columns(labelled, columns)
    tracks = labelled.select(*columns).filter(isnotnull("genre")).dropDuplicates([key])
    return cast_numeric(tracks, schemas.NUMERIC_FEATURES)


def load_labelled_tracks(
    spark: SparkSession, data_dir: str, genres: DataFrame | None = None
) -> DataFrame:
    """Load and prepare the tracks in a data directory, then left-join their genres."""
    genres = load(spark, data_dir, "song_genres") if genres is None else genres
    return labels.with_genre(
        prepare_songs(load(spark, data_dir, "songs")), genres, "left"
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cross-validated decision tree and predict each labelled track's genre."""
    return _train(load_labelled_tracks(spark, data_dir), families.DecisionTree())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cross-validated random forest and predict each labelled track's genre."""
    return _train(load_labelled_tracks(spark, data_dir), families.RandomForest())


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cross-validated logistic regression and predict each labelled track's genre."""
    return _train(load_labelled_tracks(spark, data_dir), families.Logistic())


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cross-validated multilayer perceptron and predict each labelled track's genre."""
    return _train(load_labelled_tracks(spark, data_dir), families.Perceptron())


def train_with_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled track's genre using logistic regression with added term features."""
    return _train(
        load_labelled_tracks(spark, data_dir), families.LogisticWithTerms(), tune=False
    )


def train_on_external_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test a logistic regression on the external labels and return its predictions."""
    genres = labels.get_unambiguous_genres(
        parse_label_fields(load(spark, data_dir, "label_lines"))
    )
    return _train(
        load_labelled_tracks(spark, data_dir, genres), families.Logistic(), tune=False
    )


def held_out_genre_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-genre precision, recall and F1 for logistic regression on the test set."""
    predictions = _train(
        load_labelled_tracks(spark, data_dir), families.Logistic(), tune=False
    )
    scores = _compute_genre_scores(predictions.filter("split = 'test'")).drop("split")
    return scores.withColumns(
        {
            "precision": try_divide("n_correct", "n_predicted"),
            "recall": try_divide("n_correct", "n_true"),
        }
    )


def unseen_artist_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression scores for train/test splits by track and by artist.

    An artist's tracks usually share a genre, so a split by track says little about how the model
    generalises to unseen artists.
    """
    labelled = stage_table(
        load_labelled_tracks(spark, data_dir).select(*INPUT_COLUMNS, "artist_id")
    )

    def evaluate(split_by: str) -> DataFrame:
        output = scratch_folder(spark, "train")
        run_training(
            spark, labelled, output, families.Logistic(), tune=False, split_by=split_by
        )
        report = read_table(spark, table_path(output, "report")).drop(
            "model", "parameters"
        )
        return report.select(lit(split_by).alias("split_by"), "*")

    jobs = [partial(evaluate, split_by) for split_by in ("track_id", "artist_id")]
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a random forest fitted on all labelled tracks."""
    family = families.RandomForest()
    forest = _build_full_training_set(
        load_labelled_tracks(spark, data_dir), family, DEFAULT_SEED
    ).fit(family)
    rows = [(rank, *entry) for rank, entry in enumerate(forest.importances(), start=1)]
    return create_local_df(spark, rows, "rank int, feature string, importance double")


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all usable tracks and return each node's split and track counts."""
    return run_rule_tree(
        spark, load_labelled_tracks(spark, data_dir), scratch_folder(spark, "rules")
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted F1 for all four classifier families on the same split."""
    output = scratch_folder(spark, "compare")
    metrics = run_comparison(spark, load_labelled_tracks(spark, data_dir), output)
    return metrics.drop("parameters", "run_id", "seed")


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold grid search scores for logistic regression, flagging the best candidate."""
    path = write_scratch_table(
        load_labelled_tracks(spark, data_dir).select(*INPUT_COLUMNS)
    )
    return run_grid_search(
        spark, path, scratch_folder(spark, "search"), families.Logistic()
    )


def score_unlabelled_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres for complete, unlabelled tracks using a saved and reloaded random forest."""
    tracks = stage_table(load_labelled_tracks(spark, data_dir).select(*INPUT_COLUMNS))
    fit_dir = scratch_folder(spark, "fit")
    run_fitting(spark, tracks, fit_dir, families.RandomForest())
    return run_scoring(
        spark, f"{fit_dir}/model", tracks, scratch_folder(spark, "score")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised logistic regression coefficients for each raw feature and genre."""
    raw_features = array(*schemas.RAW_FEATURES).cast("array<double>")
    songs = load(spark, data_dir, "songs").select("track_id", *schemas.RAW_FEATURES)
    tracks = labels.with_genre(
        songs.filter(~has_null_or_non_finite(raw_features)),
        load(spark, data_dir, "song_genres"),
    )
    return fit_genre_coefficients(tracks, schemas.RAW_FEATURES)


def _train(labelled: DataFrame, family: Family, tune: bool = True) -> DataFrame:
    spark = labelled.sparkSession
    return run_training(
        spark, labelled, scratch_folder(spark, "train"), family, tune=tune
    )


def _build_full_training_set(
    labelled: DataFrame, family: Family, seed: int, folds: int = N_FOLDS
) -> TrainingSet:
    tracks = storage.checkpoint(select_model_inputs(labelled, family.extra_columns))
    return TrainingSet.of(tracks, seed, folds, family.extra_columns)


def _assign_split(tracks: DataFrame, seed: int, by: str = "track_id") -> DataFrame:
    return storage.checkpoint(tracks.withColumn("split", assign_split(by, seed)))


def _predict(
    classifier: GenreClassifier, tracks: DataFrame, key: str = "track_id"
) -> DataFrame:
    keys = dict.fromkeys([key, "track_id"])
    return classifier.predict(tracks).select(*keys, "split", "genre", "predicted_genre")


def _compute_genre_scores(predictions: DataFrame) -> DataFrame:
    return labels.genre_scores(predictions, "genre", "predicted_genre", ["split"])


def _build_report(
    genre_scores: DataFrame, family: Family, parameters: Parameters
) -> DataFrame:
    return labels.overall_scores(genre_scores, ["split"]).select(
        lit(family.name).alias("model"),
        lit(json.dumps(parameters)).alias("parameters"),
        "*",
    )
