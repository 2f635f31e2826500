"""Compare the catalogue's genres with external labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from songlab.operators import labels
from songlab.sources.label_files import parse_label_fields
from songlab.sources.storage import checkpoint
from songlab.sources.tables import load


def label_agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-genre F1, overall accuracy and weighted F1 against external ground truth."""
    pairs = _load_genre_pairs(spark, data_dir)
    per_genre = checkpoint(labels.genre_scores(pairs, "true_genre", "predicted_genre"))
    overall = labels.overall_scores(per_genre).first()
    return per_genre.withColumns(
        {
            name: lit(overall[name]).cast("double")
            for name in ("accuracy", "weighted_f1")
        }
    )


def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix, flagging the most frequent external label per catalogue genre."""
    return labels.confusion_matrix(
        _load_genre_pairs(spark, data_dir), "true_genre", "predicted_genre"
    )


def _load_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    external_genres = labels.get_unambiguous_genres(
        parse_label_fields(load(spark, data_dir, "label_lines"))
    )
    catalog_genres = labels.get_track_genres(load(spark, data_dir, "song_genres"))
    return external_genres.withColumnRenamed("genre", "true_genre").join(
        catalog_genres.withColumnRenamed("genre", "predicted_genre"), "track_id"
    )
