"""Join genre labels to songs and evaluate one set of labels against another.

All metrics are derived from the confusion counts, which have one row per observed genre pair.
Window functions in this module run over those counts, never over track-level data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from songlab.functions.text import ascii_lower, empty_as_null


def get_track_genres(genres: DataFrame) -> DataFrame:
    """Return track_id and a non-null genre, with one row per labelled track."""
    return genres.select("track_id", "genre").dropna().dropDuplicates(["track_id"])


def with_genre(songs: DataFrame, genres: DataFrame, how: str = "inner") -> DataFrame:
    """Deduplicate tracks and join their genres; ``how="left"`` keeps unlabelled tracks.

    Duplicates are dropped map-side before the shuffle, and the join reuses that shuffle, so a
    heavily duplicated track cannot cause skew. Select the required columns before calling.
    """
    return songs.dropDuplicates(["track_id"]).join(
        get_track_genres(genres), "track_id", how
    )


def get_unambiguous_genres(labels: DataFrame) -> DataFrame:
    """Return track_id and genre for tracks with one distinct trimmed, lowercased label."""
    return (
        labels.select(
            "track_id", empty_as_null(ascii_lower(trim("genre"))).alias("genre")
        )
        .dropna()
        .groupBy("track_id")
        .agg(F.min("genre").alias("genre"), F.max("genre").alias("last_genre"))
        .filter(col("genre") == col("last_genre"))
        .drop("last_genre")
    )


def artist_profiles(tracks: DataFrame) -> DataFrame:
    """Aggregate tracks (artist_id, artist_name and a nullable genre) to one row per artist.

    Names and genres are counted before ranking, so artists with many tracks do not cause skew.
    Ties are broken by ascending code point order.
    """
    is_name, is_genre = (
        (col("field") == name) & isnotnull("value") for name in ("artist_name", "genre")
    )
    n = col("count")
    sort_key = struct(-col("count"), "value")
    n_labelled = F.sum(when(is_genre, n).otherwise(0))
    return (
        tracks.filter("artist_id IS NOT NULL")
        .unpivot("artist_id", ["artist_name", "genre"], "field", "value")
        .groupBy("artist_id", "field", "value")
        .count()
        .groupBy("artist_id")
        .agg(
            F.min(when(is_name, sort_key))["value"].alias("artist_name"),
            F.sum(when(col("field") == "genre", n)).alias("n_tracks"),
            n_labelled.alias("n_labelled"),
            count_if(is_genre).alias("n_genres"),
            F.min(when(is_genre, sort_key))["value"].alias("main_genre"),
            try_divide(F.max(when(is_genre, n)), n_labelled).alias("main_share"),
        )
    )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Count each (label, prediction) pair and compute its share of the label and the prediction.

    ``is_best_name`` flags the most frequent true label for each predicted value.
    """
    n = col("n")
    prediction_window = Window.partitionBy(prediction_col)
    rank = row_number().over(prediction_window.orderBy(n.desc(), label_col))
    return (
        df.groupBy(label_col, prediction_col)
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "share_of_true": n / F.sum(n).over(Window.partitionBy(label_col)),
                "share_of_predicted": n / F.sum(n).over(prediction_window),
                "is_best_name": rank == 1,
            }
        )
    )


def genre_scores(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_true, n_predicted, n_correct and f1 for each true or predicted genre."""
    n, zero = col("count"), lit(0)
    is_true_label = col("role") == 0
    exploded = (
        df.groupBy(*by, label_col, prediction_col)
        .count()
        .select(
            *by,
            n,
            (col(label_col) == col(prediction_col)).alias("agrees"),
            posexplode(array(label_col, prediction_col)).alias("role", "genre"),
        )
    )
    counts = exploded.groupBy(*by, "genre").agg(
        F.sum(when(is_true_label, n).otherwise(zero)).alias("n_true"),
        F.sum(when(~is_true_label, n).otherwise(zero)).alias("n_predicted"),
        F.sum(when(is_true_label & col("agrees"), n).otherwise(zero)).alias(
            "n_correct"
        ),
    )
    return counts.withColumn("f1", expr("2 * n_correct / (n_true + n_predicted)"))


def overall_scores(per_genre: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``genre_scores`` into n_tracks, majority_share, accuracy and weighted_f1."""
    total = F.sum("n_true")
    return per_genre.groupBy(*by).agg(
        total.alias("n_tracks"),
        (F.max("n_true") / total).alias("majority_share"),
        (F.sum("n_correct") / total).alias("accuracy"),
        (F.sum(col("f1") * col("n_true")) / total).alias("weighted_f1"),
    )
