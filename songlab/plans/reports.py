"""Registry of reports that do not need a dedicated job, keyed by name."""

from pyspark.sql import DataFrame, SparkSession

from songlab.plans import (
    agreement,
    exploration,
    features,
    importing,
    labelling,
    preparation,
    training,
)
from songlab.sources.tables import OutputFolder, read_table

REPORTS = {
    report.__name__: report
    for report in (
        importing.preview_songs,
        importing.external_label_join,
        importing.merge_song_versions,
        preparation.missing_value_profile,
        preparation.empty_list_profile,
        preparation.cleaning_losses,
        preparation.summary_statistics,
        preparation.validate_model_inputs,
        preparation.onset_list_means,
        preparation.distinct_tonalities,
        exploration.correlation_matrix,
        exploration.feature_histograms,
        exploration.pair_density_grid,
        exploration.genre_counts,
        exploration.artist_genre_profiles,
        exploration.genre_feature_spread,
        exploration.genre_feature_histograms,
        exploration.genre_year_grid,
        exploration.scatter_sample,
        exploration.genre_term_clouds,
        exploration.topic_cloud_weights,
        features.approx_category_cardinalities,
        features.approx_frequent_terms,
        features.leading_term_vocabulary,
        features.leading_term_tfidf,
        features.all_term_vectors,
        features.category_indices,
        features.index_new_songs,
        features.assemble_feature_vectors,
        features.delivery_feature_drift,
        features.train_test_split,
        labelling.song_topic_mixtures,
        labelling.choose_topic_count,
        labelling.name_topics_by_known_genres,
        labelling.stored_topic_top_terms,
        labelling.topic_coherence,
        labelling.infer_topic_mixtures,
        training.logistic_coefficients,
        training.forest_feature_importances,
        training.held_out_genre_scores,
        training.unseen_artist_accuracy,
        agreement.label_agreement_metrics,
        agreement.label_confusion_matrix,
    )
}


def run_report(
    spark: SparkSession,
    report: str,
    data_dir: str,
    output: str,
    *,
    replace: bool = False
) -> DataFrame:
    """Compute a report from a data directory and write it to a table of the same name."""
    folder = OutputFolder(spark, output, replace=replace)
    return folder.write(report, REPORTS[report](spark, data_dir))


def show_table(
    spark: SparkSession, path: str, *, rows: int = importing.PAGE_SIZE
) -> None:
    """Print the first rows of a saved table, such as a report."""
    read_table(spark, path).show(rows, truncate=False)
