"""Genre labelling using newly fitted or stored topic models of the artist terms."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, explode_outer, lit

from songlab import schemas
from songlab.errors import InvalidInputError
from songlab.functions.draws import assign_split
from songlab.functions.lists import is_non_empty
from songlab.functions.music import GENRES
from songlab.operators.cleaning import prepare_songs
from songlab.operators.joins import Lookup
from songlab.operators.labels import with_genre
from songlab.operators.terms import leading_terms_document, build_leading_term_documents
from songlab.operators.versions import deduplicate_tracks
from songlab.sources.song_files import extract_readable_songs
from songlab.sources.storage import checkpoint, scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    load,
    read_input,
    read_table,
    write_scratch_table,
    table_path,
)
from songlab.topics import description
from songlab.topics.inference import infer_mixtures, predict_topics, explode_mixtures
from songlab.topics.lda import (
    TOPIC_COUNTS,
    TOPIC_SEED,
    Corpus,
    evaluate_held_out,
    union_model_tables,
)
from songlab.topics.matching import match_genres, match_topics, renumber_topics
from songlab.topics.model import TopicModel, with_probability
from songlab.topics.stored import VotingLabeller, adapt_model

# Topic names for a coarser model that groups by music scene rather than by genre.
SCENES = ("roots", "club", "heavy", "mellow", "street", "rural", "chart", "world")


def run_labelling(
    spark: SparkSession,
    prepared_path: str,
    output: str,
    *,
    key: str = "track_id",
    genres: Sequence[str] = GENRES,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
    seed: int = TOPIC_SEED,
    replace: bool = False,
) -> DataFrame:
    """Fit topic models to the leading artist terms and label each song by its dominant topic.

    Labels come from the model with one topic per name in ``genres``. Names are assigned to topics
    by position, so check ``top_terms`` before relying on them, or refit against a stored model.
    Writes ``top_terms`` (all models), ``topic_terms`` (the labelling model and its genre names),
    ``labelled`` (the prepared columns and genre, one row per ``key``) and ``song_topics``.
    Returns ``song_topics``.
    """
    folder = OutputFolder(spark, output, replace=replace)
    prepared = read_table(spark, prepared_path)
    corpus = Corpus.of(build_leading_term_documents(prepared, key))
    models = corpus.fit(sorted({*topic_counts, len(genres)}), seed=seed)
    model = models[len(genres)].named(genres)
    topic_lookup = corpus.best_topics(model)

    def add_labels(songs: DataFrame) -> DataFrame:
        join_keys = prepared.select(leading_terms_document())
        with_topic = topic_lookup.attach(
            songs.select("*", leading_terms_document()), keys=join_keys
        )
        return with_topic.withColumn("genre", model.genre_of("topic"))

    labelled = add_labels(prepared.dropDuplicates([key])).drop("terms", "topic")
    outputs = folder.write_all(labelled=labelled, **_build_model_tables(models, model))
    return folder.write(
        "song_topics", add_labels(outputs["labelled"]).select(key, "topic", "genre")
    )


def run_topic_fitting(
    spark: SparkSession,
    songs_path: str,
    output: str,
    *,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
    seed: int = TOPIC_SEED,
    replace: bool = False,
) -> DataFrame:
    """Fit one topic model per topic count to the leading artist terms.

    Writes and returns ``top_terms`` for all models. Also saves the largest model as
    ``topic_terms``, which the exploration job and the stored-model jobs can load.
    """
    folder = OutputFolder(spark, output, replace=replace)
    corpus = Corpus.of(build_leading_term_documents(read_table(spark, songs_path)))
    models = corpus.fit(sorted(set(topic_counts)), seed=seed)
    return folder.write_all(**_build_model_tables(models, models[max(models)]))[
        "top_terms"
    ]


def run_named_fitting(
    spark: SparkSession,
    songs_path: str,
    output: str,
    *,
    genres: Sequence[str] = GENRES,
    topic_count: int | None = None,
    seed: int = TOPIC_SEED,
    replace: bool = False,
) -> DataFrame:
    """Fit a model with one topic per name in ``genres`` and save it with those names.

    Writes ``top_terms`` and ``topic_terms``. Returns ``topic_terms``, which contains everything
    needed for labelling: the topics, their names, the IDF weights and the priors.
    """
    if topic_count not in (None, len(genres)):
        raise InvalidInputError(
            f"{topic_count} topics need as many names, not {len(genres)}"
        )
    folder = OutputFolder(spark, output, replace=replace)
    corpus = Corpus.of(build_leading_term_documents(read_table(spark, songs_path)))
    models = corpus.fit([len(genres)], seed=seed)
    tables = _build_model_tables(models, models[len(genres)].named(genres))
    return folder.write_all(**tables)["topic_terms"]


def run_inferred_labelling(
    spark: SparkSession,
    songs_path: str,
    files_path: str,
    topics_path: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Predict the most probable topic for tracks and readable deliveries using a stored model.

    Writes ``labels``: track_id, file_id (null for catalogue tracks), topic and genre. Topic and
    genre are null if all leading terms are out of vocabulary.
    """
    folder = OutputFolder(spark, output, replace=replace)
    model = TopicModel.load(spark, topics_path)
    files = extract_readable_songs(
        read_input(spark, files_path, schemas.SONG_FILES), "file_id"
    )
    deliveries = files.select(
        "track_id", "file_id", leading_terms_document()
    ).dropDuplicates(["file_id"])
    tracks = build_leading_term_documents(read_table(spark, songs_path))
    documents = checkpoint(deliveries.unionByName(tracks, allowMissingColumns=True))
    labels = predict_topics(documents, model).attach(documents)
    topic = col("topic").cast("int")
    genre = model.genre_of("topic").alias("genre")
    return folder.write("labels", labels.select("track_id", "file_id", topic, genre))


def run_stored_labelling(
    spark: SparkSession,
    songs_path: str,
    topics_path: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Label songs by term voting with a stored topic model, without refitting.

    Writes ``labelled``: deduplicated tracks with all input columns plus topic, strength and genre.
    """
    folder = OutputFolder(spark, output, replace=replace)
    labeller = VotingLabeller(TopicModel.load(spark, topics_path))
    songs = deduplicate_tracks(read_table(spark, songs_path))
    return folder.write("labelled", labeller.label(songs))


def run_topic_update(
    spark: SparkSession,
    songs_path: str,
    topics_path: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Update a stored topic model on the current songs, preserving the topic-to-genre mapping.

    Writes ``topic_terms``, a drop-in replacement for the stored model.
    """
    folder = OutputFolder(spark, output, replace=replace)
    documents = build_leading_term_documents(read_table(spark, songs_path))
    updated_model = adapt_model(TopicModel.load(spark, topics_path), documents)
    return folder.write("topic_terms", updated_model.to_table())


def run_topic_refit(
    spark: SparkSession,
    songs_path: str,
    topics_path: str,
    output: str,
    *,
    topic_count: int | None = None,
    seed: int = TOPIC_SEED,
    replace: bool = False,
) -> DataFrame:
    """Fit a model from scratch and assign each topic the genre of its match in a stored model.

    ``topic_count`` defaults to the stored model's topic count. Writes ``topic_matching``,
    ``topic_terms`` (the new model with the stored topic IDs and names) and ``song_topics``.
    Returns ``song_topics``, which excludes songs without terms.
    """
    folder = OutputFolder(spark, output, replace=replace)
    stored_model = TopicModel.load(spark, topics_path)
    n_topics = topic_count or len(stored_model.topics)
    documents, corpus, model = _fit_genre_topics(
        read_table(spark, songs_path), seed, n_topics
    )
    matches = match_topics(model, stored_model)
    song_topics = (
        corpus.best_topics(model)
        .attach(documents)
        .withColumnRenamed("topic", "new_topic")
        .join(broadcast(matches), "new_topic")
        .select("track_id", "new_topic", "stored_topic")
        .withColumn("genre", stored_model.genre_of("stored_topic"))
    )
    refitted_model = renumber_topics(
        model, matches, first_free=max(stored_model.topics, default=-1) + 1
    )
    outputs = folder.write_all(
        topic_matching=matches.coalesce(1),
        topic_terms=dataclasses.replace(
            refitted_model, genres=stored_model.genres
        ).to_table(),
        song_topics=song_topics,
    )
    return outputs["song_topics"]


def generate_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job and return the topic and genre of each complete track."""
    prepared_path = write_scratch_table(
        prepare_songs(load(spark, data_dir, "songs")).drop("year")
    )
    return run_labelling(spark, prepared_path, scratch_folder(spark, "label"))


def fit_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with 3, 5, 8 and 10 topics and return the top five terms per topic."""
    return run_topic_fitting(
        spark, table_path(data_dir, "songs"), scratch_folder(spark, "topics")
    )


def song_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and return the topic distribution of each track that has terms."""
    documents, corpus, model = _fit_genre_topics(load(spark, data_dir, "songs"))
    mixtures = Lookup.build(corpus.mixtures(model), "terms")
    topic_probabilities = explode_mixtures(
        mixtures.attach(documents), "track_id", model
    )
    return topic_probabilities.withColumn("topic", col("topic").cast("int"))


def refit_topics_keep_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model and return each track's new topic, matching stored topic and genre."""
    output = scratch_folder(spark, "refit")
    return run_topic_refit(
        spark, *_get_input_paths(data_dir), output, topic_count=len(GENRES)
    )


def label_with_named_topics(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = SCENES
) -> DataFrame:
    """Fit and save a model with the given topic names, then label tracks and deliveries with it."""
    songs_path = table_path(data_dir, "songs")
    files_path = table_path(data_dir, "song_files")
    model_dir = scratch_folder(spark, "named-topics")
    output = scratch_folder(spark, "named-labels")
    run_named_fitting(spark, songs_path, model_dir, genres=genres)
    return run_inferred_labelling(
        spark, songs_path, files_path, table_path(model_dir, "topic_terms"), output
    )


def name_topics_by_known_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and match each topic to a genre based on its labelled tracks."""
    documents, corpus, model = _fit_genre_topics(load(spark, data_dir, "songs"))
    labelled = with_genre(documents, load(spark, data_dir, "song_genres"))
    return match_genres(corpus.best_topics(model).attach(labelled), model.topics)


def choose_topic_count(
    spark: SparkSession, data_dir: str, seed: int = TOPIC_SEED
) -> DataFrame:
    """Compute held-out perplexity for 3, 5, 8 and 10 topics; ``is_best`` marks the lowest.

    Holds out 20% of the distinct term lists. Splitting by track would cause data leakage, because
    tracks by the same artist share their terms. Ties go to the smaller model.
    """
    documents = checkpoint(build_leading_term_documents(load(spark, data_dir, "songs")))
    is_held_out = assign_split("terms", seed) == "test"
    corpus = Corpus.of(documents.filter(~is_held_out))
    models = corpus.fit(TOPIC_COUNTS, seed=seed)
    scores = checkpoint(
        evaluate_held_out(corpus, models, documents.filter(is_held_out))
    )
    best = scores.orderBy(asc_nulls_last("perplexity"), "k").first()
    return scores.withColumn("is_best", col("k") == best.k)


def stored_topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms per stored topic, with their probabilities and track counts."""
    top_terms = description.top_terms(load(spark, data_dir, "topic_terms"))
    return description.with_track_counts(top_terms, load(spark, data_dir, "songs"))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherence of each stored topic's top terms on the catalogue; higher is better."""
    songs = load(spark, data_dir, "songs")
    return description.coherence(load(spark, data_dir, "topic_terms"), songs)


def label_by_stored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's dominant stored topic, with its vote share and genre."""
    output = scratch_folder(spark, "stored-labels")
    labelled = run_stored_labelling(spark, *_get_input_paths(data_dir), output)
    return labelled.select("track_id", "topic", "strength", "genre")


def infer_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each track's topic distribution using the stored model, without refitting."""
    model = TopicModel.load(spark, table_path(data_dir, "topic_terms"))
    term_weights = build_leading_term_documents(load(spark, data_dir, "songs")).select(
        "track_id", explode_outer("terms").alias("term"), lit(1.0).alias("weight")
    )
    return explode_mixtures(
        infer_mixtures(term_weights, ["track_id"], model), "track_id", model
    )


def update_stored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored model on the current songs and return its topic-term probabilities."""
    topic_terms = run_topic_update(
        spark, *_get_input_paths(data_dir), scratch_folder(spark, "update")
    )
    return with_probability(topic_terms).select("topic", "term", "probability")


def _fit_genre_topics(
    songs: DataFrame, seed: int = TOPIC_SEED, n_topics: int = len(GENRES)
) -> tuple[DataFrame, Corpus, TopicModel]:
    """Return the non-empty documents, corpus and fitted model (one topic per genre by default)."""
    documents = checkpoint(build_leading_term_documents(songs))
    corpus = Corpus.of(documents)
    (model,) = corpus.fit([n_topics], seed=seed).values()
    return documents.filter(is_non_empty("terms")), corpus, model


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "songs"), table_path(data_dir, "topic_terms")


def _build_model_tables(
    models: dict[int, TopicModel], selected_model: TopicModel
) -> dict[str, DataFrame]:
    top_terms = description.top_terms(
        union_model_tables(models), ["k", "topic"]
    ).select(
        "k",
        col("topic").cast("int"),
        "rank",
        "term",
        col("probability").alias("weight"),
    )
    return {"top_terms": top_terms, "topic_terms": selected_model.to_table()}
