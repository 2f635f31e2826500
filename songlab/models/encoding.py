"""Encode prepared songs as feature vectors.

Numeric columns are standardised, with null and infinite values imputed with the mean. All five
string columns are indexed by frequency. The three tonal columns are categorical features for tree
models and one-hot encoded otherwise. Artist name and release have too high a cardinality for that,
so each gets its index plus a target encoding: the genre distribution of its training tracks.
Training tracks are encoded out-of-fold to prevent label leakage. A TF-IDF vector of all artist
terms is optionally appended.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    md5,
    nullifzero,
    sort_array,
    stddev_samp,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from songlab import schemas
from songlab.functions.lists import add_lists, array_literal, subtract_lists
from songlab.functions.values import finite
from songlab.operators import terms
from songlab.operators.indexing import learn_indices
from songlab.operators.joins import Lookup
from songlab.operators.statistics import unpivot_finite_values
from songlab.session import run_concurrently
from songlab.sources.storage import checkpoint
from songlab.sources.tables import (
    OutputFolder,
    has_success_marker,
    create_local_df,
    read_table,
    table_path,
)

TARGET_ENCODED_COLUMNS = ("artist_name", "release")
TEXT_FEATURES = (*schemas.TONAL_COLUMNS, *TARGET_ENCODED_COLUMNS)
FEATURE_COLUMNS = (*schemas.NUMERIC_FEATURES, *TEXT_FEATURES)

# Pseudo-count, in tracks, that smooths each target encoding towards the global genre prior.
TARGET_ENCODING_SMOOTHING = 1.0

# Maximum width of a target encoding. Additional genres share slots but remain separate classes.
TARGET_ENCODING_SLOTS = 32


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature encoder fitted on the training tracks.

    If ``nominal`` is set, each tonal column becomes a single feature marked as categorical.
    Otherwise it is one-hot encoded, with ``one_hot_shift`` added to every element.
    """

    genre_counts: Mapping[str, int]
    scales: Mapping[str, Sequence[float]]
    tonal_values: Mapping[str, Sequence[str]]
    names: Mapping[str, Lookup]
    vocabulary: Lookup | None
    nominal: bool = False
    one_hot_shift: float = 0.0

    @classmethod
    def fit(cls, tracks: DataFrame) -> "FeatureEncoder":
        """Fit on tracks with the feature columns, genre, fold and optionally artist_terms."""
        spark = tracks.sparkSession
        genre_counts, scales, indices, vocabulary = run_concurrently(
            spark,
            [
                partial(count_genres, tracks),
                partial(learn_scales, tracks, schemas.NUMERIC_FEATURES),
                lambda: checkpoint(learn_indices(tracks, TEXT_FEATURES)),
                partial(_fit_vocabulary, tracks),
            ],
        )
        genres = list(genre_counts)
        lookup_tasks = [
            partial(_build_target_encoding_lookup, tracks, indices, name, genres)
            for name in TARGET_ENCODED_COLUMNS
        ]
        tonal_values, *lookups = run_concurrently(
            spark, [partial(_collect_tonal_values, indices), *lookup_tasks]
        )
        return cls(
            genre_counts,
            scales,
            tonal_values,
            dict(zip(TARGET_ENCODED_COLUMNS, lookups)),
            vocabulary,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""

        def load_lookup(join_key: str) -> Lookup | None:
            path = table_path(folder, join_key)
            return (
                Lookup.measure(read_table(spark, path), join_key)
                if has_success_marker(spark, path)
                else None
            )

        (params_json,) = read_table(
            spark, table_path(folder, "encoding"), "json string"
        ).first()
        lookups = {column: load_lookup(column) for column in TARGET_ENCODED_COLUMNS}
        return cls(
            **json.loads(params_json), names=lookups, vocabulary=load_lookup("term")
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the state needed for inference: the lookup tables first and ``encoding`` last."""
        lookups = filter(None, [*self.names.values(), self.vocabulary])
        folder.write_all(
            **{
                lookup.on: lookup.table.drop(f"_{lookup.on}_cells")
                for lookup in lookups
            }
        )
        params = {
            key: vars(self)[key] for key in vars(self).keys() - {"names", "vocabulary"}
        }
        folder.write(
            "encoding",
            create_local_df(folder.spark, [[json.dumps(params)]], "json string"),
        )

    @property
    def genres(self) -> list[str]:
        """The training genres by descending frequency. A genre's position is its class index."""
        return list(self.genre_counts)

    @property
    def n_tracks(self) -> int:
        """The number of training tracks."""
        return sum(self.genre_counts.values())

    @property
    def sources(self) -> list[str]:
        """The source column of each feature vector element, excluding the trailing term features."""
        tonal_sources = [
            column
            for column, values in self.tonal_values.items()
            for _ in range(1 if self.nominal else len(values))
        ]
        target_encoded_sources = [
            column for column in self.names for _ in range(1 + _n_slots(self.genres))
        ]
        return [*self.scales, *tonal_sources, *target_encoded_sources]

    @property
    def n_features(self) -> int:
        """The length of a feature vector."""
        return len(self.sources) + (self.vocabulary.n_rows if self.vocabulary else 0)

    def with_names(
        self, songs: DataFrame, holdout_fold: Column | None = None
    ) -> DataFrame:
        """Add the artist and release features if they are not already present.

        Each is computed right after its join to keep the per-fold counts out of later shuffles.
        """
        encoded_df = songs
        for column, lookup in self.names.items():
            if (output_col := f"_{column}_features") not in songs.columns:
                features = self._named(column, holdout_fold).alias(output_col)
                encoded_df = lookup.attach(encoded_df, keys=songs).select(
                    *encoded_df.columns, features
                )
        return encoded_df

    def encode(self, songs: DataFrame, holdout_fold: Column | None = None) -> DataFrame:
        """Add the ``features`` vector, excluding holdout fold labels from the target encodings."""
        encoded_df = self.with_names(songs, holdout_fold)
        feature_arrays = [
            array(*standardise_columns(self.scales)),
            *[self._tonal(column) for column in self.tonal_values],
            *[f"_{column}_features" for column in self.names],
        ]
        if self.vocabulary:
            encoded_df = self._attach_terms(encoded_df, songs)
            vector = self._sparse(concat(*feature_arrays))
        else:
            vector = array_to_vector(concat(*feature_arrays))
        return encoded_df.select(
            *songs.columns, vector.alias("features", metadata=self._metadata())
        )

    def _n_categories(self, column: str) -> int:
        """Count the known values plus one, capped at the track count as Spark ML requires."""
        return min(len(self.tonal_values[column]) + 1, self.n_tracks)

    def _tonal(self, column: str) -> Column:
        values = self.tonal_values[column]
        if self.nominal:
            last_index = lit(self._n_categories(column) - 1)
            return array(coalesce(index_of(values, column), last_index).cast("double"))
        one_hot_vectors = np.eye(len(values) + 1, len(values)) + self.one_hot_shift
        index = coalesce(index_of(values, column), lit(len(values))).cast("int")
        return get(array_literal(one_hot_vectors.tolist(), "array<double>"), index)

    def _named(self, column: str, holdout_fold: Column | None) -> Column:
        """Return the scaled index (-0.5 if most frequent, 0.5 if unseen) and target encoding."""
        n_slots = _n_slots(self.genres)
        class_counts = list(self.genre_counts.values())
        priors = [
            sum(class_counts[slot::n_slots]) / self.n_tracks for slot in range(n_slots)
        ]

        def deviation_from_prior(counts: Column) -> Column:
            total = counts[n_slots]
            scale = (total + TARGET_ENCODING_SMOOTHING) / math.sqrt(n_slots or 1)
            prior_array = array_literal(priors, "double")
            return transform(
                prior_array, lambda prior, i: (counts[i] - total * prior) / scale
            )

        holdout_counts = array().cast("array<array<double>>")
        if holdout_fold is not None:
            holdout_entries = F.filter(
                f"_{column}_cells", lambda entry: entry["fold"] == holdout_fold
            )
            holdout_counts = coalesce(holdout_entries["counts"], holdout_counts)
        counts = coalesce(f"_{column}_counts", array_repeat(lit(0.0), n_slots + 1))
        target_encoding = aggregate(
            holdout_counts, counts, subtract_lists, deviation_from_prior
        )
        index = try_divide(f"_{column}_index", lit(self.names[column].n_rows))
        return array_prepend(target_encoding, coalesce(index, lit(1.0)) - 0.5)

    def _attach_terms(self, rows: DataFrame, songs: DataFrame) -> DataFrame:
        """Add term_ids and weights, computed once per term list since an artist's songs share it."""
        document = terms.to_document("artist_terms")
        document_hash = md5(to_json(document)).alias("_document")
        documents_df = songs.select(document_hash, document).distinct()
        vectors_df = terms.build_term_vectors(
            documents_df, self.vocabulary, ["_document"]
        )
        lookup = Lookup.build(vectors_df, "_document")
        return lookup.attach(
            rows.select("*", document_hash), keys=songs.select(document_hash)
        )

    def _sparse(self, dense: Column) -> Column:
        """Build a sparse vector via JSON, since Spark has no function to construct one directly."""
        n_dense = len(self.sources)
        term_indices = transform("term_ids", lambda term_id: term_id + n_dense)
        vector = struct(
            lit(0).alias("type"),
            lit(self.n_features).alias("size"),
            concat(array_literal(range(n_dense), "int"), term_indices).alias("indices"),
            concat(dense, "weights").alias("values"),
        )
        vector_json = to_json(struct(vector.alias("vector")))
        return from_json(vector_json, StructType().add("vector", VectorUDT())).vector

    def _metadata(self) -> dict:
        nominal_attributes = [
            {
                "idx": self.sources.index(name),
                "name": name,
                "num_vals": self._n_categories(name),
            }
            for name in (self.tonal_values if self.nominal else ())
        ]
        attributes = (
            {"attrs": {"nominal": nominal_attributes}} if nominal_attributes else {}
        )
        return {"ml_attr": {**attributes, "num_attrs": self.n_features}}


def count_genres(tracks: DataFrame) -> dict[str, int]:
    """Count tracks per genre, most frequent first. Safe to collect, as a model holds all classes."""
    counts = tracks.groupBy("genre").count().collect()
    return dict(sorted(counts, key=lambda row: (-row["count"], row.genre)))


def as_label(class_index: Column, n_classes: int) -> Column:
    """Build a Spark ML ``label`` whose metadata declares all classes, in case a fold lacks one."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return class_index.cast("double").alias("label", metadata=metadata)


def class_label(genres: Sequence[str]) -> Column:
    """Encode the genre as a label. Unseen genres get an index that no model predicts."""
    n_classes = max(len(genres), 2)
    return as_label(coalesce(index_of(genres, "genre"), lit(n_classes)), n_classes)


def index_of(values: Sequence[str], column: str) -> Column:
    """Return the zero-based index of the column's value in ``values``, or null if not found."""
    return nullifzero(array_position(array_literal(values, "string"), col(column))) - 1


def learn_scales(rows: DataFrame, columns: Sequence[str]) -> dict[str, Sequence[float]]:
    """Return each column's mean and sample standard deviation (0 for a constant column)."""
    stddev = when(F.min("value") < F.max("value"), stddev_samp("value")).otherwise(0.0)
    stats_df = (
        unpivot_finite_values(rows, columns)
        .groupBy("measure")
        .agg(avg("value"), stddev)
    )
    scales = {name: scale for name, *scale in stats_df.collect()}
    return {name: scales.get(name, [0.0, 0.0]) for name in columns}


def standardise_columns(scales: Mapping[str, Sequence[float]]) -> list[Column]:
    """Return each column's z-score, using 0 for constant columns and non-finite values."""
    z_scores = [
        try_divide(col(name) - mean, lit(stddev))
        for name, (mean, stddev) in scales.items()
    ]
    return [zeroifnull(finite(value)) for value in z_scores]


def _n_slots(genres: Sequence[str]) -> int:
    return min(len(genres), TARGET_ENCODING_SLOTS)


def _fit_vocabulary(tracks: DataFrame) -> Lookup | None:
    if "artist_terms" not in tracks.columns:
        return None
    documents_df = tracks.select(terms.to_document("artist_terms"))
    return terms.fit_vocabulary(terms.deduplicate_documents(documents_df))


def _collect_tonal_values(indices: DataFrame) -> dict[str, list[str]]:
    """Collect tonal values in index order: at most 38 rows (12 notes, 2 modes and their pairs)."""
    rows = indices.filter(col("column_name").isin(*schemas.TONAL_COLUMNS)).collect()
    rows.sort(key=lambda row: row.value_index)
    return {
        column: [row.value for row in rows if row.column_name == column]
        for column in schemas.TONAL_COLUMNS
    }


def _build_target_encoding_lookup(
    tracks: DataFrame, indices: DataFrame, column: str, genres: list[str]
) -> Lookup:
    """Map each value to its index and track counts (per slot, then total), by fold and overall."""
    slots = range(_n_slots(genres))
    counts = [*[count_if(col("slot") == slot) for slot in slots], count("*")]
    fold_counts = sort_array(collect_list(struct("fold", "counts")))
    total_counts = aggregate(
        fold_counts["counts"], array_repeat(lit(0.0), len(counts)), add_lists
    )
    column_indices_df = indices.filter(col("column_name") == column).select(
        "value", "value_index"
    )
    lookup_df = (
        tracks.withColumn("slot", index_of(genres, "genre") % TARGET_ENCODING_SLOTS)
        .groupBy(column, "fold")
        .agg(array(*counts).cast("array<double>").alias("counts"))
        .groupBy(column)
        .agg(
            fold_counts.alias(f"_{column}_cells"),
            total_counts.alias(f"_{column}_counts"),
        )
        .join(column_indices_df.toDF(column, f"_{column}_index"), column)
    )
    return Lookup.build(lookup_df, column)
