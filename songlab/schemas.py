"""Schemas for the catalogue tables and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Onset times in seconds, with one array column per type of musical event.
ONSET_COLUMNS = (
    "bars_start",
    "beats_start",
    "sections_start",
    "segments_start",
    "tatums_start",
)
LIST_COLUMNS = ("artist_terms", *ONSET_COLUMNS)

# The three record groups of a song file. Only the fields that the catalogue keeps are declared,
# so the other 31 (checksums, vendor IDs, array offsets, confidences) are never read from storage.
RECORD_GROUPS = {
    "metadata": _build_struct(
        artist_familiarity=_DOUBLE,
        artist_hotttnesss=_DOUBLE,
        artist_id=_STRING,
        artist_latitude=_DOUBLE,
        artist_location=_STRING,
        artist_longitude=_DOUBLE,
        artist_name=_STRING,
        release=_STRING,
        song_hotttnesss=_DOUBLE,
        title=_STRING,
    ),
    "analysis": _build_struct(
        danceability=_DOUBLE,
        duration=_DOUBLE,
        end_of_fade_in=_DOUBLE,
        energy=_DOUBLE,
        key=_LONG,
        loudness=_DOUBLE,
        mode=_LONG,
        start_of_fade_out=_DOUBLE,
        tempo=_DOUBLE,
        time_signature=_LONG,
        track_id=_STRING,
    ),
    "musicbrainz": _build_struct(year=_LONG),
}

SONG_FILES = _build_struct(
    file_id=_LONG,
    path=_STRING,
    modified_at=TimestampType(),
    **RECORD_GROUPS,
    artist_terms=ArrayType(BinaryType()),
    **{name: ArrayType(FloatType()) for name in ONSET_COLUMNS},
)

# The raw table: the track ID, the remaining record group fields, then the six array columns.
SONGS = _build_struct(
    track_id=_STRING,
    **{
        field.name: field.dataType
        for group in RECORD_GROUPS.values()
        for field in group
        if field.name != "track_id"
    },
    artist_terms=ArrayType(_STRING),
    **{name: ArrayType(_DOUBLE) for name in ONSET_COLUMNS},
)

# The merged catalogue: raw rows plus source file provenance, which is null for rows that predate
# all file deliveries.
PROVENANCE_COLUMNS = ("file_id", "modified_at")
CATALOG = StructType([*SONGS, *[SONG_FILES[name] for name in PROVENANCE_COLUMNS]])

SONG_GENRES = _build_struct(track_id=_STRING, genre=_STRING)
LABEL_LINES = _build_struct(file_name=_STRING, line_no=_LONG, line=_STRING)
TOPIC_TERMS = _build_struct(topic=_LONG, term=_STRING, weight=_DOUBLE)

SCALAR_COLUMNS = tuple(name for name in SONGS.names if name not in LIST_COLUMNS)

# Numeric model features: raw columns first, then derived ones.
RAW_FEATURES = (
    "artist_familiarity",
    "artist_hotttnesss",
    "duration",
    "end_of_fade_in",
    "key",
    "loudness",
    "mode",
    "start_of_fade_out",
    "tempo",
    "time_signature",
)
SONG_MEASURES = (*RAW_FEATURES, "density", "fadedness", "variability")
NUMERIC_FEATURES = (*SONG_MEASURES, "avg_bars_start", "avg_beats_start")

TONAL_COLUMNS = ("key_string", "mode_string", "tonality")
NAME_COLUMNS = ("artist_id", "artist_name", "release", "title", "track_id")
