"""Derived song columns: audio features, tonality, top artist terms and genre."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, lit, try_divide

from songlab.functions.lists import finite_mean
from songlab.functions.values import code_to_name

# Names of pitch classes 0 to 11 and of modes 0 and 1.
NOTE_NAMES = (
    "DO",
    "DO#",
    "RE",
    "RE#",
    "MI",
    "FA",
    "FA#",
    "SOL",
    "SOL#",
    "LA",
    "LA#",
    "SI",
)
MODE_NAMES = ("min", "maj")

# Genre names for topics 0 to 9.
GENRES = (
    "reggae",
    "blues",
    "electronic",
    "chill",
    "metal",
    "country",
    "rock",
    "pop",
    "hip hop",
    "latin",
)

# Number of artist terms used per song. Terms are ordered by descending relevance.
N_TOP_TERMS = 5

# Only release years after this one are valid. Year 0 means "unknown".
MAX_INVALID_YEAR = 1920


def density() -> Column:
    """Return the number of segments per second, or null if the duration is 0."""
    return try_divide(array_size("segments_start"), col("duration"))


def fadedness() -> Column:
    """Return the total fade-in and fade-out time in seconds."""
    return col("end_of_fade_in") + col("duration") - col("start_of_fade_out")


def variability() -> Column:
    """Return the number of sections."""
    return array_size("sections_start")


def note_name() -> Column:
    """Return the name of the song's key, or null for an unknown code."""
    return code_to_name("key", dict(enumerate(NOTE_NAMES)))


def mode_name() -> Column:
    """Return 'maj' or 'min', or null for an unknown code."""
    return code_to_name("mode", dict(enumerate(MODE_NAMES)))


def tonality() -> Column:
    """Return the key and mode, such as 'SOL# maj', or null if either is unknown."""
    return concat(note_name(), lit(" "), mode_name())


DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "density": density,
    "fadedness": fadedness,
    "variability": variability,
    "key_string": note_name,
    "mode_string": mode_name,
    "tonality": tonality,
    "avg_bars_start": lambda: finite_mean("bars_start"),
    "avg_beats_start": lambda: finite_mean("beats_start"),
}


def has_valid_year() -> Column:
    """Return true if the release year is after ``MAX_INVALID_YEAR``."""
    return col("year") > MAX_INVALID_YEAR


def leading_terms() -> Column:
    """Return the top artist terms in order, keeping duplicates and nulls; null for a null array."""
    return F.slice("artist_terms", 1, N_TOP_TERMS)


def genre_name(topic: Column | str, genres: Sequence[str] = GENRES) -> Column:
    """Map a topic index to its genre name, or null for an unknown topic."""
    return code_to_name(topic, dict(enumerate(genres)))
