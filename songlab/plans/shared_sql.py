"""DuckDB subqueries shared across the SQL statements."""

NOTE_NAMES = (
    "['DO', 'DO#', 'RE', 'RE#', 'MI', 'FA', 'FA#', 'SOL', 'SOL#', 'LA', 'LA#', 'SI']"
)

GENRE_OF_TOPIC = """
CASE WHEN topic BETWEEN 0 AND 9 THEN ['reggae', 'blues', 'electronic', 'chill', 'metal', 'country',
                                      'rock', 'pop', 'hip hop', 'latin'][topic + 1] END
"""

_WITH_DERIVED = f"""
SELECT *,
       len(segments_start) / nullif(duration, 0) AS density,
       end_of_fade_in + duration - start_of_fade_out AS fadedness,
       len(sections_start)::INTEGER AS variability,
       CASE WHEN key BETWEEN 0 AND 11 THEN {NOTE_NAMES}[key + 1] END AS key_string,
       CASE mode WHEN 1 THEN 'maj' WHEN 0 THEN 'min' END AS mode_string,
       key_string || ' ' || mode_string AS tonality,
       list_avg(list_filter(bars_start, lambda x: isfinite(x))) AS avg_bars_start,
       list_avg(list_filter(beats_start, lambda x: isfinite(x))) AS avg_beats_start
"""

DERIVED_SONGS = f"({_WITH_DERIVED} FROM songs)"

HAS_NO_MISSING_VALUES = """(
    len(list_filter([artist_familiarity, artist_hotttnesss, danceability, duration, end_of_fade_in,
                     energy, loudness, start_of_fade_out, tempo], lambda x: NOT isnan(x))) = 9
    AND list_count([track_id, artist_id, artist_name, release, title]) = 5
    AND list_count([key, mode, time_signature, year]) = 4
    AND list_count([bars_start, beats_start, sections_start, segments_start, tatums_start]) = 5
    AND artist_terms IS NOT NULL)"""

_IS_COMPLETE = f"""
{HAS_NO_MISSING_VALUES} AND len(artist_terms) > 0 AND len(bars_start) > 0 AND len(beats_start) > 0
AND len(sections_start) > 0 AND len(tatums_start) > 0
"""

COMPLETE_SONGS = f"(SELECT * FROM {DERIVED_SONGS} WHERE {_IS_COMPLETE})"

TRACKS = f"(SELECT DISTINCT ON (track_id) * FROM {DERIVED_SONGS})"
COMPLETE_TRACKS = f"(SELECT DISTINCT ON (track_id) * FROM {COMPLETE_SONGS})"
GENRES = "(SELECT DISTINCT track_id, genre FROM song_genres WHERE genre IS NOT NULL)"

HAS_UNDECODABLE_TERM = """
coalesce(len(list_filter(artist_terms, lambda x: x IS NOT NULL AND try(decode(x)) IS NULL)), 0) > 0
"""

READABLE_FILES = f"""(
SELECT file_id, modified_at, analysis.track_id, metadata.artist_familiarity,
       metadata.artist_hotttnesss, metadata.artist_id, metadata.artist_latitude,
       metadata.artist_location, metadata.artist_longitude, metadata.artist_name, metadata.release,
       metadata.song_hotttnesss, metadata.title, analysis.danceability, analysis.duration,
       analysis.end_of_fade_in, analysis.energy, analysis.key, analysis.loudness, analysis.mode,
       analysis.start_of_fade_out, analysis.tempo, analysis.time_signature, musicbrainz.year,
       list_transform(artist_terms, lambda x: try(decode(x))) AS artist_terms,
       bars_start::DOUBLE[] AS bars_start, beats_start::DOUBLE[] AS beats_start,
       sections_start::DOUBLE[] AS sections_start, segments_start::DOUBLE[] AS segments_start,
       tatums_start::DOUBLE[] AS tatums_start
FROM song_files
WHERE ends_with(path, '.h5') AND analysis.track_id IS NOT NULL AND NOT ({HAS_UNDECODABLE_TERM}))"""

COMPLETE_FILES = f"""(
SELECT DISTINCT ON (file_id) * FROM ({_WITH_DERIVED} FROM {READABLE_FILES}) WHERE {_IS_COMPLETE})"""

LABEL_FIELDS = """(
SELECT file_name, line_no, fields[1] AS track_id, fields[2] AS genre, fields[3] AS confidence
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM label_lines)
WHERE line_no > 1 AND len(fields) = 3)"""

TOPIC_WEIGHTS = "(SELECT * FROM topic_terms WHERE isfinite(weight) AND weight > 0)"

TOP_TOPIC_TERMS = f"""(
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term))::INTEGER AS rank,
       term, weight / sum(weight) OVER (PARTITION BY topic) AS probability
FROM {TOPIC_WEIGHTS} QUALIFY rank <= 5)"""


def lower_ascii(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters A-Z."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def is_missing_text_sql(expr: str) -> str:
    """Return a SQL predicate for a string that is null, empty, or contains 'None' or 'NULL'."""
    return f"coalesce({expr} = '' OR contains({expr}, 'None') OR contains({expr}, 'NULL'), true)"


def unpivot(source: str, columns: str, sql_type: str) -> str:
    """Return a subquery that unpivots the space-separated columns into place, name and value."""
    structs = ", ".join(
        f"{{'place': {position}, 'name': '{name}', 'value': {name}::{sql_type}}}"
        for position, name in enumerate(columns.split())
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {source})"


def unpivot_finite(source: str, columns: str) -> str:
    """Return a subquery that unpivots numeric columns and keeps only finite values."""
    return f"(SELECT * FROM {unpivot(source, columns, 'DOUBLE')} WHERE isfinite(value))"


def term_counts(terms_expr: str) -> str:
    """Return a subquery of track_id, term and tf for a list expression's non-null elements."""
    return f"""(
SELECT track_id, term, count(*)::INTEGER AS tf
FROM (SELECT track_id, unnest({terms_expr}) AS term FROM {TRACKS})
WHERE term IS NOT NULL GROUP BY ALL)"""


def term_statistics(terms_expr: str) -> str:
    """Return a subquery of term, term_id, n_occurrences, df and idf per term in ``term_counts``."""
    return f"""(
SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_id,
       sum(tf)::BIGINT AS n_occurrences, count(*) AS df,
       ln(((SELECT count(DISTINCT track_id) FROM songs) + 1) / (count(*) + 1)) AS idf
FROM {term_counts(terms_expr)} GROUP BY term)"""


def winning_topics(source: str, key: str) -> str:
    """Return a subquery of the top-scoring topic and its strength for each key.

    Rows are omitted if none of their first five artist terms has a topic weight.
    """
    return f"""(
WITH votes AS (
    SELECT term, topic, weight / sum(weight) OVER (PARTITION BY term) AS vote FROM {TOPIC_WEIGHTS}
), items AS (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS n_voting
    FROM (SELECT {key}, unnest(artist_terms[1:5]) AS term FROM {source})
    WHERE term IN (SELECT term FROM votes)
), scores AS (
    SELECT {key}, topic, n_voting, sum(vote) AS score
    FROM items JOIN votes USING (term) GROUP BY {key}, topic, n_voting
    QUALIFY score >= max(score) OVER (PARTITION BY {key}) - 1e-9
)
SELECT {key}, min(topic) AS topic, arg_min(score / n_voting, topic) AS strength
FROM scores GROUP BY {key})"""
