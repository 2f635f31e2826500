"""DuckDB reference SQL for the feature engineering queries."""

from songlab.plans.shared_sql import (
    COMPLETE_FILES,
    COMPLETE_TRACKS,
    GENRES,
    TRACKS,
    unpivot_finite,
    unpivot,
    term_counts,
    term_statistics,
)

_TEXT_COLUMNS = (
    "key_string mode_string tonality artist_id artist_name release title track_id genre"
)
_NUMERIC_COLUMNS = """artist_familiarity artist_hotttnesss duration end_of_fade_in key loudness mode
start_of_fade_out tempo time_signature density fadedness variability avg_bars_start
avg_beats_start"""
_CREDIT_COLUMNS = "artist_id artist_name release"


def _string_indices_sql(source: str, columns: str) -> str:
    return f"""(
SELECT name, value, count(*) AS n,
       row_number() OVER (PARTITION BY name ORDER BY n DESC, value) - 1 AS value_index
FROM {unpivot(source, columns, "VARCHAR")} WHERE value IS NOT NULL GROUP BY name, value)"""


LEADING_VOCABULARY = (
    f"SELECT * FROM {term_statistics('artist_terms[1:5]')} WHERE term_id < 262144"
)

LEADING_TFIDF = f"""
SELECT track_id, term, tf, tf * idf AS tfidf
FROM {term_counts("artist_terms[1:5]")} JOIN ({LEADING_VOCABULARY}) USING (term)
"""

TERM_VECTORS = f"""
WITH vocabulary AS (
    SELECT * FROM {term_statistics("artist_terms")} WHERE term_id < 262144
), vectors AS (
    SELECT track_id, list(term_id ORDER BY term_id) AS ids, list(tf * idf ORDER BY term_id) AS tfidf
    FROM {term_counts("artist_terms")} JOIN vocabulary USING (term) GROUP BY track_id
)
SELECT track_id, (SELECT count(*) FROM vocabulary)::INTEGER AS vector_size,
       coalesce(ids, []) AS term_ids, coalesce(tfidf, []) AS weights
FROM {TRACKS} LEFT JOIN vectors USING (track_id)
"""

TEXT_INDICES = f"""
WITH tracks AS (SELECT * FROM {TRACKS} LEFT JOIN {GENRES} USING (track_id))
SELECT name AS column_name, value, n, value_index FROM {_string_indices_sql("tracks", _TEXT_COLUMNS)}
"""

INDEXED_DELIVERIES = f"""
WITH learned AS {_string_indices_sql(TRACKS, _CREDIT_COLUMNS)}, deliveries AS (
    SELECT DISTINCT file_id, metadata.artist_id, metadata.artist_name, metadata.release
    FROM song_files WHERE metadata IS NOT NULL
), numbered AS (
    SELECT file_id, list(coalesce(value_index, size, 0) ORDER BY place) AS numbers,
           count(*) FILTER (value_index IS NULL)::INTEGER AS n_unseen
    FROM {unpivot("deliveries", _CREDIT_COLUMNS, "VARCHAR")}
    LEFT JOIN learned USING (name, value)
    LEFT JOIN (SELECT name, count(*) AS size FROM learned GROUP BY name) USING (name)
    GROUP BY file_id
)
SELECT file_id, numbers[1] AS artist_id_index, numbers[2] AS artist_name_index,
       numbers[3] AS release_index, n_unseen
FROM numbered
"""

MODEL_MATRIX = f"""
WITH usable AS (
    SELECT *, [artist_familiarity, artist_hotttnesss, duration, end_of_fade_in, key, loudness, mode,
               start_of_fade_out, tempo, time_signature, density, fadedness, variability,
               avg_bars_start, avg_beats_start] AS numbers
    FROM {COMPLETE_TRACKS} JOIN {GENRES} USING (track_id)
    WHERE key BETWEEN 0 AND 11 AND mode IN (0, 1) AND duration <> 0
          AND len(list_filter(numbers, lambda x: isfinite(x))) = 15
), indexed AS (
    SELECT track_id, numbers, list(value_index::DOUBLE ORDER BY place) AS indices
    FROM {unpivot("usable", _TEXT_COLUMNS, "VARCHAR")}
    JOIN {_string_indices_sql("usable", _TEXT_COLUMNS)} USING (name, value) GROUP BY ALL
)
SELECT track_id, numbers || indices[1:8] AS features, indices[9] AS label FROM indexed
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT name, value, 1 AS old, 0 AS new FROM {unpivot_finite(COMPLETE_TRACKS, _NUMERIC_COLUMNS)}
    UNION ALL
    SELECT name, value, 0, 1 FROM {unpivot_finite(COMPLETE_FILES, _NUMERIC_COLUMNS)}
), gaps AS (
    SELECT *, sum(old) OVER up_to / nullif(sum(old) OVER whole, 0)
              - sum(new) OVER up_to / nullif(sum(new) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY name), up_to AS (PARTITION BY name ORDER BY value)
)
SELECT name AS feature, count(*) FILTER (old = 1) AS n_catalog,
       count(*) FILTER (new = 1) AS n_delivered, avg(value) FILTER (old = 1) AS mean_catalog,
       avg(value) FILTER (new = 1) AS mean_delivered, max(abs(gap)) AS distance
FROM unnest({_NUMERIC_COLUMNS.split()}) AS listed(name) LEFT JOIN gaps USING (name) GROUP BY name
"""
