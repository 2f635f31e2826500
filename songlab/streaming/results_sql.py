"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from songlab.plans.shared_sql import (
    COMPLETE_TRACKS,
    GENRE_OF_TOPIC,
    READABLE_FILES,
    is_missing_text_sql,
    unpivot,
    term_statistics,
    winning_topics,
)

_DAY = "make_timestamp(epoch_us(modified_at))::DATE"
_MONITORED_FIELDS = (
    "artist_location title song_hotttnesss year artist_terms beats_start"
)

LATEST_DELIVERIES = f"""
SELECT track_id, file_id, modified_at, title, artist_id, tempo, year, artist_terms,
       len(beats_start)::INTEGER AS n_beats,
       count(DISTINCT file_id) OVER (PARTITION BY track_id) AS n_versions
FROM {READABLE_FILES}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY modified_at DESC, file_id DESC) = 1
"""

PREPARED_TRACKS = f"""
SELECT track_id, year, density, fadedness, variability, key_string, mode_string, tonality,
       avg_bars_start, avg_beats_start
FROM {COMPLETE_TRACKS}
"""

DAILY_MISSING = f"""
WITH flags AS (
    SELECT DISTINCT file_id, {_DAY} AS day,
           {is_missing_text_sql("metadata.artist_location")} AS artist_location,
           {is_missing_text_sql("metadata.title")} AS title,
           isnan(metadata.song_hotttnesss) IS NOT FALSE AS song_hotttnesss,
           (musicbrainz.year > 0) IS NOT TRUE AS year,
           (len(artist_terms) > 0) IS NOT TRUE AS artist_terms,
           (len(beats_start) > 0) IS NOT TRUE AS beats_start
    FROM song_files WHERE ends_with(path, '.h5')
)
SELECT day, name AS field, count(*) AS n_files, count(*) FILTER (value) AS n_missing,
       n_missing / n_files AS fraction
FROM {unpivot("flags", _MONITORED_FIELDS, "BOOLEAN")} GROUP BY day, name
"""

TERM_FREQUENCIES = (
    f"SELECT * EXCLUDE (term_id) FROM {term_statistics('artist_terms[1:5]')}"
)

DAILY_GENRES = f"""
WITH files AS (SELECT DISTINCT ON (file_id) * FROM {READABLE_FILES})
SELECT {_DAY} AS day, {GENRE_OF_TOPIC} AS genre, count(*) AS n_files
FROM files LEFT JOIN {winning_topics("files", "file_id")} USING (file_id) GROUP BY ALL
"""
