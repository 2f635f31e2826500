"""DuckDB reference SQL for the exploration queries."""

from songlab.plans.shared_sql import (
    COMPLETE_SONGS,
    COMPLETE_TRACKS,
    GENRES,
    TOP_TOPIC_TERMS,
    TRACKS,
    unpivot_finite,
    lower_ascii,
)

_CORRELATION_MEASURES = """artist_familiarity artist_hotttnesss duration end_of_fade_in key loudness mode
start_of_fade_out tempo time_signature density fadedness variability"""
_PLOTTED_MEASURES = """duration loudness tempo year density fadedness variability artist_hotttnesss
artist_familiarity"""
_YEAR_MEASURES = "tempo duration loudness artist_hotttnesss"
_GENRE_MEASURES = """year loudness tempo artist_hotttnesss artist_familiarity density time_signature
duration"""

_NUMBERED_SONGS = f"(SELECT row_number() OVER () AS song, * FROM {COMPLETE_SONGS})"
_WORDS = f"unnest(string_split({lower_ascii('term')}, ' '))"

_BIN_EXPRESSIONS = """
min(value) OVER (PARTITION BY name) AS low, max(value) OVER (PARTITION BY name) AS high,
CASE WHEN high = low THEN 0
     ELSE least(19, floor((value - low) / (high - low) * 20)) END::INTEGER AS bin
"""

_BINNED = f"""
SELECT song, place, name, {_BIN_EXPRESSIONS}
FROM {unpivot_finite(_NUMBERED_SONGS, _PLOTTED_MEASURES)} WHERE year > 1920
"""

CHART_SERIES = f"""
SELECT chart, name AS measure, group_name, count(*) AS n,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (
    SELECT 'by_year' AS chart, year::VARCHAR AS group_name, year, name, value
    FROM {unpivot_finite(COMPLETE_TRACKS, _YEAR_MEASURES)}
    UNION ALL
    SELECT 'by_genre', genre, year, name, value
    FROM {unpivot_finite(COMPLETE_TRACKS, _GENRE_MEASURES)} JOIN {GENRES} USING (track_id)
)
WHERE year > 1920 GROUP BY ALL
"""

CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT song, place, name, value FROM {unpivot_finite(_NUMBERED_SONGS, _CORRELATION_MEASURES)}
), found AS (
    SELECT a.name AS x, b.name AS y, count(*) AS n,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
                THEN corr(a.value, b.value) END AS r
    FROM cells a JOIN cells b ON a.song = b.song AND a.place > b.place GROUP BY a.name, b.name
), names AS (
    SELECT * FROM unnest({_CORRELATION_MEASURES.split()}) WITH ORDINALITY AS listed(name, place)
)
SELECT a.name AS x, b.name AS y, coalesce(n, 0) AS n, r
FROM names a JOIN names b ON a.place > b.place
LEFT JOIN found ON found.x = a.name AND found.y = b.name
"""

HISTOGRAMS = f"SELECT name AS measure, bin, count(*) AS n, low, high FROM ({_BINNED}) GROUP BY ALL"

PAIR_DENSITIES = f"""
WITH binned AS MATERIALIZED ({_BINNED})
SELECT a.name AS x, b.name AS y, a.bin AS bin_x, b.bin AS bin_y, count(*) AS n
FROM binned a JOIN binned b ON a.song = b.song AND a.place > b.place GROUP BY ALL
"""

GENRE_BALANCE = f"""
SELECT genre, count(*) AS n_tracks, count(DISTINCT artist_id) AS n_artists,
       count(*) / (SELECT count(DISTINCT track_id) FROM songs) AS share
FROM {TRACKS} LEFT JOIN {GENRES} USING (track_id) GROUP BY genre
"""

GENRE_SPREAD = f"""
SELECT genre, measure, len(sorted) AS n, sorted[1] AS min_value,
       sorted[ceil(0.25 * n)::BIGINT] AS q25, sorted[ceil(0.5 * n)::BIGINT] AS q50,
       sorted[ceil(0.75 * n)::BIGINT] AS q75, sorted[n] AS max_value,
       list_avg(sorted) AS mean_value
FROM (
    SELECT genre, name AS measure, list(value ORDER BY value) AS sorted
    FROM {unpivot_finite(TRACKS, _GENRE_MEASURES)} JOIN {GENRES} USING (track_id)
    WHERE year > 1920 GROUP BY ALL
)
"""

GENRE_HISTOGRAMS = f"""
SELECT genre, name AS measure, bin, count(*) AS n, low, high
FROM (
    SELECT genre, name, {_BIN_EXPRESSIONS}
    FROM {unpivot_finite(TRACKS, _GENRE_MEASURES)} JOIN {GENRES} USING (track_id) WHERE year > 1920
)
GROUP BY ALL
"""

GENRES_BY_YEAR = f"""
SELECT year, genre, count(*) AS n_tracks,
       n_tracks / sum(n_tracks) OVER (PARTITION BY year) AS share_of_year,
       n_tracks / sum(n_tracks) OVER (PARTITION BY genre) AS share_of_genre
FROM {TRACKS} JOIN {GENRES} USING (track_id) WHERE year > 1920 GROUP BY year, genre
"""

GENRE_CLOUDS = f"""
SELECT genre, word, count(*) AS n,
       (row_number() OVER (PARTITION BY genre ORDER BY n DESC, word))::INTEGER AS rank,
       n / max(n) OVER (PARTITION BY genre) AS weight
FROM (
    SELECT genre, {_WORDS} AS word
    FROM (SELECT genre, unnest(artist_terms) AS term FROM {TRACKS} JOIN {GENRES} USING (track_id))
)
WHERE word NOT IN ('', 'and', 'of', 'the') GROUP BY genre, word QUALIFY rank <= 2000
"""

TOPIC_CLOUDS = f"""
SELECT topic, word, count(*) AS n, n / max(n) OVER (PARTITION BY topic) AS weight
FROM (SELECT topic, {_WORDS} AS word FROM {TOP_TOPIC_TERMS})
WHERE word NOT IN ('', 'and', 'of', 'the') GROUP BY topic, word
"""

ARTIST_PROFILES = f"""
WITH tracks AS (
    SELECT artist_id, artist_name, genre,
           count(artist_name) OVER (PARTITION BY artist_id, artist_name) AS n_name,
           count(genre) OVER (PARTITION BY artist_id, genre) AS n_genre
    FROM {TRACKS} LEFT JOIN {GENRES} USING (track_id) WHERE artist_id IS NOT NULL
)
SELECT artist_id, first(artist_name ORDER BY n_name DESC, artist_name) AS artist_name,
       count(*) AS n_tracks, count(genre) AS n_labelled, count(DISTINCT genre) AS n_genres,
       first(genre ORDER BY n_genre DESC, genre) AS main_genre,
       max(n_genre) / nullif(n_labelled, 0) AS main_share
FROM tracks GROUP BY artist_id
"""
