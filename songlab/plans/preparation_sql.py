"""Expected results of the preparation and data quality queries, in DuckDB SQL."""

from songlab.plans.shared_sql import (
    COMPLETE_SONGS,
    COMPLETE_TRACKS,
    DERIVED_SONGS,
    GENRES,
    HAS_NO_MISSING_VALUES,
    TRACKS,
    is_missing_text_sql,
    unpivot,
)

_TEXT_COLUMNS = "track_id artist_id artist_location artist_name release title".split()
_INTEGER_COLUMNS = "key mode time_signature year".split()
_DOUBLE_COLUMNS = """artist_familiarity artist_hotttnesss artist_latitude artist_longitude song_hotttnesss
danceability duration end_of_fade_in energy loudness start_of_fade_out tempo""".split()
_ONSET_COLUMNS = "bars_start beats_start sections_start segments_start tatums_start"

_MISSING_CONDITIONS = {
    **{name: is_missing_text_sql(name) for name in _TEXT_COLUMNS},
    **{name: f"{name} IS NULL" for name in _INTEGER_COLUMNS},
    **{name: f"{name} IS NULL OR isnan({name})" for name in _DOUBLE_COLUMNS},
}

_SCALAR_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({is_missing}) AS n_missing,
           {f"count(*) FILTER ({name} = 0)" if name in _DOUBLE_COLUMNS else "NULL"} AS n_zero
    FROM songs""" for name, is_missing in _MISSING_CONDITIONS.items())

PREPARED_SONGS = f"""
SELECT track_id, artist_familiarity, artist_hotttnesss, artist_id, artist_name, release, title,
       duration, end_of_fade_in, key, loudness, mode, start_of_fade_out, tempo, time_signature,
       year, artist_terms, density, fadedness, variability, key_string, mode_string, tonality,
       avg_bars_start, avg_beats_start
FROM {COMPLETE_SONGS}
"""

MISSING_VALUES = f"""
SELECT column_name, n_rows, n_missing, n_missing / nullif(n_rows, 0) AS fraction
FROM ({_SCALAR_COUNTS})
"""

EMPTY_LISTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) - count(*) FILTER ({name if name == "year" else f"len({name})"} > 0)
               AS n_missing,
           n_missing / nullif(n_rows, 0) AS fraction
    FROM songs""" for name in ["artist_terms", *_ONSET_COLUMNS.split(), "year"])

COLUMN_DECISIONS = f"""
SELECT column_name, n_missing / nullif(n_rows, 0) AS missing_fraction,
       n_zero / nullif(n_rows, 0) AS zero_fraction,
       CASE WHEN missing_fraction >= 0.5 THEN 'sparse'
            WHEN zero_fraction > 0.5 THEN 'mostly_zero' ELSE 'keep' END AS decision
FROM ({_SCALAR_COUNTS})
"""

DROPPED_ROWS_BY_RULE = f"""
WITH verdicts AS (
    SELECT list_transform([len(artist_terms) > 0, len(bars_start) > 0, len(beats_start) > 0,
                           len(sections_start) > 0, len(tatums_start) > 0, {HAS_NO_MISSING_VALUES}],
                          lambda passes: passes IS NOT TRUE) AS fails
    FROM songs
)
SELECT step, rule,
       (SELECT count(*) FROM verdicts WHERE fails[step]) AS n_failing,
       (SELECT count(*) FROM verdicts WHERE list_position(fails, true) = step) AS n_removed,
       (SELECT count(*) FROM verdicts WHERE NOT list_contains(fails[1:step], true)) AS n_left
FROM (VALUES (1, 'artist_terms'), (2, 'bars_start'), (3, 'beats_start'), (4, 'sections_start'),
             (5, 'tatums_start'), (6, 'null_or_nan')) AS rules(step, rule)
"""

MODEL_INPUT_PROBLEMS = f"""
SELECT track_id, unnest(list_filter([
    CASE WHEN key NOT BETWEEN 0 AND 11 THEN 'bad_key' END,
    CASE WHEN mode NOT IN (0, 1) THEN 'bad_mode' END,
    CASE WHEN duration = 0 THEN 'zero_duration' END,
    CASE WHEN isinf(artist_familiarity) OR isinf(artist_hotttnesss) OR isinf(duration)
              OR isinf(end_of_fade_in) OR isinf(loudness) OR isinf(start_of_fade_out)
              OR isinf(tempo) THEN 'infinite_value' END,
    CASE WHEN len(list_filter(bars_start || beats_start, lambda x: isfinite(x) IS NOT TRUE)) > 0
         THEN 'bad_onset' END,
    CASE WHEN genre IS NULL THEN 'no_label' END
], lambda found: found IS NOT NULL)) AS problem
FROM {COMPLETE_TRACKS} LEFT JOIN {GENRES} USING (track_id)
"""

ONSET_MEANS = f"""
SELECT track_id, name AS list_name, len(value)::INTEGER AS n_items,
       list_avg(list_filter(value, lambda x: isfinite(x))) AS mean_onset,
       CASE WHEN isfinite(duration) THEN n_items / nullif(duration, 0) END AS per_second
FROM {unpivot(TRACKS, _ONSET_COLUMNS, "DOUBLE[]")}
"""

TONALITY_COUNTS = f"""
SELECT name AS column_name, value, count(*) AS n
FROM {unpivot(DERIVED_SONGS, "key_string mode_string tonality", "VARCHAR")} GROUP BY ALL
"""
