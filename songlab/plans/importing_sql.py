"""DuckDB reference SQL for the import queries."""

from songlab.plans.shared_sql import (
    HAS_UNDECODABLE_TERM,
    LABEL_FIELDS,
    READABLE_FILES,
    TRACKS,
)

IMPORTED_SONGS = f"SELECT * EXCLUDE (file_id, modified_at) FROM {READABLE_FILES}"

REJECTED_FILES = f"""
SELECT DISTINCT file_id, path,
       CASE WHEN NOT ends_with(path, '.h5') THEN 'foreign_file'
            WHEN metadata IS NULL AND analysis IS NULL AND musicbrainz IS NULL THEN 'unreadable'
            WHEN analysis.track_id IS NULL THEN 'no_track_id'
            WHEN {HAS_UNDECODABLE_TERM} THEN 'bad_utf8' END AS reason
FROM song_files WHERE reason IS NOT NULL
"""

MERGED_CATALOG = f"""
WITH newest AS (
    SELECT DISTINCT ON (track_id) * FROM {READABLE_FILES} ORDER BY modified_at DESC, file_id DESC
)
SELECT track_id,
       CASE WHEN track_id IN (SELECT track_id FROM songs) THEN 'updated' ELSE 'inserted' END
           AS action,
       file_id, artist_id, title, tempo, year, artist_terms, len(beats_start)::INTEGER AS n_beats
FROM newest
UNION ALL
SELECT track_id, 'kept', NULL, artist_id, title, tempo, year, artist_terms,
       len(beats_start)::INTEGER
FROM {TRACKS} ANTI JOIN newest USING (track_id)
"""

FIRST_PAGE = f"""
SELECT (row_number() OVER (ORDER BY track_id))::INTEGER AS position,
       track_id, artist_name, title, year, artist_terms[1:5] AS leading_terms
FROM {TRACKS} ORDER BY track_id LIMIT 20
"""

TYPED_LABELS = f"""
SELECT file_name, line_no, nullif(track_id, '') AS track_id, nullif(genre, '') AS genre,
       CASE WHEN regexp_full_match(trim(confidence, ' '),
                                   '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(confidence, ' ') AS DOUBLE) END AS confidence
FROM {LABEL_FIELDS}
"""

SONGS_WITH_EXTERNAL_LABELS = f"""
SELECT track_id, artist_name, title, nullif(genre, '') AS external_genre, file_name, line_no
FROM songs JOIN {LABEL_FIELDS} USING (track_id) WHERE track_id <> ''
"""

VERSIONS_SIDE_BY_SIDE = """
SELECT songs.track_id, artist_name, title AS title_x, duration AS duration_x,
       loudness AS loudness_x, tempo AS tempo_x, file_id, metadata.title AS title_y,
       analysis.duration AS duration_y, analysis.loudness AS loudness_y, analysis.tempo AS tempo_y
FROM songs JOIN song_files ON songs.track_id = analysis.track_id
"""
