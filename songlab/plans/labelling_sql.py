"""DuckDB reference SQL for the queries that use a stored topic model."""

from songlab.plans.shared_sql import (
    GENRE_OF_TOPIC,
    TOP_TOPIC_TERMS,
    TRACKS,
    term_counts,
    term_statistics,
    winning_topics,
)

TOP_TERMS_IN_USE = f"""
SELECT topic, rank, term, probability, coalesce(df, 0) AS n_tracks
FROM {TOP_TOPIC_TERMS} LEFT JOIN {term_statistics("artist_terms[1:5]")} USING (term)
"""

VOTED_GENRES = f"""
SELECT track_id, topic, strength, {GENRE_OF_TOPIC} AS genre
FROM {TRACKS} LEFT JOIN {winning_topics(TRACKS, "track_id")} USING (track_id)
"""

COHERENCE = f"""
WITH top AS (
    SELECT topic, rank, coalesce(list(track_id) FILTER (track_id IS NOT NULL), []) AS tracks
    FROM {TOP_TOPIC_TERMS} LEFT JOIN {term_counts("artist_terms")} USING (term) GROUP BY ALL
), pairs AS (
    SELECT a.topic, ln((len(list_intersect(a.tracks, b.tracks)) + 1) / len(a.tracks)) AS score
    FROM top a JOIN top b ON a.topic = b.topic AND a.rank < b.rank WHERE len(a.tracks) > 0
)
SELECT topic, count(score)::INTEGER AS n_pairs, avg(score) AS coherence
FROM (SELECT DISTINCT topic FROM top) LEFT JOIN pairs USING (topic) GROUP BY topic
"""
