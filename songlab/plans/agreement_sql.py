"""DuckDB reference queries for the label agreement reports."""

from songlab.plans.shared_sql import GENRES, LABEL_FIELDS, lower_ascii

_PAIRS = f"""(
SELECT true_genre, genre AS predicted_genre
FROM (
    SELECT track_id, any_value(tidy) AS true_genre
    FROM (SELECT track_id, {lower_ascii("trim(genre, ' ')")} AS tidy FROM {LABEL_FIELDS})
    WHERE tidy <> '' GROUP BY track_id HAVING count(DISTINCT tidy) = 1
) JOIN {GENRES} USING (track_id))"""

AGREEMENT_SCORES = f"""
WITH pairs AS {_PAIRS}, scores AS (
    SELECT genre,
           (SELECT count(*) FROM pairs WHERE true_genre = genre) AS n_true,
           (SELECT count(*) FROM pairs WHERE predicted_genre = genre) AS n_predicted,
           (SELECT count(*) FROM pairs WHERE true_genre = genre AND predicted_genre = genre)
               AS n_correct
    FROM (SELECT true_genre AS genre FROM pairs UNION SELECT predicted_genre FROM pairs)
)
SELECT *, 2 * n_correct / (n_true + n_predicted) AS f1,
       sum(n_correct) OVER () / sum(n_true) OVER () AS accuracy,
       sum(f1 * n_true) OVER () / sum(n_true) OVER () AS weighted_f1
FROM scores
"""

CONFUSION_MATRIX = f"""
SELECT true_genre, predicted_genre, count(*) AS n,
       n / sum(n) OVER (PARTITION BY true_genre) AS share_of_true,
       n / sum(n) OVER (PARTITION BY predicted_genre) AS share_of_predicted,
       row_number() OVER (PARTITION BY predicted_genre ORDER BY n DESC, true_genre) = 1
           AS is_best_name
FROM {_PAIRS} GROUP BY true_genre, predicted_genre
"""
