"""Label a new model's topics by matching them to stored topics or known genres."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, posexplode, transform

from songlab.operators.ranking import top_per_group
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df
from songlab.topics.model import TopicModel, elementwise_sum


def match_topics(new: TopicModel, stored: TopicModel) -> DataFrame:
    """Match topics one-to-one, maximising the total cosine similarity of their term weights.

    Returns new_topic, stored_topic and similarity; the last two are null for unmatched new topics.
    """
    similarity = cosine_similarities(new, stored)
    assignment = solve_assignment(similarity)
    rows = [
        (
            (
                topic,
                stored.topics[assignment[index]],
                float(similarity[index, assignment[index]]),
            )
            if index in assignment
            else (topic, None, None)
        )
        for index, topic in enumerate(new.topics)
    ]
    schema = "new_topic int, stored_topic long, similarity double"
    return create_local_df(new.terms.sparkSession, rows, schema)


def renumber_topics(new: TopicModel, matches: DataFrame, first_free: int) -> TopicModel:
    """Give matched topics their stored ids, and the rest unused ids starting at ``first_free``."""
    id_map = dict(matches.select("new_topic", "stored_topic").dropna().collect())
    unused_ids = (
        topic_id for topic_id in count(first_free) if topic_id not in id_map.values()
    )
    topic_ids = [
        id_map[topic] if topic in id_map else next(unused_ids) for topic in new.topics
    ]
    return replace(new, topics=topic_ids)


def match_genres(tracks: DataFrame, topics: Sequence[int]) -> DataFrame:
    """Assign distinct genres to topics, maximising agreement with the tracks' known genres.

    Takes tracks with a topic and a genre; returns topic, genre, n_labelled and n_agreeing. The genre
    is null if the topic shares no track with any unassigned genre. With k topics, only each topic's
    top k genres need to be considered, since the other topics can take at most k - 1 of them.
    """
    counts = checkpoint(tracks.groupBy("topic", "genre").count())
    n_labelled = dict(counts.groupBy("topic").sum("count").collect())
    top_genres = top_per_group(
        counts, ["topic"], [desc("count"), "genre"], len(topics)
    ).collect()
    genres = sorted({row.genre for row in top_genres})
    contingency = np.zeros((len(topics), len(genres)), dtype=np.int64)
    for row in top_genres:
        contingency[topics.index(row.topic), genres.index(row.genre)] = row["count"]

    assignment = solve_assignment(contingency)
    rows = []
    for index, topic in enumerate(topics):
        n_agreeing = (
            int(contingency[index, assignment[index]]) if index in assignment else 0
        )
        genre = genres[assignment[index]] if n_agreeing else None
        rows.append((topic, genre, n_labelled.get(topic, 0), n_agreeing))
    schema = "topic int, genre string, n_labelled long, n_agreeing long"
    return create_local_df(tracks.sparkSession, rows, schema)


def cosine_similarities(new: TopicModel, stored: TopicModel) -> np.ndarray:
    """Return the (new topic, stored topic) similarity matrix. Sums over terms run in Spark."""
    n_new = len(new.topics)
    products = transform("topic_weights", lambda weight: weight * col("stored_weight"))
    dot_products = (
        stored.terms.select(
            "term", posexplode("topic_weights").alias("slot", "stored_weight")
        )
        .filter(col("stored_weight") > 0)
        .join(new.terms, "term")
        .select("slot", products.alias("products"))
        .groupBy("slot")
        .agg(elementwise_sum("products", n_new))
    )
    similarity = np.zeros((n_new, len(stored.topics)))
    for index, column in dot_products.collect():
        similarity[:, index] = column
    return np.nan_to_num(
        similarity / np.outer(_compute_topic_norms(new), _compute_topic_norms(stored))
    )


def solve_assignment(scores: np.ndarray) -> dict[int, int]:
    """Assign as many rows as possible to distinct columns, maximising the total score.

    Uses the Hungarian algorithm: each row follows the shortest augmenting path to an unassigned
    column, and the column potentials are raised to keep reduced costs non-negative.
    """
    n_rows, n_columns = scores.shape
    if n_rows > n_columns:
        return {row: column for column, row in solve_assignment(scores.T).items()}
    row_by_column = np.full(n_columns, -1)
    potentials = np.zeros(n_columns)
    for row in range(n_rows):
        costs = potentials - scores[row]
        predecessors = np.full(n_columns, -1)
        unvisited = np.ones(n_columns, bool)
        while row_by_column[column := np.where(unvisited, costs, np.inf).argmin()] >= 0:
            unvisited[column] = False
            edge_costs = potentials - scores[row_by_column[column]]
            new_costs = costs[column] + edge_costs - edge_costs[column]
            improved = unvisited & (new_costs < costs)
            costs[improved], predecessors[improved] = new_costs[improved], column
        potentials[~unvisited] += costs[column] - costs[~unvisited]
        while predecessors[column] >= 0:
            row_by_column[column] = row_by_column[predecessors[column]]
            column = predecessors[column]
        row_by_column[column] = row
    return {
        row: column for column, row in enumerate(row_by_column.tolist()) if row >= 0
    }


def _compute_topic_norms(model: TopicModel) -> np.ndarray:
    squares = transform("topic_weights", lambda weight: weight * weight).alias(
        "squares"
    )
    (sums,) = (
        model.terms.select(squares)
        .agg(elementwise_sum("squares", len(model.topics)))
        .first()
    )
    return np.sqrt(np.array(sums, dtype=float))
