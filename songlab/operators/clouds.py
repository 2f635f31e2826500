"""Word weights for word clouds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, first, row_number, split

from songlab.functions.text import ascii_lower
from songlab.operators.ranking import top_per_group

STOP_WORDS = ("and", "of", "the")
MAX_WORDS = 2_000


def word_weights(
    terms_df: DataFrame,
    group_col: str,
    max_words: int | None = MAX_WORDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return group, word, n, rank and weight, given one row per ``term`` occurrence in a group.

    A word's weight is its count relative to the group's most frequent word. Terms are aggregated
    first, so each distinct term is tokenised only once per group. Pass ``max_words=None`` only
    when the groups are known to be small.
    """
    word_counts_df = (
        terms_df.groupBy(group_col, "term")
        .count()
        .select(
            group_col, "count", explode(split(ascii_lower("term"), " ")).alias("word")
        )
        .filter(~col("word").isin("", *stop_words))
        .groupBy(group_col, "word")
        .agg(F.sum("count").alias("n"))
    )
    order_by = [desc("n"), "word"]
    window = Window.partitionBy(group_col).orderBy(*order_by)
    if max_words is None:
        ranked_df = word_counts_df.withColumn("rank", row_number().over(window))
    else:
        ranked_df = top_per_group(word_counts_df, [group_col], order_by, max_words)
    return ranked_df.withColumn("weight", col("n") / first("n").over(window))
