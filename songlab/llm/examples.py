"""Sample labelled examples for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from songlab.functions import draws
from songlab.operators.joins import Lookup
from songlab.operators.ranking import with_row_number


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents and return their distinct (text, label).

    ``labels`` has columns doc_id and label. Labels other than 0 and 1, including null, are ignored,
    as are documents with conflicting labels or null text. Only the sampled texts are shuffled.

    Uses row numbers because a sort with a limit would send ``max_examples`` ids from every
    partition to a single task.
    """
    label = col("label").cast("int")
    labelled_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    ranked_df = with_row_number(
        labelled_df,
        [],
        [draws.seeded_hash("doc_id", seed, "examples"), "doc_id"],
        "turn",
    )
    sampled_df = ranked_df.filter(col("turn") < max_examples).select("doc_id", "label")
    texts_df = documents.select("doc_id", "text").filter("text IS NOT NULL")
    return (
        Lookup.build(sampled_df, "doc_id")
        .attach(texts_df, "inner")
        .select("text", "label")
        .distinct()
    )
