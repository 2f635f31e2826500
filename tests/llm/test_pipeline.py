"""Tests for the pipeline stages, empty input handling, and query plan efficiency."""

import random
import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from songlab.llm import queries
from songlab.llm.__main__ import main
from songlab.sources.tables import stage_table
from tests.checks import get_query_plan, stored
from tests.llm import corpora

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.document_licenses,
    queries.source_mix,
    queries.quality_verdicts,
]
ROW_WISE_QUERIES = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_secrets,
]
OTHER_QUERIES = [
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.url_verdicts,
]


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: corpora.generate_text(rng, 120) for n in range(100)}
    toxic_ids = set(range(100, 130))
    benchmark_text = corpora.generate_text(rng, 15)
    texts |= {
        n: corpora.insert_insults(rng, corpora.generate_text(rng, 120))
        for n in toxic_ids
    }
    texts |= {
        200: texts[1],
        201: f"own words\n{texts[2]}",
        202: re.sub(
            r"((?:\S+ ){20})", r"\1\n", corpora.apply_random_edits(rng, texts[3], 1)
        ),
        203: f"{corpora.generate_text(rng, 50)} {benchmark_text}",
        204: None,
        205: "",
    }
    documents = [
        (n, text, None, "ab"[n % 2], text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(130)]
    data_dir = corpora.write(
        tmp_path,
        documents=documents + documents[:1],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    documents_df = corpora.with_conflicting_columns(
        queries.load(spark, data_dir, "documents")
    )
    remaining_ids = set(texts)
    input_dtypes = documents_df.dtypes
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        cleaning_stages, [toxic_ids, {200}, {202}, {203}], strict=True
    ):
        documents_df, remaining_ids = (
            stage_table(stage(spark, documents_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert {
            row.doc_id for row in documents_df.collect()
        } == remaining_ids and documents_df.dtypes == input_dtypes
    assert documents_df.count() == len(remaining_ids)
    assert documents_df.where("doc_id = 201").select("text", "n_chars").first() == (
        "own words",
        9,
    )

    mixed_df = stage_table(mix_stage(spark, documents_df, data_dir))
    corpora.assert_conflicting_columns_preserved(mixed_df, "copy")
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts["b"] / counts["a"] == pytest.approx(2, rel=0.1)


@pytest.mark.parametrize(
    "query",
    [*NATIVE_QUERIES, *ROW_WISE_QUERIES, *OTHER_QUERIES, corpus_pipeline.run],
    ids=lambda q: q.__name__,
)
def test_empty_input_returns_no_rows_and_plan_avoids_expensive_operators(
    spark, tmp_path, monkeypatch, query
):
    if query in NATIVE_QUERIES:
        for name in ("mapInArrow", "mapInPandas", "rdd"):
            monkeypatch.setattr(DataFrame, name, None)
    result_df = query(spark, corpora.write(tmp_path))
    operators = " ".join(
        re.findall(r"^\(\d+\) (\w+)", get_query_plan(result_df), re.MULTILINE)
    )
    assert result_df.collect() == [] and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", operators
    )
    assert query not in NATIVE_QUERIES or not re.search(
        "Python|Arrow|Pandas", operators
    )
    assert query not in ROW_WISE_QUERIES or "Exchange" not in operators


def test_cli_writes_query_result(spark, tiny_catalog, tmp_path):
    main(["document_licenses", tiny_catalog, str(tmp_path)])
    assert len(stored(tmp_path, "document_licenses")) == len(
        stored(tiny_catalog, "documents")
    )
