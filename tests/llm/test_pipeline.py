"""Tests that each corpus pipeline stage takes effect and handles edge-case input."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from slicemeter.session import materialize
from tests.builders import collect_tuples
from tests.llm.corpus import make_df, make_edge_case_rows, generate_text, write_tables

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 150), "en", "hot" if n % 4 else "rare", 0) for n in range(240)
]

# One deliberately bad document for each filtering stage to remove.
BAD_DOC_BY_STAGE = {
    "quality_rules": (300, generate_text(300).upper(), "en", "hot", 0),
    "simhash_near_dedup": (
        301,
        CLEAN_DOCS[3][1].lower().replace("\n", " "),
        "en",
        "hot",
        0,
    ),
    "benchmark_decontamination": (
        302,
        f"{generate_text(302)} {BENCHMARK_ITEM}",
        "en",
        "hot",
        0,
    ),
}

parametrize_stages = pytest.mark.parametrize(
    "stage",
    dict(corpus_pipeline.STAGES).values(),
    ids=list(dict(corpus_pipeline.STAGES)),
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        corpus_dir,
        documents=[*CLEAN_DOCS, *BAD_DOC_BY_STAGE.values()],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_stages_remove_expected_documents_and_match_full_run(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        removed[name] = set(collect_tuples(before, "doc_id")) - set(
            collect_tuples(docs, "doc_id")
        )
    assert all(removed[name] == {row[:1]} for name, row in BAD_DOC_BY_STAGE.items())
    assert 90 < len(removed["source_mixing"]) < 150 and not removed["sharding"]
    assert docs.filter("source = 'rare'").count() > 0.29 * docs.count()

    output_rows = collect_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "text", "shard", "slot"
    )
    assert output_rows == collect_tuples(docs, "doc_id", "text", "shard", "slot")


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    started_stages, should_fail = [], [True]

    def halve(_spark, docs, _data_dir):
        started_stages.append("halve")
        return docs.filter("doc_id < 120")

    def trim(_spark, docs, _data_dir):
        started_stages.append("trim")
        return docs.filter(
            "assert_true(doc_id < 100) IS NULL" if should_fail else "doc_id < 100"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("halve", halve), ("trim", trim)])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _name: spark)
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    should_fail.clear()
    assert corpus_pipeline.run(spark, f"{data_dir}/", str(tmp_path)).count() == 100
    assert started_stages == ["halve", "trim", "trim"]
    with pytest.raises(ValueError, match="another data folder"):
        corpus_pipeline.run(spark, f"{data_dir}/other", str(tmp_path))


@parametrize_stages
def test_stage_does_not_modify_edge_case_rows(spark, data_dir, stage):
    documents = make_df(spark, make_edge_case_rows())
    result = stage(spark, documents, data_dir)
    added_columns = ["shard", "slot"] if stage is corpus_pipeline.pack_shards else []
    assert result.columns == documents.columns + added_columns
    row_counts = Counter(row[: len(documents.columns)] for row in result.collect())
    assert row_counts and row_counts <= Counter(map(tuple, documents.collect()))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
