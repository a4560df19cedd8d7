"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

import pytest

import corpus_pipeline
from earshot.llm import queries
from earshot.sources.tables import read_table
from tests.llm.corpora import documents, random_words
from tests.llm.test_minmax_hash import brute_force_groups
from tests.support import assert_same_rows, run_sql

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = ("documents", "labels", "benchmark")


@pytest.mark.parametrize("name", ["repeated_line_removal", "repeated_passage_removal"])
def test_queries_match_reference_sql(spark, data_dir, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), data_dir)
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_pipeline_applies_all_stages(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{tmp_path}/shards"]
    )
    corpus_pipeline.main()
    result = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    docs, labels, benchmark = (
        read_table(spark, data_dir, name).toPandas() for name in TABLES
    )
    assert list(result.columns) == [*docs.columns, "slot", "shard"]
    assert result.merge(labels).toxic.mean() < 0.02 < labels.toxic.mean()
    assert all(
        is_kept
        for *_, is_kept in brute_force_groups(
            set(zip(result.doc_id, result.text)), 5
        ).values()
    )
    assert not any(item in text for item in benchmark.text for text in result.text)
    word_counts = result.text.str.split().str.len().groupby(result.source).sum()
    assert list(word_counts[:6] / word_counts.sum() * 39) == pytest.approx(
        [1, 2, 3, 1, 2, 3], abs=0.35
    )
    assert (
        set(result.shard) == set(range(8))
        and not result.duplicated(["shard", "slot"]).any()
    )


def test_stages_handle_edge_case_rows(spark, data_dir):
    rows = [
        (1, None, None, None, None),
        (None, "", "en", None, 0),
        (2, " ".join(random_words(0, 50_000)), None, None, None),
    ]
    docs = documents(spark, rows + rows[2:], SCHEMA)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
    assert sorted(row.doc_id or 0 for row in docs.collect()) == [0, 1, 2]


def test_handles_empty_tables(spark, data_dir, tmp_path):
    for name in TABLES:
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
