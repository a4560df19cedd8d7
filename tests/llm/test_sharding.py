"""Tests for sharding: Hilbert curve adjacency, shard balance and data skipping."""

import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from earshot.llm.queries import hilbert_shards
from earshot.llm.sharding import assign_shards, hilbert_index, stored_size, write_shards
from earshot.sources.tables import read_table
from tests.llm.corpora import collect_by_id, documents
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, source string, year int, text string"


def make_skewed_rows():
    """Generate rows where a third share one (source, year) key, followed by a few edge cases."""
    rng = random.Random(0)
    rows = [
        (i, f"s{rng.randrange(30)}", rng.randrange(1990, 2025), "é" * rng.randrange(50))
        for i in range(600)
    ]
    rows += [(i, "hot", 2000, "same") for i in range(600, 900)]
    return rows + [
        (None, None, None, None),
        (None, None, None, "x"),
        rows[0],
        rows[0],
        (900, "", -1, ""),
    ]


def assert_contiguous_slots(rows):
    assert sorted(rows.shard.unique()) == list(range(rows.shard.nunique()))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    axis_cols = [f"axis_{i}" for i in range(axes)]
    cells_df = make_df(
        spark,
        itertools.product(range(2**bits), repeat=axes),
        ", ".join(f"{name} int" for name in axis_cols),
    )
    curve = np.array(
        sorted(
            cells_df.select(
                hilbert_index([col(name) for name in axis_cols], bits), *axis_cols
            ).collect()
        )
    )
    assert (curve[:, 0] == np.arange(len(curve))).all()
    assert (abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_sharding_balances_row_counts_and_is_deterministic(spark):
    docs = documents(spark, make_skewed_rows(), SCHEMA)
    sharded_df = assign_shards(docs, ["source", "year"], 8)
    rows = sharded_df.toPandas()
    assert_contiguous_slots(rows)
    assert sorted(rows.groupby("shard").size()) == [113] * 7 + [114]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_same_rows(
        assign_shards(docs.repartition(5), ["source", "year"], 8), sharded_df
    )


def test_shard_sizes_are_balanced_to_within_one_document(spark):
    sharded_df = assign_shards(
        documents(spark, make_skewed_rows(), SCHEMA),
        ["source", "year"],
        8,
        stored_size(),
    )
    rows = sharded_df.select(
        "doc_id", "shard", "slot", stored_size().alias("bytes")
    ).toPandas()
    assert_contiguous_slots(rows)
    max_bytes_per_doc_id = rows.groupby("doc_id").bytes.sum().max()
    assert (
        abs(rows.groupby("shard").bytes.sum() - rows.bytes.sum() / 8)
        < max_bytes_per_doc_id
    ).all()


def test_null_id_rows_in_one_cell_are_distributed_evenly(spark):
    docs = documents(
        spark, [(None, "hot", 2000, f"text {i:03}") for i in range(400)], SCHEMA
    )
    rows = assign_shards(docs, ["source", "year"], 8, stored_size()).toPandas()
    assert_contiguous_slots(rows)
    assert list(rows.groupby("shard").size()) == [50] * 8


@pytest.mark.parametrize("texts", [1, 150])
def test_hot_key_rows_are_distributed_evenly_and_deterministically(spark, texts):
    hot_key_rows = [(7, "hot", 2000, f"text {i % texts:03}") for i in range(300)]
    docs = documents(
        spark,
        hot_key_rows + [(i, "hot", 2000, "text ...") for i in range(100, 200)],
        SCHEMA,
    )
    sharded_df, rerun_df = (
        assign_shards(df, ["source", "year"], 8, stored_size(), spot_rows=10)
        for df in (docs, docs.repartition(5))
    )
    rows = sharded_df.toPandas()
    assert_contiguous_slots(rows)
    assert list(rows.groupby("shard").size()) == [50] * 8
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_same_rows(rerun_df, sharded_df)


def test_written_files_span_a_quarter_of_each_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "id % 32 AS x", "id DIV 32 AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )
    for path in (tmp_path / "shards").rglob("*.parquet"):
        column_stats = [
            pq.read_metadata(path).row_group(0).column(column).statistics
            for column in (1, 2)
        ]
        assert all(stats.max - stats.min < 8 for stats in column_stats)


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards_and_all_null_dimensions(spark, count):
    docs = documents(
        spark, [(i, None, None, "long " * 200_000) for i in range(count)], SCHEMA
    )
    assignments = (
        assign_shards(docs, ["source", "year"], 8).select("shard", "slot").collect()
    )
    assert sorted(assignments) == [(shard, 0) for shard in range(count)]


def test_hilbert_shards_reports_every_document_with_size_and_checksum(spark, data_dir):
    texts = {
        i: (text or "").encode()
        for i, text in collect_by_id(
            read_table(spark, data_dir, "documents"), "text"
        ).items()
    }
    rows = hilbert_shards(spark, data_dir).toPandas()
    assert_contiguous_slots(rows)
    assert np.ptp(rows.groupby("shard").size()) <= 1 and rows.shard.max() == 7
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(zip(rows.doc_id, rows["size"], rows.text_crc32)) == sorted(expected)
