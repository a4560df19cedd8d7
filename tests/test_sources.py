"""Tests for text files, CSV reports, versioned tables and the shared checkpoint directory.

The malformed lines and unusual names used here are synthetic test data.
"""

from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from earshot import runtime
from earshot.sources import parquet, tsv
from earshot.sources.csv_reports import publish_csv
from earshot.sources.deliveries import split_by_range
from earshot.sources.parquet import VersionedTable
from earshot.sources.tables import LINE_SCHEMA
from earshot.sources.text_files import read_lines, unpack_lines
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    collect_sorted_rows,
)


def test_malformed_line_does_not_affect_other_lines(spark, tmp_path):
    lines = [
        'u\t2024-03-04T00:00:01Z\ta\t"Open\tt\tNULL',
        "#u\t2024-03-04T24:00:00Z\t\t \\\tt\tn\textra",
        " \t ",
        "v",
    ]
    (tmp_path / "plays.tsv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(tsv.read_plays(spark, str(tmp_path / "plays.tsv"))) == [
        ("#u", None, None, " \\", "t", "n"),
        ("u", timestamp_at(1), "a", '"Open', "t", "NULL"),
        ("v", None, None, None, None, None),
    ]


def test_extra_timestamp_formats_are_parsed_only_in_lenient_mode(spark, tmp_path):
    expected = {
        "2024-03-04T00:00:01Z": timestamp_at(1),
        "2024-03-04T00:00:01.25Z": timestamp_at(1.25),
        "2024-03-04T05:30:00+05:30": timestamp_at(0),
        "2024-03-03T16:00:00.123456-08:00": timestamp_at(0.123456),
        "2024-03-04T00:00:02": timestamp_at(2),
        "2024-02-30T00:00:00+01:00": None,
        "2024-03-04T00:00:00+25:00": None,
        "2024-03-04T00:00:00.1234567Z": None,
        "2024-03-04": None,
    }
    (tmp_path / "plays.tsv").write_text(
        "\n".join(f"{text}\t{text}" for text in expected)
    )
    strict_df, lenient_df = (
        tsv.read_plays(spark, str(tmp_path), flag).select("user_id", "ts")
        for flag in (False, True)
    )
    assert dict(collect_sorted_rows(lenient_df)) == expected
    assert collect_sorted_rows(strict_df.dropna()) == [
        ("2024-03-04T00:00:01Z", timestamp_at(1))
    ]


def test_each_profile_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("#id\tgender\tage\tcountry\tsignup\nu\tm\t 7\n")
    (tmp_path / "b.tsv").write_text(
        "age\t#id\tsignup\tgender\tcountry\n9\tv\t\tf\tNorth\textra\n"
    )
    profiles = tsv.read_profiles(spark, str(tmp_path))
    assert profiles.columns == ["user_id", "gender", "age", "country", "signup"]
    assert collect_sorted_rows(profiles) == [
        ("u", "m", " 7", None, None),
        ("v", "f", "9", "North", None),
    ]


def test_read_tsv_uses_header_or_explicit_schema(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("name\tsize.cm\nx\t3\n")
    header_df = tsv.read_tsv(spark, str(tmp_path))
    assert (header_df.columns, collect_sorted_rows(header_df)) == (
        ["name", "size.cm"],
        [("x", "3")],
    )
    typed_df = tsv.read_tsv(spark, str(tmp_path), "name string, size int")
    assert collect_sorted_rows(typed_df) == [("name", None), ("x", 3)]


def test_unpack_lines_preserves_file_names_and_line_order(spark, tmp_path):
    lines = [
        (3, "a", "third"),
        (1, "a", "first"),
        (2, "a", ""),
        (4, "../é *%+~", "x"),
        (5, "", "y"),
    ]
    archive_df = make_df(spark, lines, LINE_SCHEMA)
    output_dir = tmp_path / "unpacked"
    unpack_lines(archive_df, str(output_dir))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        unpack_lines(archive_df, str(output_dir))
    assert_same_rows(read_lines(spark, str(output_dir)), archive_df.drop("line_id"))
    part_files = sorted((output_dir / "file=a.parts").glob("part-*"))
    assert "".join(path.read_text() for path in part_files) == "first\n\nthird\n"


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    fragments = [
        "",
        ",",
        '"',
        "\\",
        " ",
        "\n",
        "\r",
        "\t",
        "#",
        "NULL",
        "é🎵",
        "﻿",
        "\x00",
    ]
    texts = [
        None,
        "x" * 20_000,
        "name",
        *{"".join(p) for p in product(fragments, repeat=3)},
    ]
    rows = [(index, text, text) for index, text in enumerate(texts)]
    source_df = make_df(spark, rows, "n bigint, name string, again string").select(
        "name", "n", "again"
    )
    report_df = publish_csv(source_df, str(tmp_path / "report"))
    assert_same_rows(report_df, source_df)
    assert_same_rows(
        report_df.filter("again = ''").select("n"),
        source_df.filter("again = ''").select("n"),
    )
    assert report_df.count() == len(rows)


@pytest.mark.parametrize(
    "name", ["reports/notes.csv", "reports [old]/notes.csv", "reports/.notes.csv"]
)
def test_publish_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    existing_file = tmp_path / name
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.csv"):
        publish_csv(spark.range(1), str(existing_file.parent))
    assert existing_file.read_text() == "keep"


def test_split_by_range_returns_each_row_once_in_order(spark):
    rows = [(-(2**63),), (0,), (0,), (1,), (2**63 - 1,)]
    batches = split_by_range(make_df(spark, rows, "n bigint"), col("n"), 4)
    assert [row for batch in batches for row in collect_sorted_rows(batch)] == rows


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "a table"), "key string, value int", ["key"]
    )
    versioned_table.replace(
        0,
        make_df(
            spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], versioned_table.schema
        ),
    )
    return versioned_table


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(spark, table):
    changes_df = make_df(spark, [("a", 5), ("b", None), (None, 6)], table.schema)
    table.upsert(1, changes_df, remove=col("value").isNull())
    table.upsert(2, make_df(spark, [("b", 7)], table.schema))
    assert collect_sorted_rows(table.read(before=2)) == [(None, 6), ("a", 5)]
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 7)]
    table.compact()
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 7)]
    assert all(
        "snapshots/era=0/version=2" in path for path in table.read().inputFiles()
    )


def test_changed_since_returns_current_rows_even_after_new_snapshot(spark, table):
    table.upsert(1, make_df(spark, [("b", 5), (None, 6)], table.schema))
    table.upsert(
        2,
        make_df(spark, [("b", None), (None, 7), (None, 7)], table.schema),
        remove=col("value").isNull(),
    )
    old_df, new_df = table.changed_since(0)
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(None, 4), ("b", 3)],
        [(None, 7), (None, 7)],
    )
    assert not any("/snapshots/" in path for path in new_df.inputFiles())
    table.replace(3, make_df(spark, [("a", 8), ("b", 9)], table.schema))
    assert collect_sorted_rows(table.changed_since(0)[1]) == [("b", 9)]


def test_uncommitted_version_is_invisible_and_committed_version_is_immutable(
    spark, table
):
    initial_rows = collect_sorted_rows(table.read())
    uncommitted_df = make_df(
        spark, [("a", 8, False)], f"{table.schema}, is_removal boolean"
    )
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{table.folder}/changes/era=0/version=2/attempt=stopped")
    assert collect_sorted_rows(table.read()) == initial_rows
    for value in (9, 10):
        table.upsert(2, make_df(spark, [("a", value)], table.schema))
    assert collect_sorted_rows(table.read()) == [(None, 4), ("a", 9), ("b", 3)]
    with pytest.raises(ValueError, match="older"):
        table.upsert(1, table.read())


def test_versions_commit_when_cluster_disables_success_markers(spark, table):
    with runtime.settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.upsert(1, make_df(spark, [("c", 5)], table.schema))
    assert table.latest_version() == 1


def test_lookup_prunes_period_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "date date", time="date", compact_every=2
    )
    for version, date in enumerate([day(0), day(40), None]):
        table.upsert(version, make_df(spark, [(date,)], table.schema))
    # Corrupt the files in the later partition so that the test fails if any of them is read.
    later_period = int(timestamp_at(40 * 86400).timestamp()) // (
        table.period_days * 86400
    )
    corrupted = [
        path.write_text("")
        for path in tmp_path.rglob(f"period={later_period}/*.parquet")
    ]
    lookup_df = make_df(spark, [(day(0),), (day(1),), (None,)], table.schema)
    assert corrupted and collect_sorted_rows(table.read(matching=lookup_df)) == [
        (None,),
        (day(0),),
    ]


def test_keyless_table_compacts_each_row_once_and_lists_only_recent_changes(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id long")
    versions = [255, 256, 511, 512, 513]
    for version in versions:
        table.upsert(version, make_df(spark, [(version,)], table.schema))
    assert spark.read.parquet(f"{tmp_path}/merged").count() == 4
    assert collect_sorted_rows(table.read(before=512)) == [(255,), (256,), (511,)]

    listings = []
    monkeypatch.setattr(
        parquet,
        "list_paths",
        lambda *args: listings.append(runtime.list_paths(*args)) or listings[-1],
    )
    assert collect_sorted_rows(table.read()) == [(version,) for version in versions]
    assert not any(
        "changes/era=0/" in path or "changes/era=1/" in path
        for paths in listings
        for path in paths
    )


def test_time_partitioned_compaction_keeps_tombstones_without_rewriting_history(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "date date, value int", ["date"], "date", compact_every=2
    )
    table.replace(0, make_df(spark, [(day(n), 0) for n in range(4)], table.schema))
    table.upsert(
        1,
        make_df(spark, [(day(0), 1), (day(1), None)], table.schema),
        remove=col("value").isNull(),
    )
    table.upsert(2, make_df(spark, [(day(0), 2)], table.schema))
    assert collect_sorted_rows(table.read()) == [(day(0), 2), (day(2), 0), (day(3), 0)]
    assert spark.read.parquet(f"{tmp_path}/merged").count() == 2
    assert not any("/changes/" in path for path in table.read().inputFiles())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
