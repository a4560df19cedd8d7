"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from earshot.sources.parquet import VersionedTable
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import SimulatedStop

# Thousands of tiny Spark jobs gain nothing from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Hadoop spawns a shell command for every local file that it creates.
    _FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a deliberately non-UTC time zone, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "3g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_after_every_write(monkeypatch):
    """Simulate a job crash right after the first write of each table version."""
    original_write = VersionedTable._write
    crashed_writes = set()

    def write_then_crash(table, kind, version, *args):
        original_write(table, kind, version, *args)
        if (table.folder, kind, version) not in crashed_writes:
            crashed_writes.add((table.folder, kind, version))
            raise SimulatedStop

    monkeypatch.setattr(VersionedTable, "_write", write_then_crash)
    yield
    assert crashed_writes
