"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the Parquet tables ``documents``,
``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.decontamination import drop_contaminated
from earshot.llm.minmax_hash import drop_near_duplicates
from earshot.llm.mixing import apply_mix, cyclic_weights, plan_mix
from earshot.llm.sharding import assign_shards, stored_size, write_shards
from earshot.llm.steps import store
from earshot.llm.toxicity import drop_toxic, fit_toxicity
from earshot.sources.tables import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on 5-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, 1, ..., with at most three copies of each document."""
    return apply_mix(
        docs, plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), max_copies=3)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` for 8 shards of similar byte size, clustered by language, source and length."""
    return assign_shards(
        docs, ["lang", "source", "n_chars"], shards=8, size=stored_size()
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_path", help="new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    write_shards(run(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
