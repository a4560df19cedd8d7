"""Predefined corpus queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Where the operators return full texts, these queries return hashes and counts. Each ``<NAME>_SQL``
constant is the equivalent DuckDB query, used as a reference in tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from earshot.llm.decontamination import find_contamination
from earshot.llm.difference_cover import remove_repeated_passages
from earshot.llm.embedding_dedup import group_near_duplicate_vectors
from earshot.llm.licences import scan_licences
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.minmax_hash import group_near_duplicates
from earshot.llm.mixing import cyclic_weights, plan_mix
from earshot.llm.prefix_free import remove_repeated_bytes
from earshot.llm.sharding import assign_shards, stored_size
from earshot.llm.steps import store
from earshot.llm.toxicity import fit_toxicity, score_toxicity
from earshot.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components of pairs sharing at least 80% of 4-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, at cosine similarity >= 0.93 within a label."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also start earlier in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), match_bytes=100
    )
    span_count = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every occurrence of repeated 35-word windows."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 40+ characters in 5+ documents; the last keeps them."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the ids from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares and how restrictive they are."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count to sample per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), max_copies=3)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards balanced by row count and clustered by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", *dimensions, stored_size().alias("size"), checksum
    )
    return assign_shards(store(docs), dimensions, shards=8).select(
        *("doc_id", "size", "text_crc32", lit("rows").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
