"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "copies",
    "count",
    "curve",
    "kept",
    "node",
    "part",
    "root",
    "row",
    "score",
    "shard",
    "size",
    "slot",
    "starts",
    "target",
    "tokens",
    "toxic",
    "weight",
)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition document DataFrame, with extra columns whose names collide with internal ones."""
    docs = make_df(spark, rows, schema).repartition(3)
    return docs.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Return random lower-case words."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(length))
    return [
        "w" + word_id.translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    ]


def replace_words(words: list[str], seed: int, num_replacements: int) -> list[str]:
    """Return a copy of ``words`` with new words substituted at ``num_replacements`` random positions."""
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    return [
        f"new{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_overlapping_documents(
    seed: int, num_docs: int = 60
) -> list[tuple[int, str | None]]:
    """Return documents that share passages of varying lengths and offsets, followed by edge cases."""
    rng = random.Random(seed)
    word_pool = random_words(seed, 400, vocabulary=50)
    texts = []
    for _ in range(num_docs):
        words = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(len(word_pool))
            words += word_pool[start : start + rng.randrange(70)] + random_words(
                rng.random(), rng.randrange(25)
            )
        texts.append(
            "".join(
                word + rng.choice([" "] * 30 + ["\n", "\t ", "\x0b", "\xa0"])
                for word in words
            )
        )
    edge_cases = [
        None,
        "",
        " \n\t",
        "a" * 700,
        "ab " * 200,
        "é€😀 " * 90,
        "\x00" * 150,
        "\x00" * 99,
    ]
    texts += [texts[0], texts[1].upper()]
    ids = rng.sample(range(-50, 500), len(texts) + len(edge_cases))
    return list(zip(ids, texts + edge_cases))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect ``columns`` into a dict keyed by ``key``; values are tuples, or scalars for a single column."""
    rows = df.select(key, *columns).collect()
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
