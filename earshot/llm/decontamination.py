"""Detect benchmark contamination in documents, including items with changed numbers, names or units.

Documents and benchmark items are normalised to *templates*: case and punctuation are removed, and each
number, name and unit becomes a typed placeholder. Sliding windows of the templates are joined by hash.
A match is a leak if its placeholders are substituted consistently, as in a reparameterised question.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from earshot.llm.steps import store
from earshot.operators.relational import (
    broadcast_if_small,
    join_lookup,
    require_columns,
)

# English number words, and common units of length, mass, volume, time, money and ratio.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet
    yard yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros $ € £ ¥ percent % degree degrees °
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,4}|[$€£¥%°]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
# Template codes for the placeholder types. Any other word is encoded as its hash.
_NUMBER, _UNIT, _NAME = 0, 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    broadcast_keys: int = 4_000_000,
) -> DataFrame:
    """Flag documents that contain items from ``benchmark``, a table of ``item_id`` and ``text``.

    A document leaks an item if matching windows of ``window`` tokens in a single alignment cover
    ``min_tokens`` tokens, or all of a shorter item. Unless that many tokens are unchanged, each
    placeholder value in the item must map to a single replacement, and distinct names must map to
    distinct replacements. A name is a capitalised word. Items are also matched in lower case; items
    shorter than one window are skipped.

    Returns, for each input row, ``doc_id``, ``contaminated``, the sorted ``item_ids``, the
    ``matched_tokens`` of the longest leak, and ``reparameterised`` (whether any leak has changed values).

    Document windows are filtered by a broadcast join against at most about ``broadcast_keys``
    benchmark hashes per scan, so only matches are shuffled.

    Null and empty texts are not flagged, and long texts are not truncated. Duplicate rows and items
    do not affect the result. Rows with the same id, including a null id, get the same result.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    case_variants = explode(array("text", lower("text"))).alias("text")
    items = benchmark.select(
        "item_id", xxhash64("text").alias("wording"), case_variants
    )
    item_windows = store(_template_windows(items, window).drop("codes").distinct())
    keys = item_windows.select("key").distinct()
    num_scans = keys.count() // broadcast_keys + 1

    doc_windows = _template_windows(docs.select("doc_id", "text"), window)
    key_buckets = (
        [keys.filter(pmod("key", lit(num_scans)) == i) for i in range(num_scans)]
        if num_scans > 1
        else [keys]
    )
    matches = reduce(
        DataFrame.union,
        [doc_windows.join(broadcast(bucket), "key") for bucket in key_buckets],
    )
    matches = store(
        matches.selectExpr(
            "doc_id", "key", "place AS doc_place", "tokens AS found", "codes"
        )
    )

    leaks = (
        _find_leaks(join_lookup(matches, item_windows, ["key"]), min_tokens)
        .groupBy("doc_id")
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return join_lookup(docs.select("doc_id"), leaks, ["doc_id"], "left").select(
        "doc_id",
        col("matched_tokens").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    report = find_contamination(docs, benchmark, window, min_tokens)
    contaminated_ids = store(report.filter("contaminated").select("doc_id"))
    join_condition = docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"])
    return docs.join(
        broadcast_if_small(contaminated_ids, contaminated_ids.count()),
        join_condition,
        "left_anti",
    )


def _is_placeholder(code: Column) -> Column:
    return code.between(_NUMBER, _NAME)


def _encode_token(token: Column, lowered: Column) -> Column:
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(NUMBER_WORDS),
            _NUMBER,
        )
        .when(lowered.isin(UNITS), _UNIT)
        .when((token != lowered) & token.rlike(_CAPITALISED_PATTERN), _NAME)
        .otherwise(xxhash64(lowered))
    )


def _template_windows(df: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into one row per window, with ``place``, ``key``, lower-case ``tokens`` and ``codes``.

    A window of almost all placeholders would match any numeric table, so its join key is the hash of
    its tokens instead of its codes.
    """
    position = col("place")
    token_count = size("codes")
    codes = [element_at("codes", position + offset) for offset in range(window)]
    placeholder_count = reduce(
        operator.add, [_is_placeholder(code).cast("int") for code in codes]
    )
    tokens = F.slice("lowered", position, window)
    return (
        df.withColumn("written", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("lowered", transform("written", lambda token: lower(token)))
        .withColumn("codes", zip_with("written", "lowered", _encode_token))
        .withColumn(
            "place",
            explode(
                when(token_count >= window, sequence(lit(1), token_count - window + 1))
            ),
        )
        .select(
            *df.drop("text").columns,
            position,
            token_count.alias("token_count"),
            when(placeholder_count > 0.75 * window, xxhash64(tokens))
            .otherwise(xxhash64(*codes))
            .alias("key"),
            tokens.alias("tokens"),
            F.slice("codes", position, window).alias("codes"),
        )
    )


def _find_leaks(matches: DataFrame, min_tokens: int) -> DataFrame:
    """Group matching windows into document-item alignments and return those that qualify as leaks."""
    token_pairs = zip_with(
        arrays_zip("codes", "tokens", "found"),
        sequence("place", col("place") + size("tokens") - 1),
        lambda pair, position: struct(
            position.alias("place"),
            pair.codes.alias("code"),
            pair.tokens.alias("asked"),
            pair.found.alias("found"),
        ),
    )
    shift = (col("doc_place") - col("place")).alias("shift")
    alignments = (
        matches.withColumn("pair", explode(token_pairs))
        .groupBy("doc_id", "item_id", "wording", "token_count", shift)
        .agg(collect_set("pair").alias("pairs"))
    )

    def count_distinct(pairs: Column, *fields: str) -> Column:
        values = transform(
            pairs, lambda pair: concat_ws(" ", *[pair[field] for field in fields])
        )
        return size(array_distinct(values))

    placeholders = F.filter("pairs", lambda pair: _is_placeholder(pair.code))
    names = F.filter("pairs", lambda pair: pair.code == _NAME)
    is_consistent = count_distinct(placeholders, "asked", "found") == count_distinct(
        placeholders, "asked"
    )
    has_distinct_names = count_distinct(names, "asked", "found") == count_distinct(
        names, "found"
    )
    matched = size("pairs")
    unchanged = size(F.filter("pairs", lambda pair: pair.asked == pair.found))
    required = least("token_count", lit(min_tokens))
    return alignments.filter(
        (unchanged >= required)
        | (matched >= required) & is_consistent & has_distinct_names
    ).select(
        "doc_id",
        "item_id",
        matched.alias("matched_tokens"),
        (unchanged < matched).alias("reparameterised"),
    )
