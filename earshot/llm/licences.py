"""Detect licences by sentence matching.

Each sentence is normalised and replaced by the identifiers of the known licence sentences it contains.
Ordered rules are then matched against the identifier sequence, which distinguishes licences with nearly
identical text (German et al., "A sentence-matching method for automatic license identification", 2010).
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from earshot.llm import licence_catalogue as catalogue
from earshot.operators.relational import require_columns

# A sentence ends at terminal punctuation (except after an abbreviation) or at a line without letters or digits.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|co|corp)\.)[\"')]*+(?:\s|$)|\n[^\p{L}\p{N}\n]*+\n"
)
_NON_WORD_PATTERN = r"[^a-z0-9.]++|(?<!\d)\.|\.(?!\d)"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect the licences that each document declares, in a single scan with no shuffle.

    Returns, for each input row, ``doc_id``; ``licences``, as sorted SPDX names; the ``kind`` of the most
    restrictive licence, or ``none``; the identifiers of its legal ``sentences`` in order; and
    ``needs_review``, which flags legal text that matches no rule. "All rights reserved" is reported only
    if no other licence is found.

    Matching ignores case, punctuation, comment markers and line wrapping. Null and empty texts have no
    licences, and long texts are not truncated. Rows are processed independently, so ids may be duplicated
    or null.
    """
    require_columns(docs, "doc_id", "text")
    sentences = F.filter(
        split("lowered", _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(r"\p{L}"),
    )
    sequence = when(
        _has_legal_keyword(col("lowered")),
        array_join(transform(sentences, _identify_sentence), ""),
    )
    rule_output = _apply_replacements(
        col("sequence"), [(pattern, f"[{name}]") for name, pattern in catalogue.RULES]
    )
    spdx_names = array_sort(
        array_distinct(regexp_extract_all("ruled", lit(r"\[([^\]]+)\]")))
    )
    licences = when(
        size("named") > 1, array_remove("named", catalogue.ALL_RIGHTS_RESERVED)
    )
    kinds = [
        when(array_join("licences", " ").rlike(pattern), kind)
        for kind, pattern in catalogue.KINDS
    ]
    return (
        docs.select("doc_id", lower("text").alias("lowered"))
        .withColumn("sequence", sequence.otherwise(""))
        .withColumn("ruled", rule_output)
        .withColumn("named", spdx_names)
        .withColumn("licences", licences.otherwise(col("named")))
        .select(
            "doc_id",
            "licences",
            coalesce(*kinds, lit("none")).alias("kind"),
            regexp_extract_all("sequence", lit("<(?!TEXT>)([^>]+)>")).alias(
                "sentences"
            ),
            col("ruled").rlike(catalogue.UNMATCHED_PATTERN).alias("needs_review"),
        )
    )


def _has_legal_keyword(lowercase_text: Column) -> Column:
    return reduce(
        operator.or_,
        [lowercase_text.contains(keyword) for keyword in catalogue.LEGAL_KEYWORDS],
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: regexp_replace(acc, *replacement), replacements, text
    )


def _identify_sentence(sentence: Column) -> Column:
    """Return the identifiers of the known patterns that match a lower-case sentence.

    If none match, return ``<UNKNOWN>`` when the sentence mentions a licence and ``<TEXT>`` otherwise.
    """
    normalise = [
        (_NON_WORD_PATTERN, " "),
        ("^ +| (?= )", ""),
        *catalogue.SPELLING_REPLACEMENTS,
    ]
    tag_known = [
        (pattern, f"<{identifier}>")
        for identifier, pattern in catalogue.SENTENCE_PATTERNS
    ]
    tag_unmatched = [
        (r"^(?=[^<]*+$).*(?:licens|gpl\b|\bcc by\b).*", "<UNKNOWN>"),
        ("^[^<]*+$", "<TEXT>"),
    ]
    strip_untagged = [("(^|>)[^<]++", "$1")]
    identifiers = _apply_replacements(
        sentence, [*normalise, *tag_known, *tag_unmatched, *strip_untagged]
    )
    return when(_has_legal_keyword(sentence), identifiers).otherwise("<TEXT>")
