"""Tests for decontamination, using synthetic benchmark questions and a SQL substring search as a reference."""

import pytest

from earshot.llm.decontamination import drop_contaminated, find_contamination
from earshot.llm.queries import benchmark_leaks
from tests.llm.corpora import collect_by_id, documents, random_words
from tests.support import make_df, collect_sorted_rows, run_sql

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = "{} walks {} {} and {} runs {} {}; how far is {} behind {} after {} stops?"
QUESTION = TEMPLATE.format("Ada", 3, "km", "Ben", 7, "km", "Ada", "Ben", 3)
PASSAGE = random_words(0, 40)
FIGURES = " ".join(map(str, range(100, 120)))


def embed_in_random_text(passage):
    return f"{' '.join(random_words(1, 30))} {passage} {' '.join(random_words(2, 30))}"


@pytest.mark.parametrize("broadcast_keys", [4_000_000, 30])
def test_flags_reparameterised_questions_only_if_substitutions_are_consistent(
    spark, broadcast_keys
):
    cases = [
        (QUESTION, [1], False),
        (QUESTION.lower(), [1], False),
        (QUESTION.upper().replace(" ", " \n"), [1], False),
        (
            TEMPLATE.format(
                "Éva",
                "1,200.5",
                "miles",
                "Kim",
                "twelve",
                "miles",
                "Éva",
                "Kim",
                "1,200.5",
            ),
            [1],
            True,
        ),
        (
            TEMPLATE.format("Lea", 4, "miles", "Kim", 9, "miles", "Tom", "Kim", 4),
            [],
            False,
        ),
        (
            TEMPLATE.format("Lea", 4, "miles", "Lea", 9, "miles", "Lea", "Lea", 4),
            [],
            False,
        ),
        (
            TEMPLATE.format("Lea", 4, "miles", "Kim", 9, "hours", "Lea", "Kim", 4),
            [],
            False,
        ),
        (
            TEMPLATE.format("Lea", 4, "miles", "Kim", 9, "miles", "Lea", "Kim", 5),
            [],
            False,
        ),
        (" ".join(PASSAGE[5:18]), [2], False),
        (" ".join(PASSAGE[5:17]), [], False),
        (" ".join(PASSAGE[:9] + ["changed"] + PASSAGE[10:19]), [2], False),
        (f"{FIGURES} and {QUESTION}", [1, 3], False),
        (" ".join(map(str, range(500, 600))), [], False),
        ("a short item of just nine plain little words", [4], False),
        ("too short", [], False),
    ]
    items = [
        QUESTION,
        " ".join(PASSAGE),
        FIGURES,
        "a short item of just nine plain little words",
        "too short",
    ]
    docs = documents(
        spark,
        [(doc_id, embed_in_random_text(case[0])) for doc_id, case in enumerate(cases)],
    )
    result_df = find_contamination(
        docs,
        make_df(spark, enumerate(items, 1), ITEM_SCHEMA),
        broadcast_keys=broadcast_keys,
    )
    expected = {
        doc_id: (bool(item_ids), item_ids, reparameterised)
        for doc_id, (_, item_ids, reparameterised) in enumerate(cases)
    }
    assert (
        collect_by_id(result_df, "contaminated", "item_ids", "reparameterised")
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_contaminated_text = (
        "1," * 50_000 + " ".join(random_words(3, 100_000)) + " " + QUESTION
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_contaminated_text),
            (None, QUESTION),
            *[(4, "x"), (5, QUESTION)] * 2,
        ],
    )
    benchmark_df = make_df(
        spark, [(None, QUESTION), (None, QUESTION), (1, None), (2, "")], ITEM_SCHEMA
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 4, 4]
    assert drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA)).count() == 8
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []


def test_benchmark_leaks_match_sql_substring_search(spark, data_dir):
    reference_sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    contaminated_df = (
        benchmark_leaks(spark, data_dir).filter("contaminated").select("doc_id")
    )
    assert (
        collect_sorted_rows(contaminated_df)
        == collect_sorted_rows(run_sql(reference_sql, data_dir))
        != []
    )
