"""Tests for toxicity scoring against a pure-Python reference model and held-out labels. Toxic terms are synthetic."""

import random

import numpy as np
import pytest

from earshot.llm.queries import toxicity_scores
from earshot.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from earshot.sources.tables import read_table
from tests.llm.corpora import collect_by_id, documents, random_words
from tests.llm.plain_kneser_ney import ReferenceModels
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def text(seed, *phrases):
    words = random_words(seed, 60, vocabulary=300)
    for phrase in phrases:
        words.insert(random.Random(f"{seed}{phrase}").randrange(len(words)), phrase)
    return " ".join(words)


# Toxic examples contain a toxic word or a bigram of otherwise benign words. One example is duplicated 500 times.
EXAMPLES = [
    *[
        (i, text(i, "get", "bent") if i % 2 else text(i, f"r{i}"), 0)
        for i in range(400)
    ],
    *[(i, text(i, "grobnik" if i % 2 else "get bent"), 1) for i in range(400, 600)],
    *[(i, text(1, "grobnik", "teapot"), 1) for i in range(600, 1100)],
]


def fitted(spark, **options):
    labels = [(doc_id, label) for doc_id, _, label in EXAMPLES] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5000, 1),
        (401, 0),
    ]
    return fit_toxicity(
        documents(spark, [row[:2] for row in EXAMPLES]),
        make_df(spark, labels, LABEL_SCHEMA),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark)


@pytest.fixture(scope="module")
def plain():
    return ReferenceModels([row[1:] for row in EXAMPLES])


def test_flags_toxic_words_unseen_variants_and_bigrams_without_overfitting_to_duplicates(
    spark, model
):
    cases = [["GROBNIK!"], ["grobnish"], ["get bent"], ["get", "bent"], ["teapot"], []]
    docs = documents(
        spark, [(i, text(2000 + i, *phrases)) for i, phrases in enumerate(cases)]
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [scores[i] >= 0.5 for i in range(6)] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("context", ["get", "grobn", "never"])
def test_next_token_probabilities_sum_to_one_per_class(spark, model, plain, context):
    """The start-of-text token never follows another token, so it has the same probability as an unknown token."""
    texts = [
        context,
        *[f"{context} {token}" for token in plain.tokens - {"^"}],
        f"{context} other",
    ]
    scores_df = score_toxicity(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    context_loglik, *bigram_logliks = np.array(
        scores_df.select("ordinary_log_likelihood", "toxic_log_likelihood").collect()
    )
    next_token_probs = np.exp(2 * np.array(bigram_logliks) - context_loglik)
    start_token_prob = next_token_probs[-1]
    assert next_token_probs.sum(axis=0) + start_token_prob == pytest.approx([1, 1])


@pytest.mark.parametrize("broadcast_terms", [0, 400, 10_000])
def test_likelihoods_match_reference_regardless_of_broadcast_limit(
    spark, plain, broadcast_terms
):
    model = fitted(spark, broadcast_terms=broadcast_terms)
    assert len(model.models.held.terms) <= broadcast_terms + 1
    assert (model.models.rest is None) == (broadcast_terms == 10_000)
    texts = [
        *[text(7, "get bent", "r2 r2")] * 3,
        "grobnik r4 get",
        "r6",
        "never seen",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_by_id(
        score_toxicity(docs, model), "ordinary_log_likelihood", "toxic_log_likelihood"
    )
    assert actual == {
        i: pytest.approx(plain.log_likelihoods(doc_text), abs=1e-9)
        for i, doc_text in enumerate(texts)
    }
    assert sorted(
        row.doc_id
        for row in drop_toxic(docs.where("doc_id NOT IN (4, 5)"), model).collect()
    ) == [6, 7]


def test_drop_toxic_scores_each_text_once_without_a_shuffle(
    spark, model, data_dir, capsys
):
    drop_toxic(read_table(spark, data_dir, "documents"), model).explain()
    plan = capsys.readouterr().out
    assert plan.count("held_sums(") == 1 and "Exchange" not in plan


def test_handles_edge_case_rows(spark, model):
    long_toxic_text = " ".join(random_words(1, 100_000, 300)) + " grobnik" * 5000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, "grobnik"),
            (4, long_toxic_text),
            *[(5, text(9))] * 2,
        ],
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [scores[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0] and min(
        scores[None], scores[4]
    ) > 0.5
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 3, 5, 5]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 1)], 0), ([(1, 1)], 1)]
)
def test_training_with_missing_classes(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert collect_by_id(
        score_toxicity(docs, fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))),
        "score",
    ) == {1: score, 2: 0}


def test_held_out_accuracy(spark, large_data_dir):
    scores_df = toxicity_scores(spark, large_data_dir).where("held_out")
    rows = scores_df.join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = rows.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
