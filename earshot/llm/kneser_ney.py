"""Interpolated Kneser-Ney bigram models for two text classes, with backoff to shared counts.

Independently fitted models would differ on every rare word, and that noise would outweigh the few
informative words. Class-specific counts are therefore used only for *discriminative* n-grams. Any
other bigram backs off to the unigram, and any other unigram gets the class's share of the pooled
count. The mass discounted from both classes goes to one shared continuation distribution.

``P(token | context) = mass[context, token] + backoff[context] * unigram[token]``. Its logarithm is a
sum of weights for the token, the context and the bigram, and the models are stored as those weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    shiftright,
    stack,
    when,
)

from earshot.llm.batches import concat_columns, map_blocks
from earshot.llm.steps import store
from earshot.llm.term_weights import (
    CLASSES,
    CONTEXT_ID_OFFSET,
    TOKEN_ID_OFFSET,
    TEXT_START,
    TOKEN_BITS,
    TermWeights,
    bigram_ids,
    by_class,
    token_ids,
)
from earshot.operators.relational import join_lookup


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for converting n-gram counts to probabilities.

    An n-gram is discriminative if its per-class rates differ by a factor of at least ``min_ratio``, with
    a G-test statistic of at least ``min_evidence``. The default corresponds to a p-value of 0.0001.
    """

    discount: float = 0.75
    min_ratio: float = 6.0
    min_evidence: float = 15.1

    def discounted(self, count: Column) -> Column:
        """Subtract the discount from a count, clamping the result at zero."""
        return greatest(count - self.discount, lit(0.0))

    def telling(
        self, counts: Sequence[Column], totals: Sequence[Column | int]
    ) -> Column:
        """Return whether an n-gram is discriminative, given its per-class counts and the class totals."""
        totals = [greatest(lit(total), lit(1e-9)) for total in totals]
        rates = [count / total for count, total in zip(counts, totals)]
        pooled_rate = sum(counts) / sum(totals)
        g_statistic = 2 * sum(
            when(count > 0, count * log(rate / pooled_rate)).otherwise(0.0)
            for count, rate in zip(counts, rates)
        )
        return (g_statistic >= self.min_evidence) & (
            greatest(*rates) >= self.min_ratio * least(*rates)
        )


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig, broadcast_terms: int
) -> TermWeights:
    """Fit both class models on rows of ``label`` (0 or 1) and binary ``text``.

    Each n-gram is counted once per distinct preceding token in its class. With these Kneser-Ney
    continuation counts, duplicate texts contribute only once. No n-gram is pruned. The result's
    ``per_token`` means are the log-likelihoods per token.
    """
    bigrams = store(_bigram_counts(examples))
    tokens, oov_probs = _with_unigrams(store(_token_counts(bigrams)), smoothing)
    log_ratios = [log(col(f"unigram_{label}") / oov_probs[label]) for label in CLASSES]
    priority = floor(log2(col("count_0") + col("count_1") + 1))
    weights = _select_term_weights(
        tokens, col("token") + TOKEN_ID_OFFSET, log_ratios, priority
    )
    weights = weights.union(_bigram_weights(bigrams, tokens, smoothing))
    return TermWeights.hold(store(weights), np.log(oov_probs).tolist(), broadcast_terms)


def _extract_trigrams(block: list[tuple]) -> list[np.ndarray]:
    tokenised = [(label, token_ids(text)) for label, text in block]
    return concat_columns(
        (
            np.full(len(ids) - 1, label),
            np.concatenate([[TEXT_START], ids])[:-2],
            bigram_ids(ids),
        )
        for label, ids in tokenised
    )


def _bigram_counts(examples: DataFrame) -> DataFrame:
    trigrams = map_blocks(
        examples.select("label", "text"),
        _extract_trigrams,
        "label int, before int, bigram long",
    )
    counts = [
        count_if(col("label") == label).alias(f"count_{label}") for label in CLASSES
    ]
    return trigrams.distinct().groupBy("bigram").agg(*counts)


def _with_context_and_token(bigrams: DataFrame) -> DataFrame:
    bigram = col("bigram")
    return bigrams.withColumns(
        {"context": shiftright(bigram, TOKEN_BITS), "token": bigram % 2**TOKEN_BITS}
    )


def _token_counts(bigrams: DataFrame) -> DataFrame:
    """Aggregate bigram counts per ``token`` and class.

    ``count`` is the number of distinct contexts that precede the token, and ``followers`` is the total
    count of the bigrams that have it as their context.
    """
    unpivoted = stack(lit(2), "context", lit(True), "token", lit(False)).alias(
        "token", "leads"
    )
    is_context = col("leads")
    counts = by_class("count")
    return (
        _with_context_and_token(bigrams)
        .select(unpivoted, *counts)
        .groupBy("token")
        .agg(
            *[
                count_if(~is_context & (counts[label] > 0)).alias(f"count_{label}")
                for label in CLASSES
            ],
            *[
                F.sum(is_context.cast("int") * counts[label]).alias(
                    f"followers_{label}"
                )
                for label in CLASSES
            ],
        )
    )


def _with_unigrams(
    tokens: DataFrame, smoothing: SmoothingConfig
) -> tuple[DataFrame, list[float]]:
    """Add per-class ``unigram`` probabilities and also return each class's out-of-vocabulary probability.

    A class's discounted counts are interpolated with the shared model, which is itself interpolated
    with the uniform distribution.
    """

    def collect_sums(*columns: Column) -> list[float]:
        return [value or 0 for value in tokens.agg(*map(F.sum, columns)).first()]

    counts = by_class("count")
    pooled = smoothing.discounted(sum(counts))
    vocab_size, pooled_total, *totals = collect_sums(lit(1), pooled, *counts)
    uniform_prob = (1 - pooled_total / max(sum(totals), 1)) / (vocab_size + 1)
    shared_prob = pooled / max(sum(totals), 1) + uniform_prob

    is_discriminative = smoothing.telling(counts, totals)
    unigrams = {}
    oov_probs = []
    for label, count in enumerate(counts):
        discriminative_total, class_count, combined_count, shared_total = collect_sums(
            when(is_discriminative, smoothing.discounted(count)),
            *[
                when(~is_discriminative, value)
                for value in (count, sum(counts), pooled)
            ],
        )
        class_share = class_count / max(combined_count, 1)
        total = max(totals[label], 1)
        backoff_weight = 1 - (discriminative_total + class_share * shared_total) / total
        mass = (
            when(is_discriminative, smoothing.discounted(count)).otherwise(
                class_share * pooled
            )
            / total
        )
        unigrams[f"unigram_{label}"] = mass + backoff_weight * shared_prob
        oov_probs.append(backoff_weight * uniform_prob)
    return tokens.withColumns(unigrams), oov_probs


def _bigram_weights(
    bigrams: DataFrame, tokens: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Return the weights of discriminative bigrams and their contexts; all others have an implicit weight of zero."""
    counts, context_counts, backoffs, unigrams = map(
        by_class, ("count", "followers", "backoff", "unigram")
    )
    context_lookup = tokens.select(col("token").alias("context"), *context_counts)
    discriminative = store(
        join_lookup(
            _with_context_and_token(bigrams), context_lookup, ["context"]
        ).filter(smoothing.telling(counts, context_counts))
    )

    discounted = map(smoothing.discounted, counts)
    totals = [greatest(total, lit(1)) for total in context_counts]
    masses, backoff_exprs = zip(
        *[
            (count / total, 1 - F.sum(count) / F.max(total))
            for count, total in zip(discounted, totals)
        ]
    )
    contexts = discriminative.groupBy("context").agg(
        *[backoff_exprs[label].alias(f"backoff_{label}") for label in CLASSES]
    )
    joined = join_lookup(
        join_lookup(discriminative, contexts, ["context"]),
        tokens.select("token", *unigrams),
        ["token"],
    )
    log_ratios = [
        log1p(mass / (backoff * unigram))
        for mass, backoff, unigram in zip(masses, backoffs, unigrams)
    ]
    max_priority = lit(64)
    return _select_term_weights(joined, col("bigram"), log_ratios, max_priority).union(
        _select_term_weights(
            contexts,
            col("context") + CONTEXT_ID_OFFSET,
            [log(backoff) for backoff in backoffs],
            max_priority,
        )
    )


def _select_term_weights(
    df: DataFrame, term: Column, weights: Sequence[Column], priority: Column
) -> DataFrame:
    return df.select(term, *weights, priority).toDF(
        "term", "weight_0", "weight_1", "priority"
    )
