"""Pure-Python reference implementation of the two Kneser-Ney models with shared backoff counts."""

import re
from collections import Counter
from math import log
from statistics import fmean

DISCOUNT = 0.75


def pieces(text):
    return ["^", *re.findall(r"\w{1,5}", (text or "").lower())]


def discounted(count):
    return max(count - DISCOUNT, 0)


def telling(counts, totals):
    rates = [count / (total or 1) for count, total in zip(counts, totals)]
    g_statistic = 2 * sum(
        count * log(rate * sum(totals) / sum(counts))
        for count, rate in zip(counts, rates)
        if count
    )
    return g_statistic >= 15.1 and max(rates) >= 6 * min(rates)


def interpolate(masses, lower_order):
    backoff_weight = 1 - sum(masses.values())
    return lambda token: masses.get(token, 0) + backoff_weight * lower_order(token)


class ReferenceModels:
    def __init__(self, examples):
        trigrams = [set(), set()]
        for text, label in examples:
            tokens = pieces(text)
            trigrams[label].update(zip(["^", *tokens], tokens, tokens[1:]))
        self.bigrams = [
            Counter(trigram[1:] for trigram in label_trigrams)
            for label_trigrams in trigrams
        ]
        self.followers = [
            Counter(trigram[1] for trigram in label_trigrams)
            for label_trigrams in trigrams
        ]
        self.tokens = {
            token
            for label_bigrams in self.bigrams
            for bigram in label_bigrams
            for token in bigram
        }

        continuation_counts = [
            Counter(token for _, token in label_bigrams)
            for label_bigrams in self.bigrams
        ]
        counts = {
            token: [label_counts[token] for label_counts in continuation_counts]
            for token in self.tokens
        }
        totals = [label_counts.total() for label_counts in continuation_counts]
        pooled_counts = {token: discounted(sum(pair)) for token, pair in counts.items()}
        shared_backoff = interpolate(
            {token: pooled_counts[token] / sum(totals) for token in counts},
            lambda _: 1 / (len(counts) + 1),
        )
        non_discriminative = {
            token: pair for token, pair in counts.items() if not telling(pair, totals)
        }
        self.unigrams = []
        for label, total in enumerate(totals):
            label_share = sum(
                pair[label] for pair in non_discriminative.values()
            ) / sum(map(sum, non_discriminative.values()))
            masses = {
                token: discounted(pair[label]) / total for token, pair in counts.items()
            }
            masses |= {
                token: label_share * pooled_counts[token] / total
                for token in non_discriminative
            }
            self.unigrams.append(interpolate(masses, shared_backoff))

    def probability(self, label, context, token):
        totals = [label_counts[context] for label_counts in self.followers]
        counts = {
            next_token: [
                label_bigrams[context, next_token] for label_bigrams in self.bigrams
            ]
            for next_token in self.tokens
        }
        discriminative = {
            next_token: pair[label]
            for next_token, pair in counts.items()
            if pair[label] and telling(pair, totals)
        }
        masses = {
            next_token: discounted(count) / totals[label]
            for next_token, count in discriminative.items()
        }
        return interpolate(masses, self.unigrams[label])(token)

    def log_likelihoods(self, text):
        bigrams = list(zip(pieces(text), pieces(text)[1:]))
        if not bigrams:
            return None, None
        return tuple(
            fmean(log(self.probability(label, *bigram)) for bigram in bigrams)
            for label in (0, 1)
        )
