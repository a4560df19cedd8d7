"""Score toxicity by the likelihood ratio between language models of toxic and non-toxic text."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, xxhash64

from earshot.llm.batches import select_text_bytes
from earshot.llm.kneser_ney import SmoothingConfig, fit_class_models
from earshot.llm.steps import store
from earshot.llm.term_weights import TermWeights
from earshot.operators.relational import broadcast_if_small, require_columns


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic calibration that maps their margin to a score.

    The margin is the toxic minus the non-toxic log-likelihood per token. A margin of ``cut`` scores 0.5.
    """

    models: TermWeights
    cut: float
    slope: float

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``score`` and both log-likelihoods, or 0 and nulls if it has no tokens."""
        score = 1 / (1 + exp(self.slope * (self.cut - _margin())))
        return self.models.per_token(docs).select(
            "row",
            coalesce(score, lit(0.0)).alias("score"),
            col("mean_0").alias("ordinary_log_likelihood"),
            col("mean_1").alias("toxic_log_likelihood"),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
    broadcast_terms: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks, by ``doc_id``, as ``toxic`` (1) or not (0).

    At most ``examples_per_class`` of each class are used, sampled deterministically by a hash of their
    id. Null ids and other labels are ignored; a document with conflicting labels counts as toxic. With
    no toxic examples every score is 0, and with only toxic ones every text with a token scores 1.

    The models keep the full training vocabulary. Up to ``broadcast_terms`` terms, at 24 bytes each,
    are broadcast to the scoring tasks and the rest are joined; this limit does not affect the scores.
    """
    require_columns(labels, "doc_id", "toxic")
    texts = select_text_bytes(docs)
    label = col("toxic").cast("int")
    labelled = store(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    class_sizes = labelled.agg(
        *[count_if(col("label") == class_id) for class_id in (0, 1)]
    ).first()
    non_toxic, toxic = (
        labelled.filter(col("label") == class_id)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for class_id in (0, 1)
    )
    examples = store(
        texts.join(
            broadcast_if_small(non_toxic.union(toxic), 2 * examples_per_class), "doc_id"
        )
    )
    models = fit_class_models(examples, smoothing, broadcast_terms)
    return ToxicityModel(
        models, *_calibrate(*_margins(examples, models), np.array(class_sizes))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and both log-likelihoods per token.

    The score depends only on the full text, so duplicate rows get the same score and ids may be
    null. Null and empty texts score 0. No shuffle is needed if the entire model is broadcast.
    """
    return model.assess(select_text_bytes(docs)).select("row.doc_id", "*").drop("row")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all their columns."""
    require_columns(docs, "text")
    return model.assess(docs).filter(col("score") < threshold).select("row.*")


def _margin() -> Column:
    return col("mean_1") - col("mean_0")


def _margins(examples: DataFrame, models: TermWeights) -> tuple[np.ndarray, np.ndarray]:
    """Return the margin and label of each example that has tokens, sorted by margin."""
    margins = (
        models.per_token(examples)
        .groupBy("row.doc_id", "row.label")
        .agg(F.max(_margin()).alias("margin"))
    )
    table = (
        margins.toArrow()
        .drop_null()
        .sort_by([("margin", "ascending"), ("label", "ascending")])
    )
    return table["margin"].to_numpy(), table["label"].to_numpy()


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Return the minimum-error threshold, which is robust to label noise, and the maximum-likelihood slope.

    Examples are weighted to match the class distribution of all labelled documents.
    """
    example_counts = np.bincount(labels, minlength=2)
    if not example_counts.all():
        return -np.inf if example_counts[1] else np.inf, 1.0
    weights = (class_sizes / example_counts)[labels]
    signs = 2 * labels - 1
    thresholds = np.concatenate(
        [margins[:1] - 1e-3, (margins[1:] + margins[:-1]) / 2, margins[-1:] + 1e-3]
    )
    errors = np.concatenate([[0], np.cumsum(signs * weights)])[
        np.searchsorted(margins, thresholds)
    ]
    best_threshold = thresholds[np.argmin(errors)]
    slopes = np.logspace(-1, 4, 101)
    losses = [
        weights @ np.logaddexp(0, -signs * slope * (margins - best_threshold))
        for slope in slopes
    ]
    return float(best_threshold), float(slopes[np.argmin(losses)])
