"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative labels.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The negative-class
risk is therefore the risk on unlabelled text minus the prior times the risk on toxic text. A flexible
model can drive this estimate below zero by overfitting, so training switches to gradient ascent on it whenever
it is negative (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.linear import (
    NUM_FEATURES,
    INTERCEPT_INDEX,
    SHARD_BYTES,
    LinearModel,
    SparseRows,
    fit,
    hash_features,
    predict_probability,
    sample_ids,
    sigmoid,
)
from clickloom.llm.words import split_at_punctuation

# Prefixes of these lengths act as stems, so the model generalizes to other forms of a known word.
PREFIX_BYTE_LENGTHS = (3, 4, 5, 6, 7, 8)


@dataclass(frozen=True)
class NonNegativePULearner:
    """Minimize the non-negative positive-unlabelled logistic risk using gradient descent with momentum.

    A feature is selected only if it occurs in at least `min_confirmed` toxic examples and its mean in toxic
    examples is over `min_evidence` standard errors above its mean in unlabelled ones. Values are more
    informative than presence, since a long text contains almost every stem at least once.
    """

    prior: float
    min_evidence: float = 2.0
    min_confirmed: int = 3
    steps: int = 400
    rate: float = 1.0
    momentum: float = 0.9
    l2: float = 4e-4

    def __call__(self, examples: SparseRows, is_confirmed: np.ndarray) -> np.ndarray:
        """Fit and return weights from examples that are confirmed toxic (1) or unlabelled (0)."""
        all_weights = np.zeros(NUM_FEATURES)
        all_weights[INTERCEPT_INDEX] = np.log(self.prior / (1 - self.prior))
        if is_confirmed.all() or not is_confirmed.any():
            return all_weights
        selected_entries = np.flatnonzero(
            self._telling(examples, is_confirmed)[examples.columns]
        )
        features, column = np.unique(
            examples.columns[selected_entries], return_inverse=True
        )
        row = np.searchsorted(examples.offsets, selected_entries, "right") - 1
        values = examples.values[selected_entries]

        pos_loss_weights = self.prior * is_confirmed / is_confirmed.sum()
        neg_loss_weights = (1 - is_confirmed) / (
            1 - is_confirmed
        ).sum() - pos_loss_weights
        weights, velocity = all_weights[features], 0
        for step in range(self.steps):
            margins = np.bincount(row, weights[column] * values)
            probabilities = sigmoid(margins)
            if neg_loss_weights @ np.logaddexp(0, margins) >= 0:
                gradients = (
                    pos_loss_weights * (probabilities - 1)
                    + neg_loss_weights * probabilities
                )
            else:
                gradients = -neg_loss_weights * probabilities
            velocity = (
                self.momentum * velocity
                + np.bincount(column, gradients[row] * values)
                + self.l2 * weights
            )
            weights -= self.rate * (1 - step / self.steps) * velocity
        all_weights[features] = weights
        return all_weights

    def _telling(self, examples: SparseRows, is_confirmed: np.ndarray) -> np.ndarray:
        columns = examples.columns
        values = examples.values
        positive_rate = is_confirmed.mean()
        is_toxic = np.repeat(is_confirmed == 1, np.diff(examples.offsets))
        sums = np.bincount(columns, values, NUM_FEATURES)
        sum_squares = np.bincount(columns, values**2, NUM_FEATURES)
        excess = (
            np.bincount(columns[is_toxic], values[is_toxic], NUM_FEATURES)
            - sums * positive_rate
        )
        std_error = np.sqrt(
            (sum_squares - sums**2 / len(is_confirmed)).clip(min=0)
            * positive_rate
            * (1 - positive_rate)
        )
        feature_mask = excess > self.min_evidence * std_error
        feature_mask &= (
            np.bincount(columns[is_toxic], minlength=NUM_FEATURES) >= self.min_confirmed
        )
        feature_mask[INTERCEPT_INDEX] = True
        return feature_mask


def train_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
    shard_bytes: int = SHARD_BYTES,
) -> LinearModel:
    """Fit on samples of the confirmed toxic ids (`doc_id`) and of all `docs`, of which a fraction `prior` is toxic.

    Rows with a null id or no matching document are ignored, and duplicate rows count once. The model
    predicts the prior if there are no confirmed examples, and 0.5 if there are no documents.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The prior must lie between 0 and 1, not {prior}.")
    toxic = sample_ids(
        confirmed_ids.select("doc_id", F.lit(1).alias("label")), max_confirmed
    )
    unlabelled = sample_ids(
        docs.select("doc_id", F.lit(0).alias("label")), max_unlabelled
    )
    return fit(
        docs,
        toxic.union(unlabelled),
        words_and_stems,
        NonNegativePULearner(prior),
        shard_bytes,
    )


def estimate_prior(labels: DataFrame) -> float:
    """Estimate the fraction of labelled rows where `toxic` is 1, with Laplace smoothing so it is never 0 or 1."""
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    return (num_toxic + 1) / (num_labelled + 2)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a `toxicity_score` from 0 to 1, based only on the document's full text. Null text is scored as empty."""
    return docs.withColumn("toxicity_score", predict_probability(docs, model))


def words_and_stems(texts: pa.Array) -> SparseRows:
    """Hash lowercase words and stems into features, each roughly the square root of its count per 100 words."""
    words = split_at_punctuation(texts)
    feature_groups = [
        (tokens.hashes(), tokens.offsets)
        for tokens in (words, *map(words.stems, PREFIX_BYTE_LENGTHS))
    ]
    word_counts = np.diff(words.offsets)
    return hash_features(
        feature_groups, lambda row, count: np.sqrt(count / (1 + word_counts[row] / 100))
    )
