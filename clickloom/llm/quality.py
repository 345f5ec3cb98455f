"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Features
include both raw words and word shapes, so all caps, symbols and repetition are detected even in
out-of-vocabulary words. Scoring takes one sparse dot product per text and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.linear import (
    NUM_FEATURES,
    SHARD_BYTES,
    LinearModel,
    SparseRows,
    fit,
    hash_features,
    predict_probability,
    sample_ids,
    sigmoid,
)
from clickloom.llm.words import Words, split_at_whitespace


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.001
    l2: float = 0.001
    epochs: int = 6

    def __call__(self, examples: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Train with one update per example per epoch and return the weights."""
        z = np.zeros(NUM_FEATURES, np.float32)
        grad_sq_sum = np.zeros(NUM_FEATURES, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)):
                row_slice = slice(examples.offsets[row], examples.offsets[row + 1])
                columns = examples.columns[row_slice]
                values = examples.values[row_slice]
                old_sq_sum = grad_sq_sum[columns]
                weights = self._leader(z[columns], old_sq_sum)
                gradient = (sigmoid(weights @ values) - labels[row]) * values
                grad_sq_sum[columns] = new_sq_sum = old_sq_sum + gradient**2
                z[columns] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    learner: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
) -> LinearModel:
    """Train on up to `max_examples` rows sampled from `labels`, which has `doc_id` and `quality` (0 or 1).

    Rows with a null in either column or no matching document are ignored, and duplicate rows count once.
    A model trained on no examples scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    return fit(
        docs, sample_ids(valid_labels, max_examples), word_ngrams, learner, shard_bytes
    )


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a `quality_score` from 0 to 1, based only on the full text. Null text is scored as empty text."""
    return docs.withColumn("quality_score", predict_probability(docs, model))


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Extract word and word-shape unigrams and bigrams, weighted by the square root of relative term frequency."""
    words = split_at_whitespace(texts)
    hashes = words.hashes()
    bigram_starts, bigram_offsets = arrays.window_starts(words.offsets, 2)
    feature_groups = []
    for tokens in (hashes, _word_shape_features(words, hashes)):
        feature_groups += [
            (tokens, words.offsets),
            (arrays.hash_ngrams(tokens, 2)[bigram_starts], bigram_offsets),
        ]
    lengths = np.diff(words.offsets).clip(min=1)
    return hash_features(
        feature_groups, lambda row, count: np.sqrt(count / lengths[row])
    )


def _word_shape_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character class, whether it is short, and whether it repeats the previous one."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    is_short = words.ends - words.starts <= 3
    is_repeat = ~arrays.change_mask(
        hashes, arrays.offsets_to_row_indices(words.offsets)
    )
    boundary_classes = (
        char_classes[words.data[words.starts]] << 8
        | char_classes[words.data[words.ends - 1]]
    )
    return arrays.mix64((boundary_classes << 1 | is_short) << 1 | is_repeat)
