"""Shared utilities for linear text classifiers: feature hashing, sharded training, and scoring.

Training examples are partitioned into shards of bounded size. Each shard is fitted by one task, and the
weights are averaged (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010). Sampling, shard
assignment and ordering within a shard are based on row hashes, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import sanitized_text
from clickloom.runtime import scratch_tables

FEATURE_BITS = 21
NUM_FEATURES = 1 << FEATURE_BITS
# Index of the intercept feature, which is 1 in every row.
INTERCEPT_INDEX = 0
SHARD_BYTES = 12 << 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row i is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with `weights`. Rows are never empty because each includes the intercept."""
        return np.add.reduceat(
            weights[self.columns] * self.values, self.offsets[:-1], dtype=np.float64
        )


Featurizer = Callable[[pa.Array], SparseRows]
Learner = Callable[[SparseRows, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """A text featurizer and its `NUM_FEATURES` weights, which take 8 MB regardless of corpus size."""

    featurize: Featurizer
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model as `featurizer`, `feature` and `weight` rows for storage and reuse on other corpora."""
        indices = np.union1d(np.flatnonzero(self.weights), INTERCEPT_INDEX)
        weights = spark.createDataFrame(
            pa.table({"feature": indices, "weight": self.weights[indices]})
        )
        return weights.select(F.lit(self.featurize.__name__).alias("featurizer"), "*")

    @classmethod
    def from_table(cls, table: DataFrame, featurize: Featurizer) -> Self:
        """Load a model exported by `to_table`. Raise ValueError if the table has no weights for this featurizer."""
        stored = (
            table.filter(F.col("featurizer") == featurize.__name__)
            .select("feature", "weight")
            .toArrow()
        )
        if not len(stored):
            raise ValueError(
                f"The table holds no weights for the features {featurize.__name__}."
            )
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[stored["feature"].to_numpy()] = stored["weight"].to_numpy()
        return cls(featurize, weights)


def hash_features(
    feature_groups: Sequence[tuple[np.ndarray, np.ndarray]],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> SparseRows:
    """Build a sparse matrix by feature hashing. Each group holds one feature type's hashes and per-text offsets.

    `weight_fn` maps each feature's row index and count to its value.
    """
    row_keys = np.arange(len(feature_groups[0][1]), dtype=np.int64) << FEATURE_BITS
    keys = [row_keys[:-1] | INTERCEPT_INDEX]
    for group_index, (hashes, offsets) in enumerate(feature_groups):
        columns = arrays.mix64(hashes * arrays.GOLDEN_GAMMA + group_index) >> (
            64 - FEATURE_BITS
        )
        keys.append(
            np.repeat(row_keys[:-1], np.diff(offsets))
            | np.maximum(columns.view(np.int64), INTERCEPT_INDEX + 1)
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(arrays.change_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    offsets = np.searchsorted(keys, row_keys)
    values = weight_fn(keys >> FEATURE_BITS, counts).astype(np.float32)
    values[offsets[:-1]] = 1
    return SparseRows(offsets, (keys & (NUM_FEATURES - 1)).astype(np.int32), values)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` distinct rows, taking those with the smallest `doc_id` hashes."""
    num_ids = df.agg(F.approx_count_distinct("doc_id")).first()[0]
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(2**63)
    # Prefilter, because a plain top-k would send the first `limit` rows of every partition to a single task.
    candidates = df.filter(
        F.col("doc_id").isNotNull() & (hash_fraction * num_ids < 2 * limit + 64)
    )
    return candidates.distinct().orderBy(hash_fraction, *df.columns).limit(limit)


def fit(
    docs: DataFrame,
    sample: DataFrame,
    featurize: Featurizer,
    learner: Learner,
    shard_bytes: int,
) -> LinearModel:
    """Fit a model on the full texts of a bounded `sample` of `doc_id` and `label` rows.

    Examples are deduplicated by text and label so that duplicates cannot dominate. With no examples, all weights are 0.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        weights = learner(
            _featurize_all(shard["text"].combine_chunks(), featurize),
            shard["label"].to_numpy(),
        )
        indices = np.flatnonzero(weights)
        arrays.release_memory()
        return pa.table(
            {
                "feature": indices,
                "weight": weights[indices].astype(np.float64) * len(shard),
            }
        )

    weights = np.zeros(NUM_FEATURES, np.float32)
    with scratch_tables(docs.sparkSession) as materialize_temp:
        texts = docs.select("doc_id", sanitized_text().alias("text"))
        examples = materialize_temp(
            texts.join(F.broadcast(sample), "doc_id").select("text", "label").distinct()
        )
        num_examples, total_bytes = examples.agg(
            F.count("*"), F.sum(F.octet_length("text") + 1)
        ).first()
        if num_examples:
            num_shards = math.ceil(total_bytes / shard_bytes)
            row_hash = F.xxhash64("text", "label")
            sharded = examples.withColumns(
                {
                    "turn": row_hash,
                    "shard": F.pmod(row_hash, F.lit(num_shards)).cast("int"),
                }
            )
            by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
            fitted = by_shard.applyInArrow(fit_shard, "feature long, weight double")
            averaged = (
                fitted.groupBy("feature")
                .agg((F.sum("weight") / num_examples).cast("float").alias("weight"))
                .toArrow()
            )
            weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return LinearModel(featurize, weights)


def predict_probability(docs: DataFrame, model: LinearModel) -> Column:
    """Return the sigmoid of the dot product of the full text's features and the model weights."""
    featurize = model.featurize
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def linear_score(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda chunk: pa.array(sigmoid(featurize(chunk).dot(weights.value))), texts
        )

    return linear_score(sanitized_text())


def _featurize_all(texts: pa.Array, featurize: Featurizer) -> SparseRows:
    chunks = [
        featurize(texts[row_slice])
        for row_slice in arrays.slice_by_size(arrays.value_lengths(texts))
    ]
    return SparseRows(
        arrays.lengths_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        ),
        np.concatenate([chunk.columns for chunk in chunks]),
        np.concatenate([chunk.values for chunk in chunks]),
    )
