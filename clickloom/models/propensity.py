"""Train propensity models that predict whether an impression is clicked and whether a click leads to an add-to-cart.

Both models are logistic regressions on features available at event time. Ad placement features have
low cardinality and are hashed. Shopper and campaign cardinality grows with the data, so each is
target-encoded by its outcome rate in the training period, stored with the model in a lookup table.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    JOURNEY_KEY,
    SHOPPER_KEY,
    SESSION_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.operators.joins import join_lookup, flag_followed_by
from clickloom.runtime import cached, scratch_tables
from clickloom.sources.tables import write_table


class Target(NamedTuple):
    """A prediction target: whether an `event_type` is followed within `window` by an `outcome_type` in the same journey."""

    label: str
    event_type: str
    outcome_type: str
    window: timedelta


CLICK = Target("clicked", AD_IMPRESSION, AD_CLICK, timedelta(seconds=60))
BASKET_TARGET = Target("converted", AD_CLICK, ADD_TO_CART, ATTRIBUTION_WINDOW)

# L2 regularization strength, as an equivalent number of examples. Keeps the weights of rare features near zero.
_PRIOR_STRENGTH = 20
# Training stops when the relative loss improvement falls below this. The iteration limit only guards against a hang.
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 10_000
_RATE_FEATURE_KEYS = {"shopper": SHOPPER_KEY, "campaign": CAMPAIGN_KEY}
# Pseudo-count that smooths each key's rate towards the global rate.
_RATE_PRIOR = 20
# Training rates are computed out-of-fold, with folds assigned by session, to prevent target leakage.
_NUM_FOLDS = 10
# Each task returns a full gradient per iteration, so use large partitions to amortize that cost.
_EXAMPLES_PER_TASK = 250_000
# Round scores to this many decimals to mask floating-point noise from nondeterministic summation order.
_DECIMALS = 5


class Model(NamedTuple):
    """A fitted regression and, per target-encoded key, a table of training `examples` and their outcome `surplus`."""

    regression: PipelineModel
    histories: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Model":
        """Load a model saved by `train_model`."""
        histories = {
            name: spark.read.parquet(f"{model_dir}/{name}")
            for name in _RATE_FEATURE_KEYS
        }
        return cls(PipelineModel.load(f"{model_dir}/regression"), histories)


def train_and_score(
    events: DataFrame,
    target: Target,
    split: datetime,
    output_dir: str,
    hash_bits: int = 14,
) -> DataFrame:
    """Train on the events before `split` and score the examples at or after it.

    Writes `model`, `scores` and the held-out `quality` metrics to the new directory `output_dir`, and returns
    the scores: `seq`, the true label and the `probability`. Features are hashed into 2^`hash_bits` buckets.
    """
    is_train = F.col("ts") < split
    train_model(
        build_examples(events.filter(is_train), target),
        target,
        f"{output_dir}/model",
        hash_bits,
    )
    model = Model.load(events.sparkSession, f"{output_dir}/model")
    scores = write_table(
        score(model, build_examples(events.filter(~is_train), target), target),
        f"{output_dir}/scores",
    )
    write_table(evaluate_scores(scores, target), f"{output_dir}/quality")
    return scores


def build_examples(events: DataFrame, target: Target) -> DataFrame:
    """Build labelled examples with placement features from the target's events, skipping null keys and timestamps."""
    candidates = events.filter(
        is_event_type(target.event_type) & all_not_null(*JOURNEY_KEY, "ts")
    )
    outcomes = events.filter(is_event_type(target.outcome_type))
    examples = flag_followed_by(
        candidates, outcomes, JOURNEY_KEY, target.window, target.label
    )
    return examples.select(
        "seq",
        *JOURNEY_KEY,
        target.label,
        *(value.alias(name) for name, value in _placement_features().items()),
    )


def train_model(
    examples: DataFrame, target: Target, model_dir: str, hash_bits: int = 14
) -> None:
    """Fit the model to convergence and save it to a new directory along with a `convergence` table.

    One featureless example per class is added so that fitting also works on empty or single-class data.
    """
    spark = examples.sparkSession
    feature_cols = [*_placement_features(), *_RATE_FEATURE_KEYS]
    with scratch_tables(spark) as write_scratch:
        fold = F.pmod(F.xxhash64(*SESSION_KEY), F.lit(_NUM_FOLDS))
        train_df = examples = write_scratch(
            examples.withColumns(
                {"label": F.col(target.label).cast("int"), "fold": fold}
            )
        )
        global_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        surplus = (F.sum("label") - global_rate * F.count("*")).alias("surplus")
        for name, keys in _RATE_FEATURE_KEYS.items():
            history = examples.groupBy(*keys).agg(
                F.count("*").alias("examples"), surplus
            )
            fold_stats = examples.groupBy(*keys, "fold").agg(
                F.count("*").alias("own"), surplus.alias("own_surplus")
            )
            out_of_fold_stats = fold_stats.join(
                write_table(history, f"{model_dir}/{name}"), list(keys)
            ).selectExpr(
                *keys,
                "fold",
                "examples - own AS examples",
                "surplus - own_surplus AS surplus",
            )
            train_df = _add_rate_feature(
                train_df, out_of_fold_stats, [*keys, "fold"], name
            )

        dummy_examples = spark.range(2, numPartitions=1).toDF("label")
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=2**hash_bits
        )
        hashed_df = hasher.transform(
            train_df.select(*feature_cols, "label").unionByName(
                dummy_examples, allowMissingColumns=True
            )
        )
        with cached(hashed_df.select("features", "label")) as features_df:
            num_examples = features_df.count()
            regression = LogisticRegression(
                regParam=_PRIOR_STRENGTH / num_examples,
                standardization=False,
                tol=_TOLERANCE,
                maxIter=_MAX_ITERATIONS,
            )
            lr_model = regression.fit(
                features_df.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
            )
    PipelineModel([hasher, lr_model]).save(f"{model_dir}/regression")
    iterations = lr_model.summary.totalIterations
    loss = lr_model.summary.objectiveHistory[-1]
    report = {
        "iterations": iterations,
        "loss": loss,
        "converged": iterations < _MAX_ITERATIONS,
    }
    write_table(
        spark.range(1).select(*map(F.lit, report.values())).toDF(*report),
        f"{model_dir}/convergence",
    )


def score(model: Model, examples: DataFrame, target: Target) -> DataFrame:
    """Return each example's `seq`, label and predicted `probability`."""
    for name, keys in _RATE_FEATURE_KEYS.items():
        examples = _add_rate_feature(examples, model.histories[name], keys, name)
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMALS)
    return model.regression.transform(examples).select(
        "seq", target.label, probability.alias("probability")
    )


def evaluate_scores(scores: DataFrame, target: Target) -> DataFrame:
    """Return one row with the example count, positive rate, mean probability and ROC AUC.

    The AUC is exact. It is summed over the distinct scores, of which there are at most 100,001.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("probability")) - negatives / 2
    )
    total = F.sum(positives + negatives)
    return (
        scores.groupBy("probability")
        .agg(
            F.count_if(target.label).alias("positives"),
            F.count_if(~F.col(target.label)).alias("negatives"),
        )
        .withColumn("outscored", negatives_below)
        .agg(
            F.coalesce(total, F.lit(0)).alias("examples"),
            (F.sum(positives) / total).alias("positive_share"),
            (F.sum(F.col("probability") * (positives + negatives)) / total).alias(
                "mean_probability"
            ),
            F.try_divide(
                F.try_divide(F.sum(positives * F.col("outscored")), F.sum(positives)),
                F.sum(negatives),
            ).alias("roc_area"),
        )
    )


def _add_rate_feature(
    df: DataFrame, history: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the key's smoothed rate minus the global rate, scaled by 10. Unseen keys get 0."""
    rate = F.coalesce(
        10 * F.col("surplus") / (F.col("examples") + _RATE_PRIOR), F.lit(0.0)
    )
    return (
        join_lookup(df, history, keys)
        .withColumn(output_col, rate)
        .drop("examples", "surplus")
    )


def _placement_features() -> dict[str, Column]:
    context = F.col("context")
    return {
        "tenant": F.col("tenant_id"),
        "page": context["page"],
        "slot": context["slot"],
        "device": context["device"],
        "referring_site": F.substring_index(context["referrer"], "/", 3),
    }
