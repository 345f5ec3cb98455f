"""Cluster shoppers by their impression, click, product view and add-to-cart counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import EVENT_COUNTERS, SHOPPER_KEY
from clickloom.functions.events import all_not_null
from clickloom.operators.sessions import event_count_exprs
from clickloom.runtime import cached, materialize, run_concurrently
from clickloom.sources.tables import write_table

_POINTS_PER_TASK = 500_000
_SEEDS = (1, 2, 3)


def segment_shoppers(
    events: DataFrame, output_dir: str, segments: int = 4
) -> DataFrame:
    """Return each shopper's event counts and `segment`, with segments numbered from least to most active.

    A shopper's feature vector holds ln(1 + count) for each event type. Each segment's centroid (`centre`)
    and `size` are written to the new directory `output_dir`.
    """
    shoppers = materialize(
        events.filter(all_not_null(*SHOPPER_KEY))
        .groupBy(*SHOPPER_KEY)
        .agg(*event_count_exprs())
    )
    segmented = shoppers.withColumn(
        "segment", _nearest_centroid(_fit_centroids(shoppers, segments))
    )
    centroid = F.array(*map(F.avg, _feature_columns())).alias("centre")
    write_table(
        segmented.groupBy("segment").agg(centroid, F.count("*").alias("size")),
        output_dir,
    )
    return segmented


def _feature_columns() -> list[Column]:
    return [F.log1p(name) for name in EVENT_COUNTERS]


def _fit_centroids(shoppers: DataFrame, segments: int) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs on the distinct points, weighted by shopper count."""
    with cached(shoppers.groupBy(*EVENT_COUNTERS).count()) as profiles:
        num_profiles = profiles.count()
        if num_profiles <= segments:
            return sorted(
                map(list, profiles.select(*_feature_columns()).collect())
            ) or [[0.0] * len(EVENT_COUNTERS)]
        # Seeded initialization is reproducible only if partitioning and row order are deterministic.
        partitioned = profiles.repartition(
            1 + num_profiles // _POINTS_PER_TASK, *EVENT_COUNTERS
        )
        points = partitioned.sortWithinPartitions(*EVENT_COUNTERS).select(
            array_to_vector(F.array(*_feature_columns())).alias("features"), "count"
        )
        with cached(points):
            estimators = [
                KMeans(k=segments, weightCol="count", seed=seed, tol=1e-2)
                for seed in _SEEDS
            ]
            models = run_concurrently(
                points.sparkSession,
                *(partial(estimator.fit, points) for estimator in estimators),
            )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.round(9).tolist() for centroid in best_model.clusterCenters()),
        key=sum,
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    features = _feature_columns()
    distances = F.array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
