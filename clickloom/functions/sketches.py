"""Mergeable, bounded-size sketches for approximate aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_hll_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch.

    Values are hashed first because the sketch skips empty strings, and empty IDs must still be counted.
    """
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION)


def approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions that estimate the named quantiles of `value` from one shared sketch."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
