"""Mergeable quantile sketches stored as DataFrame rows.

Following Masson et al., "DDSketch" (2019), values are counted in logarithmic buckets, which bounds
the relative error of every quantile. Sketches are merged by summing their counts. Unlike
sampling-based sketches, they give the same result regardless of partitioning or merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.005
# Smaller values go in the zero bucket, so values up to a million need at most 2,764 buckets.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Summarise non-negative values as ``keys``, ``bucket`` and ``count``. Nulls are ignored."""
    log_index = ceil(log(value / MIN_INDEXABLE_VALUE) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = when(value > MIN_INDEXABLE_VALUE, log_index).otherwise(0).cast("int")
    return df.where(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across crawls or sources."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge by ``keys`` and return the value ``count`` and one named column per probability.

    Each quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*keys)
    ranked = merge(sketches, keys).withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "all": F.sum("count").over(window),
        }
    )
    bucket_estimate = (
        MIN_INDEXABLE_VALUE
        * 2
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    value = when(col("bucket") > 0, bucket_estimate).otherwise(0.0)
    quantiles = (
        F.min(when(col("rank") >= probability * col("all"), value)).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
