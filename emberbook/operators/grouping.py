"""Aggregation helpers for long or skewed grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

HASH, KEYS = "_hash", "_keys"


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, grouping by the keys' hash followed by a struct of the keys.

    Use this alongside a join on the same keys when they may be skewed. Spark would otherwise
    reuse one partitioning for both, which prevents it from splitting the join's skewed partitions.

    It also speeds up ``max`` on strings. Spark uses sort-based aggregation for that, and can
    now mostly compare hashes instead of long string keys.
    """
    grouped = df.groupBy(*packed(keys))
    return unpack_keys(
        grouped.agg(*aggregates) if aggregates else grouped.count().drop("count")
    )


def packed(keys: Sequence[str]) -> list[Column]:
    return [xxhash64(*keys).alias(HASH), struct(*keys).alias(KEYS)]


def unpack_keys(df: DataFrame) -> DataFrame:
    return df.select(f"{KEYS}.*", "*").drop(HASH, KEYS)
