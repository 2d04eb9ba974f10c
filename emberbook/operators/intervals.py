"""Sessionization and time-range matching that stay parallel under key skew."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from emberbook.functions.dates import time_bucket_index
from emberbook.operators.grouping import aggregate_by


def build_partial_sessions(
    events: DataFrame, key: str, gap: timedelta, counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate events into one partial session per key and ``sent_at`` bucket of width ``gap``.

    Events in the same bucket always share a session, so this is lossless, and even a hot key
    is reduced to a few partial sessions per hour.
    """
    return (
        events.groupBy(key, time_bucket_index("sent_at", gap).alias("_period"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            *(aggregate.alias(name) for name, aggregate in counts.items()),
        )
        .drop("_period")
    )


def merge_sessions(
    sessions: DataFrame, key: str, gap: timedelta, count_columns: Sequence[str]
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_sent")
    max_previous_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("_opens", col("first_sent") > max_previous_end + lit(gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("_session")
    )


def find_events_within(
    starts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    id_column: str,
    duration: timedelta,
) -> DataFrame:
    """Find events up to ``duration`` after each distinct ``keys`` and ``sent_at`` in ``starts``.

    Returns those columns with ``event_count`` and ``first_event``, a struct of ``sent_at`` and
    ``id_column``. Both bounds are inclusive.

    This avoids a range join. With time buckets of width ``duration``, every interval is a suffix
    of one bucket plus a prefix of the next, and both can be computed as running aggregates.
    """
    events_by_time = events.groupBy(*keys, col("sent_at").alias("_at")).agg(
        count("*").alias("_events"), F.min(id_column).alias(id_column)
    )
    bounds = array(col("sent_at"), col("sent_at") + lit(duration))
    endpoints = (
        starts.select(*keys, "sent_at").distinct().withColumn("_at", explode(bounds))
    )

    bucket_window = Window.partitionBy(*keys, "_period")
    suffix_window = bucket_window.orderBy(desc("_at"))
    prefix_window = bucket_window.orderBy("_at")
    event = when(col("_events") > 0, struct(col("_at").alias("sent_at"), id_column))

    def aggregate_within_bucket(aggregate: Column) -> Column:
        is_start = col("_at") == col("sent_at")
        return when(is_start, aggregate.over(suffix_window)).otherwise(
            aggregate.over(prefix_window)
        )

    partial_aggregates = (
        endpoints.unionByName(events_by_time, allowMissingColumns=True)
        .withColumn("_period", time_bucket_index("_at", duration))
        .withColumns(
            {
                "_count": aggregate_within_bucket(F.sum("_events")),
                "_first": aggregate_within_bucket(F.min(event)),
            }
        )
        .where(col("sent_at").isNotNull())
    )
    return aggregate_by(
        partial_aggregates,
        [*keys, "sent_at"],
        coalesce(F.sum("_count"), lit(0)).alias("event_count"),
        F.min("_first").alias("first_event"),
    )
