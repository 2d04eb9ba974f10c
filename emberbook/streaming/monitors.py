"""Streaming views of hub traffic: hourly counts, sender sessions and request-reply matches.

Messages can arrive days late and must still be counted, so no watermarks are used. Each view
is a ``KeyedTable`` that is upserted as messages arrive.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from emberbook.functions.dates import (
    hour_start,
    to_micros,
    micros_between,
    timestamp_literal,
)
from emberbook.operators import envelopes
from emberbook.operators.envelopes import INSPECTION_TOPIC, REPLY_TOPIC, REQUEST_TOPIC
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.intervals import (
    find_events_within,
    merge_sessions,
    build_partial_sessions,
)
from emberbook.operators.joins import join_null_safe
from emberbook.sources.files import Location
from emberbook.sources.keyed_table import KeyedTable
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, run_flows
from emberbook.workspace import output_folder, scratch_folder, store

LATENESS_THRESHOLD = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)
REPLY_WINDOW = timedelta(hours=1)

TRAFFIC_SCHEMA = """
    hour_start timestamp_ntz, topic string, message_count bigint, late_count bigint,
    max_delay_us bigint"""
SESSION_SCHEMA = """
    sender string, first_sent timestamp_ntz, last_sent timestamp_ntz, message_count bigint,
    inspection_count bigint"""
EXCHANGE_SCHEMA = """
    message_id bigint, is_request boolean, ref_id string, asker string, sent_at timestamp_ntz"""
REPLY_SCHEMA = """
    message_id bigint, ref_id string, reply_count bigint, reply_message_id bigint, wait_ms bigint"""


def traffic_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "traffic", TRAFFIC_SCHEMA, ["hour_start", "topic"])


def session_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "sessions", SESSION_SCHEMA, ["sender", "first_sent"])


def reply_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "replies", REPLY_SCHEMA, ["message_id"])


def traffic_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Count messages by topic and event-time hour. State is one small row per group."""
    delay_us = micros_between("sent_at", "received_at")
    counts_df = (
        envelopes.parse_envelopes(raw_df)
        .dropna(subset="sent_at")
        .groupBy(hour_start("sent_at").alias("hour_start"), "topic")
        .agg(
            count("*").alias("message_count"),
            count_if(delay_us > to_micros(LATENESS_THRESHOLD)).alias("late_count"),
            F.max(delay_us).alias("max_delay_us"),
        )
    )
    return Flow("traffic", counts_df, traffic_table(output).upsert, "update")


def stream_topic_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of total and late message counts by topic and hour."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, traffic_flow(raw_df, output))
    return traffic_table(output).read()


def session_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Sessionize each micro-batch and merge it with overlapping or adjacent stored sessions.

    ``session_window`` would require a watermark, which drops late messages and withholds open
    sessions.
    """
    table = session_table(output)
    aggregations = {
        "message_count": count("*"),
        "inspection_count": count_if(col("topic") == INSPECTION_TOPIC),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(output.spark) as staging:
            partial_df = store(
                build_partial_sessions(batch_df, "sender", SESSION_GAP, aggregations),
                staging,
            )
            earliest, latest = _get_time_bounds(
                partial_df, "first_sent", "last_sent", SESSION_GAP
            )
            candidates_df = (
                table.read()
                .where((col("last_sent") >= earliest) & (col("first_sent") <= latest))
                .join(partial_df.select("sender").distinct(), "sender", "left_semi")
            )
            merged_df = merge_sessions(
                partial_df.unionByName(candidates_df),
                "sender",
                SESSION_GAP,
                list(aggregations),
            )
            superseded_df = candidates_df.join(merged_df, table.keys, "left_anti")
            table.upsert(merged_df, batch_id, removed=superseded_df)

    messages_df = envelopes.parse_json_messages(raw_df).dropna(
        subset=["sender", "sent_at"]
    )
    return Flow(
        "sessions", messages_df.select("sender", "sent_at", "topic"), process_batch
    )


def stream_sender_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of sessions per sender, split on inactivity gaps of over 30 minutes."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, session_flow(raw_df, output))
    return session_table(output).read()


def pair_with_replies(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return each request's reply count and first reply, matched on requester and REFID."""
    join_keys = ["ref_id", "asker"]
    matches_df = find_events_within(
        requests_df.dropna(), replies_df.dropna(), join_keys, "message_id", REPLY_WINDOW
    )
    wait_us = micros_between("sent_at", "first_event.sent_at")
    return requests_df.join(matches_df, [*join_keys, "sent_at"], "left").select(
        "message_id",
        "ref_id",
        zeroifnull("event_count").alias("reply_count"),
        col("first_event.message_id").alias("reply_message_id"),
        (wait_us / 1000).cast("bigint").alias("wait_ms"),
    )


def reply_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Log requests and replies, and recompute matches for requests each micro-batch may affect.

    An outer stream-stream join would require a watermark, which drops late replies.
    """
    exchange_log = KeyedTable(output / "exchanges", EXCHANGE_SCHEMA, ["message_id"])
    table = reply_table(output)
    join_keys = ["ref_id", "asker"]
    is_request = col("is_request")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(output.spark) as staging:
            incoming_df = store(batch_df, staging)
            exchange_log.upsert(incoming_df, batch_id)
            earliest, latest = _get_time_bounds(
                incoming_df, "sent_at", "sent_at", REPLY_WINDOW
            )
            in_range_df = exchange_log.read().where(
                col("sent_at").between(earliest, latest)
            )
            candidates_df = join_null_safe(
                in_range_df,
                aggregate_by(incoming_df, join_keys),
                join_keys,
                "left_semi",
            )
            affected_df = candidates_df.where(
                is_request & (col("sent_at") <= latest - lit(REPLY_WINDOW))
            )
            table.upsert(
                pair_with_replies(affected_df, candidates_df.where(~is_request)),
                batch_id,
            )

    exchanges_df = (
        envelopes.parse_json_messages(raw_df, [REQUEST_TOPIC, REPLY_TOPIC])
        .dropna(subset="sent_at")
        .withColumn("is_request", col("topic") == REQUEST_TOPIC)
        .withColumn("asker", when(is_request, col("sender")).otherwise(col("receiver")))
        .select(exchange_log.columns)
    )
    return Flow("replies", exchanges_df, process_batch)


def stream_request_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of query requests and the replies sent within an hour, if any."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, reply_flow(raw_df, output))
    return reply_table(output).read()


def _get_time_bounds(
    df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> tuple[Column, Column]:
    """Return the time range of ``df`` padded by ``margin``, as literals to enable file skipping."""
    earliest, latest = df.agg(F.min(start_col), F.max(end_col)).first()
    earliest, latest = (
        timestamp_literal(ts or datetime.min) for ts in (earliest, latest)
    )
    return earliest - lit(margin), latest + lit(margin)
