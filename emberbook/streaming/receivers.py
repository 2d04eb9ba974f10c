"""Streaming jobs that ingest, route, forward and deduplicate raw hub messages.

Each ``*_flow`` accepts any stream with ``message_id``, ``wire_format`` and ``body`` columns,
so the source can be either a message broker or files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    when,
)

from emberbook.functions.text import folder_name, fix_mojibake, strip
from emberbook.operators import envelopes
from emberbook.operators.envelopes import JSON, XML, XML_URL
from emberbook.plans.messages import to_quarantine_records
from emberbook.sources.files import Location
from emberbook.sources.sinks import BatchOutput, read_output
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, fan_out, run_flows
from emberbook.workspace import output_folder

# Separates the key from the value in each line of text output.
KEY_VALUE_SEPARATOR = " :  "

ENTRY_SCHEMA = "message_id bigint, topic string, payload_key string, text_line string"
ROUTE_SCHEMA = "message_id bigint, route string, topic string"
FORM_SCHEMA = (
    "message_id bigint, wire_format string, header_form string, form_body string"
)
UNIQUE_BODY_SCHEMA = "wire_format string, body string, message_id bigint"

# Number of salt values used to spread duplicates across tasks in the first deduplication pass.
DEDUP_SALT_BUCKETS = 256


def _partition_by_topic(df: DataFrame, *columns: str) -> DataFrame:
    """Add a path-safe ``topic_folder``; rebalance to coalesce small topics and split large ones."""
    with_folder_df = df.select(*columns, folder_name("topic").alias("topic_folder"))
    return with_folder_df.hint("rebalance", "topic_folder")


def payload_entry_flow(
    raw_df: DataFrame, wire_format: str, value_expr: Column, output: Location
) -> Flow:
    """Write each payload entry's key and ``value_expr`` as a text line, partitioned by topic."""
    parsed_df = envelopes.parse_envelopes(
        envelopes.filter_by_wire_format(raw_df, wire_format), [wire_format]
    )
    reason = envelopes.routing_error()
    messages_df = envelopes.with_entries(parsed_df).select(
        *("message_id", "wire_format", "topic", "entries"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("body")).alias("body"),
    )

    def build_outputs(batch_df: DataFrame) -> list[BatchOutput]:
        entries_df = (
            batch_df.where(isnull("reason"))
            .select("message_id", "topic", inline("entries"))
            .withColumn(
                "text_line", concat("key", lit(KEY_VALUE_SEPARATOR), value_expr)
            )
            .select("message_id", "topic", col("key").alias("payload_key"), "text_line")
        )
        rejected_df = to_quarantine_records(
            batch_df.dropna(subset="reason"), col("reason")
        )
        return [
            BatchOutput(
                "topics",
                _partition_by_topic(entries_df, "text_line"),
                ["topic_folder"],
                "text",
            ),
            BatchOutput("entries", entries_df),
            BatchOutput("quarantine", rejected_df),
        ]

    return fan_out("filing", messages_df, build_outputs, output)


def receive_json_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest JSON messages and write their payloads by topic as ``key :  value`` lines."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(
        output, poll_seconds, payload_entry_flow(raw_df, JSON, col("text"), output)
    )
    return read_output(output / "entries", ENTRY_SCHEMA)


def receive_encoded_xml_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest URL-encoded XML messages, fix mojibake and write their payloads by topic."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(
        output,
        poll_seconds,
        payload_entry_flow(raw_df, XML_URL, fix_mojibake("text"), output),
    )
    return read_output(output / "entries", ENTRY_SCHEMA)


def routing_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Route messages to the request queue, topic partitions or rejects, and log each route."""
    route = (
        when(~envelopes.has_content(), "skipped")
        .when(isnull("topic"), "rejected")
        .when(
            (col("wire_format") == JSON) & (col("topic") == envelopes.REQUEST_TOPIC),
            "query",
        )
        .otherwise("topic")
    )
    routed_df = envelopes.parse_envelopes(raw_df).select(
        *raw_df.columns, "readable", "topic", route.alias("route")
    )

    def build_outputs(batch_df: DataFrame) -> list[BatchOutput]:
        queries_df, topic_df, rejected_df = (
            batch_df.where(col("route") == name)
            for name in ("query", "topic", "rejected")
        )
        reason = when(col("readable"), "no_topic").otherwise("no_envelope")
        return [
            BatchOutput(
                "topics",
                _partition_by_topic(topic_df, *raw_df.columns, "topic"),
                ["topic_folder"],
            ),
            BatchOutput("queries", queries_df.select(raw_df.columns)),
            BatchOutput("rejected", to_quarantine_records(rejected_df, reason)),
            BatchOutput("routes", batch_df.select("message_id", "route", "topic")),
        ]

    return fan_out("routing", routed_df, build_outputs, output)


def route_messages_by_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Route messages of all wire formats as requests, topic messages, rejects or keep-alives."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, routing_flow(raw_df, output))
    return read_output(output / "routes", ROUTE_SCHEMA)


def publishing_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Write JSON and XML envelopes to an outbox as form-encoded bodies, one per line."""
    is_json = col("wire_format") == JSON
    fields = when(is_json, envelopes.json_form_fields()).otherwise(
        envelopes.xml_form_fields()
    )
    encoded_df = envelopes.with_forms(
        envelopes.filter_by_wire_format(raw_df, JSON, XML), fields
    )
    is_malformed = isnull("form_body")

    def build_outputs(batch_df: DataFrame) -> list[BatchOutput]:
        valid_df = batch_df.where(~is_malformed)
        return [
            BatchOutput("outbox", valid_df.select("form_body"), file_format="text"),
            BatchOutput("published", valid_df.drop("body")),
            BatchOutput(
                "quarantine",
                to_quarantine_records(batch_df.where(is_malformed), "no_envelope"),
            ),
        ]

    pruned_df = encoded_df.withColumn("body", when(is_malformed, col("body")))
    return fan_out("publishing", pruned_df, build_outputs, output)


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Forward JSON and XML envelopes to an outbox as form-encoded bodies with JSON payloads."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, publishing_flow(raw_df, output))
    return read_output(output / "published", FORM_SCHEMA)


def deduplication_flow(raw_df: DataFrame, output: Location) -> Flow:
    """Deduplicate messages by wire format and body. The state holds digests, not bodies.

    Streaming deduplication has no map-side aggregation, so a salted pass runs first to limit
    skew: it reduces a hot key's duplicates across many tasks before the rest shuffle to one.
    """
    dedup_key = concat(sha2("wire_format", 256), "body")
    deduplicated_df = (
        raw_df.where(envelopes.has_content())
        .select("wire_format", strip("body").alias("body"), "message_id")
        .withColumn("digest", unhex(sha2(dedup_key, 256)))
        .withColumn("salt", pmod(F.hash("message_id"), lit(DEDUP_SALT_BUCKETS)))
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .drop("digest", "salt")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        BatchOutput("messages", batch_df).write(output, batch_id)

    return Flow("first_deliveries", deduplicated_df, write_batch)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Emit each message body once, dropping duplicates regardless of how late they arrive."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, deduplication_flow(raw_df, output))
    return read_output(output / "messages", UNIQUE_BODY_SCHEMA)
