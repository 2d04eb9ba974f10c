"""Typed per-topic tables with schema inference and evolution over free-form payloads.

Senders can use arbitrary topics and keys, so ingestion never builds query plans from them or
collects them to the driver. Each message is stored once, in its topic's partition, with every
value in both its narrowest type and its raw text. Per-batch type statistics for each key are
written to ``observations/``, and each column gets the narrowest type that fits all observations.
Type widening is therefore lossless and requires no data rewrite.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    forall,
    format_string,
    inline,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    row_number,
    sha2,
    size,
    split_part,
    transform,
    try_parse_json,
    when,
)

from emberbook.functions.dates import real_date, real_time
from emberbook.functions.text import (
    folder_name,
    folder_name_from_str,
    full_match,
    parse_id,
)
from emberbook.operators import envelopes
from emberbook.plans.messages import to_quarantine_records
from emberbook.sources.files import Location
from emberbook.sources.sinks import BatchOutput, read_output
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, fan_out, run_flows
from emberbook.workspace import output_folder

FIXED_COLUMNS = ("message_id", "sent_at", "sender")
ROW_SCHEMA = """
    message_id bigint, sent_at timestamp_ntz, sender string, topic string,
    values map<string, variant>, texts map<string, string>"""
OBSERVATION_SCHEMA = """
    topic string, key string, type string, whole_digits int, scale int, count bigint,
    first_message_id bigint"""

DECIMAL_DIGITS = 38


def narrowest_type(text: Column, json_type: Column) -> Column:
    """Infer the narrowest Spark type for a JSON value. Strings are never inferred as numeric."""
    return (
        when(json_type == "boolean", "boolean")
        .when((json_type == "number") & parse_id(text).isNotNull(), "bigint")
        .when(
            (json_type == "number") & full_match(text, r"-?[0-9]+(\.[0-9]+)?"),
            "decimal",
        )
        .when((json_type != "string") | ~text.rlike("^[0-9]{4}-"), "string")
        .when(real_date(text).isNotNull(), "date")
        .when(real_time(text).isNotNull(), "timestamp_ntz")
        .otherwise("string")
    )


def common_type(types: Column, whole_digits: Column, scale: Column) -> Column:
    """Return the narrowest type that represents values of all ``types`` without loss."""

    def all_types_in(*allowed: str) -> Column:
        return forall(types, lambda type_name: type_name.isin(*allowed))

    precision = whole_digits + scale
    decimal_type = format_string("decimal(%d,%d)", precision, scale)
    return (
        when((size(types) == 1) & ~all_types_in("decimal"), types[0])
        .when(
            all_types_in("bigint", "decimal") & (precision <= DECIMAL_DIGITS),
            decimal_type,
        )
        .when(all_types_in("date", "timestamp_ntz"), "timestamp_ntz")
        .otherwise("string")
    )


def topic_table_flow(lines_df: DataFrame, output: Location) -> Flow:
    """Append valid messages in any wire format to their topic tables, and quarantine the rest."""
    parsed_df = envelopes.parse_envelopes(
        lines_df.where(envelopes.has_content()), xml_as_json=True
    )
    error_reason = envelopes.routing_error()
    messages_df = envelopes.with_entries(parsed_df).select(
        *(*FIXED_COLUMNS, "wire_format", "topic"),
        _typed_entries().alias("entries"),
        error_reason.alias("reason"),
        when(error_reason.isNotNull(), col("body")).alias("body"),
    )

    def build_outputs(batch_df: DataFrame) -> list[BatchOutput]:
        valid_df = batch_df.where(isnull("reason"))
        rejected_df = batch_df.dropna(subset="reason")
        records_df = valid_df.select(
            *(*FIXED_COLUMNS, "topic"),
            map_from_arrays("entries.key", transform("entries", _value)).alias(
                "values"
            ),
            map_from_arrays("entries.key", "entries.text").alias("texts"),
            folder_name("topic").alias("topic_folder"),
        )
        return [
            BatchOutput(
                "topics", records_df.hint("rebalance", "topic_folder"), ["topic_folder"]
            ),
            BatchOutput("observations", _observe(valid_df)),
            BatchOutput(
                "quarantine", to_quarantine_records(rejected_df, col("reason"))
            ),
        ]

    return fan_out("topic_tables", messages_df, build_outputs, output)


def topic_schemas(output: Location) -> DataFrame:
    """Return the column name, type and populated row count for each topic and payload key.

    A column is named after its key. If the name collides case-insensitively with a fixed column
    or a key from an earlier message, a hash of the key is appended.
    """
    observations_df = read_output(output / "observations", OBSERVATION_SCHEMA)
    row_counts_df = (
        observations_df.where(isnull("key"))
        .groupBy("topic")
        .agg(F.sum("count").alias("row_count"))
    )
    column_type = common_type(
        collect_set("type"), F.max("whole_digits"), F.max("scale")
    )
    keys_df = (
        observations_df.dropna(subset="key")
        .groupBy("topic", "key")
        .agg(
            column_type.alias("column_type"),
            F.sum("count").alias("filled_count"),
            F.min("first_message_id").alias("first_message_id"),
        )
    )
    key_window = Window.partitionBy("topic", lower("key")).orderBy(
        "first_message_id", "key"
    )
    has_collision = (row_number().over(key_window) > 1) | lower("key").isin(
        *FIXED_COLUMNS
    )
    column_name = concat_ws(
        "_", "key", when(has_collision, sha2("key", 256).substr(1, 8))
    )
    return (
        keys_df.withColumn("column_name", column_name)
        .join(row_counts_df, "topic")
        .selectExpr(
            "topic",
            "key AS payload_key",
            "column_name",
            "column_type",
            "row_count",
            "filled_count",
        )
    )


def read_topic_table(output: Location, topic: str) -> DataFrame:
    """Read a topic's messages using its current schema, with one typed column per payload key."""

    def build_column(field: Row) -> Column:
        value = col("texts" if field.column_type == "string" else "values")[
            field.payload_key
        ]
        return value.cast(field.column_type).alias(field.column_name)

    matches_topic = col("topic") == topic
    columns = map(
        build_column, sorted(topic_schemas(output).where(matches_topic).collect())
    )
    records_df = read_output(
        output / "topics" / f"topic_folder={folder_name_from_str(topic)}", ROW_SCHEMA
    )
    return records_df.where(matches_topic).select(*FIXED_COLUMNS, *columns)


@cache
def _typed_entries() -> Column:
    def add_inferred_type(entry: Column) -> Column:
        return entry.withField("type", narrowest_type(entry["text"], entry["kind"]))

    return transform("entries", add_inferred_type)


def _value(entry: Column) -> Column:
    text, data_type = entry["text"], entry["type"]
    return coalesce(
        when(data_type == "date", text.cast("date").cast("variant"))
        .when(data_type == "timestamp_ntz", text.cast("timestamp_ntz").cast("variant"))
        .when(entry["kind"] != "string", try_parse_json(text)),
        text.try_cast("variant"),
    )


def _observe(messages_df: DataFrame) -> DataFrame:
    """Aggregate value statistics by topic, key and type. A null key holds the message count."""
    entries = inline(array_append("entries", None))
    is_number = col("type").isin("bigint", "decimal")
    decimal_point = lit(".")
    unsigned = when(is_number, ltrim("text", lit("-")))
    whole_digits, scale = (
        length(split_part(unsigned, decimal_point, lit(part))) for part in (1, 2)
    )
    return (
        messages_df.select("topic", "message_id", entries)
        .groupBy("topic", "key", "type")
        .agg(
            F.max(whole_digits).alias("whole_digits"),
            F.max(scale).alias("scale"),
            count("*").alias("count"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def build_typed_topic_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream hub messages into one typed table per topic and return the inferred schemas."""
    output = output_folder(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "hub_message")
    run_flows(output, poll_seconds, topic_table_flow(lines_df, output))
    return topic_schemas(output)
