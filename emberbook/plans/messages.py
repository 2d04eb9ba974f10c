"""Batch jobs over archived hub messages and request files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
    zeroifnull,
)

from emberbook.functions import json_text
from emberbook.functions.columns import with_column_evaluated_once
from emberbook.functions.text import is_not_blank, render_text, strip, unpack_code
from emberbook.operators import envelopes, requests, templates
from emberbook.operators.envelopes import HEADERS, JSON, PAYLOAD, ROOT, XML
from emberbook.operators.graph import find_shortest_paths
from emberbook.sources import inbox, sinks
from emberbook.sources.files import Location
from emberbook.sources.tables import read_table
from emberbook.workspace import materialize, output_folder, run_concurrently, store


def to_quarantine_records(messages: DataFrame, reason: Column | str) -> DataFrame:
    """Project messages onto the quarantine schema, with the given ``reason``."""
    return messages.select(
        "message_id", "wire_format", lit(reason).alias("reason"), "body"
    )


def scan_request_folder(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read a folder of request files into one table with normalised headers, without validation."""
    files = inbox.read_files(Location(spark, inbox_dir))
    parsed = requests.with_request_text(envelopes.parse_json_envelopes(files))
    text = col("request_text")
    request = col("request")
    filters = json_text.parse(text, "struct<filters: array<string>>")["filters"]
    return with_column_evaluated_once(
        parsed, "request", json_text.members(text)
    ).select(
        "file_name",
        "readable",
        *HEADERS,
        when(col("readable"), col("nested")).alias("nested"),
        coalesce(request["request_name"], request["topic"]).alias("query_name"),
        request["template"].alias("template"),
        when(request.isNotNull(), zeroifnull(array_size(filters))).alias(
            "filter_count"
        ),
    )


def publish_request_folder(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each request file to an outbox as a form-encoded body, one body per line.

    The process that sends the outbox adds credentials. Files without an envelope are quarantined.
    """
    files = inbox.read_files(Location(spark, inbox_dir))
    output = output_folder(spark, output_dir)
    encoded = materialize(envelopes.with_forms(files, envelopes.json_form_fields()))
    forms = encoded.dropna(subset="form_body").select(
        "file_name", "header_form", "form_body"
    )
    forms.select("form_body").write.mode("overwrite").text((output / "outbox").path)
    sinks.quarantine(
        _to_xml_quarantine_records(encoded.where(isnull("form_body")), "file_name"),
        output,
    )
    return forms


def scan_xml_envelopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten XML envelopes to one row per payload field with headers; quarantine invalid ones."""
    raw_messages = envelopes.filter_by_wire_format(
        read_table(spark, data_dir, "hub_message"), XML
    )
    fields = _list_xml_fields(
        raw_messages, "message_id", output_folder(spark, output_dir)
    )
    return fields.where("readable").drop("readable")


def scan_xml_folder(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten a folder of XML envelopes (one per file) to one row per payload field with headers.

    A file that isn't ``readable`` yields one row with null headers and payload, and is quarantined.
    """
    body_without_bom = regexp_replace("body", r"\A\ufeff", "")
    files = inbox.read_files(Location(spark, inbox_dir)).withColumn(
        "body", body_without_bom
    )
    return _list_xml_fields(files, "file_name", output_folder(spark, output_dir))


def _list_xml_fields(
    documents: DataFrame, id_column: str, output: Location
) -> DataFrame:
    is_readable = col("readable")
    parsed = materialize(
        envelopes.with_xml_fields(documents).withColumn(
            "body", when(~is_readable, col("body"))
        )
    )
    sinks.quarantine(
        _to_xml_quarantine_records(parsed.where(~is_readable), id_column), output
    )
    fields = inline_outer("fields").alias("payload_key", "payload_text")
    exploded = parsed.select(id_column, is_readable, *HEADERS, fields)
    return exploded.withColumn("payload_text", strip("payload_text"))


def _to_xml_quarantine_records(documents: DataFrame, id_column: str) -> DataFrame:
    return documents.select(id_column, lit("no_envelope").alias("reason"), "body")


def unwrap_json_envelopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON messages to a table with normalised headers, recording each payload's encoding.

    ``payload_form`` is ``object``, ``string`` (an object serialised as a string), ``missing`` or
    ``invalid``.
    """
    output = output_folder(spark, output_dir)
    raw_messages = envelopes.filter_by_wire_format(
        read_table(spark, data_dir, "hub_message"), JSON
    )
    kinds = json_text.parse_for_kinds(
        strip("body"), f"struct<{ROOT}: struct<{PAYLOAD}: string>>"
    )
    is_readable = col("readable")
    is_object = col("entries").isNotNull()
    payload_form = (
        when(isnull("payload"), "missing")
        .when(is_object, json_text.kind(kinds[ROOT][PAYLOAD]))
        .otherwise("invalid")
    )
    parsed = materialize(
        envelopes.with_entries(envelopes.parse_json_envelopes(raw_messages)).select(
            "message_id",
            *HEADERS,
            payload_form.alias("payload_form"),
            array_size("entries").alias("entry_count"),
            "payload",
            "readable",
            "wire_format",
            when(~is_readable, col("body")).alias("body"),
        )
    )
    messages = parsed.where(is_readable).drop("readable", "wire_format", "body")
    rejected = to_quarantine_records(parsed.where(~is_readable), "no_envelope")
    stored, _ = run_concurrently(
        spark,
        [
            lambda: store(messages, output / "messages"),
            lambda: sinks.quarantine(rejected, output),
        ],
    )
    return stored.drop("payload")


def explode_request_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the filters of all requests sent through the hub, to show what users search on."""
    raw_messages = read_table(spark, data_dir, "hub_message")
    decoded = requests.decode_requests(
        envelopes.parse_json_messages(raw_messages, [envelopes.REQUEST_TOPIC])
    )
    spec = col("spec")
    in_template = requests.is_filter_used(
        spec["id"], templates.extract_template_ids(col("template"))
    )
    return (
        decoded.where("shaped")
        .select("*", posexplode_outer("filters").alias("position", "spec"))
        .select(
            "message_id",
            zeroifnull(col("position") + 1).alias("filter_no"),
            "query_name",
            spec["id"].alias("filter_id"),
            spec["field"].alias("field_name"),
            spec["type"].alias("filter_type"),
            spec["values"].alias("filter_values"),
            when(spec.isNotNull(), in_template).alias("in_template"),
        )
    )


def unpack_coded_payloads(
    spark: SparkSession, data_dir: str, payload_key: str = "service_state"
) -> DataFrame:
    """Split the packed ``code@@@@text`` value of each inspection into two columns."""
    raw_messages = read_table(spark, data_dir, "hub_message")
    inspections = envelopes.parse_json_messages(
        raw_messages, [envelopes.INSPECTION_TOPIC]
    )
    code, code_text = unpack_code(col("packed"))
    return (
        envelopes.with_members(inspections)
        .where(isnotnull("members"))
        .select("message_id", render_text(col("members")[payload_key]).alias("packed"))
        .withColumns({"code": code, "code_text": code_text})
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload keys, with counts by value type and first/last seen times."""
    kinds_by_metric = {
        "string_count": ["string"],
        "number_count": ["number"],
        "boolean_count": ["boolean"],
        "nested_count": ["object", "list"],
    }
    return (
        envelopes.with_entries(
            envelopes.parse_json_messages(read_table(spark, data_dir, "hub_message"))
        )
        .select("topic", "received_at", inline("entries"))
        .groupBy("topic", col("key").alias("payload_key"))
        .agg(
            count("*").alias("entry_count"),
            *(
                count_if(col("kind").isin(kinds)).alias(name)
                for name, kinds in kinds_by_metric.items()
            ),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def message_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from the busiest sender to each endpoint; null if unreachable."""
    edges = materialize(
        envelopes.parse_json_messages(read_table(spark, data_dir, "hub_message"))
        .where(is_not_blank("sender") & is_not_blank("receiver"))
        .groupBy(col("sender").alias("source"), col("receiver").alias("target"))
        .count()
    )
    top_sender = (
        edges.groupBy(col("source").alias("node"))
        .agg(F.sum("count").alias("sent"))
        .orderBy(desc("sent"), "node")
        .limit(1)
    )
    return (
        edges.select(explode(array("source", "target")).alias("node"))
        .distinct()
        .join(find_shortest_paths(edges, top_sender), "node", "left")
        .select(
            col("node").alias("endpoint"), "hops", col("parent").alias("reached_from")
        )
    )
