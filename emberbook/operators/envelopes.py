"""Parse the envelopes delivered by the message hub.

An envelope is a JSON object or XML document with the root ``RTW``, which holds a few
optional headers and a payload. Lines come in three wire formats: ``json``; ``xml``; and
``xml_url``, where each child's text is URL-encoded and the payload decodes to JSON.

The larger expressions are cached because building them takes many JVM calls.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    forall,
    isnull,
    length,
    lit,
    map_from_entries,
    struct,
    transform,
    transform_values,
    when,
)

from emberbook.functions import json_text, xml_text
from emberbook.functions.columns import let, with_column_evaluated_once
from emberbook.functions.dates import real_time
from emberbook.functions.forms import form_encode, url_decode
from emberbook.functions.text import strip

JSON, XML, XML_URL = WIRE_FORMATS = ("json", "xml", "xml_url")

# Field names used on the wire. Three headers have both a current and a legacy name.
ROOT = "RTW"
PAYLOAD = "PAYLOAD"
TIMESTAMP_HEADER = "TIMESTAMP"
HEADER_ALIASES = {
    "sender": ("SENDER", "SENTFROM"),
    "receiver": ("RECEIVER", "MOTTAKER"),
    "topic": ("TOPIC", "TEMA"),
    "ref_id": ("REFID",),
}
REQUEST_TOPIC = "queryrequest"
REPLY_TOPIC = "queryresult"
INSPECTION_TOPIC = "inspection"

HEADERS = ("sent_at", *HEADER_ALIASES)
KEEP_ALIVE_LENGTH = 2


def has_content() -> Column:
    """Return false if ``body`` is null or one of the hub's near-empty keep-alive lines."""
    return coalesce(length(strip("body")) > KEEP_ALIVE_LENGTH, lit(False))


def filter_by_wire_format(lines: DataFrame, *wire_formats: str) -> DataFrame:
    """Return the lines in the given wire formats, excluding keep-alives."""
    return lines.where(col("wire_format").isin(*wire_formats) & has_content())


@cache
def json_members() -> Column:
    """Parse the JSON envelope in ``body`` into a map of member name to text; null if absent."""
    return json_text.members(strip("body"), inside=ROOT)


def parse_envelopes(
    lines: DataFrame,
    wire_formats: Sequence[str] = WIRE_FORMATS,
    xml_as_json: bool = False,
) -> DataFrame:
    """Parse ``body`` according to ``wire_format``, adding ``readable``, the headers and ``payload``.

    With ``xml_as_json``, a payload of XML elements is converted to JSON instead of flattened to text.
    """
    return _with_headers(lines, _members(tuple(wire_formats), xml_as_json))


def parse_json_envelopes(documents: DataFrame) -> DataFrame:
    """Like ``parse_envelopes``, but parse every ``body`` as JSON."""
    return _with_headers(documents, json_members())


def parse_json_messages(lines: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
    """Parse the JSON lines and return the readable messages, optionally filtered by topic."""
    lines = lines.where(col("wire_format") == JSON)
    if not topics:
        return parse_json_envelopes(lines).where("readable")
    return parse_json_envelopes(lines.where(may_contain_any(topics))).where(
        col("topic").isin(*topics)
    )


def may_contain_any(words: Sequence[str]) -> Column:
    """Build a cheap prefilter to avoid parsing JSON lines that cannot contain any of the words."""
    if not all(word.isalpha() for word in words):
        return lit(True)
    # JSON can encode a letter in only two ways: literally or as a Unicode escape.
    may_match = col("body").contains("\\u")
    for word in words:
        may_match |= col("body").contains(word)
    return may_match


def with_entries(messages: DataFrame) -> DataFrame:
    """Add the payload's ``entries`` of ``(key, text, kind)``; null unless it is a JSON object."""
    return with_column_evaluated_once(messages, "entries", _payload_entries())


def routing_error() -> Column:
    """Return the reason a line cannot be routed by topic, or null if it can. Requires ``entries``."""
    return (
        when(~col("readable"), "no_envelope")
        .when(isnull("topic"), "no_topic")
        .when(isnull("entries"), "no_payload")
    )


def with_members(messages: DataFrame) -> DataFrame:
    """Add the payload's ``members`` as a map. Faster than ``with_entries`` if only text is needed."""
    return with_column_evaluated_once(messages, "members", _payload_members())


def with_xml_fields(documents: DataFrame) -> DataFrame:
    """Parse the XML in ``body``, adding ``fields``: the name and text of the payload's children."""
    children = json_text.deduplicate_by_key(col("_children"))
    members = transform_values(
        map_from_entries(children), lambda _, child: child["text"]
    )
    payloads = F.filter("_children", lambda child: child["key"] == PAYLOAD)
    parsed_df = _with_headers(
        with_column_evaluated_once(documents, "_children", _xml_children()), members
    )
    fields = flatten(payloads["value"]["fields"])
    return parsed_df.withColumn("fields", fields).drop("payload", "_children")


@cache
def xml_form_fields() -> Column:
    """Convert the XML envelope in ``body`` to ``(key, value)`` form fields."""
    children = xml_text.child_values(strip("body"), ROOT)
    return transform(
        children, lambda child: child.withField("value", strip(child["value"]))
    )


@cache
def json_form_fields() -> Column:
    """Convert the JSON envelope in ``body`` to ``(key, value)`` form fields."""
    return transform(
        json_text.typed_members(strip("body"), inside=ROOT),
        lambda member: struct(
            member["key"].alias("key"),
            coalesce(member["text"], lit("null")).alias("value"),
        ),
    )


def with_forms(df: DataFrame, form_fields: Column) -> DataFrame:
    """Add form-encoded ``form_body`` and ``header_form`` (no payload); null if ``form_fields`` is null."""
    headers = F.filter("form_fields", lambda pair: pair["key"] != PAYLOAD)
    forms = {
        "header_form": form_encode(headers),
        "form_body": form_encode(col("form_fields")),
    }
    return (
        with_column_evaluated_once(df, "form_fields", form_fields)
        .withColumns(forms)
        .drop("form_fields")
    )


@cache
def _members(wire_formats: Sequence[str], xml_as_json: bool) -> Column:
    wire_format = col("wire_format")
    members = when(
        wire_format == JSON, json_members() if JSON in wire_formats else None
    )
    if xml_formats := [name for name in wire_formats if name != JSON]:
        parse_children = xml_text.child_values if xml_as_json else xml_text.child_texts
        decoded_children = let(
            parse_children(strip("body"), ROOT),
            lambda children: when(
                wire_format == XML_URL, _url_decode_children(children)
            ).otherwise(children),
        )
        xml_members = map_from_entries(json_text.deduplicate_by_key(decoded_children))
        members = members.when(wire_format.isin(xml_formats), xml_members)
    return members


@cache
def _xml_children() -> Column:
    return xml_text.child_fields(strip("body"), ROOT)


@cache
def _payload_entries() -> Column:
    return json_text.entries(col("payload"))


@cache
def _payload_members() -> Column:
    return json_text.members(col("payload"))


def _with_headers(df: DataFrame, members: Column) -> DataFrame:
    return (
        with_column_evaluated_once(df, "_members", members)
        .withColumns(_header_columns())
        .drop("_members")
    )


@cache
def _header_columns() -> dict[str, Column]:
    members = col("_members")
    return {
        "readable": members.isNotNull(),
        "sent_at": real_time(members[TIMESTAMP_HEADER]),
        **{
            header: coalesce(*(members[name] for name in aliases))
            for header, aliases in HEADER_ALIASES.items()
        },
        "payload": members[PAYLOAD],
    }


def _url_decode_children(children: Column) -> Column:
    """URL-decode every child's value. Return null if any fails, making the whole line unreadable."""
    decoded = transform(
        children, lambda c: c.withField("value", url_decode(c["value"]))
    )
    return let(
        decoded,
        lambda pairs: when(forall(pairs, lambda p: p["value"].isNotNull()), pairs),
    )
