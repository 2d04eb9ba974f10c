"""Decode and validate search requests with column expressions, in batch or streaming mode.

A request is the payload of a JSON envelope::

    {"request_name": "buildings",
     "filters": [{"id": 1, "field": "floors", "type": "between", "values": ["2", "5"]}],
     "template": "1",
     "pivotfields": ["Location"]}

Older clients send ``topic`` instead of ``request_name``, and requests that pass through the hub
may be wrapped in a second envelope.

The service validates every micro-batch with the same large expressions, so they are cached.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    exists,
    forall,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from emberbook.functions import json_text
from emberbook.functions.columns import (
    collection_literal,
    let,
    with_column_evaluated_once,
)
from emberbook.operators import envelopes, templates
from emberbook.operators.filters import (
    TYPE_FAMILIES,
    TEXT,
    REQUIRED_VALUE_COUNTS,
    Field,
)

OK, FAILED = "ok", "failed"
SEARCH_ID_LENGTH = 32

REQUEST_TYPE = """struct<
    request_name: string, topic: string, template: string, pivotfields: array<string>,
    filters: array<struct<id: bigint, field: string, type: string, values: array<string>>>>"""


def with_request_text(messages: DataFrame) -> DataFrame:
    """Add ``request_text`` and a ``nested`` flag for requests wrapped in a second envelope."""
    inner = col("_inner")
    text = when(inner.isNotNull(), inner[envelopes.PAYLOAD]).otherwise(col("payload"))
    return (
        with_column_evaluated_once(messages, "_inner", _inner_envelope())
        .withColumns({"nested": inner.isNotNull(), "request_text": text})
        .drop("_inner")
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """Add ``shaped``, ``query_name``, ``template``, ``filters`` and ``pivotfields``.

    ``shaped`` is true only if the payload is an object whose members have the expected JSON
    types. Missing filters and a missing template default to empty.
    """
    decoded = with_column_evaluated_once(
        with_request_text(messages), "_request", _parse_request()
    )
    return decoded.withColumns(_request_columns()).drop("_request")


def check_requests(
    decoded: DataFrame, fields_by_query: Mapping[str, Mapping[str, Field] | None]
) -> DataFrame:
    """Validate requests against their query's fields, adding ``status``: ``ok`` or the first error.

    ``filters`` is pruned to the filters and values that the template needs. Identical searches
    get the same ``search_id``, so each is evaluated only once. Field validation is skipped for
    queries whose fields are None. ``detail`` is initialized to null, for the caller to fill
    with an error message if the query fails.
    """
    domains_by_query = {
        query: fields and {name: field.domain.name for name, field in fields.items()}
        for query, fields in fields_by_query.items()
    }
    domain_lookup = collection_literal(
        domains_by_query, "map<string, map<string, string>>"
    )
    domains = domain_lookup[col("query_name")]
    is_known = col("query_name").isin(list(fields_by_query))
    search_json = to_json(struct("query_name", "template", "_used", "pivotfields"))
    search_id = sha2(search_json, 256).substr(1, SEARCH_ID_LENGTH)
    return (
        decoded.withColumns(
            {"_used": _used_filters(), "_domains": domains, "_is_known": is_known}
        )
        .withColumns(
            {"status": _status(), "filters": col("_used"), "search_id": search_id}
        )
        .withColumn("detail", lit(None).cast("string"))
        .drop("_used", "_domains", "_is_known")
    )


def is_filter_used(filter_id: Column, template_ids: Column) -> Column:
    return coalesce(array_contains(template_ids, filter_id), lit(False))


@cache
def _inner_envelope() -> Column:
    return json_text.members(col("payload"), inside=envelopes.ROOT)


@cache
def _parse_request() -> Column:
    text = col("request_text")
    return when(
        let(json_text.parse_for_kinds(text, REQUEST_TYPE), _has_valid_types),
        json_text.parse(json_text.protect_numbers(text), REQUEST_TYPE),
    )


@cache
def _request_columns() -> dict[str, Column]:
    def restore_numeric_literals(spec: Column) -> Column:
        return spec.withField(
            "values", transform(spec["values"], json_text.restore_numbers)
        )

    request = col("_request")
    query_name = coalesce(request["request_name"], request["topic"])
    return {
        "shaped": request.isNotNull(),
        "query_name": json_text.restore_numbers(query_name),
        "template": coalesce(request["template"], lit("")),
        "filters": coalesce(
            transform(request["filters"], restore_numeric_literals), array()
        ),
        "pivotfields": request["pivotfields"],
    }


@cache
def _status() -> Column:
    template, filters, used_filters, domains = map(
        col, ("template", "filters", "_used", "_domains")
    )
    is_unfiltered = (size(filters) == 0) & (trim(template) == "")
    return (
        when(~col("shaped"), "unreadable")
        .when(~col("_is_known").eqNullSafe(True), "unknown_query")
        .when(~(is_unfiltered | templates.is_well_formed(template)), "bad_template")
        .when(size(array_distinct(filters["id"])) < size(filters), "duplicate_id")
        .when(
            size(array_except(templates.extract_template_ids(template), filters["id"]))
            > 0,
            "undefined_id",
        )
        .when(domains.isNull(), OK)
        .when(
            exists(used_filters, lambda spec: domains[spec["field"]].isNull()),
            "unknown_field",
        )
        .when(
            exists(
                used_filters, lambda spec: ~spec["type"].isin(*REQUIRED_VALUE_COUNTS)
            ),
            "unknown_type",
        )
        .when(
            exists(used_filters, lambda spec: ~_has_valid_values(spec, domains)),
            "bad_values",
        )
        .otherwise(OK)
    )


def _has_valid_types(kinds: Column) -> Column:
    def is_string(leaf: Column) -> Column:
        return json_text.kind(leaf).eqNullSafe("string")

    def is_valid_value(leaf: Column) -> Column:
        return leaf.isNull() | json_text.kind(leaf).isin("string", "number")

    def is_valid_filter(spec: Column) -> Column:
        has_required_keys = (
            spec["id"].isNotNull() & is_string(spec["field"]) & is_string(spec["type"])
        )
        return (
            has_required_keys
            & spec["values"].isNotNull()
            & forall(spec["values"], is_valid_value)
        )

    template = kinds["template"]
    filters = kinds["filters"]
    pivotfields = kinds["pivotfields"]
    return (
        (template.isNull() | is_string(template))
        & (filters.isNull() | forall(filters, is_valid_filter))
        & (pivotfields.isNull() | forall(pivotfields, is_string))
    )


def _required_value_count(spec: Column) -> Column:
    return collection_literal(REQUIRED_VALUE_COUNTS, "map<string, int>")[spec["type"]]


@cache
def _used_filters() -> Column:
    def drop_extra_values(spec: Column) -> Column:
        values = spec["values"]
        required = F.slice(values, 1, _required_value_count(spec))
        return spec.withField(
            "values", when(spec["type"] == "in", values).otherwise(required)
        )

    used_filters = let(
        templates.extract_template_ids(col("template")),
        lambda ids: F.filter("filters", lambda spec: is_filter_used(spec["id"], ids)),
    )
    return transform(sort_array(used_filters), drop_extra_values)


def _has_valid_values(spec: Column, domains: Column) -> Column:
    expected_type = when(spec["type"] == "like", TEXT.name).otherwise(
        domains[spec["field"]]
    )

    def matches_type(value: Column) -> Column:
        return templates.any_of(
            [
                (expected_type == family.name) & family.fits(value)
                for family in TYPE_FAMILIES
            ]
        )

    return (size(spec["values"]) >= _required_value_count(spec)) & forall(
        spec["values"], matches_type
    )
