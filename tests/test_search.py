"""Tests for search templates, filters and batched search matching."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    inline,
    lit,
    struct,
    when,
)

from emberbook import sql
from emberbook.operators import templates
from emberbook.operators.filters import Filter, fields_from_schema, matches_like, search
from emberbook.operators.matching import SearchIndex
from tests import awkward
from tests import plain_messages as plain
from tests.helpers import assert_same_rows, evaluate
from tests.plain_requests import evaluate_template, parse_template, plain_register

IDS = (1, 2, 10)
TEMPLATES = st.recursive(
    st.sampled_from(IDS).map(str),
    lambda inner: st.builds("({})".format, inner)
    | st.builds(
        "{}{}{}".format, inner, st.sampled_from(["&", "|", " & ", " | "]), inner
    ),
    max_leaves=7,
)
LIKE_TEXTS = st.text("ab\n🔥", max_size=8)
LIKE_VALUES = st.text("ab%_🔥", max_size=5) | st.text(
    "a%_\\^$.|?*+()[]{}-# ", max_size=5
)
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(st.lists(TEMPLATES, min_size=15, max_size=25))
def test_compiled_and_interpreted_templates_match_reference(spark, texts):
    truth_values = list(product([True, False, None], repeat=len(IDS)))
    df = spark.createDataFrame(
        [(list(state),) for state in truth_values], "state array<boolean>"
    )
    conditions = {filter_id: col("state")[i] for i, filter_id in enumerate(IDS)}
    true_ids = array_compact(
        array(*(when(c, filter_id) for filter_id, c in conditions.items()))
    )
    compiled = [
        struct(lit(t), templates.compile_template(t, conditions)) for t in texts
    ]
    results_df = df.select(
        "state", inline(array(*compiled)).alias("template", "compiled")
    )
    terms = templates.parse_template_terms(col("template"))
    evaluated = templates.evaluate_terms(
        terms, lambda filter_id: array_contains(true_ids, filter_id)
    )
    for row in results_df.withColumn("evaluated", evaluated).collect():
        expected = evaluate_template(
            parse_template(row.template), dict(zip(IDS, row.state)).get
        )
        assert bool(row.compiled) == row.evaluated == bool(expected), row


@property_test_settings
@given(st.lists(st.text("12 ()&|", max_size=7) | TEMPLATES, min_size=60, max_size=90))
def test_well_formed_templates(spark, texts):
    expected = [parse_template(template) is not None for template in texts]
    assert evaluate(spark, templates.is_well_formed, texts) == expected


@property_test_settings
@given(st.lists(st.tuples(LIKE_TEXTS, LIKE_VALUES), min_size=150, max_size=200))
def test_like_matches_regex_reference(spark, cases):
    cases += [(f"a{value}a", value) for _, value in cases]
    df = spark.createDataFrame(cases, "text string, value string")
    for text, value, is_match in df.withColumn(
        "found", matches_like(df.text, df.value)
    ).collect():
        pattern = "".join({"%": ".*", "_": "."}.get(c) or re.escape(c) for c in value)
        assert is_match == bool(re.search(pattern, text, re.DOTALL)), (text, value)


@pytest.mark.parametrize("count", [40, 4000])
def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark, count):
    df = spark.createDataFrame([("e" * 5000,), ("e" * 5000 + "X",)], "remark string")
    assert (
        search(df, [Filter(1, "remark", "like", ["e%" * count + "x"])], "1").count()
        == 1
    )


@pytest.mark.parametrize("labels", [{"Location": "label"}, {}])
def test_selected_fields_pivot_supports_value_filters(data, labels):
    filters = [
        Filter(1, "value_text", "like", ["a"]),
        Filter(2, "asset_id", "=", ["101"]),
    ]
    result = data.run(
        "pivot_selected_fields", filters=filters, template="1 | 2", labels=labels
    )
    expected = data.query(
        sql.complete(
            """
            SELECT building_name, site_name, type_code, type_text,
                   max(value_text) FILTER (label = 'Location')
            FROM linked_values WHERE value_text ILIKE '%a%' OR asset_id = 101 GROUP BY ALL"""
        )
    )
    assert_same_rows(result.rows, expected.select(range(4 + len(labels))).to_pylist())


def test_very_long_templates(spark):
    template = "(" * 500 + "|".join(["1"] * 1500) + ")" * 500
    assert search(spark.range(3), [Filter(1, "id", "=", ["2"])], template).count() == 1


def test_deeply_nested_templates_with_alternating_operators(spark, build):
    template = "1&(2|(" * 600 + "3" + "))" * 600
    filters = [
        (1, "site_name", "like", ["a"]),
        (2, "site_id", "=", [1]),
        (3, "site_id", "=", [3]),
    ]
    body = awkward.envelope(awkward.request("sites", template, *filters))
    sites = [(1, 30, "a"), (2, 30, "a"), (3, 30, "a"), (4, 30, None)]
    data = build(site=sites, request_file=[("deep", awkward.BASE_TIME, body)])
    assert sorted(row.site_id for row in data.run("answer_site_requests").rows) == [
        "1",
        "3",
    ]

    sites_df = spark.createDataFrame(
        sites, "site_id long, tenant_id long, site_name string"
    )
    matches_df = search(sites_df, [Filter(*spec) for spec in filters], template)
    assert sorted(row.site_id for row in matches_df.collect()) == [1, 3]


def test_integer_filters_accept_arbitrary_precision_values(spark):
    def count_matches(filter_type, *values):
        return search(
            spark.range(-1, 2), [Filter(1, "id", filter_type, values)], "1"
        ).count()

    assert (
        count_matches("between", "0", "9" * 40)
        == count_matches("between", "-" + "9" * 60, "0")
        == 2
    )
    assert count_matches("in", "9" * 40, "0" * 50 + "1") == 1


@pytest.mark.parametrize(
    ("filters", "template"),
    [
        ([Filter(1, "id", "=", ["1"])], ""),
        ([Filter(1, "id", "=", ["1"])], "1)&(1"),
        ([Filter(1, "id", "=", ["1"])], "2"),
        ([Filter(1, "id", "=", ["1"])] * 2, "1"),
        ([Filter(1, "ID", "=", ["1"])], "1"),
        ([Filter(1, "id", "near", ["1"])], "1"),
        ([Filter(1, "id", "between", ["1"])], "1"),
        ([Filter(1, "id", "=", ["1 OR 1=1"])], "1"),
    ],
)
def test_invalid_searches_raise_value_error(spark, filters, template):
    with pytest.raises(ValueError):
        search(spark.range(1), filters, template)


SEARCH_SCHEMA = """
    query_name string, search_id string, template string,
    filters array<struct<id: bigint, field: string, type: string, values: array<string>>>"""


def test_search_index_uses_minimal_set_of_most_selective_filters(spark):
    cases = {
        "1": "k",
        "2 & (1)": "k",
        "1&2 | 1&3": "k",
        "1 | 2": "kn",
        "3 & 2": "n",
        "": "",
    }

    def make_filters(key):
        return [
            (1, "k", "in", [str(key)]),
            (2, "n", "=", ["x"]),
            (3, "k", "like", ["%"]),
        ]

    rows = [
        ("q", template, template, make_filters(n) if template else [])
        for n, template in enumerate(cases)
    ]
    fields = fields_from_schema(spark.range(1).selectExpr("id AS k", "'' AS n").schema)
    index = SearchIndex.of(spark.createDataFrame(rows, SEARCH_SCHEMA), {"q": fields})
    indexed_fields_df = index.searches.select(
        "search_id", array_join("_entries.field", "")
    )
    assert dict(indexed_fields_df.collect()) == cases


def test_random_searches_match_brute_force_reference(build):
    rng = random.Random(11)
    values = {
        "building_id": ["10", "+012", "17", "-5", "1000", "9" * 40],
        "year_built": ["0", "1999", "-1", "4000000000"],
        "floors": ["2.5", "3", "-0", "2.75", "1" + "0" * 400],
        "completed_at": [
            "1753-01-01",
            "1999-01-01",
            "1999-01-01 00:00:01",
            "2024-03-31 02:30:00",
        ],
        "building_name": [
            "",
            "ØSTRE hall ",
            "stall",
            "stall\t",
            "n",
            "🔥",
            "østre halls",
        ],
    }
    patterns = [
        "",
        "%",
        "_",
        "ALL",
        "ø%hall",
        "s_all",
        "100% 🔥",
        "\\s [old]",
        ".0",
        "99",
        " 00:0",
    ]

    def make_random_filter(filter_id):
        field = rng.choice(list(values))
        filter_type = rng.choice(["=", "in", "between", "like"])
        return (
            filter_id,
            field,
            filter_type,
            rng.choices(patterns if filter_type == "like" else values[field], k=2),
        )

    template_texts = ["1", "1|2", "1&2", "1|2&3", "(1|2)&3", "1&2|2&3|1", "3|(2|1)"]
    requests = [
        awkward.request(
            "buildings", rng.choice(template_texts), *map(make_random_filter, (1, 2, 3))
        )
        for _ in range(500)
    ]
    assert_results_match_reference(build, requests)


def assert_results_match_reference(build, requests):
    bodies = [awkward.envelope(request, TOPIC="queryrequest") for request in requests]
    messages = [(n, awkward.BASE_TIME, "json", body) for n, body in enumerate(bodies)]
    data = build(**awkward.TABLES | {"hub_message": messages})
    summaries = data.run("serve_hub_requests").rows

    assert len(summaries) == len(requests)
    for row in summaries:
        request = plain.extract_request(plain.json_envelope(bodies[row.message_id]))
        expected = plain_register(data).result_rows(row.query_name, request)
        assert row.row_count == len(expected), request
    queries_with_results = {row.query_name for row in summaries if row.row_count}
    assert queries_with_results == {request["request_name"] for request in requests}


def test_batched_equality_searches_for_each_query_type(build):
    def generate_requests(query, field, values):
        """Yield two requests per value: equality alone, and (equality OR IN) AND LIKE."""
        like_filter = (2, "building_name", "like", ["a"])
        for value in [*values, *map(str, range(7000, 7064))]:
            eq_filter = (1, field, "=", [value])
            in_filter = (3, field, "in", [value, value.upper()])
            yield awkward.request(query, "1", eq_filter)
            yield awkward.request(
                query, "(1 | 3) & 2", eq_filter, in_filter, like_filter
            )

    names = sorted(
        {(row.get("building_name") or "") + " " for row in awkward.BUILDINGS}
    )
    cells = build(**awkward.TABLES).sql("refresh_type_tables").to_pylist()
    states = sorted(
        {row["cell"].lower() for row in cells if row["tag"] == "service_state"}
    )
    requests = [
        *generate_requests("buildings", "site_id", ["1", "+02", "9" * 30]),
        *generate_requests("buildings", "building_name", names),
        *generate_requests("asset_fields", "building_name", names),
        *generate_requests("installations", "service_state", [*states, ""]),
    ]
    assert_results_match_reference(build, requests)
