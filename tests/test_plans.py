"""Physical plan tests for predicate pushdown, skew handling and forbidden operators."""

import re

import pytest
from pyspark.sql.functions import array_compact, col, flatten

from emberbook.operators.filters import Filter
from emberbook.plans import hub_log
from emberbook.plans.answers import (
    QueryResponses,
    parse_request_files,
    build_query_source,
)
from emberbook.plans.register import Register
from emberbook.session import SKEW_JOIN_SETTING
from emberbook.sources.files import Location
from emberbook.sources.tables import read_table, stream_table
from emberbook.streaming.runner import Flow, run_flows
from tests import awkward
from tests.helpers import JOBS, assert_same_rows

FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
]
# Jobs that need options or a database. They use Python only to tag each row with the attempt that wrote it.
EXCLUDED_JOBS = {"reload_month", *(name for name in JOBS if "database" in name)}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df)


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def small_skew(setting):
    """Lower size thresholds so that a few kilobytes trigger AQE skew join handling."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.files.maxPartitionBytes", "64k")


@pytest.mark.parametrize("name", sorted(set(JOBS) - EXCLUDED_JOBS))
def test_job_plans_have_no_cross_joins_or_python_udfs(data, name):
    plans = data.result(name).plans
    assert plans and not [
        operator
        for operator in FORBIDDEN_OPERATORS
        if any(operator in p for p in plans)
    ]


def make_request_lines(requests):
    bodies = (awkward.envelope(request, TOPIC="queryrequest") for request in requests)
    return [(n, awkward.BASE_TIME, "json", body) for n, body in enumerate(bodies)]


def filter_plans_scanning(table, plans):
    return [plan for plan in plans if f"/{table}.parquet" in plan]


def test_batched_searches_join_register_once_without_rereading_results(build):
    filters = (
        (1, "building_name", "like", [f"hall {n or ''}".strip()]) for n in range(1000)
    )
    messages = make_request_lines(
        awkward.request("asset_fields", "1", spec) for spec in filters
    )
    result = build(**awkward.TABLES | {"hub_message": messages}).run(
        "serve_hub_requests"
    )
    assert [row.message_id for row in result.rows if row.row_count] == [0]
    assert len(filter_plans_scanning("field_value", result.plans)) == 1
    assert not any(re.search("Scan (json|text)", plan) for plan in result.plans)


def test_combined_search_bounds_are_pushed_down(build):
    filters = ((1, "building_id", "between", [n, n + 1]) for n in range(11, 40))
    messages = make_request_lines(
        awkward.request("buildings", "1", spec) for spec in filters
    )
    result = build(**awkward.TABLES | {"hub_message": messages}).run(
        "serve_hub_requests"
    )
    [plan] = filter_plans_scanning("building", result.plans)
    assert "GreaterThanOrEqual(building_id,11), LessThanOrEqual(building_id,40)" in plan


def get_operator_input_columns(operator, plans):
    """Return the distinct input column lists of matching operators in the final plans."""
    column_lists = set()
    for plan in plans:
        node_ids = re.findall(
            rf"\b{operator} \((\d+)\)", plan.partition("== Initial Plan ==")[0]
        )
        column_lists.update(
            re.search(rf"\n\({n}\) .*\nInput.*: (.*)", plan)[1] for n in node_ids
        )
    return column_lists


def test_refresh_value_sort_excludes_name_columns(data):
    sorts = get_operator_input_columns("Sort", data.result("refresh_type_tables").plans)
    value_sorts = [columns for columns in sorts if "_value" in columns]
    assert value_sorts and not any(
        re.search("_name|_ref|type_text", columns) for columns in value_sorts
    )


def test_log_text_is_shuffled_at_most_three_times(data):
    shuffles = get_operator_input_columns(
        "Exchange", data.result("hub_run_report").plans
    )
    assert 0 < sum("text#" in columns or "max#" in columns for columns in shuffles) <= 3


def test_numeric_and_timestamp_filters_are_pushed_down(build):
    filters = [
        Filter(1, "building_id", "in", ["10", "11"]),
        Filter(2, "completed_at", "between", ["1995-01-01", "1999-01-01"]),
    ]
    options = {"filters": filters, "template": "1 & 2", "columns": ["street"]}
    plan = get_executed_plan(build().run("building_template_search", **options).frame)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan)[1]
    assert (
        "building_id" in pushed_filters
        and "LessThanOrEqual(completed_at" in pushed_filters
    )
    assert (
        "ReadSchema: struct<building_id:bigint,street:string,completed_at:timestamp_ntz>"
        in plan
    )


def build_skewed_register(build):
    """Build a register in which half of the field values belong to one asset."""
    assets = [(n, 10, 1, 30, "EXT") for n in range(400)]
    data = build(**awkward.TABLES | {"asset": assets, "field_value": []})
    for start in range(0, 8000, 2000):
        ids = range(start, start + 2000)
        data.add(
            "field_value", [(n, n % 2 * (n % 400), 1, f"room {n * n}") for n in ids]
        )
    return data


def test_hot_asset_triggers_skew_join(spark, build, small_skew):
    register = Register.in_folder(spark, str(build_skewed_register(build).folder))
    assert "skew=true" in get_final_plan(register.values())


def test_hot_asset_triggers_skew_join_in_external_session(
    spark, build, small_skew, setting
):
    setting(SKEW_JOIN_SETTING, "false")
    spark.conf.unset(SKEW_JOIN_SETTING)
    values_df = Register.in_folder(
        spark, str(build_skewed_register(build).folder)
    ).values()
    assert "skew=true" in get_final_plan(
        values_df.groupBy("asset_id", "type_code").max("value_id")
    )


def test_hot_asset_triggers_skew_join_in_streaming(spark, build, small_skew, tmp_path):
    def capture_plan(batch_df, batch_id):
        plans.append(get_final_plan(register.values(rows=batch_df)))

    data_dir = str(build_skewed_register(build).folder)
    plans = []
    register = Register.in_folder(spark, data_dir).with_stored_assets()
    flow = Flow("values", stream_table(spark, data_dir, "field_value"), capture_plan)
    run_flows(Location(spark, tmp_path), None, flow)
    assert "skew=true" in plans[0]


def test_call_with_many_responses_triggers_skew_join(spark, build, small_skew):
    data = build(
        hub_log=[(n, 1, n, 1, awkward.BASE_TIME, "POST started") for n in range(1, 400)]
    )
    for start in range(1000, 9000, 2000):
        ids = range(start, start + 2000)
        data.add(
            "hub_log",
            [(n, 1, 1 + n % 2 * (n % 399), 1, awkward.BASE_TIME, "end") for n in ids],
        )
    log_df = read_table(spark, str(data.folder), "hub_log")
    assert "skew=true" in get_final_plan(
        hub_log.reconstruct_calls(log_df, col("log_text") == "end")
    )


def test_assets_are_never_shuffled_by_site(spark, build, many_tasks):
    register = Register.in_folder(spark, str(build(**awkward.TABLES).folder))
    join_keys = re.findall(
        r"SortMergeJoin \[(\w+)", get_executed_plan(register.placed_assets)
    )
    assert join_keys[0] == "building_id"


@pytest.mark.parametrize(
    "job", ["pivot_fixed_fields", "pivot_selected_fields", "pivot_per_asset"]
)
def test_narrow_pivots_use_partial_aggregation(build, job):
    plan = get_executed_plan(build(**awkward.TABLES).run(job).frame)
    assert re.search(r"Aggregate\(keys?=\[asset_id.*partial_max", plan)


SIMILAR_NAME_BUILDINGS = [
    (1, 1, "Nordby sports hall"),
    (2, 1, "Nordby sports halls"),
    (3, 1, "Depot"),
]


def test_building_grouping_does_not_broadcast_trigrams_or_edges(build):
    result = build(building=SIMILAR_NAME_BUILDINGS).run("building_duplicate_groups")
    assert sorted(result.rows) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    assert not any("BroadcastExchange" in plan for plan in result.plans)


def test_building_similarity_join_does_not_broadcast_names(build):
    result = build(building=SIMILAR_NAME_BUILDINGS).run("similar_building_names")
    assert result.rows == [(1, 2, 1, 16 / 17)]
    assert not any("BroadcastExchange" in plan for plan in result.plans)


def test_conflict_detection_value_shuffles_exclude_name_columns(data):
    shuffles = get_operator_input_columns(
        "Exchange", data.result("pivot_merge_conflicts").plans
    )
    value_shuffles = [columns for columns in shuffles if "value_text#" in columns]
    assert value_shuffles and not any(
        re.search("_name|_ref|type_text", columns) for columns in value_shuffles
    )


def test_conflicts_are_exact_for_cells_split_across_tasks(
    build, monkeypatch, many_tasks
):
    monkeypatch.setattr("emberbook.plans.audits.VALUES_PER_SLICE", 10)
    monkeypatch.setattr("emberbook.plans.audits.PROBES_PER_SLICE", 10)
    rooms = [(n, n % 20, 1, f"room {n % 7}") for n in range(200)]
    data = build(
        site=[(1, 30)],
        building=[(1, 1, "Hall")],
        asset_type=[(30, "EXT")],
        asset=[(n, 1, 1, 30, "EXT") for n in range(20)],
        field_def=[(1, 30, "EXT", "", "room"), (2, 30, "EXT", "", "agent")],
        field_value=rooms + [(200 + n, n % 20, 2, "foam") for n in range(200)],
    )
    rows = data.run("pivot_merge_conflicts").rows
    assert [row[6:] for row in rows] == [("room", 200, 20, 7, "room 6", "room 3", True)]


def build_uniform_register(build, **extra_tables):
    """Build a register of 100 assets with two field values each."""
    assets = [(n, 10, 1, 30, "EXT") for n in range(100)]
    values = [(n, n % 100, 1, f"room {n}") for n in range(200)]
    return build(
        **awkward.TABLES | {"asset": assets, "field_value": values} | extra_tables
    )


def count_attribute_shuffles(plans):
    """Count the plans that shuffle attribute rows."""
    return sum(
        any(
            "value_text#" in columns
            for columns in get_operator_input_columns("Exchange", [p])
        )
        for p in plans
    )


JOINED_VALUES_SQL = (
    "SELECT type_code, value_text FROM field_value JOIN asset USING (asset_id)"
)


def test_folder_queries_reuse_one_value_shuffle(build, tmp_path, monkeypatch, setting):
    monkeypatch.setattr("emberbook.workspace.ROWS_PER_BUCKET", 50)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name in "ab":
        (tmp_path / f"{name}.sql").write_text(JOINED_VALUES_SQL)
    files = [
        (name, awkward.BASE_TIME, awkward.envelope(awkward.request(name, "")))
        for name in "ab"
    ]
    data = build_uniform_register(build, request_file=files)
    result = data.run("watch_request_folder", queries_dir=str(tmp_path))
    assert [row.row_count for row in result.rows] == [200, 200]
    assert count_attribute_shuffles(result.plans) == 1


def test_shared_values_reflect_register_updates_and_leave_no_staging_tables(
    spark, build, monkeypatch
):
    monkeypatch.setattr("emberbook.workspace.ROWS_PER_BUCKET", 50)
    data = build_uniform_register(build)
    shared, unshared = (
        build_query_source(spark, str(data.folder), share_values=s)
        for s in (True, False)
    )
    assert shared()["asset_fields"].rows([]).count() == 200
    data.add("field_value", [(200, 1, 1, "roof "), (201, None, 1, "nowhere")])
    assert_same_rows(
        *(source()["asset_fields"].rows([]).collect() for source in (shared, unshared))
    )
    assert not spark.catalog.listTables("default", "stage_*")


def test_hot_asset_triggers_skew_join_with_shared_values(
    spark, build, small_skew, monkeypatch
):
    monkeypatch.setattr("emberbook.workspace.ROWS_PER_BUCKET", 500)
    queries = build_query_source(
        spark, str(build_skewed_register(build).folder), share_values=True
    )()
    assert re.search(
        r"skew=true\) \[asset_id", get_final_plan(queries["asset_fields"].rows([]))
    )


def test_stored_query_materialises_only_matches_without_shuffling_results(build):
    request = awkward.request("joined", "1", (1, "value_text", "equal", ["room 7"]))
    request_rows = [(1, "a", awkward.BASE_TIME, awkward.envelope(request))]
    data = build_uniform_register(
        build, stored_query=[("joined", JOINED_VALUES_SQL)], request_drop=request_rows
    )
    result = data.run("answer_stored_query_requests")
    assert [row.cells for row in result.rows] == [
        ["type_code=EXT", "value_text=room 7"]
    ]
    [plan] = [
        plan
        for plan in filter_plans_scanning("field_value", result.plans)
        if "value_text#" in plan
    ]
    assert "search_id#" in plan
    assert not any(
        "cells#" in columns
        for columns in get_operator_input_columns(r"\w*Exchange", result.plans)
    )


def test_pivot_search_aggregates_only_requested_labels(spark, build):
    requests = {
        label: awkward.request("asset_fields", "", pivotfields=[label])
        for label in "ab"
    }
    data = build(
        site=[(1, 30)],
        building=[(1, 1, "Hall"), (2, 1, "Shed")],
        asset_type=[(30, "EXT")],
        asset=[(n, n, 1, 30, "EXT") for n in (1, 2)],
        field_def=[(n, 30, "EXT", label) for n, label in enumerate("abc")],
        field_value=[(0, 1, 0, "A"), (1, 1, 1, "B"), (2, 1, 2, "C"), (3, 2, 2, "C")],
        request_file=[
            (name, awkward.BASE_TIME, awkward.envelope(requests[name]))
            for name in requests
        ],
    )
    parsed_requests = parse_request_files(
        read_table(spark, str(data.folder), "request_file")
    )
    matches_df = QueryResponses.to(
        parsed_requests, build_query_source(spark, str(data.folder))()
    ).matches["asset_fields"]
    cells = array_compact(flatten(array_compact("cells")))
    expected = [("Hall", ["A"]), ("Hall", ["B"]), ("Shed", []), ("Shed", [])]
    assert_same_rows(matches_df.select("building_name", cells).collect(), expected)
