"""Tests for user-defined SQL queries stored in files or in a table."""

from collections import ChainMap, defaultdict
from copy import copy

import duckdb
import pyarrow as pa
import pytest

from emberbook.plans.answers import build_query_source
from tests import awkward
from tests import plain_messages as plain
from tests.awkward import envelope, request
from tests.helpers import (
    assert_same_rows,
    read_json_documents,
    delete_last_commit,
    read_parquet_records,
)
from tests.plain_requests import field_types, plain_register, render

DECODED_STATES_SQL = """
    SELECT asset_id, code_text FROM {linked_values}
    WHERE tenant_id = :tenant_id AND value_id > 9000 AND is_coded"""


def test_requests_can_reference_a_stored_query(build, tmp_path):
    (tmp_path / "states.sql").write_text(DECODED_STATES_SQL)
    (tmp_path / "notes.txt").write_text("not a query")
    requests = {
        "good": request("states", "1", (1, "asset_id", "between", ["101", "200"])),
        "wrong_field": request("states", "1", (1, "value_id", "=", ["1"])),
        "wrong_name": request("notes", ""),
    }
    files = [
        (name, awkward.BASE_TIME, envelope(body)) for name, body in requests.items()
    ]
    data = build(**awkward.TABLES | {"request_file": files})
    result = data.run("watch_request_folder", queries_dir=str(tmp_path))

    assert sorted(row.status for row in result.rows) == [
        "ok",
        "unknown_field",
        "unknown_query",
    ]
    documents = read_json_documents(result.output / "results")
    assert documents == [{"asset_id": "101", "code_text": "Passed with remark"}]


def test_running_service_picks_up_new_rows_and_queries(spark, build, tmp_path):
    data = build(site=[(1, 30)])
    get_queries = build_query_source(spark, str(data.folder), queries_dir=str(tmp_path))
    assert get_queries()["sites"].rows([]).count() == 1

    data.add("site", [(2, 30)])
    (tmp_path / "all_sites.sql").write_text("SELECT * FROM {site}")
    assert [
        get_queries()[name].rows([]).count() for name in ("sites", "all_sites")
    ] == [2, 2]


def make_request_file_rows(**requests):
    bodies = map(envelope, requests.values())
    return [
        (n, name, awkward.BASE_TIME, body)
        for n, (name, body) in enumerate(zip(requests, bodies))
    ]


def get_responses_by_file(data, **options):
    """Run the stored query job and return each request's status and result rows with its file name."""
    file_names = {
        row["drop_id"]: row["file_name"] for row in data.table("request_drop")
    }
    rows = data.run("answer_stored_query_requests", **options).rows
    return [(file_names[row.drop_id], *row[2:]) for row in rows]


INVALID_QUERIES = {
    "misspelt": "SELEC 1",
    "no_column": "SELECT height FROM site",
    "no_table": "SELECT * FROM site JOIN chimney USING (site_id)",
    "command": "CREATE TEMPORARY VIEW made AS SELECT 1",
    "two_queries": "SELECT site_id FROM site) UNION (SELECT site_id FROM site",
    "calls_java": "SELECT java_method('java.lang.System', 'getenv', 'HOME')",
    "runs_a_program": "SELECT TRANSFORM(site_id) USING 'cat' FROM site",
    "bad_row": "SELECT CAST(site_name AS INTEGER) AS number FROM site",
}


def test_query_failures_are_isolated_and_recorded_once_across_restarts(
    spark, build, tmp_path
):
    valid_queries = {
        "a=b": "SELECT site_id AS document, site_id AS search_id FROM site; ",
        "doubled": "SELECT site_id, site_id, '{x}' FROM site -- twice",
        "sites": "SELECT 'the built-in query wins' FROM chimney",
    }
    for name, sql in (INVALID_QUERIES | valid_queries).items():
        (tmp_path / f"{name}.sql").write_text(sql)
    bodies = [
        envelope(request(name, ""), TOPIC="queryrequest")
        for name in INVALID_QUERIES | valid_queries
    ]
    messages = [(n, awkward.BASE_TIME, "json", body) for n, body in enumerate(bodies)]
    data = build(site=[(1, 30, "Ås")], hub_message=messages)

    delete_last_commit(data.run("serve_hub_requests", queries_dir=str(tmp_path)).output)
    result = data.run("serve_hub_requests", queries_dir=str(tmp_path))

    expected = [(name, "failed", None) for name in INVALID_QUERIES] + [
        (name, "ok", 1) for name in valid_queries
    ]
    assert_same_rows([row[1:4] for row in result.rows], expected)
    assert len(read_json_documents(result.output / "results")) == len(valid_queries)
    details = {
        row["query_name"]: row["detail"]
        for row in read_parquet_records(result.output / "quarantine")
    }
    assert (
        all(details[name] for name in INVALID_QUERIES)
        and "CAST_INVALID_INPUT" in details["bad_row"]
    )
    assert not spark.catalog.tableExists("made")


@pytest.mark.parametrize("year", [1990, 1800, 2**40])
def test_invalid_row_fails_request_even_when_filtered_out(build, year):
    query = "SELECT year_built, CAST(building_name AS INTEGER) AS number FROM building"
    names = {1990: "7", 2000: "Hall"}
    data = build(
        building=[
            dict(building_id=n, year_built=n, building_name=names[n]) for n in names
        ],
        stored_query=[("numbers", query)],
        request_drop=make_request_file_rows(
            a=request("numbers", "1", (1, "year_built", "=", [year]))
        ),
    )
    assert get_responses_by_file(data) == [("a", "failed", None, None, None)]


def test_storage_error_is_raised_instead_of_reported_as_query_failure(build):
    queries = [("all_sites", "SELECT * FROM site")]
    data = build(
        stored_query=queries,
        request_drop=make_request_file_rows(a=request("all_sites", "")),
    )
    # Write an invalid Parquet file to force a read error.
    (data.folder / "site.parquet" / "part-009.parquet").write_text(
        "made up, and long enough"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        get_responses_by_file(data)


def test_stored_pivot_filters_before_pivoting_and_returns_selected_columns(build):
    main_sql = (
        "SELECT asset_id AS room, 'f' || field_id, value_text AS text FROM field_value"
    )
    pivot_sql = "SELECT explode(array('f1', 'f2', 'f3', 'room', ' ', NULL))"
    values = [
        (1, 1, "9"),
        (1, 1, "10"),
        (1, 2, " x "),
        (None, 2, "y"),
        (3, 7, "unlisted"),
    ]
    data = build(
        field_value=[(n, *value) for n, value in enumerate(values)],
        stored_query=[
            ("sheet", main_sql, pivot_sql, " "),
            ("broken", main_sql, "SELECT 1, 2"),
        ],
        request_drop=make_request_file_rows(
            all=request("sheet", ""),
            chosen=request(
                "sheet", "1", (1, "room", "=", [1]), pivotfields=["f2", "F1", "f3"]
            ),
            filtered=request(
                "sheet", "1", (1, "text", "like", ["1"]), pivotfields=["f1", "f2"]
            ),
            nothing=request("sheet", "1", (1, "room", "=", [99])),
            wrong=request("sheet", "1", (1, "room", "=", ["one"])),
            broken=request("broken", ""),
            other=request("sites", ""),
        ),
    )
    expected = [
        ("all", "ok", None, 5, ["f1=9", "f2=x", "room=1"]),
        ("all", "ok", None, 5, ["f2=y"]),
        ("all", "ok", None, 5, ["room=3"]),
        ("chosen", "ok", None, 3, ["f2=x", "room=1"]),
        ("filtered", "ok", None, 3, ["f1=10", "room=1"]),
        ("nothing", "ok", None, None, None),
        ("wrong", "bad_values", None, None, None),
        ("broken", "failed", None, None, None),
    ]
    assert_same_rows(get_responses_by_file(data), expected)


def test_stored_query_runs_on_each_listed_type_table(build):
    tables_sql = "SELECT explode(array('HOS', 'INST_HOS', 'INST_EXT', 'GONE', NULL))"
    data = build(
        site=[(1, 30)],
        building=[(1, 1, "Hall")],
        asset_type=[(30, code) for code in ("HOS", "EXT", "DET")],
        asset=[(n, 1, 1, 30, code) for n, code in enumerate(("HOS", "EXT", "DET"))],
        field_def=[
            (0, 30, "HOS", "", "nozzle"),
            (1, 30, "EXT", "", "type_code"),
            (2, 30, "DET"),
        ],
        field_value=[(0, 0, 0, "Fog"), (1, 1, 1, "own"), (2, 2, 2, "x")],
        stored_query=[
            ("water", "SELECT * FROM <<table>>", None, tables_sql),
            ("nozzles", "SELECT nozzle FROM <<table>>", None, tables_sql),
            ("none", "SELECT * FROM <<table>>", None, "SELECT 'GONE'"),
        ],
        request_drop=make_request_file_rows(
            all=request("water", ""),
            fog=request("water", "1", (1, "nozzle", "like", [""])),
            key=request("water", "1", (1, "type_code", "=", ["own"])),
            lacking=request("nozzles", "1", (1, "anything", "near", [])),
            none=request("none", "1", (1, "anything", "=", ["1"])),
        ),
    )
    hose_response = (
        "ok",
        "INST_HOS",
        7,
        ["building_name=Hall", "nozzle=Fog", "type_code=HOS"],
    )
    expected = [
        ("all", *hose_response),
        (
            "all",
            "ok",
            "INST_EXT",
            7,
            ["building_name=Hall", "type_code=EXT", "type_code=own"],
        ),
        ("fog", *hose_response),
        ("key", "ok", None, None, None),
        ("lacking", "failed", None, None, None),
        ("none", "ok", None, None, None),
    ]
    assert_same_rows(get_responses_by_file(data), expected)


def test_array_and_boolean_columns_are_filtered_as_strings(build, tmp_path):
    query = "SELECT array(site_name, 'x') AS names, site_id = 1 AS is_first FROM {site}"
    (tmp_path / "named.sql").write_text(query)
    filters = (1, "names", "like", ["ås"]), (2, "is_first", "=", ["TRUE"])
    body = envelope(request("named", "1 & 2", *filters))
    data = build(
        site=[(1, 30, "Ås"), (2, 30, "Ås")],
        request_file=[("a", awkward.BASE_TIME, body)],
    )

    result = data.run("watch_request_folder", queries_dir=str(tmp_path))

    assert read_json_documents(result.output / "results") == [
        {"names": "[Ås, x]", "is_first": "true"}
    ]


def run_query_in_duckdb(data, query):
    """Return a stored query's results keyed by type table name, or by None if it has no tables_sql."""
    if not plain.strip(query["tables_sql"]):
        return {None: data.query(f"SELECT * FROM ({query['main_sql']}\n)")}
    table_names = data.query(query["tables_sql"])[0].drop_null().to_pylist()
    rows_by_table = defaultdict(list)
    for row in plain_register(data).rows["installations"]:
        if row[""][0] in {"INST_" + name.removeprefix("INST_") for name in table_names}:
            rows_by_table[row[""][0]].append(
                {name: cell for name, cell in row.items() if name}
            )
    sql = query["main_sql"].replace("<<table>>", "listed")
    return {
        name: data.query(sql, listed=pa.Table.from_pylist(rows_by_table[name]))
        for name in rows_by_table
    }


def compute_expected_response(data, query, parsed_request):
    """Return a request's expected status and its rows as (table name, column count, cells) tuples."""
    try:
        results = run_query_in_duckdb(data, query)
    except duckdb.Error:
        return "failed", []
    name = query["query_name"]
    register = copy(plain_register(data))
    rows = []
    register.fields = {name: ChainMap(*map(field_types, results.values()))}
    if (status := register.check(parsed_request)[1]) != "ok":
        return status, []
    for table_name, table in results.items():
        register.rows = {name: table.to_pylist()}
        matched_rows = [
            list(row.items()) for row in register.matches(name, parsed_request)
        ]
        if plain.strip(query["pivot_sql"]):
            labels = set(
                filter(plain.strip, data.query(query["pivot_sql"])[0].to_pylist())
            )
            labels &= (
                labels
                if parsed_request.get("pivotfields") is None
                else set(parsed_request["pivotfields"])
            )
            groups = defaultdict(lambda: defaultdict(str))
            for *keys, (_, label), (_, text) in matched_rows:
                groups[tuple(keys)][label] = max(groups[tuple(keys)][label], text or "")
            matched_rows = [
                [*keys, *((n, cells[n]) for n in labels)]
                for keys, cells in groups.items()
            ]
        for row in matched_rows:
            cells = sorted(
                f"{column}={render(cell)}" for column, cell in row if render(cell)
            )
            rows.append((table_name, len(row), cells))
    return status, rows


def test_request_file_responses_match_duckdb(data):
    queries = {row["query_name"]: row for row in data.table("stored_query")}
    expected = []
    for request_file in data.table("request_drop"):
        parsed_request = plain.extract_request(
            plain.json_envelope(request_file["body"])
        )
        if (name := plain_register(data).check(parsed_request)[0]) in queries:
            status, rows = compute_expected_response(
                data, queries[name], parsed_request
            )
            expected += [
                (request_file["drop_id"], name, status, *row)
                for row in rows or [[None] * 3]
            ]
    assert_same_rows(data.result("answer_stored_query_requests").rows, expected)
