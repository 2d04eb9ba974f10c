"""Tests for request validation, execution and serving against a row-by-row reference implementation."""

import pytest

from emberbook.sources.files import Location
from emberbook.streaming.serving import find_hub_result, find_replies
from tests import plain_messages as plain
from tests.awkward import BASE_TIME, TABLES, envelope
from tests.helpers import (
    assert_same_rows,
    read_json_documents,
    read_text_lines,
    read_parquet_records,
)
from tests.plain_requests import (
    SEARCH_KEYS,
    TABLE_KEYS,
    plain_register,
    render,
    get_referenced_filters,
)

ID_COLUMNS = {"buildings": "building_id", "sites": "site_id", "persons": "person_id"}
LOAD_TIME = "2024-04-01 03:00:00.0"


def get_file_requests(data, landed=False):
    """Yield the file name, request, query name and status for each request file."""
    for file in data.request_files() if landed else data.table("request_file"):
        request = plain.extract_request(plain.json_envelope(file["body"]))
        yield file["file_name"], request, *plain_register(data).check(request)


def get_valid_requests(data, query):
    return [
        (file, r)
        for file, r, *outcome in get_file_requests(data)
        if outcome == [query, "ok"]
    ]


def test_validation_reports_status_and_quarantines_invalid_requests(data):
    result = data.result("validate_requests")
    expected = [
        (file, name, status) for file, _, name, status in get_file_requests(data)
    ]
    assert_same_rows(result.rows, expected)
    quarantined = [
        (r["file_name"], r["reason"])
        for r in read_parquet_records(result.output / "quarantine")
    ]
    assert_same_rows(quarantined, [(file, s) for file, _, s in expected if s != "ok"])


@pytest.mark.parametrize("query", ID_COLUMNS)
def test_view_responses(data, query):
    register = plain_register(data)
    result = data.result(f"answer_{query[:-1]}_requests")
    expected = [
        (file, *map(render, row.values()))
        for file, request in get_valid_requests(data, query)
        for row in register.matches(query, request)
    ]
    assert_same_rows(result.rows, expected)
    assert_same_rows(read_json_documents(result.output), [row[1:] for row in expected])
    partition_dirs = list(result.output.rglob(f"result={query}@*"))
    assert len(partition_dirs) == len({row[0] for row in expected})


def test_pivot_responses(data):
    result = data.result("answer_pivot_requests")
    expected = []
    column_counts = []
    for file, request in get_valid_requests(data, "asset_fields"):
        for keys, cells in plain_register(data).pivot(request):
            non_empty_cells = [item for item in cells.items() if item[1]] or [
                (None, None)
            ]
            expected += [(file, len(cells), *keys, *cell) for cell in non_empty_cells]
            column_counts.append(len(keys) + len(cells))
    assert_same_rows(result.rows, expected)
    assert sorted(map(len, read_json_documents(result.output))) == sorted(column_counts)
    for partition_dir in result.output.rglob("result=*"):
        rows = read_json_documents(partition_dir)
        assert list(rows[0])[:4] == SEARCH_KEYS
        sort_keys = [(row["building_name"], row["type_text"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_type_table_responses(data):
    result = data.result("answer_type_table_requests")
    matches = [
        (file, *row[""], [row[key] for key in TABLE_KEYS])
        for file, request in get_valid_requests(data, "installations")
        for row in plain_register(data).matches("installations", request)
    ]
    expected = [
        (file, table, *keys, *c) for file, table, cells, keys in matches for c in cells
    ]
    assert_same_rows(result.rows, expected)
    assert len(list(result.output.rglob("result=*"))) == len(
        {match[:2] for match in matches}
    )
    assert_same_rows(
        read_json_documents(result.output),
        [
            (
                LOAD_TIME,
                *keys,
                *(v for c in sorted(cells) for v in c[1:] if v is not None),
            )
            for _, _, cells, keys in matches
        ],
    )


def test_filter_hit_counts(data):
    register, expected = plain_register(data), []
    buildings = register.rows["buildings"]
    for file, request in get_valid_requests(data, "buildings"):
        match_count = len(register.matches("buildings", request))
        for filter_id, spec in get_referenced_filters(request).items():
            hit_count = sum(map(register.test_for("buildings", spec), buildings))
            null_count = sum(row[spec["field"]] is None for row in buildings)
            expected.append(
                (
                    file,
                    filter_id,
                    spec["field"],
                    spec["type"],
                    hit_count,
                    null_count,
                    match_count,
                )
            )
    assert_same_rows(data.result("request_filter_hits").rows, expected)


def test_folder_service(data):
    result = data.result("watch_request_folder")
    expected = []
    for file, request, name, status in get_file_requests(data, landed=True):
        if status == "ok":
            rows = plain_register(data).result_rows(name, request)
            result_names = {
                row[""][0] if name == "installations" else name for row in rows
            }
            expected.append(
                (file, name, status, len(rows), len(result_names), True, 1, False)
            )
        else:
            expected.append((file, name, status, None, None, False, 1, True))
    assert_same_rows(result.rows, expected)
    archived_count = sum(row.archived for row in result.rows)
    assert len(list(result.output.glob("done/*"))) == archived_count
    assert len(list(result.output.glob("inbox/*"))) == len(expected) - archived_count


def hub_requests(data):
    for message, members in plain.messages(data, "json"):
        if plain.get_topic(members) == "queryrequest":
            request = plain.extract_request(members)
            yield message["message_id"], request, *plain_register(data).check(request)


def test_hub_service(data):
    result = data.result("serve_hub_requests")
    expected = []
    for message_id, request, name, status in hub_requests(data):
        rows = plain_register(data).result_rows(name, request) if status == "ok" else []
        ids = [row[ID_COLUMNS[name]] for row in rows if name in ID_COLUMNS]
        id_range = min(ids, default=None), max(ids, default=None)
        expected.append(
            (message_id, name, status, len(rows) if status == "ok" else None, *id_range)
        )
    assert_same_rows(result.rows, expected)

    for summary in [row for row in result.rows if row.row_count][:2]:
        result_df = find_hub_result(
            Location(data.spark, result.output), summary.message_id
        )
        assert result_df.count() == summary.row_count


def format_cells(cells):
    return sorted(f"{name}={text}" for name, text in cells if text)


def get_result_cells(data, query_name, request):
    """Yield the table name and formatted cells for each result row."""
    for row in plain_register(data).result_rows(query_name, request):
        if query_name == "asset_fields":
            yield None, format_cells([*zip(SEARCH_KEYS, row[0]), *row[1].items()])
        elif query_name == "installations":
            table, tags = row[""]
            cells = [
                cell
                for tag, v, text in tags
                for cell in ((tag, v), (f"{tag}_tekst", text))
            ]
            yield table, format_cells(
                [*((key, row[key]) for key in TABLE_KEYS), *cells]
            )
        else:
            yield None, format_cells(
                (column, render(cell)) for column, cell in row.items()
            )


def assert_replies_match_expected(data, result):
    headers = {
        message["message_id"]: plain.extract_headers(m)
        for message, m in plain.messages(data, "json")
    }
    expected = []
    for message_id, request, name, status in hub_requests(data):
        _, sender, receiver, _, ref_id = headers[message_id]
        reply = message_id, name, "queryresult", receiver, sender, ref_id
        if status == "ok":
            expected += [
                (*reply, *row) for row in get_result_cells(data, name, request)
            ]
    assert_same_rows(result.rows, expected)
    assert all(map(plain.json_envelope, read_text_lines(result.output / "outbox")))
    for message_id, *_ in expected[:1]:
        replies_df = find_replies(Location(data.spark, result.output), message_id)
        assert replies_df.count() == sum(row[0] == message_id for row in expected)


def test_published_replies_match_reference(data):
    assert_replies_match_expected(data, data.result("publish_query_results"))


def test_replies_preserve_colliding_column_names_for_all_query_types(build):
    names = [*ID_COLUMNS, "asset_fields", "installations"]
    bodies = [
        envelope({"topic": name}, TEMA="queryrequest", SENTFROM="desk")
        for name in names
    ]
    data = build(
        **TABLES
        | {"hub_message": [(n, BASE_TIME, "json", b) for n, b in enumerate(bodies)]}
    )
    assert_replies_match_expected(data, data.run("publish_query_results"))


def test_numeric_query_name_is_reported_verbatim(build):
    data = build(
        request_file=[("a", BASE_TIME, '{"RTW": {"PAYLOAD": {"request_name": 1.50}}}')]
    )
    assert data.run("validate_requests").rows == [("a", "1.50", "unknown_query")]


def test_exploded_filters(data):
    expected = []
    for message_id, request, name, status in hub_requests(data):
        if status != "unreadable":
            expected += [
                (
                    message_id,
                    n,
                    name,
                    int(spec["id"]),
                    spec["field"],
                    spec["type"],
                    spec["values"],
                    int(spec["id"]) in get_referenced_filters(request),
                )
                for n, spec in enumerate(request.get("filters") or [], 1)
            ] or [(message_id, 0, name, *[None] * 5)]
    assert_same_rows(data.result("explode_request_filters").rows, expected)
