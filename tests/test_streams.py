"""Tests that streaming results are independent of batching, arrival order, failures and restarts."""

import json
import os
import random
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote_plus

import pytest

from emberbook.sources.broker import parse_kafka_records
from emberbook.sources.files import Location
from emberbook.sources.tables import BATCH_SIZE_SETTING
from emberbook.streaming import receivers, topic_tables
from emberbook.streaming.runner import run_flows
from tests import awkward
from tests.awkward import BASE_TIME, entry, envelope, page, request
from tests.helpers import (
    DataSet,
    assert_same_rows,
    read_json_documents,
    delete_last_commit,
    read_parquet_records,
)

STREAMED_TABLE_BY_JOB = {
    "receive_json_messages": "hub_message",
    "receive_encoded_xml_messages": "hub_message",
    "route_messages_by_topic": "hub_message",
    "publish_messages": "hub_message",
    "serve_hub_requests": "hub_message",
    "publish_query_results": "hub_message",
    "stream_drop_redeliveries": "hub_message",
    "stream_topic_hourly_traffic": "hub_message",
    "stream_sender_sessions": "hub_message",
    "stream_request_replies": "hub_message",
    "stream_latest_inspection": "hub_message",
    "stream_type_table_cells": "field_value",
    "stream_timesheet_reloads": "timesheet_page",
}


@pytest.fixture(scope="module")
def all_at_once(spark, tmp_path_factory):
    return DataSet.build(spark, tmp_path_factory.mktemp("at_once"), **awkward.TABLES)


def make_hub_lines(first_id, *bodies):
    return [(first_id + n, BASE_TIME, "json", body) for n, body in enumerate(bodies)]


@pytest.mark.parametrize(("job", "table"), STREAMED_TABLE_BY_JOB.items())
def test_micro_batches_with_crash_recovery_match_single_batch(
    build, setting, all_at_once, job, table
):
    expected = all_at_once.result(job)
    setting(BATCH_SIZE_SETTING, "1")
    rows = random.Random(5).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    data = build(**awkward.TABLES | {table: rows[::3]})
    data.add(table, rows[1::3])
    delete_last_commit(data.run(job).output)
    data.add(table, rows[2::3])
    result = data.run(job)

    assert list(result.output.glob("_checkpoints/*/commits/2"))
    # Deduplication may keep any delivery of a message body, so skip the delivery-specific columns.
    compared_columns = slice(2 if job == "stream_drop_redeliveries" else None)
    assert_same_rows(
        *([row[compared_columns] for row in run.rows] for run in (result, expected))
    )
    if table == "hub_message":
        assert_same_rows(
            *(
                read_parquet_records(run.output / "quarantine")
                for run in (result, expected)
            )
        )


def test_late_message_merges_two_sessions(build):
    def make_envelopes(*times):
        return [
            envelope(SENDER="van", TIMESTAMP=f"2024-03-01 {time}:00") for time in times
        ]

    data = build(
        hub_message=make_hub_lines(0, *make_envelopes("10:00", "11:00", "11:31"))
    )
    assert len(data.run("stream_sender_sessions").rows) == 3
    data.add("hub_message", make_hub_lines(10, *make_envelopes("10:30")))
    sessions = data.run("stream_sender_sessions").rows
    windows = [
        (f"{s.first_sent:%H:%M}", f"{s.last_sent:%H:%M}", s.message_count)
        for s in sessions
    ]
    assert sorted(windows) == [("10:00", "11:00", 3), ("11:31", "11:31", 1)]


def test_new_file_with_old_modification_time_is_ingested(build):
    data = build(hub_message=make_hub_lines(0, envelope(TOPIC="new")))
    data.run("route_messages_by_topic")
    data.add("hub_message", make_hub_lines(1, envelope(TOPIC="old")))
    os.utime(max((data.folder / "hub_message.parquet").iterdir()), (10**9, 10**9))
    assert sorted(row.topic for row in data.run("route_messages_by_topic").rows) == [
        "new",
        "old",
    ]


def test_month_falls_back_to_previous_fetch_when_late_page_is_malformed(build):
    def load_entry_ids():
        return [row.entry_id for row in data.run("stream_timesheet_reloads").rows]

    fetch_dates = {1: "2024-03-01", 2: "2024-03-02"}
    pages = [
        page(n, "2024-02", fetch_dates[n], entry(n, "2024-02-01", 1))
        for n in fetch_dates
    ]
    data = build(timesheet_page=pages)
    assert load_entry_ids() == [2]
    data.add("timesheet_page", [page(3, "2024-02", fetch_dates[2], body="cut off")])
    assert load_entry_ids() == [1]
    data.add("timesheet_page", [page(4, "2024-02", fetch_dates[1], body="cut off")])
    assert load_entry_ids() == []


def test_unchanged_month_partition_is_not_rewritten(build):
    def make_page(page_id, fetch_day):
        return page(
            page_id, "2024-02", f"2024-03-0{fetch_day}", entry(page_id, "2024-02-01", 1)
        )

    data = build(timesheet_page=[make_page(1, 2)])
    partition_dir = (
        data.run("stream_timesheet_reloads").output / "timesheet" / "work_month=2024-02"
    )
    files = set(partition_dir.iterdir())

    data.add(
        "timesheet_page",
        [make_page(2, 1), page(3, "2024-02", "2024-03-03", body="cut off")],
    )
    data.run("stream_timesheet_reloads")
    assert set(partition_dir.iterdir()) == files

    data.add("timesheet_page", [make_page(4, 2)])
    assert sorted(
        row.entry_id for row in data.run("stream_timesheet_reloads").rows
    ) == [1, 4]


def test_folder_service_recovers_from_crash_after_moving_files(build, tmp_path):
    def serve():
        return data.run("watch_request_folder", inbox_dir=str(tmp_path))

    data = build(site=[(1, 30, "Ås")])
    body = envelope(request("sites", ""))
    (tmp_path / "søk 1+1 [a].json").write_text(body)
    (tmp_path / "bad.json").write_text("{")
    delete_last_commit(serve().output)
    (tmp_path / "later.json").write_text(body)
    result = serve()

    request_log = [(row.file_name, row.row_count) for row in result.rows]
    assert_same_rows(
        request_log, [("søk 1+1 [a].json", 1), ("bad.json", None), ("later.json", 1)]
    )
    assert len(read_json_documents(result.output / "results")) == 2
    assert [file.name for file in tmp_path.iterdir()] == ["bad.json"]
    assert (result.output / "done" / "søk 1+1 [a].json").read_text() == body


def test_each_file_version_is_a_separate_request(build, tmp_path):
    def save_and_serve(**bodies):
        for name, body in bodies.items():
            (tmp_path / name).write_text(body)
        return data.run("watch_request_folder", inbox_dir=str(tmp_path))

    data = build(site=[(1, 30, "Ås"), (2, 30, "Ål")])
    match_both, match_one = (
        envelope(request("sites", "1", (1, "site_name", "like", [s]))) for s in "ås"
    )
    save_and_serve(
        again=match_both,
        fixed="",
        stuck="{",
        _urgent=match_both,
        spoilt=match_both,
        twice="",
    )
    result = save_and_serve(again=match_one, fixed=match_both, spoilt="{", twice="")

    request_log = [
        (r.file_name, r.attempt_no, r.row_count, r.left_in_folder) for r in result.rows
    ]
    assert sorted(request_log) == [
        ("_urgent", 1, 2, False),
        *[("again", 1, 2, False), ("again", 2, 1, False)],
        *[("fixed", 1, None, False), ("fixed", 2, 2, False)],
        *[("spoilt", 1, 2, False), ("spoilt", 2, None, True)],
        ("stuck", 1, None, True),
        *[("twice", 1, None, False), ("twice", 2, None, True)],
    ]
    archived_files = {
        file.name: file.read_text() for file in (result.output / "done").iterdir()
    }
    assert archived_files == {
        "_urgent": match_both,
        "again": match_one,
        "fixed": match_both,
        "spoilt": match_both,
    }
    assert [file.read_text() for file in result.output.glob("superseded/*/again")] == [
        match_both
    ]
    assert len(read_json_documents(result.output / "results")) == 9


def test_flows_consume_kafka_records(spark, tmp_path):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    bodies = [envelope({}, TOPIC="note").encode(), b"\xff\xfe broken", None]
    records = [
        (body, n % 2, n // 2, datetime(2024, 3, 1)) for n, body in enumerate(bodies)
    ]
    spark.createDataFrame(records, schema).write.parquet(str(tmp_path / "broker"))

    stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "broker"))
    output = Location(spark, tmp_path / "output")
    run_flows(
        output,
        None,
        receivers.routing_flow(parse_kafka_records(stream_df, "json"), output),
    )
    expected_routes = [
        (0, "topic", "note"),
        (1, "rejected", None),
        (1 << 16, "skipped", None),
    ]
    assert_same_rows(
        read_parquet_records(tmp_path / "output" / "routes"), expected_routes
    )


def test_topic_table_schema_evolution_is_lossless(spark, build):
    def make_readings(first_id, *payloads):
        return make_hub_lines(
            first_id, *(envelope(payload, TOPIC="reading") for payload in payloads)
        )

    first_payload = {
        "level": 2**53 + 1,
        "zone": 7,
        "on": True,
        "day": "2024-02-29",
        "version": "1.10",
    }
    data = build(
        hub_message=make_readings(0, json.dumps(first_payload).replace(": 7", ": 7.50"))
    )
    delete_last_commit(data.run("build_typed_topic_tables").output)
    data.add(
        "hub_message",
        make_readings(1, {"level": 2.5, "zone": "007", "Sender": "a", "a.b": [1]}),
    )
    result = data.run("build_typed_topic_tables")

    column_by_key = {row.payload_key: row.column_name for row in result.rows}
    topic_df = topic_tables.read_topic_table(Location(spark, result.output), "reading")
    payload_df = topic_df.select(
        "level", "zone", "on", "day", "version", column_by_key["Sender"], "`a.b`"
    )
    expected_types = ["decimal(17,1)", "string", "boolean", "date", "string"]
    assert [dtype for _, dtype in payload_df.dtypes[:5]] == expected_types
    assert sorted(payload_df.collect()) == [
        (Decimal("2.5"), "007", None, None, None, "a", "[1]"),
        (Decimal(2**53 + 1), "7.50", True, date(2024, 2, 29), "1.10", None, None),
    ]
    counts_by_key = {
        row.payload_key: (row.row_count, row.filled_count) for row in result.rows
    }
    assert (counts_by_key["level"], counts_by_key["on"]) == ((2, 2), (2, 1))


def test_topic_tables_support_many_topics_and_keys_across_formats_and_batches(
    spark, build, setting
):
    def make_xml_envelope(topic, content):
        return f"<RTW><TOPIC>{topic}</TOPIC><PAYLOAD>{content}</PAYLOAD></RTW>"

    payloads = {
        f"t{n}": {f"k{k}": k for k in range(1 if n else 300)} for n in range(100)
    }
    bodies = {
        "json": ["{ cut off", envelope({}), envelope(TOPIC="t0")],
        "xml": [],
        "xml_url": [],
    }
    for topic, payload in payloads.items():
        bodies["json"].append(envelope(payload, TOPIC=topic))
        bodies["xml"].append(
            make_xml_envelope(
                topic, "".join(f"<{k}>{v}</{k}>" for k, v in payload.items())
            )
        )
        bodies["xml_url"].append(
            make_xml_envelope(topic, quote_plus(json.dumps(payload)))
        )
    data = build()
    for batch_index, (body_format, texts) in enumerate(bodies.items()):
        data.add(
            "hub_message",
            [
                (n, BASE_TIME, body_format, t)
                for n, t in enumerate(texts, 1000 * batch_index)
            ],
        )
    setting(BATCH_SIZE_SETTING, "1")
    result = data.run("build_typed_topic_tables")

    expected = [
        (topic, key, key, "bigint", 3, 3)
        for topic in payloads
        for key in payloads[topic]
    ]
    assert_same_rows(result.rows, expected)
    wide_df = topic_tables.read_topic_table(Location(spark, result.output), "t0")
    assert wide_df.select(list(payloads["t0"])).collect() == [tuple(range(300))] * 3
    reasons = [
        row["reason"] for row in read_parquet_records(result.output / "quarantine")
    ]
    assert reasons == ["no_envelope", "no_topic", "no_payload"]
