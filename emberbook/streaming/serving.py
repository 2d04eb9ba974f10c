"""Streaming services that process search requests from a watched directory or the hub.

Requests are validated and executed one micro-batch at a time. Every request is recorded in
``ledger/``; rejected and failed requests are also written to ``quarantine/``.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    rtrim,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from emberbook.functions.json_text import OBJECT_TYPE
from emberbook.functions.text import folder_name, folder_name_from_str
from emberbook.operators import envelopes
from emberbook.operators.envelopes import PAYLOAD, ROOT
from emberbook.plans.answers import (
    QueryResponses,
    QuerySource,
    is_ok,
    parse_request_files,
    build_query_source,
    rejected,
)
from emberbook.plans.named_queries import format_row_cells
from emberbook.plans.register import DEFAULT_TENANT
from emberbook.session import local_table
from emberbook.sources.files import MAX_FILE_AGE_OPTIONS, FileState, Location
from emberbook.sources.inbox import FILE_SCHEMA, FILE_STATE_SCHEMA, read_files
from emberbook.sources.sinks import BatchOutput, read_output
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, run_flows, write_all
from emberbook.workspace import output_folder, run_concurrently, scratch_tables

FILES_PER_BATCH = 1000

FILE_STATE_COLUMNS = ["file_name", "modified_ms", "length"]
FILE_LEDGER_SCHEMA = f"""
    {FILE_STATE_SCHEMA}, query_name string, status string, row_count bigint, result_count int,
    archived boolean, attempt_no int"""
HUB_LEDGER_SCHEMA = """
    message_id bigint, query_name string, status string, row_count bigint, first_id bigint,
    last_id bigint"""
HUB_RESULT_SCHEMA = f"message_id bigint, table_name string, row {OBJECT_TYPE}"
REPLY_SCHEMA = f"""
    message_id bigint, query_name string, table_name string, spellings {OBJECT_TYPE},
    {ROOT} struct<
        TOPIC: string, SENDER: string, RECEIVER: string, REFID: string, {PAYLOAD}: {OBJECT_TYPE}>"""


def _build_audit_outputs(
    answers: QueryResponses, ledger_df: DataFrame, *id_columns: str
) -> list[BatchOutput]:
    rejected_df = rejected(answers.requests, *id_columns)
    return [BatchOutput("ledger", ledger_df), BatchOutput("quarantine", rejected_df)]


@dataclass(frozen=True)
class FolderService:
    """Processes each version of a request file in ``watched``, even if its name is reused.

    Spark's file source never reprocesses a path, so each new version (identified by name,
    modification time and size) is first staged in the ``received/`` log, which the stream reads.
    A batch can then be replayed after a crash even if its files have been moved or overwritten.
    """

    current_queries: QuerySource
    watched: Location
    output: Location
    files_per_batch: int = FILES_PER_BATCH

    def run(self, poll_seconds: int | None = None) -> None:
        """Process available files and return, or poll until stopped if ``poll_seconds`` is set."""
        self.watched.make_folder()
        if self._received.exists():
            self._answer_received()
        processed_files = []
        while True:
            if (files := self.watched.files()) != processed_files:
                processed_files = [] if self._serve(files) else files
            if poll_seconds is None:
                return
            time.sleep(poll_seconds)

    def ledger(self) -> DataFrame:
        """Return all attempts, flagging those whose input file is still in ``watched``."""
        files_df = local_table(
            self.output.spark, FILE_STATE_SCHEMA, self.watched.files()
        )
        is_in_folder = ~col("archived") & isnotnull("left_in_folder")
        return (
            self._attempts()
            .join(
                files_df.withColumn("left_in_folder", lit(True)),
                FILE_STATE_COLUMNS,
                "left",
            )
            .withColumn("left_in_folder", is_in_folder)
            .drop("modified_ms", "length")
        )

    @property
    def _received(self) -> Location:
        return self.output / "received"

    def _attempts(self) -> DataFrame:
        return read_output(self.output / "ledger", FILE_LEDGER_SCHEMA)

    def _serve(self, files: Sequence[FileState]) -> bool:
        """Process pending files and return whether there were any.

        A file is skipped if its latest attempt was unsuccessful and it has not changed since.
        """
        spark = self.output.spark
        files_df = local_table(spark, FILE_STATE_SCHEMA, files)
        latest_attempt = F.max(
            struct("attempt_no", when(~col("archived"), struct(*FILE_STATE_COLUMNS)))
        )
        attempts_df = self._attempts().join(files_df, "file_name", "left_semi")
        latest_by_name = dict(
            attempts_df.groupBy("file_name").agg(latest_attempt).collect()
        )
        pending = []
        for file in files:
            attempt_no, failed_version = latest_by_name.get(file.name, (0, None))
            if failed_version != file:
                pending.append((file, attempt_no + 1))

        for start in range(0, len(pending), self.files_per_batch):
            batch = dict(pending[start : start + self.files_per_batch])
            new_attempts = [
                (file.name, attempt_no) for file, attempt_no in batch.items()
            ]
            new_attempts_df = local_table(
                spark, "file_name string, attempt_no int", new_attempts
            )
            staging_dir = self.output / "_drafts" / uuid.uuid4().hex
            contents_df = read_files(self.watched, list(batch))
            contents_df.join(new_attempts_df, "file_name").write.parquet(
                staging_dir.path
            )
            self._received.make_folder()
            staging_dir.move_to(self._received / staging_dir.name)
            self._answer_received()
        return bool(pending)

    def _answer_received(self) -> None:
        reader = self.output.spark.readStream.schema(f"{FILE_SCHEMA}, attempt_no int")
        received_df = reader.options(**MAX_FILE_AGE_OPTIONS).parquet(
            (self._received / "*").path
        )
        run_flows(self.output, None, Flow("request_folder", received_df, self._handle))

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        output = self.output
        partition = f"batch={batch_id}"
        ledger_dir = output / "ledger" / partition
        if not (ledger_dir / "_answered").exists():
            with scratch_tables(output.spark) as materialize:
                answers = QueryResponses.to(
                    parse_request_files(batch_df), self.current_queries(), materialize
                )
                ledger_df = answers.ledger().withColumn("archived", is_ok())
                ledger_df = ledger_df.select(self._attempts().columns)
                audit_sinks = _build_audit_outputs(
                    answers, ledger_df, "file_name", "attempt_no"
                )
                writes = [partial(sink.write, output, batch_id) for sink in audit_sinks]
                writes += answers.named_writes(output / "results" / partition)
                run_concurrently(output.spark, writes)
            (ledger_dir / "_answered").write_text("")
        succeeded_df = (
            read_output(ledger_dir, FILE_LEDGER_SCHEMA)
            .where("archived")
            .select(FILE_STATE_COLUMNS)
        )
        # A file modified since it was read is a new request, so it is not archived.
        for file_name, *_ in set(succeeded_df.collect()).intersection(
            self.watched.files()
        ):
            self._archive(file_name, output / "superseded" / partition)

    def _archive(self, file_name: str, superseded_dir: Location) -> None:
        archive_dir = self.output / "done"
        if (archive_dir / file_name).exists():
            superseded_dir.make_folder()
            (archive_dir / file_name).move_to(superseded_dir / file_name)
        archive_dir.make_folder()
        (self.watched / file_name).move_to(archive_dir / file_name)


def watch_request_folder(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    tables_dir: str | None = None,
    queries_dir: str | None = None,
    queries_table: str | None = None,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Watch a directory, process new or modified request files, and archive successful ones.

    Results are written to ``results/batch=<id>/query=<name>/``. The latest successful version of
    each file is archived in ``done/``, and earlier versions in ``superseded/``. A rejected or
    failed file stays in place without blocking others, and is retried when it is modified.
    Returns one row per attempt.
    """
    query_source = build_query_source(
        spark,
        data_dir,
        tenant_id,
        tables_dir,
        queries_dir,
        queries_table,
        share_values=True,
    )
    service = FolderService(
        query_source, Location(spark, inbox_dir), output_folder(spark, output_dir)
    )
    service.run(poll_seconds)
    return service.ledger()


def _build_result_output(
    name: str, results_df: DataFrame, json_line: Column
) -> BatchOutput:
    """Partition by query and sort by request, as there are too many requests to partition by."""
    keyed_df = results_df.withColumn("query", folder_name("query_name"))
    sorted_df = keyed_df.sortWithinPartitions("query", "message_id", "table_name")
    return BatchOutput(name, sorted_df.select("query", json_line), ["query"], "text")


def as_results(answers: QueryResponses) -> BatchOutput:
    """Serialize each result row as a JSON line matching ``HUB_RESULT_SCHEMA``."""
    json_prefix = rtrim(to_json(struct("message_id", "table_name")), lit("}"))
    json_line = concat(json_prefix, lit(',"row":'), "document", lit("}"))
    return _build_result_output("results", answers.all_results("message_id"), json_line)


def as_replies(answers: QueryResponses) -> BatchOutput:
    """Serialize each result row as a ``REPLY_SCHEMA`` envelope addressed to the requester."""
    reply = struct(
        lit(envelopes.REPLY_TOPIC).alias("TOPIC"),
        col("receiver").alias("SENDER"),
        col("sender").alias("RECEIVER"),
        col("ref_id").alias("REFID"),
        col("row").alias(PAYLOAD),
    )
    spellings = when(size("spellings") > 0, col("spellings")).alias("spellings")
    record = struct(
        "message_id", "query_name", "table_name", spellings, reply.alias(ROOT)
    )
    results_df = answers.all_results("message_id", "sender", "receiver", "ref_id")
    return _build_result_output(
        "outbox", results_df, to_json(record, {"ignoreNullFields": "true"})
    )


def hub_flow(
    lines_df: DataFrame,
    query_source: QuerySource,
    output: Location,
    build_output: Callable[[QueryResponses], BatchOutput] = as_results,
) -> Flow:
    """Build a flow that runs hub query requests and writes results using ``build_output``."""
    parsed_df = envelopes.parse_json_envelopes(
        envelopes.filter_by_wire_format(lines_df, envelopes.JSON)
    )
    requests_df = parsed_df.where(
        ~col("readable") | (col("topic") == envelopes.REQUEST_TOPIC)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(output.spark) as materialize:
            answers = QueryResponses.to(batch_df, query_source(), materialize)
            columns = StructType.fromDDL(HUB_LEDGER_SCHEMA).names
            ledger_df = answers.ledger().where("readable").select(columns)
            audit_sinks = _build_audit_outputs(answers, ledger_df, "message_id")
            write_all([build_output(answers), *audit_sinks], output, batch_id)

    return Flow("hub_requests", requests_df, process_batch)


def find_hub_result(output: Location, message_id: int) -> DataFrame:
    """Return a request's result rows, using the ledger to locate its query and batch partition."""
    return _find_lines(output, "results", HUB_RESULT_SCHEMA, message_id)


def find_replies(output: Location, message_id: int) -> DataFrame:
    """Return a request's reply envelopes, each with its ``table_name``."""
    return _find_lines(output, "outbox", REPLY_SCHEMA, message_id)


def _find_lines(output: Location, name: str, schema: str, message_id: int) -> DataFrame:
    matches_request = col("message_id") == message_id
    ledger_df = read_output(
        output / "ledger", "message_id bigint, query_name string, batch int"
    )
    entry = ledger_df.where(matches_request).first()
    if entry is None:
        raise KeyError(f"No request with message id {message_id} has been served")
    partition_dir = (
        output
        / name
        / f"query={folder_name_from_str(entry.query_name or '')}/batch={entry.batch}"
    )
    return read_output(partition_dir, schema, "json").where(matches_request)


def serve_hub_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    tables_dir: str | None = None,
    queries_dir: str | None = None,
    queries_table: str | None = None,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Process query requests from the hub stream and return the ledger.

    Each line of ``results/`` is ``{"message_id": ..., "table_name": ..., "row": {...}}``; see
    ``find_hub_result``. Malformed lines and rejected or failed requests are quarantined.
    A redelivered request is processed again under its own message ID.
    """
    output = output_folder(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "hub_message")
    query_source = build_query_source(
        spark, data_dir, tenant_id, tables_dir, queries_dir, queries_table
    )
    run_flows(output, poll_seconds, hub_flow(lines_df, query_source, output))
    return read_output(output / "ledger", HUB_LEDGER_SCHEMA)


def publish_query_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
    tables_dir: str | None = None,
    queries_dir: str | None = None,
    queries_table: str | None = None,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Process hub query requests, publish one envelope per result row, and return the replies.

    Each line of ``outbox/`` is addressed to the requester and includes the request ID and type
    table name alongside the envelope root; see ``find_replies``.
    """
    output = output_folder(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "hub_message")
    query_source = build_query_source(
        spark, data_dir, tenant_id, tables_dir, queries_dir, queries_table
    )
    run_flows(
        output, poll_seconds, hub_flow(lines_df, query_source, output, as_replies)
    )
    reply = col(ROOT)
    headers = ("topic", "sender", "receiver", "ref_id")
    return read_output(output / "outbox", REPLY_SCHEMA, "json").select(
        *("message_id", "query_name"),
        *(
            reply[envelopes.HEADER_ALIASES[header][0]].alias(header)
            for header in headers
        ),
        "table_name",
        format_row_cells(reply[PAYLOAD], col("spellings")).alias("cells"),
    )
