"""Reports on the log of client runs against the message hub.

In each run, thread 0 is the listener and every other thread makes one call. Rows may be
duplicated or out of order, and the log may be heavily skewed towards one run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    isnull,
    lit,
    percentile_approx,
    regexp_extract,
    struct,
    when,
)

from emberbook.functions.dates import micros_between
from emberbook.functions.text import escape_html, fix_mojibake, replace_all
from emberbook.operators import envelopes
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.ordering import SlicedRows
from emberbook.sources.tables import read_table
from emberbook.workspace import materialize, output_folder

LISTENER_THREAD = 0
PUBLISH_CATEGORY = 1

# Log messages and prefixes emitted by clients.
CALL_STARTED = "POST started"
RESPONSE_PREFIX = "HTTP RESPONSE "
ERROR_PREFIX = "Error:"

# Report format: sequence number, time since the previous event, time since the first event.
TIMING_FORMAT = "%d: %d &micro;s - %d &micro;s"
REPORT_CELLS = [
    "sender_key",
    "sender_text",
    "sender_timing",
    "listener_text",
    "listener_timing",
]

LATENCY_PERCENTILES = (50, 95, 99)


def _is_listener() -> Column:
    return col("thread_no") == LISTENER_THREAD


def _is_call_start() -> Column:
    return ~_is_listener() & (col("log_text") == CALL_STARTED)


def add_event_timings(log: DataFrame) -> DataFrame:
    """Deduplicate events, then add timings and sequence numbers per run and sender/listener side."""
    events = log.select("event_id", "run_id", "thread_no", "logged_at").distinct()
    logged_at = col("logged_at")
    listener_count = col("heard_so_far")
    scanned = SlicedRows.of(events, ["run_id"], ["logged_at", "event_id"]).scan(
        running={"seq_no": lit(1), "heard_so_far": _is_listener().cast("int")},
        previous={"previous_at": logged_at},
        first={"started_at": logged_at},
    )
    return scanned.rows.withColumns(
        {
            "side_no": when(_is_listener(), listener_count).otherwise(
                col("seq_no") - listener_count
            ),
            "since_previous_us": micros_between(
                coalesce("previous_at", logged_at), logged_at
            ),
            "since_start_us": micros_between("started_at", logged_at),
        }
    )


def reconstruct_calls(log: DataFrame, is_call_end: Column) -> DataFrame:
    """Return one row per call, matched to the first ``is_call_end`` event at or after its start.

    Only ``min`` aggregates are used, so the input does not need to be deduplicated.
    """
    call_keys = ["run_id", "thread_no"]
    first_start = F.min(struct("logged_at", "event_id", "category")).alias("start")
    starts = aggregate_by(log.where(_is_call_start()), call_keys, first_start).select(
        *call_keys, col("start.logged_at").alias("started_at"), "start.category"
    )
    ends = log.where(~_is_listener() & is_call_end).select(
        *call_keys,
        struct("logged_at", "event_id", _status_code().alias("status_code")).alias(
            "end"
        ),
    )
    # Use an inner join: Spark cannot split skewed partitions on the nullable side of an outer join.
    valid_ends = ends.join(starts, call_keys).where(
        col("end.logged_at") >= col("started_at")
    )
    first_ends = aggregate_by(valid_ends, call_keys, F.min("end").alias("end"))
    return starts.join(first_ends, call_keys, "left").select(
        *starts.columns,
        "end.status_code",
        micros_between("started_at", "end.logged_at").alias("latency_us"),
    )


def _status_code() -> Column:
    return regexp_extract("log_text", f"^{RESPONSE_PREFIX}([0-9]{{3}})", 1).try_cast(
        "int"
    )


def log_event_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's sequence number and the time since its run's previous and first events."""
    return add_event_timings(read_table(spark, data_dir, "hub_log")).select(
        "event_id",
        "run_id",
        "thread_no",
        "seq_no",
        "since_previous_us",
        "since_start_us",
    )


def align_sender_listener_events(log: DataFrame) -> DataFrame:
    """Pair each run's n-th sender event with its n-th listener event, escaping the text for HTML.

    Log text may be a long stack trace, so it is joined back by id after the events are numbered.
    """
    texts = log.select("event_id", "log_text").dropDuplicates(["event_id"])
    events = (
        add_event_timings(log)
        .join(texts, "event_id")
        .select(
            "run_id",
            col("side_no").alias("row_no"),
            when(_is_listener(), "listener").otherwise("sender").alias("side"),
            concat(lit("Thread:"), col("thread_no").cast("string")).alias("key"),
            escape_html("log_text").alias("text"),
            format_string(
                TIMING_FORMAT, "seq_no", "since_previous_us", "since_start_us"
            ).alias("timing"),
        )
    )

    def pivot_cell(name: str) -> Column:
        side, field = name.split("_")
        return coalesce(F.max(when(col("side") == side, col(field))), lit("")).alias(
            name
        )

    return events.groupBy("run_id", "row_no").agg(*map(pivot_cell, REPORT_CELLS))


def hub_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's sender and listener events side by side, one HTML table row per line."""
    report = materialize(
        align_sender_listener_events(read_table(spark, data_dir, "hub_log"))
    )
    row_format = (
        '<tr data-run="%d" data-row="%d">' + "<td>%s</td>" * len(REPORT_CELLS) + "</tr>"
    )
    row_html = format_string(row_format, "run_id", "row_no", *REPORT_CELLS)
    (
        report.orderBy("run_id", "row_no")
        .select(replace_all(row_html, {"\r": "&#13;", "\n": "&#10;"}))
        .write.mode("overwrite")
        .text((output_folder(spark, output_dir) / "report").path)
    )
    return report


def hub_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every call with its outcome (ok, refused, error or unanswered) and latency."""
    is_call_end = _status_code().isNotNull() | col("log_text").startswith(ERROR_PREFIX)
    outcome = (
        when(isnull("latency_us"), "unanswered")
        .when(isnull("status_code"), "error")
        .when(col("status_code").between(200, 299), "ok")
        .otherwise("refused")
    )
    return reconstruct_calls(
        read_table(spark, data_dir, "hub_log"), is_call_end
    ).select(
        "run_id",
        "thread_no",
        "started_at",
        outcome.alias("outcome"),
        "status_code",
        "latency_us",
    )


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency per call category and day."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES]
    estimates = percentile_approx("latency_us", quantiles, accuracy=10_000)
    log = read_table(spark, data_dir, "hub_log")
    return (
        reconstruct_calls(log, col("log_text").startswith(RESPONSE_PREFIX))
        .dropna(subset="latency_us")
        .groupBy("category", col("started_at").cast("date").alias("call_day"))
        .agg(
            count("*").alias("call_count"),
            *(
                estimates[i].alias(f"p{p}_us")
                for i, p in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )


def run_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's counts of messages accepted by the hub and received by the listener."""
    text = col("log_text")
    is_publish = col("category") == PUBLISH_CATEGORY
    step = (
        when(_is_listener(), when(text.rlike("(?i)rtw"), "heard"))
        .when(is_publish & (text == CALL_STARTED), "sent")
        .when(is_publish & text.startswith(f"{RESPONSE_PREFIX}2"), "accepted")
    )
    # Deduplicate calls by thread and received messages by event.
    dedup_key = when(_is_listener(), col("event_id")).otherwise(col("thread_no"))
    sent_at, accepted_at, received_at = (
        when(col("step") == name, col("at")) for name in ("sent", "accepted", "heard")
    )
    return (
        read_table(spark, data_dir, "hub_log")
        .select("run_id", step.alias("step"), dedup_key.alias("unit"), "logged_at")
        .dropna(subset="step")
        .groupBy("run_id", "step", "unit")
        .agg(F.min("logged_at").alias("at"))
        .groupBy("run_id")
        .agg(
            count(sent_at).alias("sent_count"),
            count(accepted_at).alias("accepted_count"),
            count(received_at).alias("heard_count"),
            (count(accepted_at) - count(received_at)).alias("missing_count"),
            micros_between(F.min(sent_at), F.min(received_at)).alias(
                "first_delivery_us"
            ),
            micros_between(F.min(sent_at), F.max(received_at)).alias(
                "last_delivery_us"
            ),
        )
        .where(col("sent_count") > 0)
    )


def heard_payload_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload entries received by each run's listener, with mojibake fixed.

    This shows what the hub actually delivered, for comparison with what was sent.
    """
    received = (
        read_table(spark, data_dir, "hub_log")
        .where(_is_listener() & col("log_text").contains("{"))
        .select("run_id", "event_id", col("log_text").alias("body"))
    )
    return (
        envelopes.with_entries(envelopes.parse_json_envelopes(received))
        .select("run_id", "event_id", "topic", inline("entries"))
        .select("run_id", "event_id", "topic", "key", fix_mojibake("text"))
        .toDF("run_id", "event_id", "topic", "payload_key", "payload_text")
        .distinct()
    )
