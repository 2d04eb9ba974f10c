"""Incrementally update the timesheet table as API pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, struct, when

from emberbook.operators import timesheets
from emberbook.operators.timesheets import DETAILS, FETCH
from emberbook.plans.timesheets import DETAILS_SCHEMA
from emberbook.sources.files import Location
from emberbook.sources.month_table import MONTH, MonthTable, by_month
from emberbook.sources.sinks import BatchOutput, read_output
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, run_flows, write_all
from emberbook.workspace import cached, output_folder

TABLE_SCHEMA = (
    f"work_month string, entry_id bigint, {DETAILS_SCHEMA}, fetched_at timestamp_ntz"
)
LANDED_SCHEMA = f"{TABLE_SCHEMA}, page_id bigint, entry_no int"
FETCH_SCHEMA = (
    "work_month string, fetched_at timestamp_ntz, readable boolean, batch int"
)


def current_table(output: Location) -> MonthTable:
    return MonthTable(output / "timesheet", TABLE_SCHEMA)


def changed_months(fetches_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the months a batch may change, each with its latest complete ``fetched_at``, if any.

    A month changes when a different fetch becomes its latest complete one, or when that fetch
    receives new pages. Pages of a superseded or incomplete fetch otherwise have no effect.
    """
    is_new = col("batch") == batch_id
    fetched_at = col("fetched_at")
    return (
        fetches_df.groupBy(FETCH)
        .agg(
            bool_and("readable").alias("complete"),
            bool_and(when(~is_new, col("readable"))).alias("was_complete"),
            bool_or(is_new).alias("grew"),
        )
        .groupBy(MONTH)
        .agg(
            F.max(when(col("complete"), struct(fetched_at, "grew"))).alias("shown"),
            F.max(when(col("was_complete"), fetched_at)).alias("shown_before"),
        )
        .where("shown.grew OR shown.fetched_at IS DISTINCT FROM shown_before")
        .select(MONTH, "shown.fetched_at")
    )


def reload_flow(pages_df: DataFrame, output: Location) -> Flow:
    """Build a flow that overwrites each changed month with its latest complete fetch.

    Entries from all fetches are retained in ``landed/`` because a late malformed page can
    invalidate a month's current fetch, in which case the month falls back to an earlier one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            entries_df = batch_df.where(timesheets.is_row())
            entries_df = entries_df.select(
                *FETCH, "page_id", "entry_no", "entry_id", *DETAILS
            )
            sinks = [
                BatchOutput("landed", entries_df, [MONTH]),
                BatchOutput("fetches", batch_df.select(*FETCH, "readable").distinct()),
                BatchOutput("quarantine", timesheets.problems(batch_df)),
            ]
            write_all(sinks, output, batch_id)

        fetches_df = read_output(output / "fetches", FETCH_SCHEMA)
        months, latest_fetches = by_month(changed_months(fetches_df, batch_id))
        if months:
            landed_df = read_output(output / "landed", LANDED_SCHEMA)
            current_table(output).replace(
                months, timesheets.fetch_rows(landed_df, latest_fetches)
            )

    return Flow("timesheet_reloads", timesheets.flatten(pages_df), process_batch)


def stream_timesheet_reloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each month of the timesheet table to its latest complete fetch as pages arrive."""
    output = output_folder(spark, output_dir)
    pages_df = stream_table(spark, data_dir, "timesheet_page")
    run_flows(output, poll_seconds, reload_flow(pages_df, output))
    return current_table(output).read()
