"""Incremental updates to register tables between nightly rebuilds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from emberbook.functions.text import folder_name, strip, unpack_code
from emberbook.operators.grouping import aggregate_by
from emberbook.plans import inspections
from emberbook.plans.register import TABLE_KEYS, Register
from emberbook.plans.type_tables import table_name
from emberbook.sources.files import Location
from emberbook.sources.keyed_table import KeyedTable
from emberbook.sources.sinks import BatchOutput
from emberbook.sources.tables import stream_table
from emberbook.streaming.runner import Flow, run_flows
from emberbook.workspace import materialize, output_folder, scratch_tables

INSPECTION_SCHEMA = """
    asset_id bigint, message_id bigint, sent_at timestamp_ntz, state_code string,
    report_count bigint, building_name string, site_name string"""
CELL_KEYS = [*TABLE_KEYS, "tag"]
CELL_SCHEMA = """
    building_name string, building_ref string, site_name string, site_ref string,
    type_code string, type_text string, tag string, cell string, code_text string,
    value_count bigint, table_folder string"""


def inspection_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "latest_inspections", INSPECTION_SCHEMA, ["asset_id"])


def cell_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "cells", CELL_SCHEMA, CELL_KEYS, ["table_folder"])


def inspection_flow(raw_df: DataFrame, register: Register, output: Location) -> Flow:
    """Merge each asset's latest report into the table and quarantine invalid reports.

    Reports are aggregated to one row per asset before the register join to avoid skew from
    frequently reported assets. The table is the only state.
    """
    table = inspection_table(output)
    # Materialize once to avoid recomputing these joins in every micro-batch.
    assets_df = materialize(
        register.assets.join(register.building_names, "building_id", "left")
        .join(register.site_names, "site_id", "left")
        .select("asset_id", "building_name", "site_name")
    )
    state_code = unpack_code(strip(col("members")["service_state"]))[0]
    reports = (
        inspections.parse_inspections(raw_df)
        .withColumn("state_code", state_code)
        .drop("members")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(output.spark) as stage:
            batch_df = stage(batch_df.withColumn("report_count", lit(1)))
            valid_df = batch_df.dropna(subset=["sent_at", "asset_id"])
            matched_df = stage(
                _merge_latest_reports(valid_df).join(assets_df, "asset_id")
            )
            quarantine_output = BatchOutput(
                "quarantine", inspections.find_invalid_inspections(batch_df, matched_df)
            )
            quarantine_output.write(output, batch_id)
            table.merge(
                matched_df,
                partial(_merge_latest_reports, more=assets_df.columns[1:]),
                batch_id,
            )

    return Flow("latest_inspections", reports, process_batch)


def _merge_latest_reports(reports: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    latest = F.max(struct("sent_at", "message_id", "state_code", *more)).alias("latest")
    merged_df = reports.groupBy("asset_id").agg(
        latest, F.sum("report_count").alias("report_count")
    )
    return merged_df.select("asset_id", "latest.*", "report_count")


def stream_latest_inspection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each asset's latest inspection by event time, regardless of arrival order."""
    output = output_folder(spark, output_dir)
    raw_df = stream_table(spark, data_dir, "hub_message")
    register = Register.in_folder(spark, data_dir)
    run_flows(output, poll_seconds, inspection_flow(raw_df, register, output))
    return inspection_table(output).read()


def cell_flow(values_df: DataFrame, register: Register, output: Location) -> Flow:
    """Update the maximum value and value count of each type-table cell from each micro-batch.

    The table is the only state. The joins run as batch queries so that Spark can split skewed
    asset keys across tasks, which it cannot do upstream of a streaming aggregation.
    """
    register, table = register.with_stored_assets(), cell_table(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = (
            register.values(with_code_text=True, rows=batch_df)
            .dropna(subset=["tag", "value_text"])
            .withColumns(
                {"cell": col("value_text"), "value_count": lit(1).cast("bigint")}
            )
        )
        table.merge(cells, _aggregate_cells, batch_id)

    return Flow("cells", values_df, process_batch)


def _aggregate_cells(cells: DataFrame) -> DataFrame:
    aggregated_df = aggregate_by(
        cells,
        CELL_KEYS,
        F.max(struct("cell", "code_text")).alias("greatest"),
        F.sum("value_count").alias("value_count"),
    )
    folder = folder_name(table_name(col("type_code")))
    return aggregated_df.select(
        *CELL_KEYS, "greatest.*", "value_count", folder.alias("table_folder")
    )


def stream_type_table_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update type-table cells, partitioned by type, as attribute rows arrive."""
    output = output_folder(spark, output_dir)
    values_df = stream_table(spark, data_dir, "field_value")
    run_flows(
        output,
        poll_seconds,
        cell_flow(values_df, Register.in_folder(spark, data_dir), output),
    )
    return cell_table(output).read().drop("table_folder")
