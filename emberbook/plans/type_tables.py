"""One wide, decoded table per equipment type, rebuilt from the register's attribute rows."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    lit,
    trim,
    when,
    zeroifnull,
)

from emberbook.functions.columns import collection_literal
from emberbook.functions.dates import timestamp_literal
from emberbook.functions.text import render_text, strip
from emberbook.operators.pivot import (
    TEXT_SUFFIX,
    PivotLayout,
    SparsePivot,
    coded_value,
    explode_cells,
)
from emberbook.plans.register import PARTITION_KEY_COLUMN, TABLE_KEYS, Register
from emberbook.session import local_table
from emberbook.sources.lease import exclusive_run
from emberbook.sources.wide_tables import TYPE_TABLE_PREFIX, TypeTableStore, WideTable
from emberbook.workspace import output_folder, scratch_folder

FIXED_COLUMNS = ["loaded_at", *TABLE_KEYS]
DEFAULT_LOAD_TIME = datetime(2024, 4, 1, 3)
MIN_STAGED_BYTES_PER_FILE = 1 << 20

log = logging.getLogger(__name__)


def column_name_by_tag() -> Column:
    """Name columns by tag, so tenant-defined fields with the same tag share a column."""
    return col("tag")


def column_name_by_label_and_id() -> Column:
    """Name columns by label and field ID (e.g. ``Remarks_9007``), giving one column per field."""
    return concat("label", lit("_"), col("field_id").cast("string"))


def table_name(type_code: Column) -> Column:
    return concat(lit(TYPE_TABLE_PREFIX), type_code)


def layouts_by_type(register: Register, column_name: Column) -> dict[str, PivotLayout]:
    """Derive each type's pivot layout from the field catalogue."""
    columns_by_type: dict[str, dict[str, bool]] = defaultdict(dict)
    for type_code, name, is_coded in register.catalogue(
        "type_code", column_name, "is_coded"
    ):
        type_columns = columns_by_type[type_code]
        if name is not None:
            type_columns[name] = is_coded or type_columns.get(name, False)
    return {
        type_code: PivotLayout.of(
            columns, FIXED_COLUMNS, [name for name in columns if columns[name]]
        )
        for type_code, columns in columns_by_type.items()
        if type_code is not None
    }


def refresh(
    register: Register, store: TypeTableStore, loaded_at: datetime, column_name: Column
) -> bool:
    """Publish a new set of type tables. Return ``False`` immediately if another refresh is active.

    The register is joined and aggregated once, then staged with one partition per type. Each
    table is a projection of its partition, with the number of write tasks scaled to its size.
    """
    spark = store.folder.spark
    with exclusive_run(store.leases) as lease_acquired, scratch_folder(
        spark
    ) as staging:
        if not lease_acquired:
            log.warning(
                "Skipping the refresh of %s: another is active", store.folder.path
            )
            return False

        layouts = layouts_by_type(register, column_name)
        pivot = SparsePivot(
            name for layout in layouts.values() for name in layout.value_columns
        )
        partition_ids = {type_code: index for index, type_code in enumerate(layouts)}
        staging_df = _rendered_groups(register, pivot, column_name).select(
            collection_literal(partition_ids, "map<string, int>")[
                col("type_code")
            ].alias("part"),
            timestamp_literal(loaded_at).alias("loaded_at"),
            *(render_text(key).alias(key) for key in TABLE_KEYS),
            "cells",
        )
        staging_df.write.partitionBy("part").parquet(staging.path)
        staged_partitions = {child.name for child in staging.children()}
        schema = staging_df.drop("part").schema

        def build_table(type_code: str) -> WideTable:
            layout = layouts[type_code]
            partition_dir = staging / f"part={partition_ids[type_code]}"
            # Every task staged a file for this type; coalesce to avoid small files for rare types.
            num_tasks = 1 + partition_dir.size() // MIN_STAGED_BYTES_PER_FILE
            groups = (
                spark.read.schema(schema)
                .parquet(partition_dir.path)
                .coalesce(num_tasks)
            )
            wide_df = pivot.spread(groups, layout, null_as_empty=True)
            return WideTable(TYPE_TABLE_PREFIX + type_code, layout, wide_df)

        non_empty_types = [
            code
            for code, index in partition_ids.items()
            if f"part={index}" in staged_partitions
        ]
        store.publish(partial(build_table, code) for code in non_empty_types)
        return True


def _rendered_groups(
    register: Register, pivot: SparsePivot, column_name: Column
) -> DataFrame:
    aggregate_cells = partial(
        pivot.gather,
        label=column_name,
        value=coded_value(col("value_text"), col("code_text")),
        finish=lambda cell: coded_value(strip(cell["value"]), strip(cell["text"])),
        partition_by=PARTITION_KEY_COLUMN,
    )
    return register.reduce_values(TABLE_KEYS, aggregate_cells, with_code_text=True)


def union_type_tables(
    tables: Sequence[WideTable],
    select_columns: Callable[[WideTable], Sequence[Column | str]],
    spark: SparkSession,
) -> DataFrame:
    """Union all type tables, projecting ``table_name`` and the selected columns."""
    if not tables:
        schema = ", ".join(
            ["loaded_at timestamp_ntz", *(f"{key} string" for key in TABLE_KEYS)]
        )
        tables = [
            WideTable(
                TYPE_TABLE_PREFIX, PivotLayout({}, {}), local_table(spark, schema)
            )
        ]
    dfs = (
        t.rows.select(lit(t.name).alias("table_name"), *select_columns(t))
        for t in tables
    )
    return reduce(DataFrame.union, dfs)


def read_stored_cells(store: TypeTableStore) -> DataFrame:
    """Unpivot stored tables to one row per source row and ``label``, with value and code text."""

    def select_columns(table: WideTable) -> list[Column | str]:
        return [*FIXED_COLUMNS, *table.layout.cell_lists()]

    df = union_type_tables(store.tables(), select_columns, store.folder.spark)
    return df.select("table_name", *FIXED_COLUMNS, explode_cells())


def count_table_rows(store: TypeTableStore) -> DataFrame:
    """Return the ``row_count`` of each non-empty stored table."""
    df = union_type_tables(store.tables(), lambda _: [], store.folder.spark)
    return df.groupBy("table_name").agg(count("*").alias("row_count"))


def refresh_type_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Rebuild one wide table per equipment type, with a column per tag.

    Assets are aggregated to one row per type and building, taking the maximum string per cell.
    A coded tag gets a second column with the decoded text. Returns the stored cells.
    """
    store = TypeTableStore(output_folder(spark, output_dir))
    refresh(Register.in_folder(spark, data_dir), store, loaded_at, column_name_by_tag())
    return read_stored_cells(store).withColumnRenamed("label", "tag")


def refresh_numbered_type_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Rebuild the type tables with a column per field, so duplicate labels are not merged."""
    store = TypeTableStore(output_folder(spark, output_dir))
    refresh(
        Register.in_folder(spark, data_dir),
        store,
        loaded_at,
        column_name_by_label_and_id(),
    )
    return (
        read_stored_cells(store)
        .withColumnRenamed("label", "column_name")
        .drop("loaded_at")
    )


def open_store(
    spark: SparkSession, register: Register, tables_dir: str | None
) -> TypeTableStore:
    """Open the type tables in ``tables_dir``, or build a temporary set if it is ``None``."""
    store = TypeTableStore(output_folder(spark, tables_dir))
    if tables_dir is None:
        refresh(register, store, DEFAULT_LOAD_TIME, column_name_by_tag())
    return store


def installed_type_catalog(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List each distinct type code and description that has a stored table, with its row count."""
    register = Register.in_folder(spark, data_dir)
    row_counts = count_table_rows(open_store(spark, register, tables_dir))
    return (
        register.table("asset_type")
        .select(*(trim(name).alias(name) for name in ("type_code", "type_text")))
        .distinct()
        .join(row_counts, table_name(col("type_code")) == col("table_name"))
    )


def type_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each type table's schema, with source field and value counts per column."""
    register = Register.in_folder(spark, data_dir)
    value_counts = register.table("field_value").groupBy("field_id").count()
    roles = when(bool_or("is_coded"), lit(["code", "text"])).otherwise(lit(["plain"]))
    suffix = when(col("column_role") == "text", TEXT_SUFFIX).otherwise("")
    return (
        register.fields.dropna(subset=["type_code", "tag"])
        .join(value_counts, "field_id", "left")
        .groupBy(table_name(col("type_code")).alias("table_name"), "tag")
        .agg(
            roles.alias("roles"),
            count("*").cast("int").alias("field_count"),
            F.sum(zeroifnull("count")).alias("value_count"),
        )
        .withColumn("column_role", explode("roles"))
        .withColumn("column_name", concat("tag", suffix))
        .select(
            "table_name",
            "tag",
            "column_role",
            "column_name",
            "field_count",
            "value_count",
        )
    )
