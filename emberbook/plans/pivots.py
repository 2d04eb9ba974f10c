"""Reports that pivot the register's attribute rows into columns."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from emberbook.functions.dates import parse_known_date
from emberbook.functions.text import REPORT_SEPARATOR, is_not_blank, pack_code, strip
from emberbook.operators.filters import Filter, search
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.pivot import (
    PivotLayout,
    SparsePivot,
    coded_value,
    pivot_columns,
)
from emberbook.plans.register import EXTINGUISHER, SEARCH_KEYS, TABLE_KEYS, Register
from emberbook.sources.files import Location
from emberbook.workspace import output_folder, store

# Suffix for columns that hold a code and its text packed in the exchange format.
PACKED_SUFFIX = "_extracolumn"

SELECTED_FILTERS = (Filter(1, "building_name", "like", ["st"]),)
SELECTED_LABELS = {
    "Room no.": "room_no",
    "Location": "location",
    "Flow l/min": "flow",
    "Hose Ø [mm]": "hose_diameter",
}


def non_blank_label() -> Column:
    return when(is_not_blank("label"), col("label"))


def pivot_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels available to pivot requests, with their asset types and value counts.

    Requested labels must match exactly; misspelled labels are silently ignored.
    ``value_count`` counts all stored non-blank values, linked or not.
    """
    register = Register.in_folder(spark, data_dir)
    non_blank_values = register.table("field_value").where(is_not_blank("value_text"))
    return (
        register.fields.where(is_not_blank("label"))
        .join(non_blank_values.groupBy("field_id").count(), "field_id", "left")
        .groupBy("label")
        .agg(
            sort_array(collect_set("type_code")).alias("type_codes"),
            bool_or("is_coded").alias("is_coded"),
            count("*").alias("field_count"),
            F.sum(zeroifnull("count")).alias("value_count"),
        )
    )


def pivot_fixed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location, size and nozzle (with its code text) per building and type."""
    label = col("label")
    is_coded = col("is_coded")
    value = col("value_text")
    is_nozzle = is_coded & (label == "Nozzle")
    uncoded_columns = {"Location": "location", "Size": "size"}
    register = Register.in_folder(spark, data_dir)
    # Nozzle fields may use different code lists, so decode the max code from each list.
    assets = register.per_asset(
        *pivot_columns(when(~is_coded, label), value, uncoded_columns),
        F.max(when(is_nozzle, value)).alias("value_text"),
        by=[when(is_nozzle, col("code_type")).alias("code_type")],
    )
    nozzle = F.max(coded_value(value, col("code_text")))
    return aggregate_by(
        register.decode(assets),
        TABLE_KEYS,
        *(F.max(name).alias(name) for name in uncoded_columns.values()),
        pack_code(nozzle["value"], nozzle["text"], REPORT_SEPARATOR).alias("nozzle"),
    )


def pivot_selected_fields(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = SELECTED_FILTERS,
    template: str = "1",
    labels: Mapping[str, str] = SELECTED_LABELS,
) -> DataFrame:
    """Filter the attribute rows, then pivot the selected labels into the given column names.

    A label missing from the catalogue produces an empty column, and a group with none of the
    labels still produces a row.
    """
    register = Register.in_folder(spark, data_dir)
    cell_columns = {label: f"_cell_{index}" for index, label in enumerate(labels)}
    # Pre-aggregate per asset, also grouping by the filtered columns so the filters still apply.
    filter_columns = {spec.field for spec in filters}.intersection(
        register.field_values().columns
    )
    assets = register.per_asset(
        count("*").alias("_values"),
        *pivot_columns(col("label"), col("value_text"), cell_columns),
        by=sorted(filter_columns.difference(register.assets.columns)),
    )
    max_exprs = (
        F.max(cell_columns[label]).alias(name) for label, name in labels.items()
    )
    return aggregate_by(search(assets, filters, template), SEARCH_KEYS, *max_exprs)


def pivot_all_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the whole register as one table with a column for every label in the catalogue.

    Returns the written table's populated cells.
    """
    register = Register.in_folder(spark, data_dir)
    labels = register.column_names(non_blank_label())
    pivot = SparsePivot(labels)
    layout = PivotLayout.of(labels, SEARCH_KEYS)
    aggregate_cells = partial(pivot.gather, label=col("label"), value=col("value_text"))
    groups = register.reduce_values(SEARCH_KEYS, aggregate_cells)
    ordered = groups.orderBy("building_name", "type_text", "site_name", "type_code")
    folder = output_folder(spark, output_dir) / "all_labels"
    cells = _write_and_list_cells(
        pivot.spread(ordered, layout), layout, SEARCH_KEYS, folder
    )
    return cells.withColumn("column_count", lit(len(layout.value_columns)))


def pivot_coded_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all types as one table pivoted by tag, with coded cells packed as ``code@@@@text``.

    Returns the written table's populated cells.
    """
    register = Register.in_folder(spark, data_dir)
    is_coded = col("is_coded")
    column_name = concat("tag", when(is_coded, PACKED_SUFFIX).otherwise(""))
    names = register.column_names(column_name)
    pivot = SparsePivot(names)
    layout = PivotLayout.of(names, TABLE_KEYS)

    # Pack after taking the max; otherwise "A@@@@" would compare greater than "A1@@@@".
    def pack_cell(cell: Column) -> Column:
        packed = pack_code(cell["value"], cell["text"])
        return when(cell["text"].isNull(), cell["value"]).otherwise(packed)

    value = coded_value(
        col("value_text"), when(is_coded, coalesce("code_text", lit("")))
    )
    aggregate_cells = partial(
        pivot.gather, label=column_name, value=value, finish=pack_cell
    )
    groups = register.reduce_values(TABLE_KEYS, aggregate_cells, with_code_text=True)
    # Sort by the other keys too, so the most common type is split across tasks to avoid skew.
    ordered = groups.orderBy("type_code", *TABLE_KEYS)
    folder = output_folder(spark, output_dir) / "coded_fields"
    cells = _write_and_list_cells(
        pivot.spread(ordered, layout), layout, TABLE_KEYS, folder
    )
    return cells.withColumnRenamed("label", "column_name")


def _write_and_list_cells(
    wide_df: DataFrame, layout: PivotLayout, keys: Sequence[str], folder: Location
) -> DataFrame:
    """Write a table and return its populated cells.

    The label-to-column mapping is saved alongside it because colliding columns are renamed.
    """
    stored_df = store(wide_df, folder)
    (folder / "_columns.json").write_whole(json.dumps(layout.value_columns))
    return layout.filled_cells(stored_df, keys)


def pivot_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table with one row per extinguisher, using the latest value for each tag.

    If the latest value is blank or an invalid date, the cell is empty; there is no fallback to
    an older value.
    """
    register = Register.in_folder(spark, data_dir)
    text = strip("value_text")
    coded_tags = ("agent", "service_state")
    date_tags = ("produced", "last_check", "next_check")
    exprs_by_tag = {
        **dict.fromkeys(("location", "maker"), text),
        **dict.fromkeys(coded_tags, struct("code_type", "value_text")),
        **dict.fromkeys(date_tags, parse_known_date(text)),
    }
    assets = register.assets_with(exprs_by_tag, EXTINGUISHER)
    columns = ["asset_id", "building_id", "tenant_id", "location", "maker"]
    for tag in coded_tags:
        assets = (
            register.decode(assets.select("*", f"{tag}.*"))
            .withColumns({tag: text, f"{tag}_text": col("code_text")})
            .drop("code_type", "value_text", "code", "code_text")
        )
        columns += [tag, f"{tag}_text"]
    return assets.select(*columns, *date_tags)
