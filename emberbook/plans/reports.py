"""Listings and management reports on buildings and their equipment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    nullif,
    row_number,
    rtrim,
    sort_array,
    translate,
    trim,
    when,
    zeroifnull,
)

from emberbook.functions.dates import date_literal, parse_known_date
from emberbook.functions.text import normalise_for_search, strip
from emberbook.operators.ordering import SlicedRows
from emberbook.operators.sampling import stratified_sample
from emberbook.plans.register import (
    DEFECTIVE_STATES,
    EXTINGUISHER,
    TABLE_KEYS,
    Register,
)
from emberbook.sources.tables import read_table
from emberbook.workspace import output_folder, store

DEFAULT_REPORT_DATE = date(2024, 4, 1)
DUE_SOON_WINDOW = timedelta(days=29)


def asset_attribute_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every attribute with its building, site and type, decoding coded values.

    Output is sorted by label, then ``value_id``, so a frequent label is split across files.
    """
    listing = (
        Register.in_folder(spark, data_dir)
        .values(with_code_text=True)
        .withColumn("shown_value", coalesce("code_text", "value_text"))
        .select(
            "value_id",
            "asset_id",
            *TABLE_KEYS,
            "label",
            "shown_value",
            "code",
            "code_text",
        )
        .orderBy(asc_nulls_first("label"), "value_id")
    )
    return store(listing, output_folder(spark, output_dir) / "attributes")


def norwegian_sort_key(column: str) -> Column:
    """Return a case-insensitive sort key for an alphabet ending z, æ, ø, å."""
    return translate(normalise_for_search(column), "æøå", "åæø")


def sorted_building_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buildings sorted by municipality and name (Norwegian collation), numbered from 1."""
    text_columns = ["municipality", "building_name"]
    sort_keys = {f"{name}_key": norwegian_sort_key(name) for name in text_columns}
    buildings = (
        read_table(spark, data_dir, "building")
        .select("building_id", *(rtrim(name).alias(name) for name in text_columns))
        .withColumns(sort_keys)
    )
    directory = (
        SlicedRows.of(buildings, [], [*sort_keys, "building_id"])
        .scan(running={"sort_position": lit(1)})
        .rows.select("building_id", "sort_position", *text_columns)
        .orderBy("sort_position")
    )
    return store(directory, output_folder(spark, output_dir) / "directory")


def overdue_checks_by_site(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count each site's assets that are overdue, due within 30 days, or missing a due date."""
    due_date = col("next_check")
    as_of_date = date_literal(report_date)
    is_overdue = due_date < as_of_date
    return (
        Register.in_folder(spark, data_dir)
        .assets_with({"next_check": parse_known_date(strip("value_text"))})
        .groupBy("site_id", "site_name")
        .agg(
            count("*").alias("asset_count"),
            count_if(is_overdue).alias("overdue_count"),
            count_if(
                due_date.between(as_of_date, as_of_date + DUE_SOON_WINDOW.days)
            ).alias("due_soon_count"),
            count_if(due_date.isNull()).alias("undated_count"),
            count_distinct(when(is_overdue, col("building_id"))).alias(
                "overdue_buildings"
            ),
            F.min(when(is_overdue, due_date)).alias("oldest_due"),
        )
    )


def equipment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets and equipped buildings by tenant, municipality and type, with subtotals.

    ``detail_level`` is the number of grouping columns; it distinguishes subtotals from null keys.
    """
    register = Register.in_folder(spark, data_dir)
    dimensions = ["tenant_id", "municipality", "type_code"]
    buildings = register.table("building").select(
        col("building_id").alias("existing_building"),
        normalise_for_search("municipality").alias("municipality"),
    )
    return (
        register.assets.groupBy("building_id", "tenant_id", "type_code")
        .count()
        .join(buildings, col("building_id") == col("existing_building"), "left")
        .rollup(dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("count").alias("asset_count"),
            count_distinct("existing_building").alias("building_count"),
        )
        .select("detail_level", *dimensions, "asset_count", "building_count")
    )


def buildings_without_extinguisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """List special fire risk buildings with no registered extinguisher, and their other assets."""
    register = Register.in_folder(spark, data_dir)
    at_risk_buildings = register.table("building").where(
        trim("special_fire_risk") == "1"
    )
    equipment = (
        register.assets.groupBy("building_id", "type_code")
        .count()
        .groupBy("building_id")
        .agg(F.sum("count").alias("assets"), collect_list("type_code").alias("types"))
    )
    return (
        at_risk_buildings.join(equipment, "building_id", "left")
        .withColumn("other_types", sort_array(coalesce("types", array())))
        .where(~array_contains("other_types", EXTINGUISHER))
        .join(register.site_names, "site_id", "left")
        .select(
            "building_id",
            rtrim("building_name").alias("building_name"),
            "site_name",
            zeroifnull("assets").alias("other_assets"),
            "other_types",
        )
    )


def top_buildings_by_defects(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each tenant's top buildings by number of assets that currently need service."""
    state = nullif(strip("value_text"), lit(""))
    is_defective = col("service_state")
    # Spark applies the rank limit before the shuffle, so each tenant's window stays small.
    rank_window = Window.partitionBy("tenant_id").orderBy(
        desc("defect_count"), "building_id"
    )
    return (
        Register.in_folder(spark, data_dir)
        .assets_with({"service_state": state.isin(*DEFECTIVE_STATES)})
        .where(is_defective.isNotNull())
        .groupBy("tenant_id", "building_id", "building_name")
        .agg(
            count("*").alias("assessed_count"),
            count_if(is_defective).alias("defect_count"),
        )
        .where(col("defect_count") > 0)
        .select(
            "tenant_id",
            row_number().over(rank_window).alias("rank_no"),
            "building_id",
            "building_name",
            "assessed_count",
            "defect_count",
            (col("defect_count") / col("assessed_count")).alias("defect_share"),
        )
        .where(col("rank_no") <= top)
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of assets for spot checks, stratified by tenant and type."""
    strata = ["tenant_id", "type_code"]
    assets = Register.in_folder(spark, data_dir).assets.select(*strata, "asset_id")
    sampled_assets = stratified_sample(assets, strata, "asset_id", one_in, seed)
    return sampled_assets.select(*strata, "draw_no", "stratum_size", "asset_id")
