"""Cleaning and standardisation of the register's free-text columns."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, rtrim, when

from emberbook.functions.text import count_mojibake, parse_int, fix_mojibake
from emberbook.operators.locations import with_location_parts
from emberbook.plans.register import Register
from emberbook.sources.files import Location
from emberbook.sources.tables import read_table
from emberbook.workspace import output_folder, run_concurrently, store

FREE_TEXT_COLUMNS = {
    "site": ["site_name"],
    "building": ["building_name", "street"],
    "person": ["first_name", "last_name"],
    "field_value": ["value_text"],
}


def _has_mojibake(column: str) -> Column:
    return col(column).contains("Ã") & (count_mojibake(column) > 0)


def repair_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fix mojibake in ``columns``. Unaffected values are unchanged, including their whitespace."""
    return df.withColumns(
        {
            name: when(_has_mojibake(name), fix_mojibake(name)).otherwise(col(name))
            for name in columns
        }
    )


def list_repairs(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Return one row for each cell that ``repair_cells`` changes."""
    return (
        df.unpivot(id_column, list(columns), "column_name", "text")
        .where(_has_mojibake("text"))
        .select(
            "column_name",
            col(id_column).alias("row_id"),
            fix_mojibake("text").alias("repaired_text"),
            count_mojibake("text").alias("repair_count"),
        )
    )


def repair_register_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the register tables with Norwegian mojibake fixed, and return the changes."""
    output = output_folder(spark, output_dir)
    if output.qualified() == Location(spark, data_dir).qualified():
        raise ValueError(
            "The copies would replace the tables being read; name another output_dir"
        )
    write_tasks, reports = [], []
    for name, columns in FREE_TEXT_COLUMNS.items():
        df = read_table(spark, data_dir, name)
        write_tasks.append(
            partial(store, repair_cells(df, columns), output / f"{name}.parquet")
        )
        repairs = list_repairs(df, df.columns[0], columns)
        reports.append(repairs.select(lit(name).alias("table_name"), "*"))
    run_concurrently(spark, write_tasks)
    return reduce(DataFrame.union, reports)


def integer_attribute_values(
    spark: SparkSession, data_dir: str, default: int = 0
) -> DataFrame:
    """Parse number fields as integers, using ``default`` for missing or invalid values."""
    register = Register.in_folder(spark, data_dir)
    parsed_value = parse_int(rtrim("value_text"))
    return (
        register.table("field_value")
        .join(
            register.fields.where(col("field_kind") == "number"),
            "field_id",
            "left_semi",
        )
        .select(
            "value_id",
            "field_id",
            coalesce(parsed_value, lit(default)).alias("int_value"),
            parsed_value.isNull().alias("defaulted"),
        )
    )


def standardise_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every stored location into floor, area, position and wing, for search and grouping.

    A location field has ``location`` as its tag or label (case-insensitive). Rows with blank
    values are kept, with null location parts.
    """
    register = Register.in_folder(spark, data_dir)
    location_fields = register.fields.where("'location' IN (lower(tag), lower(label))")
    values = register.table("field_value").join(
        location_fields, "field_id", "left_semi"
    )
    values = values.select("value_id", "asset_id", "field_id", "value_text")
    return with_location_parts(values, "value_text")
