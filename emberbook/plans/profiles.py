"""Field profiling: fill rates, value formats, cardinalities and frequent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    try_divide,
)

from emberbook.functions.dates import real_date
from emberbook.functions.text import INTEGER_PATTERN, full_match, strip
from emberbook.plans.register import Register
from emberbook.sources.tables import read_table

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# This many counters keeps the count error below 0.2% of the field's rows.
MAX_TRACKED_VALUES = 2048
# Midpoint between 2% (must be reported) and 1% (must not be reported).
FREQUENCY_THRESHOLD = 0.015


def _stripped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    values = read_table(spark, data_dir, "field_value").dropna(subset="field_id")
    return values.withColumn("value_text", strip("value_text"))


def field_fill_profile(
    spark: SparkSession, data_dir: str, column_width: int = 500
) -> DataFrame:
    """Profile each field's fill rate across assets and the formats of its values.

    ``long_count`` is the number of values a database column of ``column_width`` would truncate.
    """
    register = Register.in_folder(spark, data_dir)
    values = _stripped_values(spark, data_dir)
    text = col("value_text")
    predicates = {
        "value_count": lit(True),
        "blank_count": text.isNull() | (text == ""),
        "integer_count": full_match(text, INTEGER_PATTERN),
        "date_count": real_date(text).isNotNull(),
        "long_count": length(text) > column_width,
    }
    value_stats = values.groupBy("field_id").agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items()),
        F.max(length(text)).alias("max_length"),
    )
    assets = register.assets.select("asset_id", "type_code")
    type_counts = assets.groupBy("type_code").agg(count("*").alias("type_assets"))
    filled_counts = (
        values.where(text != "")
        .select("asset_id", "field_id")
        .distinct()
        .join(assets, "asset_id")
        .groupBy("field_id", "type_code")
        .agg(count("*").alias("filled_assets"))
    )
    return (
        register.fields.join(type_counts, "type_code", "left")
        .join(filled_counts, ["field_id", "type_code"], "left")
        .join(value_stats, "field_id", "left")
        .fillna(0, ["type_assets", "filled_assets", *predicates])
        .withColumn("fill_rate", try_divide("filled_assets", "type_assets"))
        .select(
            "field_id",
            "type_assets",
            "filled_assets",
            "fill_rate",
            *predicates,
            "max_length",
        )
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and asset counts per field, to find candidates for code lists.

    Only one HyperLogLog sketch per field and task is shuffled.
    """
    distinct_values, distinct_assets = (
        hll_sketch_estimate(hll_sketch_agg(name, HLL_LG_CONFIG_K))
        for name in ("value_text", "asset_id")
    )
    return (
        _stripped_values(spark, data_dir)
        .where(col("value_text") != "")
        .groupBy("field_id")
        .agg(
            count("*").alias("value_count"),
            distinct_values.alias("distinct_values"),
            distinct_assets.alias("distinct_assets"),
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that make up 2% or more of a field, as candidates for code lists.

    Only one frequent-items sketch per field and task is shuffled.
    """
    most_frequent = expr(f"approx_top_k(value_text, 100, {MAX_TRACKED_VALUES})")
    return (
        _stripped_values(spark, data_dir)
        .where(col("value_text") != "")
        .groupBy("field_id")
        .agg(most_frequent.alias("top"), count("*").alias("field_total"))
        .select(
            "field_id",
            inline("top").alias("value_text", "estimated_count"),
            "field_total",
        )
        .where(col("estimated_count") >= FREQUENCY_THRESHOLD * col("field_total"))
    )
