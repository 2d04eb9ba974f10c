"""Export of the register as nested JSON documents for downstream systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from emberbook.functions.text import render_text
from emberbook.plans.register import Register
from emberbook.workspace import output_folder


def asset_documents(register: Register) -> DataFrame:
    """Build one nested row per asset, with its non-empty current ``attributes`` sorted by tag."""

    def render_column(name: str) -> Column:
        return render_text(name).alias(name)

    attribute = struct(
        "tag",
        col("value_text").alias("value"),
        coalesce("code_text", lit("")).alias("text"),
    )
    is_populated = col("tag").isNotNull() & (col("value_text") != "")
    return (
        register.current_values(with_code_text=True)
        .groupBy(
            *("asset_id", "tenant_id", "type_code", "type_text"),
            *("building_id", "building_name", "site_id", "site_name"),
        )
        .agg(
            sort_array(collect_list(when(is_populated, attribute))).alias("attributes")
        )
        .select(
            "asset_id",
            "tenant_id",
            struct("building_id", render_column("building_name")).alias("building"),
            struct("site_id", render_column("site_name")).alias("site"),
            struct(render_column("type_code"), render_column("type_text")).alias(
                "type"
            ),
            "attributes",
        )
    )


def export_asset_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per asset, partitioned by tenant, overwriting the previous export.

    Returns the written documents, flattened.
    """
    documents = asset_documents(Register.in_folder(spark, data_dir))
    folder = output_folder(spark, output_dir) / "assets"
    (
        documents.withColumn("tenant", col("tenant_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("tenant")
        .json(folder.path)
    )
    return (
        spark.read.schema(documents.schema)
        .json(folder.path)
        .select(
            *("asset_id", "tenant_id", "building.*", "site.*", "type.*"),
            col("attributes.tag").alias("tags"),
            col("attributes.value").alias("attribute_values"),
            col("attributes.text").alias("attribute_texts"),
        )
    )
