"""Data-quality reports on the register's attribute rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    rtrim,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from emberbook.functions.text import is_not_blank
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.ordering import SlicedRows
from emberbook.plans.register import (
    DEFAULT_TENANT,
    PARTITION_KEY_COLUMN,
    TABLE_KEYS,
    Register,
)
from emberbook.sources.tables import read_table
from emberbook.workspace import output_folder, store

# Target values per salt bucket (slice), and samples per bucket used to estimate a cell's size.
VALUES_PER_SLICE, PROBES_PER_SLICE = 50_000, 100


def coded_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every coded field value with its decoded text, plus the coded fields with no values.

    A null ``code_text`` indicates a code that is not defined for the asset's tenant.
    """
    register = Register.in_folder(spark, data_dir)
    fields = register.fields.where("is_coded")
    values = register.table("field_value").withColumn("value_text", rtrim("value_text"))
    asset_tenants = register.assets.select("asset_id", "tenant_id")

    # An outer join from the fields would shuffle all values on a few field ids, causing skew.
    decoded = register.decode(
        values.join(fields, "field_id").join(asset_tenants, "asset_id", "left")
    )
    unused_fields = fields.join(
        values.select("field_id").distinct(), "field_id", "left_anti"
    )
    return decoded.unionByName(unused_fields, allowMissingColumns=True).select(
        "field_id",
        "value_id",
        "label",
        "type_code",
        col("value_text").alias("stored_code"),
        trim("code_text").alias("code_text"),
    )


def codes_in_use(
    spark: SparkSession, data_dir: str, tenant_id: int = DEFAULT_TENANT
) -> DataFrame:
    """List every use of a tenant's codes in its own fields, for review before retiring codes."""
    register = Register.in_folder(spark, data_dir)
    fields = (
        register.table("field_def")
        .where(col("tenant_id") == tenant_id)
        .withColumns({name: rtrim(name) for name in ("code_type", "type_code")})
        .withColumns({name: trim(name) for name in ("label", "tag", "field_kind")})
    )
    return (
        register.table("field_value")
        .withColumn("code", rtrim("value_text"))
        .join(fields, "field_id")
        .join(register.codes, ["tenant_id", "code_type", "code"])
        .select(
            *("value_id", "tenant_id", "code_type", "code", "code_text"),
            *("field_id", "type_code", "label", "tag", "field_kind"),
            *("asset_id", "value_text"),
        )
    )


def register_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine values dropped by the register's joins, with the first referential integrity error."""
    register = Register.in_folder(spark, data_dir)
    match_flag = lit(True)
    sites = register.table("site").select("site_id", match_flag.alias("has_site"))
    buildings = (
        register.table("building")
        .select("building_id", "site_id", match_flag.alias("has_building"))
        .join(sites, "site_id", "left")
        .withColumnRenamed("site_id", "building_site")
    )
    asset_types = register.asset_types.select(
        "tenant_id", "type_code", match_flag.alias("has_type")
    )
    fields = register.fields.select(
        "field_id", col("type_code").alias("field_type"), match_flag.alias("has_field")
    )

    asset_error = (
        when(isnull("has_building"), "no_building")
        .when(expr("(site_id = building_site) IS NOT TRUE"), "site_mismatch")
        .when(isnull("has_site"), "no_site")
        .when(isnull("has_type"), "no_asset_type")
    )
    assets = (
        register.assets.join(buildings, "building_id", "left")
        .join(asset_types, ["tenant_id", "type_code"], "left")
        .select(
            "asset_id",
            "type_code",
            match_flag.alias("has_asset"),
            asset_error.alias("fault"),
        )
    )
    reason = (
        when(isnull("has_asset"), "no_asset")
        .when(isnotnull("fault"), col("fault"))
        .when(isnull("has_field"), "no_field")
        .when(~col("field_type").eqNullSafe(col("type_code")), "wrong_type")
    )
    invalid_values = (
        register.table("field_value")
        .join(assets, "asset_id", "left")
        .join(fields, "field_id", "left")
        .select("value_id", "asset_id", "field_id", reason.alias("reason"))
        .dropna(subset="reason")
    )
    return store(invalid_values, output_folder(spark, output_dir) / "quarantine")


def pivot_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type-table cells where ``max`` aggregation discards other values, possibly the latest.

    Values are shuffled once by cell key, without name columns. Names are added only to conflicts.
    """
    conflicts = Register.in_folder(spark, data_dir).reduce_values(
        TABLE_KEYS, _find_conflicts
    )
    return conflicts.withColumn("newest_lost", col("kept_value") != col("newest_value"))


def _find_conflicts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    cell_keys = [*keys, "tag"]
    text = col("value_text")
    partial_aggregates = (
        _salt_skewed_cells(
            values.where(col("tag").isNotNull() & is_not_blank(text)), cell_keys
        )
        .repartition(*cell_keys, "slice")
        .groupBy(*cell_keys, "slice")
        .agg(
            count(text).alias("saves"),
            size(collect_set("asset_id")).alias("assets"),
            size(collect_set(text)).alias("texts"),
            F.max(text).alias("greatest"),
            max_by(text, "value_id").alias("newest"),
            F.max("value_id").alias("newest_id"),
        )
    )
    return (
        partial_aggregates.where("texts > 1 OR slice IS NOT NULL")
        .repartition(PARTITION_KEY_COLUMN)
        .groupBy(cell_keys)
        .agg(
            F.sum("saves").alias("value_count"),
            F.sum("assets").alias("asset_count"),
            F.sum("texts").alias("distinct_count"),
            F.max("greatest").alias("kept_value"),
            max_by("newest", "newest_id").alias("newest_value"),
        )
        .where(col("distinct_count") > 1)
    )


def _salt_skewed_cells(values: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Split skewed cells into salt buckets, identified by ``slice`` (null for other cells).

    A value's text and asset id go into separate rows, each salted by its own hash, so distinct
    counts sum exactly for any number of buckets. The bucket count can therefore be an estimate.
    """

    def build_entry(salt_column: str | None, *columns: str) -> Column:
        salt = pmod(F.hash(salt_column), "slice_count") if salt_column else lit(None)
        fields = (
            when(lit(name in columns), col(name)).alias(name) for name in value_columns
        )
        return struct(salt.cast("int").alias("slice"), *fields)

    value_columns = "value_text", "value_id", "asset_id"
    skewed_cells = (
        values.where(xxhash64("value_id") % (VALUES_PER_SLICE // PROBES_PER_SLICE) == 0)
        .groupBy(cell_keys)
        .agg(ceil(count("*") / PROBES_PER_SLICE).alias("slice_count"))
        .where(col("slice_count") > 1)
    )
    salted_entries = array(
        build_entry("value_text", "value_text", "value_id"),
        build_entry("asset_id", "asset_id"),
    )
    entries = when(
        isnull("slice_count"), array(build_entry(None, *value_columns))
    ).otherwise(salted_entries)
    # Safe to broadcast: there is at most about one skewed cell per ``VALUES_PER_SLICE`` values.
    return values.join(broadcast(skewed_cells), cell_keys, "left").select(
        *cell_keys, inline(entries)
    )


def attribute_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each asset's change history: values that differ from the field's previous value."""
    cell_keys = ["asset_id", "field_id"]
    values = read_table(spark, data_dir, "field_value").select(
        "value_id", *cell_keys, rtrim("value_text").alias("new_value")
    )
    # Most cells have a single version and don't need sorting.
    multi_version_cells = aggregate_by(
        values, cell_keys, count("*").alias("saves")
    ).where("saves > 1")
    return (
        SlicedRows.of(
            values.join(multi_version_cells, cell_keys, "left_semi"),
            cell_keys,
            ["value_id"],
        )
        .scan(
            previous={
                "previous_value_id": col("value_id"),
                "old_value": col("new_value"),
            }
        )
        .where(
            expr(
                "previous_value_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"
            )
        )
        .scan(running={"change_no": lit(1)})
        .rows.withColumn("change_no", col("change_no").cast("int"))
        .select(
            "value_id",
            *cell_keys,
            "previous_value_id",
            "change_no",
            "old_value",
            "new_value",
        )
    )
