"""The equipment register's tables and the joins shared by all jobs that read it.

Sites have buildings, and buildings have assets. An asset's type defines its fields, and each
attribute is a row of ``field_value``. String join keys are padded, so they are right-trimmed.

No join uses a broadcast hint. Spark broadcasts a side if it is small enough, and otherwise
shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, rtrim, struct, trim, when

from emberbook.functions.text import is_not_blank, strip
from emberbook.operators.grouping import aggregate_by
from emberbook.session import enable_skew_join_optimization
from emberbook.sources.tables import read_table
from emberbook.workspace import collect_bounded, materialize

DEFAULT_TENANT = 30
EXTINGUISHER = "EXT"
DEFECTIVE_STATES = ("B", "C", "K")
PASSING_STATES = ("A", "A1")

# Grouping keys for pivots. Assets that share these keys are aggregated into one row.
TABLE_KEYS = [
    "building_name",
    "building_ref",
    "site_name",
    "site_ref",
    "type_code",
    "type_text",
]
SEARCH_KEYS = ["building_name", "site_name", "type_code", "type_text"]
# Surrogate key that replaces the building and site names during aggregation.
PARTITION_KEY_COLUMN = "_place"

MAX_CATALOGUE_FIELDS = 100_000


@dataclass(frozen=True)
class Register:
    """A view of the register backed by ``table``, a function from table name to DataFrame.

    Use ``Register(spark.table)`` for a catalog, or ``Register.in_folder`` for Parquet files.
    """

    table: Callable[[str], DataFrame]
    stored_assets: DataFrame | None = None
    has_values_by_asset: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Register:
        enable_skew_join_optimization(spark)
        return cls(lambda name: read_table(spark, data_dir, name))

    @property
    def spark(self) -> SparkSession:
        return self.fields.sparkSession

    def with_stored_assets(self) -> Register:
        """Materialize the joined assets so a stream does not recompute them per micro-batch."""
        return Register(self.table, materialize(self.placed_assets))

    def with_values_by_asset(self, load_values: Callable[[], DataFrame]) -> Register:
        """Return a register that lazily loads ``field_value`` from a copy bucketed by asset."""

        def load_table(name: str) -> DataFrame:
            return load_values() if name == "field_value" else self.table(name)

        return replace(self, table=load_table, has_values_by_asset=True)

    @cached_property
    def fields(self) -> DataFrame:
        """The field catalogue with padding trimmed. A blank ``tag`` becomes null."""
        return self.table("field_def").select(
            "field_id",
            rtrim("type_code").alias("type_code"),
            trim("label").alias("label"),
            when(is_not_blank("tag"), trim("tag")).alias("tag"),
            trim("field_kind").alias("field_kind"),
            trim("field_kind").eqNullSafe("combobox").alias("is_coded"),
            rtrim("code_type").alias("code_type"),
        )

    def catalogue(self, *columns: Column | str) -> list[Row]:
        """Collect expressions over ``fields`` to the driver, to derive wide table columns."""
        fields = self.fields.orderBy("type_code", "field_id").select(*columns)
        return collect_bounded(fields, MAX_CATALOGUE_FIELDS, "fields in the catalogue")

    def column_names(self, name: Column) -> list[str]:
        """Return the distinct non-null values of ``name`` in the catalogue, ordered by type."""
        return list(
            dict.fromkeys(
                value for (value,) in self.catalogue(name) if value is not None
            )
        )

    @cached_property
    def codes(self) -> DataFrame:
        """One ``code_text`` per tenant and code, taking the max if trimming creates duplicates."""
        return self._greatest_text("code_list", ["code_type", "code"], "code_text")

    def lookup(self, code_type: str, code_column: str, text_column: str) -> DataFrame:
        """Return a code list across all tenants, such as ``POST``, with the given column names."""
        code_list = self.table("code_list").where(rtrim("code_type") == code_type)
        codes = code_list.select(rtrim("code").alias(code_column), "code_text")
        return aggregate_by(codes, [code_column], F.max("code_text").alias(text_column))

    @cached_property
    def assets(self) -> DataFrame:
        return self.table("asset").withColumn("type_code", rtrim("type_code"))

    @cached_property
    def building_names(self) -> DataFrame:
        return self.table("building").select(
            "building_id", _rtrim_column("building_name")
        )

    @cached_property
    def site_names(self) -> DataFrame:
        return self.table("site").select("site_id", _rtrim_column("site_name"))

    @cached_property
    def asset_types(self) -> DataFrame:
        return self._greatest_text("asset_type", ["type_code"], "type_text")

    @cached_property
    def placed_assets(self) -> DataFrame:
        """The assets whose building, site and type all exist, with ``TABLE_KEYS``."""
        if self.stored_assets is not None:
            return self.stored_assets
        typed_assets = self.assets.join(self.asset_types, ["tenant_id", "type_code"])
        return typed_assets.join(self._places, ["building_id", "site_id"])

    @cached_property
    def _places(self) -> DataFrame:
        """Buildings pre-joined to sites, so the much larger asset table is shuffled only once."""
        buildings = self.table("building").select(
            "building_id",
            "site_id",
            _rtrim_column("building_name"),
            _rtrim_column("building_ref"),
        )
        sites = self.table("site").select(
            "site_id", _rtrim_column("site_name"), _rtrim_column("site_ref")
        )
        return buildings.join(sites, "site_id")

    def field_values(self, rows: DataFrame | None = None) -> DataFrame:
        """Return right-trimmed values inner-joined to their field definitions."""
        rows = self.table("field_value") if rows is None else rows
        return rows.withColumn("value_text", rtrim("value_text")).join(
            self.fields, "field_id"
        )

    def per_asset(
        self, *aggregates: Column, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Aggregate ``field_values`` per asset and ``by``, then join to ``placed_assets``.

        Intended for jobs that need only a few fields. Map-side partial aggregation keeps unused
        text out of the shuffle and prevents skew from frequently edited assets.
        """
        aggregated = (
            self.field_values().groupBy("asset_id", "type_code", *by).agg(*aggregates)
        )
        return aggregated.join(self.placed_assets, ["asset_id", "type_code"])

    def values(
        self, with_code_text: bool = False, rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the *linked values*: those that join to a placed asset and a field of its type.

        Each row includes the asset and field columns, with ``value_text`` right-trimmed. ``rows``
        overrides the ``field_value`` table and may be a streaming DataFrame.
        """
        linked = self.field_values(rows).join(
            self.placed_assets, ["asset_id", "type_code"]
        )
        if self.has_values_by_asset and rows is None:
            # Bucketing only avoids a shuffle when the join key exactly matches the bucket key.
            linked = self._values_of(self.placed_assets).select(linked.columns)
        return self.decode(linked) if with_code_text else linked

    def reduce_values(
        self,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
        with_code_text: bool = False,
    ) -> DataFrame:
        """Compute ``aggregate(self.values(), keys)`` while shuffling less data.

        ``keys`` must be ``TABLE_KEYS`` or ``SEARCH_KEYS``. Values are grouped by type code and two
        surrogate keys, and the names are joined back after aggregation. The location key is the
        lowest ``building_id`` with the same building and site names; the type text key is the
        lowest ``tenant_id`` using that text for the type. These keys cannot collide.
        """
        location_keys = [key for key in keys if key in self._places.columns]
        locations = self._places.select(
            "building_id", "site_id", struct(*location_keys).alias("_names")
        )
        location_ids = aggregate_by(
            locations, ["_names"], F.min("building_id").alias(PARTITION_KEY_COLUMN)
        )
        type_text_id = F.min("tenant_id").over(
            Window.partitionBy("type_code", "type_text")
        )
        types = self.asset_types.withColumn("_wording", type_text_id)
        assets = (
            self.assets.join(types.drop("type_text"), ["tenant_id", "type_code"])
            .join(
                locations.join(location_ids, "_names").drop("_names"),
                ["building_id", "site_id"],
            )
            .drop("building_id", "site_id")
        )
        linked = self._values_of(assets)
        group_keys = [PARTITION_KEY_COLUMN, "type_code", "_wording"]
        groups = aggregate(
            self.decode(linked) if with_code_text else linked, group_keys
        )
        type_texts = types.where("tenant_id = _wording")
        enriched = groups.join(type_texts, ["type_code", "_wording"]).join(
            location_ids, PARTITION_KEY_COLUMN
        )
        agg_columns = groups.drop(*group_keys).columns
        return enriched.select(
            "_names.*", "type_code", "type_text", *agg_columns
        ).select(*keys, *agg_columns)

    def decode(self, values: DataFrame) -> DataFrame:
        """Add ``code`` and ``code_text`` by looking up each value in its tenant's code list."""
        codes = self.codes.withColumn("value_text", col("code"))
        return values.join(codes, ["tenant_id", "code_type", "value_text"], "left")

    def current_values(self, with_code_text: bool = False) -> DataFrame:
        """Return the latest linked value for each asset and tag, stripped of whitespace.

        Fields without a tag share one row per asset, with a null ``tag``. Superseded values are
        dropped before the join, so even a frequently edited asset contributes one row per tag.
        """
        latest = (
            self.field_values()
            .groupBy("asset_id", "type_code", "tag")
            .agg(max_by(struct("value_text", "code_type"), "value_id").alias("newest"))
            .select("asset_id", "type_code", "tag", "newest.*")
            .join(self.placed_assets, ["asset_id", "type_code"])
        )
        decoded = self.decode(latest) if with_code_text else latest
        return decoded.withColumn("value_text", strip("value_text"))

    def assets_with(
        self, exprs_by_tag: Mapping[str, Column], type_code: str | None = None
    ) -> DataFrame:
        """Return one row per asset that has a linked value, with a column for each given tag.

        Each column is the tag's expression, evaluated on the asset's latest value for that tag.
        """
        latest_exprs = (
            max_by(value, when(col("tag") == tag, col("value_id"))).alias(tag)
            for tag, value in exprs_by_tag.items()
        )
        assets = self.per_asset(*latest_exprs)
        return (
            assets if type_code is None else assets.where(col("type_code") == type_code)
        )

    def _values_of(self, assets: DataFrame) -> DataFrame:
        """Join all values to ``assets``. Fields join last, so their columns aren't shuffled."""
        values = self.table("field_value").withColumn("value_text", rtrim("value_text"))
        return values.join(assets, "asset_id").join(
            self.fields, ["field_id", "type_code"]
        )

    def _greatest_text(
        self, table_name: str, padded_keys: Sequence[str], text_column: str
    ) -> DataFrame:
        df = self.table(table_name).select(
            "tenant_id", *map(_rtrim_column, padded_keys), text_column
        )
        return aggregate_by(
            df,
            ["tenant_id", *padded_keys],
            rtrim(F.max(text_column)).alias(text_column),
        )


def _rtrim_column(name: str) -> Column:
    return rtrim(name).alias(name)
