"""Upserts of field inspection messages into the register's current values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnull, lit, struct, when

from emberbook.functions.text import parse_id, strip, unpack_code
from emberbook.operators import envelopes
from emberbook.plans.messages import to_quarantine_records
from emberbook.plans.register import Register
from emberbook.sources import sinks
from emberbook.sources.files import Location
from emberbook.sources.keyed_table import KeyedTable
from emberbook.sources.tables import read_table
from emberbook.workspace import materialize, output_folder, run_concurrently

CELL_KEYS = ["asset_id", "tag"]
CURRENT_VALUES_SCHEMA = """
    asset_id bigint, tag string, value_text string, message_id bigint, merge_action string"""


def parse_inspections(raw_messages: DataFrame) -> DataFrame:
    """Parse inspection messages, extracting ``members`` and ``asset_id`` from the payload."""
    messages = envelopes.parse_json_messages(raw_messages, [envelopes.INSPECTION_TOPIC])
    return envelopes.with_members(messages).select(
        *("message_id", "wire_format", "body", "sent_at", "members"),
        parse_id(col("members")["asset_id"]).alias("asset_id"),
    )


def find_invalid_inspections(inspections: DataFrame, assets: DataFrame) -> DataFrame:
    """Return quarantine records for inspections with no sent time or an unknown asset."""
    reason = when(isnull("sent_at"), "no_sent_time").otherwise("unknown_asset")
    is_incomplete = isnull("sent_at") | isnull("asset_id")
    unmatched = inspections.where(~is_incomplete).join(assets, "asset_id", "left_anti")
    return to_quarantine_records(
        inspections.where(is_incomplete).unionByName(unmatched), reason
    )


def get_latest_reported_values(register: Register, inspections: DataFrame) -> DataFrame:
    """Return the latest reported value for each asset and tag. Coded tags keep only the code."""
    tags = register.fields.groupBy("type_code", "tag").agg(
        bool_or("is_coded").alias("is_coded")
    )
    latest_text = col("last.text")
    value_text = when(col("is_coded"), unpack_code(latest_text)[0]).otherwise(
        latest_text
    )
    # Aggregate to one row per key first, so frequently reported assets do not skew the joins.
    return (
        inspections.dropna(subset=["sent_at", "asset_id"])
        .select("*", explode("members").alias("tag", "text"))
        .dropna(subset="text")
        .groupBy(CELL_KEYS)
        .agg(
            F.max(struct("sent_at", "message_id", strip("text").alias("text"))).alias(
                "last"
            )
        )
        .join(register.assets, "asset_id")
        .join(tags, ["type_code", "tag"])
        .select(*CELL_KEYS, value_text.alias("value_text"), "last.message_id")
    )


def current_value_table(output: Location) -> KeyedTable:
    return KeyedTable(output / "current_values", CURRENT_VALUES_SCHEMA, CELL_KEYS)


def upsert_current_values(updates: DataFrame, table: KeyedTable) -> None:
    """Upsert ``updates`` into ``table``, skipping rows already written from the same message."""
    existing = table.read().select(
        *CELL_KEYS, struct("value_text", "message_id").alias("stored")
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored.value_text") == col("value_text"), "unchanged")
        .otherwise("updated")
    )
    table.upsert(
        updates.join(existing, CELL_KEYS, "left")
        .where(~col("stored.message_id").eqNullSafe(col("message_id")))
        .withColumn("merge_action", action)
    )


def merge_inspection_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inspections into a stored table of current values, and return that table.

    A new table is initialised from the register. ``merge_action`` records each row's outcome:
    ``kept``, ``inserted``, ``unchanged`` or ``updated``.
    """
    register = Register.in_folder(spark, data_dir)
    output = output_folder(spark, output_dir)
    table = current_value_table(output)

    def initialise_table() -> None:
        if table.next_version() == 0:
            defaults = {
                "message_id": lit(None).cast("bigint"),
                "merge_action": lit("kept"),
            }
            table.upsert(
                register.current_values().dropna(subset="tag").withColumns(defaults)
            )

    raw_messages = read_table(spark, data_dir, "hub_message")
    inspections, _ = run_concurrently(
        spark, [lambda: materialize(parse_inspections(raw_messages)), initialise_table]
    )
    run_concurrently(
        spark,
        [
            lambda: upsert_current_values(
                get_latest_reported_values(register, inspections), table
            ),
            lambda: sinks.quarantine(
                find_invalid_inspections(inspections, register.assets), output
            ),
        ],
    )
    return table.read()
