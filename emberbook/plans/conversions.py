"""Envelope conversion between XML and JSON, for consumers that support only one format.

Documents are written one per line and include their ``message_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    inline,
    isnull,
    lit,
    overlay,
    regexp_substr,
    when,
)

from emberbook.functions import json_text, xml_text
from emberbook.functions.text import strip
from emberbook.operators import envelopes
from emberbook.operators.envelopes import JSON, ROOT, XML
from emberbook.plans.messages import to_quarantine_records
from emberbook.sources import sinks
from emberbook.sources.files import Location
from emberbook.sources.tables import read_table
from emberbook.workspace import output_folder, run_concurrently, scratch_folder, store


def convert_xml_to_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write XML envelopes as JSON envelopes, and return the leaf nodes of the written documents.

    Numbers and booleans are inferred but never reformatted, and repeated elements become arrays.
    """
    messages = envelopes.filter_by_wire_format(
        read_table(spark, data_dir, "hub_message"), XML
    )
    prefix = format_string(f'{{"message_id":%d,"{ROOT}":', "message_id")
    document = concat(prefix, xml_text.to_json(strip("body"), ROOT), lit("}"))
    documents = _write_documents(
        messages, document, "no_envelope", output_folder(spark, output_dir)
    )
    return _list_leaves(documents, json_text.leaves(col("value"), ROOT))


def convert_json_to_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON envelopes as XML documents, and return the leaf nodes of the written documents.

    Messages that cannot be converted to XML losslessly are quarantined.
    """
    messages = envelopes.filter_by_wire_format(
        read_table(spark, data_dir, "hub_message"), JSON
    )
    id_attribute = format_string(' message_id="%d"', "message_id")
    document = overlay(
        xml_text.from_json(strip("body"), ROOT), id_attribute, len(ROOT) + 2, 0
    )
    is_envelope = envelopes.json_members().isNotNull()
    reason = when(is_envelope, "not_expressible_in_xml").otherwise("no_envelope")
    documents = _write_documents(
        messages, document, reason, output_folder(spark, output_dir)
    )
    return _list_leaves(documents, xml_text.leaves(col("value"), ROOT)).drop(
        "leaf_kind"
    )


def _list_leaves(documents: DataFrame, leaves: Column) -> DataFrame:
    exploded = documents.select("message_id", inline(leaves))
    return exploded.withColumn("leaf_path", concat(lit(ROOT), "leaf_path"))


def _write_documents(
    messages: DataFrame, document: Column, reason: Column | str, output: Location
) -> DataFrame:
    """Write the converted documents, quarantine failed conversions, and read the output back."""
    spark = output.spark
    folder = output / "documents"
    is_failed = isnull("document")
    converted = messages.withColumn("document", document)
    with scratch_folder(spark) as staging:
        converted = store(
            converted.withColumn("body", when(is_failed, col("body"))), staging
        )
        writer = converted.where(~is_failed).select("document").write.mode("overwrite")
        rejected = to_quarantine_records(converted.where(is_failed), reason)
        run_concurrently(
            spark,
            [
                lambda: writer.text(folder.path),
                lambda: sinks.quarantine(rejected, output),
            ],
        )
    message_id = regexp_substr("value", lit("-?[0-9]+")).cast("bigint")
    return spark.read.text(folder.path).withColumn("message_id", message_id)
