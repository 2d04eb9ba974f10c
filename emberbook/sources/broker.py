"""Ingestion of hub messages from a message broker instead of files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, shiftleft

PARTITION_BITS = 16


def parse_kafka_records(records: DataFrame, wire_format: str) -> DataFrame:
    """Map records from a single Kafka topic to the ``hub_message`` schema used by every flow.

    The message ID is derived from the offset and partition, so it is stable across replays.
    """
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").cast("timestamp_ntz").alias("received_at"),
        lit(wire_format).alias("wire_format"),
        make_valid_utf8(col("value").cast("string")).alias("body"),
    )
