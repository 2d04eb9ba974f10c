"""Split a corpus into contiguous shards of nearly equal byte size using a global cumulative sum."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from emberbook.functions.columns import collection_literal
from emberbook.llm.frames import get_shuffle_partitions, unique_column_name
from emberbook.workspace import materialize

# A range is skewed if it holds more than this multiple of the average rows per partition.
SKEW_FACTOR = 2


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. Null counts as empty."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, consecutive index within its shard.

    Rows are sorted by ``order`` and their total size is split into equal byte intervals. Each row
    is assigned to the interval containing its midpoint, so every shard is within one row's size of
    the target. ``size`` defaults to ``stored_size("text")``.

    To avoid a single-partition window, rows are split into one key range per shuffle partition.
    Only the per-range totals are collected, and they give the starting offset of each range's
    cumulative sum. If tied sort keys cause skew, a unique id is appended to the key to spread those
    rows over several ranges.

    Nulls sort first, and a size that is null or below 1 counts as 1. Ties are ordered by size, and
    duplicate rows get consecutive positions. A row larger than a shard is not split and may leave a
    neighbouring shard empty. Empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest(
        (stored_size("text") if size is None else size).cast("long"), lit(1)
    )
    sort_keys = (col(name).alias(f"by_{index}") for index, name in enumerate(order))
    key_fields = [*sort_keys, size.alias("size")]
    offsets = _RangeOffsets(rows, struct(*key_fields), num_shards)
    if not offsets.is_crowded:
        return offsets.cut()
    # Materialize the generated ids so they stay stable across task retries.
    key_column = unique_column_name(rows.columns, "_key")
    row_id = monotonically_increasing_id().alias("serial")
    keyed_df = materialize(rows.withColumn(key_column, struct(*key_fields, row_id)))
    return _RangeOffsets(keyed_df, col(key_column), num_shards).cut().drop(key_column)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in name order gives its rows in slot order. Multiple tasks can write to
    the same shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _RangeOffsets:
    """Fixed sort key ranges, with the starting byte and row offset of each."""

    def __init__(self, rows: DataFrame, key: Column, num_shards: int):
        self.rows = rows
        self.key = key
        self.shards = num_shards
        self.keys = keys_df = materialize(rows.select(key.alias("key")))
        # Set the partition count explicitly, or Spark would size it for the keys, not the full rows.
        partitioned_df = keys_df.repartitionByRange(
            get_shuffle_partitions(keys_df), "key"
        )
        partitioned_df = partitioned_df.withColumn("range", spark_partition_id())
        min_keys = [
            row[1]
            for row in partitioned_df.groupBy("range")
            .agg(to_json(F.min("key")))
            .collect()
        ]
        # Literal bounds keep range assignment deterministic across tasks and retries.
        lower_bounds = from_json(
            lit(f"[{','.join(min_keys)}]"), ArrayType(keys_df.schema["key"].dataType)
        )
        self.bounds = sort_array(lower_bounds)
        self.ranges = max(1, len(min_keys))

        aggregates = F.sum("key.size").alias("bytes"), count("*").alias("rows")
        totals_df = keys_df.groupBy(self._range_of(col("key")).alias("range")).agg(
            *aggregates
        )
        byte_counts = [0] * self.ranges
        row_counts = [0] * self.ranges
        for range_id, byte_count, row_count in totals_df.collect():
            byte_counts[range_id], row_counts[range_id] = byte_count, row_count
        self.bytes_before = collection_literal(
            [0, *accumulate(byte_counts)], "array<bigint>"
        )
        self.rows_before = collection_literal(
            [0, *accumulate(row_counts)], "array<bigint>"
        )
        self.length = max(1, sum(byte_counts))
        rows_per_partition = math.ceil(
            sum(row_counts) / get_shuffle_partitions(keys_df)
        )
        self.is_crowded = max(row_counts) > SKEW_FACTOR * rows_per_partition

    def cut(self) -> DataFrame:
        """Add ``shard`` and ``slot``, computing each shard's first rank from the keys alone."""
        ranked_keys_df = self._place(self.keys, col("key"), "place")
        shard_starts = dict(
            ranked_keys_df.groupBy("place.shard").agg(F.min("place.rank")).collect()
        )
        first_rank = collection_literal(
            [shard_starts.get(shard) for shard in range(self.shards)], "array<bigint>"
        )
        position_column = unique_column_name(self.rows.columns, "_place")
        position = col(position_column)
        shard_columns = {
            "shard": position["shard"],
            "slot": position["rank"] - first_rank[position["shard"]],
        }
        return (
            self._place(self.rows, self.key, position_column)
            .withColumns(shard_columns)
            .drop(position_column)
        )

    def _range_of(self, key: Column) -> Column:
        """Binary search for the last range whose lower bound is at most ``key``."""
        steps = [1 << bit for bit in reversed(range(self.ranges.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return when(key >= get(self.bounds, index + step), index + step).otherwise(
                index
            )

        return aggregate(lit(steps), lit(0), advance)

    def _place(self, rows: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add ``output_column``, a struct of each row's ``shard`` and global ``rank``."""
        range_column = unique_column_name([*rows.columns, output_column], "_range")
        rows = rows.withColumn(output_column, key).withColumn(
            range_column, self._range_of(col(output_column))
        )
        range_id = col(range_column)
        key = col(output_column)
        running_window = (
            Window.partitionBy(range_column)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        end_offset = self.bytes_before[range_id] + F.sum(key["size"]).over(
            running_window
        )
        doubled_midpoint = (2 * end_offset - key["size"]).cast("decimal(20,0)")
        shard = call_function(
            "div", doubled_midpoint * self.shards, lit(2 * self.length)
        )
        rank = self.rows_before[range_id] + count("*").over(running_window) - 1
        position = struct(shard.cast("int").alias("shard"), rank.alias("rank"))
        ranked_df = rows.repartitionById(self.ranges, range_column).withColumn(
            output_column, position
        )
        return ranked_df.drop(range_column)
