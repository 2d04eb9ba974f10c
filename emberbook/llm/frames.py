"""DataFrame helpers for computing decisions on narrow projections and joining them to full rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from emberbook.functions.columns import with_column_evaluated_once
from emberbook.workspace import materialize

# Row limit for broadcasting a table of a few numeric columns: about 50 MB as a hash table.
BROADCAST_ROWS = 500_000


def unique_column_name(existing_columns: Iterable[str], name: str) -> str:
    """Return a temporary column name that is not in ``existing_columns``, ignoring case."""
    lowercase_names = {column.lower() for column in existing_columns}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once per row, and add each of its fields as a column."""
    temp_name = unique_column_name(rows.columns, "_fields")
    rows = with_column_evaluated_once(rows, temp_name, struct_expr)
    new_columns = {
        field: col(temp_name)[field] for field in rows.schema[temp_name].dataType.names
    }
    return rows.withColumns(new_columns).drop(temp_name)


def apply_preserving_columns(
    rows: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that reads only ``input_columns``, returning exactly the original columns.

    The other columns are temporarily renamed so that the transform cannot overwrite them.
    """
    aliases = [
        name if name.lower() in input_columns else f"_carried_{i}"
        for i, name in enumerate(rows.columns)
    ]
    return transform(rows.toDF(*aliases)).select(*aliases).toDF(*rows.columns)


def document_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that identifies a document even if its id is null or reused."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def join_decisions(
    rows: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join ``rows`` on ``key`` to the ``key`` column of a fixed-width decisions table.

    The decisions are materialized and counted. Tables of up to ``BROADCAST_ROWS`` rows are
    broadcast to avoid shuffling the text; larger ones use a shuffle join.
    """
    key_name = unique_column_name(rows.columns, "_key")
    materialized = materialize(decisions.withColumnRenamed("key", key_name))
    right = (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )
    return rows.join(right, key == col(key_name), how).drop(key_name)


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, balanced by ``label`` where counts allow.

    Selection uses only ``draw``, a hash of the row, so the sample is deterministic regardless of
    partitioning. Most rows are filtered out during the scan, before any shuffle.
    """
    labelled = examples.where(col("label").isNotNull())
    counts = materialize(labelled.groupBy("label").agg(count("*").alias("_available")))
    quota = max(1, max_rows // max(1, counts.count()))
    sampled = labelled.join(counts, "label").where(
        hash_to_uniform("draw") * col("_available") < quota
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    return (
        sampled.distinct()
        .withColumn("_rank", row_number().over(label_window))
        .orderBy("_rank", "label")
        .limit(max_rows)
        .select(*examples.columns)
    )


def hash_to_uniform(hash_column: Column | str) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(hash_column, 11) / float(1 << 53)
