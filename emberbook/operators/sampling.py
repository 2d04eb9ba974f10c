"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from emberbook.operators.joins import join_null_safe

# Each stratum is split into 2**14 hash ranges.
RANGE_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    sampling_interval: int,
    seed: int,
) -> DataFrame:
    """Sample ``1 / sampling_interval`` of the rows in each stratum, rounded up.

    Adds ``draw_no`` and ``stratum_size``. Selects the rows with the lowest seeded hash of their
    id. Row counts per hash range identify the ranges that contain sampled rows. Only rows in
    those ranges are shuffled, and each range is ranked in its own window partition.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), id_column)
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_range": shiftright(row_hash, 64 - RANGE_BITS)}
    )
    sample_size = call_function(
        "div", col("stratum_size") + (sampling_interval - 1), lit(sampling_interval)
    )

    stratum_window = Window.partitionBy(*strata)
    selected_ranges = (
        hashed_df.groupBy(*strata, "_range")
        .count()
        .select(
            *strata,
            "_range",
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (
                F.sum("count").over(stratum_window.orderBy("_range")) - col("count")
            ).alias("_lower"),
        )
        .where(col("_lower") < sample_size)
    )
    range_window = Window.partitionBy(*strata, "_range").orderBy("_ticket", id_column)
    return (
        join_null_safe(hashed_df, selected_ranges, [*strata, "_range"])
        .withColumn("draw_no", col("_lower") + row_number().over(range_window))
        .where(col("draw_no") <= sample_size)
        .drop("_ticket", "_range", "_lower")
    )
