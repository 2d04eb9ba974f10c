"""Join helpers for nullable keys and for tables whose size Spark underestimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join for two tables that both grow with the input.

    Spark estimates each side's size from its compressed source files, however many rows are
    generated from them. It could therefore broadcast a table too large for driver memory.
    """
    return left.join(right.hint("merge"), keys, how)
