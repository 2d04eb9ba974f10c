"""Pivot attribute rows into wide tables, and unpivot them again.

Each cell is the maximum value in its group. ``DataFrame.pivot`` and ``pivot_columns`` test every
input row against every output column, which is fine for a few columns. For the hundreds produced
by a field catalogue, use ``SparsePivot`` with a ``PivotLayout`` to name the output columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    call_function,
    col,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from emberbook.functions.columns import collection_literal, quoted
from emberbook.operators.grouping import HASH, KEYS, packed, unpack_keys
from emberbook.session import local_table

TEXT_SUFFIX = "_tekst"
LABELS_PER_PAGE = 16


def pivot_columns(
    label: Column, value: Column, aliases: Mapping[str, str]
) -> list[Column]:
    """Return a ``max`` aggregate for each label in ``aliases``, named by its alias."""
    return [
        F.max(when(label == pivot_label, value)).alias(name)
        for pivot_label, name in aliases.items()
    ]


def coded_value(value: Column, text: Column) -> Column:
    """Pack a value and its code text into a struct, so ``max`` takes both from the same row."""
    return when(value.isNotNull(), struct(value.alias("value"), text.alias("text")))


class SparsePivot:
    """A pivot over many labels, where each group has values for only a few.

    Labels are split into fixed-size pages, and each group is aggregated to one row per page it
    uses. The cost per input row is therefore independent of the number of labels, and even a huge
    group shuffles only a few rows per task. List co-occurring labels next to each other.
    """

    def __init__(self, labels: Iterable[str]):
        self.numbers = {
            label: index for index, label in enumerate(dict.fromkeys(labels))
        }

    def gather(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: Column,
        value: Column,
        finish: Callable[[Column], Column] = lambda max_value: max_value,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return one row per group, with ``finish`` applied to each label's maximum in ``cells``.

        Rows with an unknown label or a null value add no cell, but their group is retained. A
        downstream join on ``partition_by`` needs no shuffle; few groups should share that key.
        """
        slot_lookup = local_table(
            df.sparkSession,
            "_label string, _page int, _slot int",
            (
                (name, *divmod(index, LABELS_PER_PAGE))
                for name, index in self.numbers.items()
            ),
        )
        slots = (
            expr(f"max(if(_slot = {n}, _value, NULL))") for n in range(LABELS_PER_PAGE)
        )
        pages = (
            expr(f"any_value(if(_page = {n}, _slots, NULL), true)")
            for n in range(len(self.numbers) // LABELS_PER_PAGE + 1)
        )
        paged_df = (
            df.select(*keys, label.alias("_label"), value.alias("_value"))
            .join(slot_lookup, "_label", "left")
            .groupBy(*packed(keys), "_page")
            .agg(array(*map(finish, slots)).alias("_slots"))
        )
        cells = array(*pages).alias("cells")
        if partition_by:
            return (
                unpack_keys(paged_df)
                .repartition(partition_by)
                .groupBy(*keys)
                .agg(cells)
            )
        return unpack_keys(paged_df.groupBy(HASH, KEYS).agg(cells))

    @staticmethod
    def cell(label_index: Column) -> Column:
        """Look up a label's aggregated cell by its index in ``numbers``."""
        page = call_function("div", label_index, lit(LABELS_PER_PAGE))
        return col("cells")[page][label_index % LABELS_PER_PAGE]

    def spread(
        self, df: DataFrame, layout: PivotLayout, null_as_empty: bool = False
    ) -> DataFrame:
        """Expand ``cells`` (plain values or ``coded_value`` structs) into the ``layout`` columns."""
        is_coded = isinstance(
            df.schema["cells"].dataType.elementType.elementType, StructType
        )

        # Use SQL strings, since building hundreds of columns through the Column API takes seconds.
        def build_column_sql(label: str, struct_field: str, name: str) -> str:
            page, slot = divmod(self.numbers[label], LABELS_PER_PAGE)
            cell = f"cells[{page}][{slot}]" + (f".{struct_field}" if is_coded else "")
            return (
                f"ifnull({cell}, '')" if null_as_empty else cell
            ) + f" AS {quoted(name)}"

        columns = [quoted(name) for name in df.columns if name != "cells"]
        for label, name in layout.value_columns.items():
            columns.append(build_column_sql(label, "value", name))
            if label in layout.text_columns:
                columns.append(
                    build_column_sql(label, "text", layout.text_columns[label])
                )
        return df.selectExpr(*columns)


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Make column names unique, ignoring case, by adding a numeric suffix to later duplicates."""
    used = {name.casefold() for name in reserved}
    unavailable = used | {name.casefold() for name in names}
    unique_names = []
    for name in names:
        if name.casefold() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in unavailable
            )
            unavailable.add(name.casefold())
        used.add(name.casefold())
        unique_names.append(name)
    return unique_names


@dataclass(frozen=True)
class PivotLayout:
    """Maps each label to its value column and, for coded labels, its code text column."""

    value_columns: Mapping[str, str]
    text_columns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        labels: Iterable[str],
        reserved: Iterable[str],
        coded_labels: Collection[str] = (),
    ) -> PivotLayout:
        """Name columns by label. Precedence on collision: reserved names, labels, text columns."""
        value_labels = sorted(set(labels))
        text_labels = sorted(set(coded_labels))
        names = deduplicate_column_names(
            [*value_labels, *(label + TEXT_SUFFIX for label in text_labels)], reserved
        )
        return cls(
            dict(zip(value_labels, names[: len(value_labels)], strict=True)),
            dict(zip(text_labels, names[len(value_labels) :], strict=True)),
        )

    def labels(self) -> Column:
        return collection_literal(list(self.value_columns), "array<string>")

    def cell_lists(self) -> list[Column]:
        """Return a wide row as ``label``, ``cell`` and ``cell_text`` arrays for ``explode_cells``."""
        values = listed(self.value_columns.values())
        texts = listed(map(self.text_columns.get, self.value_columns))
        return [
            self.labels().alias("label"),
            values.alias("cell"),
            texts.alias("cell_text"),
        ]

    def filled_cells(self, wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot to one row per non-null ``cell``, with its ``label``.

        An input row with no values appears once, with a null ``label`` and ``cell``.
        """
        label_index = zeroifnull("_number")
        has_value = col("cell").isNotNull()
        return (
            wide_df.select(*keys, listed(self.value_columns.values()).alias("_values"))
            .withColumn("_is_empty", array_max("_values").isNull())
            .select(
                *keys, "_is_empty", posexplode_outer("_values").alias("_number", "cell")
            )
            .where(has_value | (col("_is_empty") & (label_index == 0)))
            .select(
                *keys,
                when(has_value, self.labels()[label_index]).alias("label"),
                "cell",
            )
        )


def explode_cells() -> Column:
    """Explode the arrays from ``PivotLayout.cell_lists`` into one row per label.

    Zipping is deferred to this point. Given an already zipped array, Catalyst would evaluate it
    two more times for its null and empty checks.
    """
    return inline(arrays_zip("label", "cell", "cell_text"))


def listed(names: Iterable[str | None]) -> Column:
    """Return the named columns as a string array. A name of None yields a null element."""
    items = ", ".join("NULL" if name is None else quoted(name) for name in names)
    return expr(f"CAST(array({items}) AS array<string>)")
