"""The interface for queries that requests reference by name, and the five built-in queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StringType, TimestampNTZType

from emberbook.functions.columns import collection_literal, let, quoted
from emberbook.functions.text import render, render_text, columns_as_text
from emberbook.operators.filters import Field, fields_from_schema
from emberbook.operators.pivot import (
    TEXT_SUFFIX,
    SparsePivot,
    deduplicate_column_names,
    listed,
)
from emberbook.plans.pivots import non_blank_label
from emberbook.plans.register import SEARCH_KEYS, TABLE_KEYS, Register
from emberbook.plans.type_tables import union_type_tables
from emberbook.plans.views import persons_of, sites_of
from emberbook.sources.wide_tables import WideTable
from emberbook.workspace import Materializer, materialize

TableLoader = Callable[[], list[WideTable]]
# Returns each row once per matching search, tagged with that ``search_id``.
RowFilter = Callable[[DataFrame], DataFrame]


class QueryFailure(ValueError):
    """Raised when the query itself is invalid, as opposed to a storage or cluster failure."""


class NamedQuery(ABC):
    """A dataset that requests can filter, plus the logic to turn matches into result rows."""

    key: str | None = None
    """A unique integer field whose min and max are recorded in the ledger for each result."""

    order: Sequence[str] = ()
    """The text columns that each result is sorted by."""

    @property
    @abstractmethod
    def fields(self) -> dict[str, Field] | None:
        """The fields that filters can reference, or None if they cannot be determined."""

    @abstractmethod
    def rows(
        self, filtered_fields: Collection[str], materializer: Materializer = materialize
    ) -> DataFrame:
        """Return the rows to filter, with at least the given fields and ``table_name``."""

    def run(
        self,
        filtered_fields: Collection[str],
        match: RowFilter,
        materializer: Materializer,
    ) -> DataFrame:
        """Filter the rows, then condense and materialize the matches."""
        return materializer(
            self.condense(match(self.rows(filtered_fields, materializer)))
        )

    def narrow(
        self, matches: DataFrame, requests: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Null out values that none of a match's ``requests`` need. No rows are dropped."""
        return matches

    def condense(self, matches: DataFrame) -> DataFrame:
        """Reduce the matches for each ``search_id`` to one row per result row."""
        return matches

    def request_columns(self) -> list[Column]:
        """Return the request columns needed for rendering."""
        return []

    @abstractmethod
    def render(self, matches: DataFrame) -> DataFrame:
        """Add ``row``, a map from column name to rendered text, preserving row order.

        Colliding names are numbered, and ``spellings`` maps them back to their original names.
        """

    def document(self) -> Column:
        """Serialize a rendered row to JSON for output."""
        return to_json("row")


class ResultColumns:
    """A query's result column names, keyed by ``table_name`` (None if it has no tables).

    ``original_names`` are deduplicated unless ``stored_names`` already provides unique names.
    """

    def __init__(
        self,
        original_names: Mapping[str | None, Sequence[str]],
        stored_names: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spelled = {
            table or "": list(names) for table, names in original_names.items()
        }
        self.distinct = stored_names or {
            t: deduplicate_column_names(names) for t, names in self.spelled.items()
        }

    def names(self) -> Column:
        return lookup_by_table(self.distinct, "array<string>")

    def spellings(self) -> Column:
        renamed = {
            table: {
                name: original
                for name, original in zip(names, self.spelled[table])
                if name != original
            }
            for table, names in self.distinct.items()
        }
        return lookup_by_table(renamed, "map<string, string>")

    def add_row(
        self, df: DataFrame, texts: Column, names: Column | None = None
    ) -> DataFrame:
        """Add ``row`` and ``spellings``, for all columns or only for ``names``."""
        row = map_from_arrays(self.names() if names is None else names, texts)
        return df.withColumns({"row": row, "spellings": self.spellings()})


class RequestedLabels:
    """A shared pivot from which each request selects the labels in its ``pivotfields``."""

    def __init__(self, labels: Sequence[str]):
        self.pivot = SparsePivot(labels)
        self.labels = sorted(self.pivot.numbers)

    def request_column(self) -> Column:
        """Return the requested indices into ``labels``. Null means all, which keeps rows small."""
        labels = collection_literal(self.labels, "array<string>")
        requested = array_intersect(labels, "pivotfields")
        indices = transform(requested, lambda label: array_position(labels, label) - 1)
        return indices.cast("array<int>").alias("_label_places")

    def narrow(
        self, matches: DataFrame, requests: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Null out ``label`` where no request for that search lists it, so the pivot skips it."""
        labels = coalesce(
            "pivotfields", collection_literal(self.labels, "array<string>")
        )
        requested = requests.select(
            "search_id", explode(labels).alias("label")
        ).distinct()
        marked = materializer(requested).withColumn("_wanted", col("label"))
        joined = matches.join(marked, ["search_id", "label"], "left")
        return joined.drop("label").withColumnRenamed("_wanted", "label")

    def pick(self, per_label: Column) -> Column:
        """Select the requested elements from an array aligned with ``labels``."""
        return coalesce(
            transform("_label_places", lambda index: per_label[index]), per_label
        )

    def texts(self) -> Column:
        """Render the requested cells of an aggregated group."""
        label_ids = collection_literal(
            [self.pivot.numbers[label] for label in self.labels], "array<int>"
        )
        return transform(
            self.pick(label_ids),
            lambda label_id: render_text(self.pivot.cell(label_id)),
        )

    def names(self, all_names: Column) -> Column:
        """Select the key and requested label names from ``all_names``, which lists keys first."""
        key_count = size(all_names) - len(self.labels)
        labels = F.slice(all_names, key_count + 1, len(self.labels))
        return concat(F.slice(all_names, 1, key_count), let(labels, self.pick))


class ViewQuery(NamedQuery):
    """Filters a view and returns the matching rows as text."""

    def __init__(self, build_view: Callable[[], DataFrame], key: str):
        self.build_view = build_view
        self.key = key

    @cached_property
    def view(self) -> DataFrame:
        return self.build_view()

    @cached_property
    def fields(self) -> dict[str, Field]:
        return fields_from_schema(self.view.schema)

    def rows(
        self, filtered_fields: Collection[str], materializer: Materializer = materialize
    ) -> DataFrame:
        return self.view.select("*", _null_table_name())

    def render(self, matches: DataFrame) -> DataFrame:
        """Add ``row`` and render the view's own columns as text."""
        names = self.view.columns
        rendered = matches.withColumns(
            dict(zip(names, columns_as_text(self.view.schema)))
        )
        return ResultColumns({None: names}).add_row(rendered, listed(names))


class PivotQuery(NamedQuery):
    """Filters attribute rows, then pivots the requested labels per building and type."""

    order = ("building_name", "type_text", "site_name", "type_code")

    def __init__(self, register: Register):
        self.register = register

    @property
    def fields(self) -> dict[str, Field]:
        return {
            name: Field(name, StringType())
            for name in (*SEARCH_KEYS, "label", "value_text")
        }

    def rows(
        self, filtered_fields: Collection[str], materializer: Materializer = materialize
    ) -> DataFrame:
        return self.register.values().select(*self.fields, _null_table_name())

    def narrow(
        self, matches: DataFrame, requests: DataFrame, materializer: Materializer
    ) -> DataFrame:
        return self._requested.narrow(matches, requests, materializer)

    def condense(self, matches: DataFrame) -> DataFrame:
        keys = [*SEARCH_KEYS, "search_id", "table_name"]
        return self._requested.pivot.gather(
            matches, keys, col("label"), col("value_text")
        )

    def request_columns(self) -> list[Column]:
        return [self._requested.request_column()]

    def render(self, matches: DataFrame) -> DataFrame:
        """Render the keys and add ``row`` and ``cells``, one ``(label, cell)`` per pivot column."""
        requested = self._requested
        rendered = matches.withColumns(
            {
                "label": requested.pick(
                    collection_literal(requested.labels, "array<string>")
                ),
                "cell": requested.texts(),
                **{key: render_text(key) for key in SEARCH_KEYS},
            }
        ).withColumn("cells", arrays_zip("label", "cell"))
        columns = ResultColumns({None: [*SEARCH_KEYS, *requested.labels]})
        texts = concat(listed(SEARCH_KEYS), "cell")
        return columns.add_row(rendered, texts, requested.names(columns.names()))

    @cached_property
    def _requested(self) -> RequestedLabels:
        return RequestedLabels(self.register.column_names(non_blank_label()))


class TypeTablesQuery(NamedQuery):
    """Filters every stored type table. Fields missing from a table are treated as null."""

    def __init__(self, register: Register, open_tables: TableLoader):
        self.register = register
        self.open_tables = open_tables

    @cached_property
    def fields(self) -> dict[str, Field]:
        names = set(TABLE_KEYS)
        for tag, is_coded in self.register.catalogue("tag", "is_coded"):
            if tag is not None:
                names.update([tag, tag + TEXT_SUFFIX] if is_coded else [tag])
        # Use numbered column names because tags may differ only in case.
        return {
            name: Field(f"_field_{i}", StringType())
            for i, name in enumerate(sorted(names))
        }

    def rows(
        self, filtered_fields: Collection[str], materializer: Materializer = materialize
    ) -> DataFrame:
        def build_projection(table: WideTable) -> list[Column | str]:
            stored_names = table.columns_by_spelling()
            fields = [
                expr(
                    quoted(stored_names[name])
                    if name in stored_names
                    else "string(NULL)"
                ).alias(self.fields[name].column)
                for name in sorted(filtered_fields)
            ]
            return ["loaded_at", *fields, listed(table.rows.columns[1:]).alias("texts")]

        return union_type_tables(
            self.open_tables(), build_projection, self.register.spark
        )

    def condense(self, matches: DataFrame) -> DataFrame:
        return matches.select("search_id", "table_name", "loaded_at", "texts")

    def render(self, matches: DataFrame) -> DataFrame:
        """Add ``row``, the key columns and ``cells``, an array of ``(label, cell, cell_text)``."""
        stored_names = {}
        original_names = {}
        cell_indices = {}
        for table in self.open_tables():
            names, layout = table.rows.columns[1:], table.layout
            stored_names[table.name], original_names[table.name] = names, list(
                map(table.spelling, names)
            )
            get_index = {name: index for index, name in enumerate(names)}.get
            cell_indices[table.name] = [
                {
                    "label": tag,
                    "cell": get_index(name),
                    "text": get_index(layout.text_columns.get(tag)),
                }
                for tag, name in layout.value_columns.items()
            ]

        def build_cell(entry: Column) -> Column:
            parts = dict(
                label=entry["label"],
                cell=texts[entry["cell"]],
                cell_text=texts[entry["text"]],
            )
            return struct(*(part.alias(name) for name, part in parts.items()))

        texts = col("texts")
        tags = lookup_by_table(
            cell_indices, "array<struct<label: string, cell: int, text: int>>"
        )
        keys = {key: texts[index] for index, key in enumerate(TABLE_KEYS)}
        rendered = matches.withColumns({**keys, "cells": transform(tags, build_cell)})
        return ResultColumns(original_names, stored_names).add_row(rendered, texts)

    def document(self) -> Column:
        loaded_at = create_map(
            lit("loaded_at"), render(col("loaded_at"), TimestampNTZType())
        )
        return to_json(map_concat(loaded_at, "row"))


def named_queries(
    register: Register, tenant_id: int, open_tables: TableLoader
) -> dict[str, NamedQuery]:
    """Return the built-in queries by request name. Type tables are opened lazily."""
    return {
        "buildings": ViewQuery(partial(register.table, "building"), "building_id"),
        "sites": ViewQuery(partial(sites_of, register, tenant_id), "site_id"),
        "persons": ViewQuery(partial(persons_of, register, tenant_id), "person_id"),
        "asset_fields": PivotQuery(register),
        "installations": TypeTablesQuery(register, open_tables),
    }


def lookup_by_table(values: Mapping[str, object], data_type: str) -> Column:
    """Look up a literal by each row's ``table_name``. Queries without tables use the key ``""``."""
    if "" in values:
        return collection_literal(values[""], data_type)
    return collection_literal(values, f"map<string, {data_type}>")[col("table_name")]


def format_row_cells(row: Column, original_names: Column) -> Column:
    """Format a rendered row as a sorted array of ``column=text``, omitting empty values."""

    def format_cell(cell: Column) -> Column:
        return concat(
            coalesce(original_names[cell["key"]], cell["key"]), lit("="), cell["value"]
        )

    return sort_array(
        transform(map_entries(map_filter(row, lambda _, text: text != "")), format_cell)
    )


def _null_table_name() -> Column:
    return lit(None).cast("string").alias("table_name")
