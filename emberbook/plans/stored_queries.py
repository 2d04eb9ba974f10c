"""User-defined SQL queries, loaded from a table or from files without code changes."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from emberbook.functions.text import is_not_blank, render
from emberbook.operators.filters import Field
from emberbook.plans.named_queries import (
    RowFilter,
    NamedQuery,
    TableLoader,
    QueryFailure,
    RequestedLabels,
    ResultColumns,
)
from emberbook.plans.register import Register
from emberbook.session import local_table
from emberbook.sources.files import Location
from emberbook.sources.tables import REGISTER_TABLES
from emberbook.sources.wide_tables import TYPE_TABLE_PREFIX, WideTable
from emberbook.workspace import Materializer, materialize

TABLE_PLACEHOLDER = "<<table>>"
# Every result row contains all pivot columns, so wider results would be too large to deliver.
MAX_PIVOT_COLUMNS = 100_000

# SQLSTATE classes caused by the query: unsupported feature, cardinality, data, constraint, syntax
# or access, program limit, and user-raised errors. A missing path counts as a storage error.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "54", "P0")
_PATH_NOT_FOUND_SQLSTATE = "42K03"
# Matches plan nodes that can run external scripts or call Java methods through reflection.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]*\.(ScriptTransformation|\w*Reflect\w*)"'
)


@dataclass(frozen=True)
class QueryDefinition:
    """The SQL of a stored query. Each field is one query that references register tables by name.

    ``linked_values`` exposes the joined, decoded attributes, and ``:tenant_id`` binds the tenant.
    ``tables_sql`` lists type tables; ``main_sql`` then runs once per table, substituting it for
    ``<<table>>``. ``pivot_sql`` lists labels; the last two columns of ``main_sql`` are then a label
    and a value, pivoted into one column per label and grouped by the remaining columns.
    """

    main_sql: str
    pivot_sql: str | None = None
    tables_sql: str | None = None


def read_definitions_from_table(table: DataFrame) -> dict[str, QueryDefinition]:
    """Read definitions keyed by ``query_name``, treating blank optional SQL as null."""
    optional_columns = (
        when(is_not_blank(name), col(name)) for name in ("pivot_sql", "tables_sql")
    )
    rows = table.select("query_name", "main_sql", *optional_columns).collect()
    return {name: QueryDefinition(*statements) for name, *statements in rows}


def read_definitions_from_folder(folder: Location) -> dict[str, QueryDefinition]:
    """Read each ``<name>.sql`` and its optional ``<name>.pivot.sql`` and ``<name>.tables.sql``."""
    files = (file for file in folder.children() if file.name.endswith(".sql"))
    sql_by_file = {file.name: file.read_text() for file in files}
    main_files = (
        name for name in sql_by_file if not name.endswith((".pivot.sql", ".tables.sql"))
    )
    return {
        name: QueryDefinition(
            *(
                sql_by_file.get(f"{name}{suffix}.sql")
                for suffix in ("", ".pivot", ".tables")
            )
        )
        for name in (file_name.removesuffix(".sql") for file_name in main_files)
    }


@dataclass(frozen=True)
class _QueryResult:
    """Main query output, optionally for one type table, with columns numbered to be unique."""

    table_name: str | None
    rows: DataFrame
    names: Sequence[str]
    fields: Mapping[str, Field]

    @classmethod
    def of(cls, rows: DataFrame, table: WideTable | None = None) -> _QueryResult:
        source_names = rows.columns
        display_names = (
            list(map(table.spelling, source_names)) if table else source_names
        )
        renamed_df = rows.toDF(
            *(f"_column_{index}" for index in range(len(source_names)))
        )
        fields = {}
        # If columns share a display name, filters prefer the first whose source name matches it.
        for index in sorted(
            range(len(source_names)), key=lambda i: display_names[i] != source_names[i]
        ):
            column = renamed_df.schema[index]
            fields.setdefault(display_names[index], Field(column.name, column.dataType))
        return cls(table and table.name, renamed_df, display_names, fields)


class StoredQuery(NamedQuery):
    """Runs and filters a ``QueryDefinition``. Query errors are raised as ``QueryFailure``."""

    def __init__(
        self,
        definition: QueryDefinition,
        register: Register,
        tenant_id: int,
        open_tables: TableLoader,
    ):
        self.definition = definition
        self.tenant_id = tenant_id
        self.open_tables = open_tables
        self.spark = register.spark
        self.sources = {name: partial(register.table, name) for name in REGISTER_TABLES}
        self.sources["linked_values"] = partial(register.values, with_code_text=True)

    @cached_property
    def fields(self) -> dict[str, Field] | None:
        try:
            results = self._results
        except QueryFailure:
            return None
        types = {
            name: field.data_type
            for result in results
            for name, field in result.fields.items()
        }
        return {
            name: Field(f"_field_{i}", types[name]) for i, name in enumerate(types)
        } or None

    def rows(
        self, filtered_fields: Collection[str], materializer: Materializer = materialize
    ) -> DataFrame:
        """Run the query and materialize its full result before any filter is applied.

        This makes row-level failures independent of the requests being served.
        """
        empty_df = local_table(self.spark, "table_name string, texts array<string>")
        with _translate_query_errors():
            dfs = [
                self._as_texts(result, sorted(filtered_fields))
                for result in self._results
            ]
            return materializer(reduce(DataFrame.union, dfs)) if dfs else empty_df

    def run(
        self,
        filtered_fields: Collection[str],
        match: RowFilter,
        materializer: Materializer,
    ) -> DataFrame:
        """Evaluate every row before filtering, but materialize only the matches."""
        df = self.rows(filtered_fields, _block_filter_pushdown)
        with _translate_query_errors():
            matches = materializer(self.condense(match(df)))
            if matches.isEmpty():
                # Force evaluation: Spark skips the query if it can prove that no row matches.
                df.write.format("noop").mode("append").save()
        return matches

    def narrow(
        self, matches: DataFrame, requests: DataFrame, materializer: Materializer
    ) -> DataFrame:
        return (
            self._requested.narrow(matches, requests, materializer)
            if self._requested
            else matches
        )

    def condense(self, matches: DataFrame) -> DataFrame:
        keys = ["search_id", "table_name", "texts"]
        if not self._requested:
            return matches.select(keys)
        return self._requested.pivot.gather(
            matches, [*keys, "raw"], col("label"), col("text")
        )

    def request_columns(self) -> list[Column]:
        return [self._requested.request_column()] if self._requested else []

    def render(self, matches: DataFrame) -> DataFrame:
        if not (requested := self._requested):
            columns = ResultColumns(
                {result.table_name: result.names for result in self._results}
            )
            return columns.add_row(matches, col("texts"))
        columns = ResultColumns(
            {
                result.table_name: [*result.names[:-2], *requested.labels]
                for result in self._results
            }
        )
        rendered_values = concat("texts", requested.texts())
        return columns.add_row(
            matches, rendered_values, requested.names(columns.names())
        )

    def view(self) -> DataFrame:
        """Return the raw result of a query that has no ``tables_sql``."""
        return self._plan(self.definition.main_sql)

    @cached_property
    def _results(self) -> list[_QueryResult]:
        if not self.definition.tables_sql:
            return [_QueryResult.of(self.view())]
        name = col("name")
        prefix = when(~name.startswith(TYPE_TABLE_PREFIX), TYPE_TABLE_PREFIX).otherwise(
            ""
        )
        table_names = self._names(self.definition.tables_sql).select(
            concat(prefix, name).alias("name")
        )
        tables = {table.name: table for table in self.open_tables()}
        with _translate_query_errors():
            selected_tables = sorted(
                table_names.where(name.isin(list(tables))).distinct().collect()
            )
        main_sql = self.definition.main_sql.replace(TABLE_PLACEHOLDER, "type_table")

        def query_table(table: WideTable) -> _QueryResult:
            df = self._plan(main_sql, type_table=partial(table.rows.drop, "loaded_at"))
            return _QueryResult.of(df, table)

        return [query_table(tables[row.name]) for row in selected_tables]

    @cached_property
    def _requested(self) -> RequestedLabels | None:
        if not self.definition.pivot_sql:
            return None
        labels_df = (
            self._names(self.definition.pivot_sql)
            .where(is_not_blank("name"))
            .distinct()
        )
        labels = sorted(name for (name,) in labels_df.take(MAX_PIVOT_COLUMNS + 1))
        if len(labels) > MAX_PIVOT_COLUMNS:
            raise QueryFailure(f"It pivots on more than {MAX_PIVOT_COLUMNS} labels")
        if any(len(result.names) < 2 for result in self._results):
            raise QueryFailure("A query that pivots must end in a label and a text")
        return RequestedLabels(labels)

    def _as_texts(
        self, result: _QueryResult, filtered_fields: Sequence[str]
    ) -> DataFrame:
        """Project a result to a common schema: filter fields plus columns rendered as strings."""

        def project_field(name: str) -> Column:
            value = (
                col(result.fields[name].column) if name in result.fields else lit(None)
            )
            return value.cast(self.fields[name].data_type).alias(
                self.fields[name].column
            )

        output_fields, pivot_columns = result.rows.schema.fields, []
        if self._requested:
            *keys, label, text = (
                col(column.name).cast("string") for column in output_fields
            )
            raw_keys = array(*keys).cast("array<string>").alias("raw")
            output_fields, pivot_columns = output_fields[:-2], [
                raw_keys,
                label.alias("label"),
                text.alias("text"),
            ]
        rendered_values = array(
            *(render(col(column.name), column.dataType) for column in output_fields)
        )
        return result.rows.select(
            lit(result.table_name).cast("string").alias("table_name"),
            rendered_values.cast("array<string>").alias("texts"),
            *map(project_field, filtered_fields),
            *pivot_columns,
        )

    def _names(self, sql: str) -> DataFrame:
        df = self._plan(sql)
        if len(df.columns) != 1:
            raise QueryFailure("A list of tables or labels must have one column")
        return df.toDF("name").select(col("name").cast("string"))

    def _plan(self, sql: str, **extra_sources: Callable[[], DataFrame]) -> DataFrame:
        """Resolve a single read-only query, binding the tables it references as CTEs."""
        sources = self.sources | extra_sources
        sql = (
            re.sub(rf"\{{({'|'.join(sources)})\}}", r"\1", sql)
            .strip()
            .removesuffix(";")
        )
        tokens = set(re.findall(r"\w+", sql.lower()))
        tables = {name: source() for name, source in sources.items() if name in tokens}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        bound_sql = f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)" if tables else sql
        with _translate_query_errors():
            # Parse the SQL on its own first, so it cannot run a command or escape the subquery.
            self.spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
            df = self.spark.sql(bound_sql, {"tenant_id": self.tenant_id}, **tables)
        if _CODE_EXECUTION_PATTERN.search(df._jdf.queryExecution().analyzed().toJSON()):
            raise QueryFailure("A stored query may only read")
        return df


def _block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block Catalyst's predicate pushdown."""
    return rows.select(inline(array(struct(*rows.columns))))


@contextmanager
def _translate_query_errors() -> Iterator[None]:
    """Re-raise query errors as ``QueryFailure``. Storage and cluster errors propagate unchanged."""
    try:
        yield
    except PySparkException as error:
        sql_state = error.getSqlState() or ""
        if (
            sql_state.startswith(_QUERY_ERROR_SQLSTATE_CLASSES)
            and sql_state != _PATH_NOT_FOUND_SQLSTATE
        ):
            raise QueryFailure(str(error).strip().splitlines()[0]) from error
        raise
