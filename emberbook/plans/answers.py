"""Process a table of search requests and write the results as JSON Lines."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    inline,
    inline_outer,
    isnull,
    lit,
    sha2,
    size,
    to_json,
    when,
    zeroifnull,
)

from emberbook.functions.columns import collection_literal, with_column_evaluated_once
from emberbook.functions.dates import format_file_timestamp
from emberbook.functions.json_text import OBJECT_TYPE
from emberbook.functions.text import folder_name, folder_name_from_str, render_text
from emberbook.operators import envelopes
from emberbook.operators.matching import SearchIndex
from emberbook.operators.requests import FAILED, OK, check_requests, decode_requests
from emberbook.plans.named_queries import (
    NamedQuery,
    QueryFailure,
    format_row_cells,
    named_queries,
)
from emberbook.plans.register import DEFAULT_TENANT, SEARCH_KEYS, TABLE_KEYS, Register
from emberbook.plans.stored_queries import (
    StoredQuery,
    read_definitions_from_folder,
    read_definitions_from_table,
)
from emberbook.plans.type_tables import open_store
from emberbook.session import local_table
from emberbook.sources import sinks
from emberbook.sources.files import Location
from emberbook.sources.tables import SCHEMAS, read_table, get_register_fingerprint
from emberbook.sources.wide_tables import TypeTableStore, WideTable
from emberbook.workspace import (
    Materializer,
    materialize,
    materialize_bucketed,
    once,
    output_folder,
    run_concurrently,
)

QuerySource = Callable[[], dict[str, NamedQuery]]

_COUNT_COLUMNS = ("row_count", "result_count")

log = logging.getLogger(__name__)


def build_query_source(
    spark: SparkSession,
    data_dir: str,
    tenant_id: int = DEFAULT_TENANT,
    tables_dir: str | None = None,
    queries_dir: str | None = None,
    queries_table: str | None = None,
    share_values: bool = False,
) -> QuerySource:
    """Return a function that loads the built-in and stored queries, keyed by name.

    Stored queries are SQL files in ``queries_dir`` or rows of the Parquet table ``queries_table``.
    Each call re-reads the files, so a running service picks up a reloaded register, new queries
    and refreshes of ``tables_dir``. Without ``tables_dir``, type tables are built lazily and
    rebuilt after the register changes.

    With ``share_values``, the attribute rows are shuffled by asset once per register version,
    instead of once per query in every batch.
    """
    bucketing_lock = threading.Lock()

    @lru_cache(maxsize=1)
    def bucket_values_by_asset(_fingerprint: object) -> DataFrame:
        return materialize_bucketed(
            read_table(spark, data_dir, "field_value"), "asset_id"
        )

    def get_bucketed_values() -> DataFrame:
        with bucketing_lock:
            return bucket_values_by_asset(get_register_fingerprint(spark, data_dir))

    def load_register() -> Register:
        register = Register.in_folder(spark, data_dir)
        return (
            register.with_values_by_asset(once(get_bucketed_values))
            if share_values
            else register
        )

    @lru_cache(maxsize=1)
    def get_table_store(_cache_key: object) -> TypeTableStore:
        return open_store(spark, load_register(), tables_dir)

    def load_queries() -> dict[str, NamedQuery]:
        @once
        def open_tables() -> list[WideTable]:
            return get_table_store(
                tables_dir or get_register_fingerprint(spark, data_dir)
            ).tables()

        register, definitions = load_register(), {}
        if queries_table:
            table = spark.read.schema(SCHEMAS["stored_query"]).parquet(queries_table)
            definitions |= read_definitions_from_table(table)
        if queries_dir:
            definitions |= read_definitions_from_folder(Location(spark, queries_dir))
        stored_queries = {
            name: StoredQuery(definition, register, tenant_id, open_tables)
            for name, definition in definitions.items()
        }
        return stored_queries | named_queries(register, tenant_id, open_tables)

    return load_queries


def load_query(spark: SparkSession, data_dir: str, name: str, **options) -> NamedQuery:
    """Load a query by name, forwarding ``options`` to ``build_query_source``."""
    return build_query_source(spark, data_dir, **options)()[name]


def check(
    messages: DataFrame,
    queries: Mapping[str, NamedQuery],
    materializer: Materializer = materialize,
) -> tuple[DataFrame, dict[str, NamedQuery]]:
    """Decode, validate and materialize the request in each parsed envelope's payload.

    Also returns the active queries. Unreferenced stored queries are excluded and never planned.
    """
    decoded = decode_requests(messages)
    unused_names = {
        name for name, query in queries.items() if isinstance(query, StoredQuery)
    }
    if unused_names:
        requested_names = (
            decoded.select("query_name")
            .where(col("query_name").isin(unused_names))
            .distinct()
        )
        unused_names -= {name for (name,) in requested_names.collect()}
    active_queries = {
        name: query for name, query in queries.items() if name not in unused_names
    }
    planning_tasks = [
        partial(getattr, query, "fields") for query in active_queries.values()
    ]
    fields = dict(
        zip(active_queries, run_concurrently(messages.sparkSession, planning_tasks))
    )
    return materializer(check_requests(decoded, fields)), active_queries


def parse_request_files(files: DataFrame) -> DataFrame:
    """Parse request files and label each by arrival time and file name for use in result names."""
    label = concat(
        format_file_timestamp("landed_at"), lit("-"), folder_name("file_name")
    )
    return envelopes.parse_json_envelopes(files).withColumn("request_label", label)


def is_ok() -> Column:
    return col("status") == OK


def rejected(requests: DataFrame, *id_columns: str) -> DataFrame:
    """Return invalid and failed requests, with the ``reason`` and any error ``detail``."""
    reason = col("status").alias("reason")
    return requests.where(~is_ok()).select(
        *id_columns, "query_name", reason, "detail", "body"
    )


@dataclass(frozen=True)
class QueryResponses:
    """Requests with their final ``status``, and the materialized matching rows for each query."""

    requests: DataFrame
    queries: Mapping[str, NamedQuery]
    matches: Mapping[str, DataFrame]

    @classmethod
    def to(
        cls,
        messages: DataFrame,
        queries: Mapping[str, NamedQuery],
        materializer: Materializer = materialize,
    ) -> QueryResponses:
        """Validate the requests in parsed envelopes and run each query once for all its requests.

        Request text is only treated as data, so it cannot make a query fail. If a stored query
        fails, its requests are marked ``failed`` and other requests are unaffected.
        """
        requests, queries = check(messages, queries, materializer)
        fields = {name: query.fields for name, query in queries.items() if query.fields}
        valid_requests = requests.where(is_ok() & col("query_name").isin(list(fields)))
        index = SearchIndex.of(valid_requests, fields, materializer)
        matches = {}
        failures = {}

        def match_rows(name: str, df: DataFrame) -> DataFrame:
            query_requests = valid_requests.where(col("query_name") == name)
            return queries[name].narrow(
                index.match(name, df), query_requests, materializer
            )

        def try_run_query(name: str) -> None:
            query = queries[name]
            try:
                if name in fields:
                    matches[name] = query.run(
                        index.fields[name], partial(match_rows, name), materializer
                    )
                else:
                    query.rows([], materializer)
            except QueryFailure as exc:
                log.error("The query %s failed: %s", name, exc)
                failures[name] = str(exc)

        names_to_run = [
            name for name in queries if name not in fields or index.shapes[name]
        ]
        run_concurrently(
            messages.sparkSession,
            [partial(try_run_query, name) for name in names_to_run],
        )
        detail = when(
            is_ok(), collection_literal(failures, OBJECT_TYPE)[col("query_name")]
        )
        status = when(detail.isNotNull(), FAILED).otherwise(col("status"))
        return cls(
            requests.withColumns({"status": status, "detail": detail}), queries, matches
        )

    def results(
        self, name: str, *request_columns: str, ordered: bool = False
    ) -> DataFrame:
        """Return a query's rendered rows, once per matching request, with a ``document`` column."""
        query = self.queries[name]
        query_requests = self.requests.where(
            is_ok() & (col("query_name") == name)
        ).select("search_id", "query_name", *request_columns, *query.request_columns())
        df = self._matches(name).join(query_requests, "search_id")
        if ordered:
            # Sort before rendering, while the rows are still small. Precompute the keys as columns,
            # since the sort would re-evaluate an expression for every comparison.
            sort_keys = {
                f"_order_{n}": render_text(key) for n, key in enumerate(query.order)
            }
            df = df.withColumns({"result": _result_name(), **sort_keys})
            df = df.orderBy("result", *sort_keys).drop(*sort_keys) if sort_keys else df
        return query.render(df).withColumn("document", query.document())

    def all_results(self, *request_columns: str) -> DataFrame:
        """Union the ``results`` of all queries on their common columns."""
        common_schema = f"table_name string, row {OBJECT_TYPE}, spellings {OBJECT_TYPE}, document string"
        empty_df = self.requests.select("query_name", *request_columns).limit(0)
        empty_df = empty_df.unionByName(
            local_table(self._spark, common_schema), allowMissingColumns=True
        )
        result_dfs = (
            self.results(name, *request_columns) for name in sorted(self.matches)
        )
        return reduce(
            DataFrame.union,
            (df.select(empty_df.columns) for df in result_dfs),
            empty_df,
        )

    def named_writes(self, folder: Location) -> Iterator[Callable[[], None]]:
        """Return a write task per query, partitioned as ``result=<query>[-<table>]@<request_label>``."""

        def write_results(name: str) -> None:
            lines = self.results(name, "request_label", ordered=True).select(
                "result", "document"
            )
            target = folder / f"query={folder_name_from_str(name)}"
            lines.write.mode("overwrite").partitionBy("result").text(target.path)

        return (partial(write_results, name) for name in self.matches)

    def ledger(self) -> DataFrame:
        """Return the requests with ``row_count``, ``result_count``, ``first_id`` and ``last_id``."""

        def select_matched_ids(name: str) -> DataFrame:
            key = self.queries[name].key
            return self.matches[name].select(
                "search_id", "table_name", key or lit(None)
            )

        empty_df = local_table(
            self._spark, "search_id string, table_name string, id bigint"
        )
        search_stats = (
            reduce(
                DataFrame.union, map(select_matched_ids, sorted(self.matches)), empty_df
            )
            .groupBy("search_id")
            .agg(
                count("*").alias("row_count"),
                size(collect_set(coalesce("table_name", lit("")))).alias(
                    "result_count"
                ),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
        )
        counts = {name: when(is_ok(), zeroifnull(name)) for name in _COUNT_COLUMNS}
        keyed_requests = self.requests.withColumn(
            "search_id", when(is_ok(), col("search_id"))
        )
        return keyed_requests.join(search_stats, "search_id", "left").withColumns(
            counts
        )

    @property
    def _spark(self) -> SparkSession:
        return self.requests.sparkSession

    def _matches(self, name: str) -> DataFrame:
        if name in self.matches:
            return self.matches[name]
        query = self.queries[name]
        return query.condense(query.rows([]).withColumn("search_id", lit("")).limit(0))


def _result_name() -> Column:
    prefix = concat_ws("-", folder_name("query_name"), folder_name("table_name"))
    return concat_ws("@", prefix, "request_label")


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    queries_dir: str | None = None,
) -> DataFrame:
    """Return each request file's status (``ok`` or its first error) and quarantine invalid ones."""
    queries = build_query_source(spark, data_dir, queries_dir=queries_dir)()
    requests, _ = check(_archive(spark, data_dir), queries)
    sinks.quarantine(rejected(requests, "file_name"), output_folder(spark, output_dir))
    return requests.select("file_name", "query_name", "status")


def answer_building_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every valid building search and render the matching buildings as text."""
    return _answer_view(spark, data_dir, output_dir, "buildings", DEFAULT_TENANT)


def answer_site_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Run every valid site search over one tenant's sites and their post towns."""
    return _answer_view(spark, data_dir, output_dir, "sites", tenant_id)


def answer_person_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Run every valid person search over one tenant's contacts, roles and companies."""
    return _answer_view(spark, data_dir, output_dir, "persons", tenant_id)


def answer_pivot_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every valid pivot search, writing wide rows and returning their non-empty cells.

    Filters apply before the pivot, so a filter on ``value_text`` removes cells.
    """
    query = load_query(spark, data_dir, "asset_fields")
    results = _answer_archive(spark, data_dir, output_dir, "asset_fields", query)
    return results.select(
        "file_name",
        size("cells").alias("column_count"),
        *SEARCH_KEYS,
        inline_outer(F.filter("cells", lambda cell: cell["cell"] != "")),
    )


def answer_type_table_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Run every valid equipment search across all type tables, with one result per table."""
    query = load_query(spark, data_dir, "installations", tables_dir=tables_dir)
    results = _answer_archive(spark, data_dir, output_dir, "installations", query)
    cells = results.select("file_name", "table_name", *TABLE_KEYS, inline("cells"))
    return cells.withColumnRenamed("label", "tag")


def answer_stored_query_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Run every request in ``request_drop`` that references a query in ``stored_query``.

    Returns the written result rows, each as its sorted, non-empty ``cells``. A request that is
    rejected, fails or matches nothing gets one row with null ``cells``. Rejected and failed
    requests are also quarantined.
    """
    output = output_folder(spark, output_dir)
    table_path = f"{data_dir}/stored_query.parquet"
    queries = build_query_source(
        spark,
        data_dir,
        tables_dir=tables_dir,
        queries_table=table_path,
        share_values=True,
    )()
    stored_queries = {
        name: query for name, query in queries.items() if isinstance(query, StoredQuery)
    }
    messages = envelopes.parse_json_envelopes(
        read_table(spark, data_dir, "request_drop")
    )
    responses = QueryResponses.to(
        messages.withColumn("request_label", col("drop_id").cast("string")),
        stored_queries,
    )
    requests = responses.requests.where(col("query_name").isin(list(stored_queries)))
    write_quarantine = partial(
        sinks.quarantine, rejected(requests, "drop_id", "file_name"), output
    )
    run_concurrently(
        spark, [*responses.named_writes(output / "results"), write_quarantine]
    )

    request_columns = ["drop_id", "query_name", "status"]
    result_metadata = responses.all_results(
        "drop_id", "status", "request_label"
    ).select(
        *request_columns,
        "table_name",
        _result_name().alias("result"),
        to_json("spellings").alias("names"),
    )
    result_metadata = materialize(result_metadata.distinct())
    output_lines = sinks.read_output(
        output / "results", "value string, result string", "text"
    )
    row, spellings = (from_json(name, OBJECT_TYPE) for name in ("value", "names"))
    results = with_column_evaluated_once(
        output_lines.join(result_metadata, "result"), "row", row
    ).select(
        *request_columns,
        "table_name",
        size("row").alias("column_count"),
        format_row_cells(col("row"), spellings).alias("cells"),
    )
    # An outer join from the requests would shuffle all of a request's rows to one task.
    unmatched_requests = requests.select(request_columns).join(
        result_metadata, "drop_id", "left_anti"
    )
    return results.unionByName(unmatched_requests, allowMissingColumns=True)


def request_filter_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each building search filter, the rows it matches and the nulls in its field.

    Each filter runs as a standalone search, so the filters and requests share one scan.
    """
    query = load_query(spark, data_dir, "buildings")
    buildings = query.rows(query.fields)
    requests = check(_archive(spark, data_dir), {"buildings": query})[0].where(is_ok())
    spec = col("spec")
    standalone_spec = spec.withField("id", lit(1).cast("bigint"))
    filters = requests.select(
        "file_name", "search_id", explode("filters").alias("spec")
    )
    filters = filters.withColumn("alone_id", sha2(to_json(standalone_spec), 256))
    searches = requests.select("query_name", "search_id", "template", "filters").union(
        filters.select(lit("buildings"), "alone_id", lit("1"), array(standalone_spec))
    )
    matches = SearchIndex.of(searches, {"buildings": query.fields}).match(
        "buildings", buildings
    )
    hit_counts = materialize(matches.groupBy("search_id").count())
    null_counts = buildings.agg(
        *(count_if(isnull(name)).alias(name) for name in query.fields)
    ).unpivot([], None, "field_name", "null_count")
    return (
        filters.join(hit_counts.toDF("alone_id", "pass_count"), "alone_id", "left")
        .join(hit_counts.toDF("search_id", "request_count"), "search_id", "left")
        .join(null_counts, spec["field"] == col("field_name"))
        .select(
            "file_name",
            spec["id"].alias("filter_id"),
            "field_name",
            spec["type"].alias("filter_type"),
            "pass_count",
            "null_count",
            "request_count",
        )
        .fillna({"pass_count": 0, "request_count": 0})
    )


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_request_files(read_table(spark, data_dir, "request_file"))


def _answer_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    query: NamedQuery,
) -> DataFrame:
    responses = QueryResponses.to(_archive(spark, data_dir), {name: query})
    run_concurrently(
        spark, responses.named_writes(output_folder(spark, output_dir) / "results")
    )
    return responses.results(name, "file_name")


def _answer_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    tenant_id: int,
) -> DataFrame:
    query = load_query(spark, data_dir, name, tenant_id=tenant_id)
    results = _answer_archive(spark, data_dir, output_dir, name, query)
    return results.select("file_name", *query.fields)
