"""Ad hoc searches that take filters and a template as arguments instead of from a request."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from emberbook.operators.filters import Filter, build_search_predicate, search
from emberbook.plans.answers import load_query
from emberbook.plans.register import DEFAULT_TENANT, DEFECTIVE_STATES, TABLE_KEYS
from emberbook.sources.tables import read_table

BUILDING_TEMPLATE = "1 | 2 & (3 | 10)"
BUILDING_FILTERS = (
    Filter(1, "building_name", "like", ["ø%hall"]),
    Filter(2, "building_type", "in", ["school", "Nursery"]),
    Filter(3, "completed_at", "between", ["1995-01-01", "1999-01-01"]),
    Filter(10, "floors", "equal", ["3"]),
)
BUILDING_SUMMARY = (
    "building_id",
    "site_id",
    "building_name",
    "building_type",
    "completed_at",
    "floors",
    "gross_area",
)

DEFECT_FILTERS = (Filter(1, "service_state", "in", DEFECTIVE_STATES),)
WELL_EQUIPPED_FILTERS = (Filter(1, "asset_count", "between", ["5", "1000000000"]),)

# Example stored queries bundled with the package.
EXAMPLE_QUERIES_DIR = f"file://{Path(__file__).with_name('example_queries')}"


def building_template_search(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = BUILDING_FILTERS,
    template: str = BUILDING_TEMPLATE,
    columns: Sequence[str] = BUILDING_SUMMARY,
) -> DataFrame:
    """Search buildings using numbered filters and a template, preserving column types."""
    return search(read_table(spark, data_dir, "building"), filters, template).select(
        *columns
    )


def search_type_tables(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = DEFECT_FILTERS,
    template: str = "1",
    tables_dir: str | None = None,
) -> DataFrame:
    """Search all type tables and return the non-empty cells of the matching rows.

    A field missing from a table is treated as null: it matches no filter and raises no error.
    """
    query = load_query(spark, data_dir, "installations", tables_dir=tables_dir)
    predicate = build_search_predicate(filters, template, query.fields)
    matches = query.rows(
        {spec.field for spec in filters}.intersection(query.fields)
    ).where(predicate)
    matches = query.render(matches)
    non_empty_cells = inline(F.filter("cells", lambda cell: cell["cell"] != ""))
    return matches.select("table_name", *TABLE_KEYS, non_empty_cells).withColumnRenamed(
        "label", "tag"
    )


def search_stored_query(
    spark: SparkSession,
    data_dir: str,
    name: str = "building_equipment",
    filters: Sequence[Filter] = WELL_EQUIPPED_FILTERS,
    template: str = "1",
    queries_dir: str = EXAMPLE_QUERIES_DIR,
    tenant_id: int = DEFAULT_TENANT,
) -> DataFrame:
    """Search the results of the stored query ``<name>.sql``, to test it before deployment."""
    query = load_query(
        spark, data_dir, name, tenant_id=tenant_id, queries_dir=queries_dir
    )
    return search(query.view(), filters, template)
