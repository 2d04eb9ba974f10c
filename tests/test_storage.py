"""Tests for table storage layout and behavior across reruns and failures."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from emberbook import workspace
from emberbook.plans import type_tables
from emberbook.plans.answers import build_query_source
from emberbook.plans.register import Register
from emberbook.sources import jdbc
from emberbook.sources.files import Location
from emberbook.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from emberbook.sources.lease import exclusive_run
from emberbook.sources.tables import read_table
from emberbook.sources.wide_tables import TypeTableStore
from tests import awkward
from tests.awkward import entry, page
from tests.helpers import JOBS, assert_same_rows, read_text_lines, read_parquet_records
from tests.plain_requests import TABLE_KEYS, render


@pytest.fixture
def database(spark, setting):
    """Yield an empty embedded database and configure the Spark session to use it."""
    with jdbc.embedded_database(spark) as url:
        setting(f"{jdbc.SETTINGS_PREFIX}url", url)
        with jdbc.open_database(spark) as db:
            yield db


def nulls_first_sort_key(row, *columns):
    return [(row[column] is not None, row[column]) for column in columns]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("asset_attribute_listing", ["label"]),
        ("sorted_building_directory", ["sort_position"]),
        ("pivot_all_labels", ["building_name", "type_text"]),
        ("pivot_coded_fields", ["type_code"]),
    ],
)
def test_output_files_are_sorted(data, job, order):
    sort_keys = [
        nulls_first_sort_key(row, *order)
        for row in read_parquet_records(data.result(job).output)
    ]
    assert sort_keys == sorted(sort_keys)


def test_report_has_one_html_row_per_line_in_order(data):
    result = data.result("hub_run_report")
    expected_prefixes = [
        f'<tr data-run="{r.run_id}" data-row="{r.row_no}">' for r in sorted(result.rows)
    ]
    lines = read_text_lines(result.output)
    assert [line.partition("<td>")[0] for line in lines] == expected_prefixes
    assert all(line.count("<") == 12 for line in lines)


def test_repair_is_idempotent(spark, data):
    result = data.result("repair_register_text")
    assert JOBS["repair_register_text"](spark, str(result.output)).isEmpty()
    expected = {row["building_id"]: row for row in data.table("building")}
    for change in [row for row in result.rows if row.table_name == "building"]:
        expected[change.row_id][change.column_name] = change.repaired_text
    assert_same_rows(
        read_parquet_records(result.output / "building.parquet"), expected.values()
    )


def test_repair_refuses_to_overwrite_its_input(build):
    data = build(**awkward.TABLES)
    before = data.table("site")
    with pytest.raises(ValueError, match="another output_dir"):
        data.run("repair_register_text", output_dir=f"file://{data.folder}/")
    assert data.table("site") == before


def test_refresh_replaces_schemas_and_drops_obsolete_type_tables(
    spark, build, tmp_path
):
    build(**awkward.TABLES).run("refresh_type_tables", output_dir=str(tmp_path))
    (tmp_path / "notes").mkdir()
    (tmp_path / "INST_view.sql").write_text("SELECT 1")
    subset = build(**awkward.TABLES | {"field_def": awkward.FIELDS[:2]})
    subset.run("refresh_type_tables", output_dir=str(tmp_path))

    tags = ["location", "service_state", "service_state_tekst"]
    [first_row, *_] = read_parquet_records(tmp_path / "version-000002" / "INST_EXT")
    assert list(first_row) == ["loaded_at", *TABLE_KEYS, *tags]
    catalog = subset.run("installed_type_catalog", tables_dir=str(tmp_path))
    assert {row.table_name for row in catalog.rows} == {"INST_EXT"}
    assert (tmp_path / "INST_view.sql").exists()


def test_interrupted_refresh_keeps_last_committed_version_readable(
    build, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("killed")

    data = build(**awkward.TABLES)
    subset = build(**awkward.TABLES | {"asset": awkward.ASSETS[:1]})
    first_result = data.run("refresh_type_tables", output_dir=str(tmp_path))
    catalog = data.run("installed_type_catalog", tables_dir=str(tmp_path)).rows
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        patch.setattr(Location, "write_whole", simulate_crash)
        subset.run("refresh_type_tables", output_dir=str(tmp_path))
    assert_same_rows(
        data.run("installed_type_catalog", tables_dir=str(tmp_path)).rows, catalog
    )

    rows = subset.run("refresh_type_tables", output_dir=str(tmp_path)).rows
    assert_same_rows(rows, subset.sql("refresh_type_tables").to_pylist())
    assert_same_rows(first_result.frame.collect(), first_result.rows)


def test_running_service_picks_up_refreshed_tables_and_register_changes(
    spark, build, tmp_path
):
    def refresh_and_count_rows():
        data.run("refresh_type_tables", output_dir=str(tmp_path))
        return [source()["installations"].rows([]).count() for source in sources]

    data = build(**awkward.TABLES | {"asset": awkward.ASSETS[:1]})
    sources = [
        build_query_source(spark, str(data.folder), tables_dir=d)
        for d in (str(tmp_path), None)
    ]
    assert refresh_and_count_rows() == [1, 1]
    data.add("asset", [awkward.ASSETS[3]])
    assert refresh_and_count_rows() == [2, 2]


def test_refresh_preserves_unmanaged_directories(build, tmp_path):
    (tmp_path / "INST_EXT").mkdir()
    (tmp_path / "INST_EXT" / "hose.txt").write_text("Unroll first.")
    assert (
        build(**awkward.TABLES)
        .run("refresh_type_tables", output_dir=str(tmp_path))
        .rows
    )
    assert (tmp_path / "INST_EXT" / "hose.txt").read_text() == "Unroll first."


def test_refresh_is_skipped_while_lease_is_held(spark, build, tmp_path):
    register = Register.in_folder(spark, str(build(**awkward.TABLES).folder))
    store = TypeTableStore(Location(spark, tmp_path))
    with exclusive_run(store.leases) as acquired:
        assert acquired
        assert not type_tables.refresh(
            register, store, awkward.BASE_TIME, type_tables.column_name_by_tag()
        )
        assert store.tables() == []


def test_stale_lease_expires(spark, tmp_path):
    (tmp_path / "1-killed").touch()
    os.utime(tmp_path / "1-killed", (0, 0))
    with exclusive_run(Location(spark, tmp_path)) as acquired:
        assert acquired
    assert [file.name for file in tmp_path.iterdir()] == ["1-killed"]


def test_reload_quarantines_invalid_records(build):
    entries = entry(1, "2024-03-01", 1), entry(2, "2024-02-01", None)
    pages = [
        page(1, "2024-02", "2024-04-01", *entries),
        page(2, "2024-02", "2024-04-02", body="?"),
    ]
    output = (
        build(timesheet_page=pages * 2).run("reload_month", year=2024, month=2).output
    )
    reasons = [row["reason"] for row in read_parquet_records(output / "quarantine")]
    assert sorted(reasons) == ["invalid_entry", "outside_month", "unreadable_page"]


@pytest.mark.parametrize("buckets", ["1", "3"])
def test_keyed_table_stays_consistent_across_failures_and_compactions(
    spark, setting, tmp_path, buckets
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), schema)

    setting(BUCKETS_SETTING, buckets)
    schema, expected = "key string, value int", {}
    table = KeyedTable(Location(spark, tmp_path), schema, ["key"], compact_every=2)
    for version, (key, deleted_key) in enumerate(
        zip(["a", None, "b", None, "c", "a", "d"], "xxaxbxc")
    ):
        table.upsert(
            make_df((key, version)), version, removed=make_df((deleted_key, None))
        )
        table.upsert(make_df((key, -1)), version)
        expected = {k: v for k, v in expected.items() if k != deleted_key} | {
            key: version
        }
        assert_same_rows(table.read().collect(), expected.items())
    assert buckets != "1" or not (tmp_path / "part=000000000000-changes").exists()

    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_df(("a", 9)).withColumn("value", raise_error("stopped").cast("int"))
        )
    reopened = KeyedTable(Location(spark, tmp_path), schema, ["key"])
    assert_same_rows(reopened.read().collect(), expected.items())


def test_merge_reads_and_rewrites_only_the_affected_bucket(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(
        Location(spark, tmp_path), "key long, value long", ["key"], compact_every=2
    )
    table.upsert(spark.range(200).selectExpr("id AS key", "1 AS value"))
    updates_df = spark.range(7, 8).selectExpr("int(id) AS key", "1 AS value")
    table.merge(updates_df, sum_by_key)
    [affected_bucket] = [
        folder.name for folder in tmp_path.glob("part=*1-changes/bucket=*")
    ]

    unaffected_files = {
        f: f.read_bytes()
        for f in tmp_path.rglob("part-*")
        if f.parent.name != affected_bucket
    }
    for file in unaffected_files:
        file.write_text("deliberately unreadable for a while")
    table.merge(updates_df, sum_by_key)
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    assert unaffected_files and [
        f.name for f in tmp_path.glob("part=*-snapshot/bucket=*")
    ] == [affected_bucket]
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 1) | {7: 3}


def test_retried_tasks_do_not_insert_duplicates(spark, monkeypatch):
    append = jdbc.Database.append
    monkeypatch.setattr(
        jdbc.Database, "append", lambda *args: [append(*args), append(*args)]
    )
    with jdbc.open_database(spark) as database:
        database.replace_where("numbers", [], spark.range(50).union(spark.range(3)))
        stored_rows = database.read("numbers", "id").collect()
    assert sorted(row.id for row in stored_rows) == sorted([*range(50), *range(3)])


def test_failed_database_load_preserves_existing_rows(spark):
    with jdbc.open_database(spark) as database:
        database.append(spark.range(3), "numbers")
        with pytest.raises(Exception, match="NO_SUCH_COLUMN"):
            database.replace_where(
                "numbers", ["1 = 1", "no_such_column = 1"], spark.range(9)
            )
        assert database.read("numbers", "id").count() == 3


def test_materialize_writes_to_the_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        workspace.collect_bounded(spark.range(3), 2, "things")
