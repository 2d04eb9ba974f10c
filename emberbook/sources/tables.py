"""Schemas and readers for input tables at ``<data_dir>/<name>.parquet`` (a file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from emberbook.sources.files import MAX_FILE_AGE_OPTIONS, FileState, Location

SCHEMAS = {
    "site": "site_id bigint, tenant_id bigint, site_name string, site_ref string, postcode string",
    "building": """
        building_id bigint, site_id bigint, building_name string, street string,
        municipality string, cadastral_ref string, building_type string, year_built int,
        completed_at timestamp_ntz, extension string, renovated string, construction string,
        footprint double, gross_area double, floors double, extra_levels string,
        special_fire_risk string, building_ref string, heritage string, year_renovated int""",
    "asset": """
        asset_id bigint, building_id bigint, site_id bigint, tenant_id bigint, type_code string""",
    "asset_type": "tenant_id bigint, type_code string, type_text string",
    "field_def": """
        field_id bigint, tenant_id bigint, type_code string, label string, tag string,
        field_kind string, code_type string""",
    "field_value": "value_id bigint, asset_id bigint, field_id bigint, value_text string",
    "code_list": "tenant_id bigint, code_type string, code string, code_text string",
    "person": """
        person_id bigint, tenant_id bigint, first_name string, last_name string, title string,
        role_id bigint, company_id bigint""",
    "hub_message": "message_id bigint, received_at timestamp_ntz, wire_format string, body string",
    "request_file": "file_name string, landed_at timestamp_ntz, body string",
    "hub_log": """
        event_id bigint, run_id bigint, thread_no int, category int, logged_at timestamp_ntz,
        log_text string""",
    "timesheet_page": "page_id bigint, date_from date, fetched_at timestamp_ntz, body string",
    "xml_file": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "stored_query": "query_name string, main_sql string, pivot_sql string, tables_sql string",
    "request_drop": "drop_id bigint, file_name string, landed_at timestamp_ntz, body string",
}

REGISTER_TABLES = (
    *("site", "building", "asset", "asset_type"),
    *("field_def", "field_value", "code_list", "person"),
)

BATCH_SIZE_SETTING = "spark.emberbook.stream.maxBytesPerTrigger"
BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    # The file source requires a directory or glob, so match a single file with a glob.
    path = f"{data_dir}/{{{location.name}}}" if location.is_file() else location.path
    default_max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_SIZE_SETTING, str(default_max_bytes)),
        )
        .options(**MAX_FILE_AGE_OPTIONS)
        .parquet(path)
    )


def get_register_fingerprint(
    spark: SparkSession, data_dir: str
) -> tuple[FileState, ...]:
    """Return a fingerprint that changes whenever a register file changes."""
    locations = (
        Location(spark, data_dir) / f"{name}.parquet" for name in REGISTER_TABLES
    )
    return tuple(file for location in locations for file in location.files())
