"""Test helpers for building datasets, running jobs and comparing results."""

import json
from collections import Counter
from dataclasses import dataclass
from itertools import islice, takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberbook import sql
from emberbook.cli import find_jobs
from emberbook.sources.tables import SCHEMAS

JOBS = find_jobs()


@dataclass
class JobResult:
    """A job's DataFrame, collected rows, output directory and the physical plan of each query."""

    frame: DataFrame
    rows: list
    output: Path
    plans: list


class DataSet:
    """A directory of input tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark, data_dir, output_root):
        self.spark = spark
        self.folder = data_dir
        self.outputs = output_root
        self._results = {}

    @classmethod
    def build(cls, spark, base_dir, **tables):
        dataset = cls(spark, base_dir / "input", base_dir / "output")
        for name in SCHEMAS:
            dataset.add(name, tables.get(name, []))
        return dataset

    def add(self, name, rows):
        """Append ``rows`` to the table as a new Parquet part file."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows
        ]
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)

    def arrow(self, name):
        return pq.read_table(self.folder / f"{name}.parquet")

    def table(self, name):
        return self.arrow(name).to_pylist()

    def request_files(self):
        """Return the archived requests. Only slashes, which file names cannot hold, are replaced."""
        files = self.table("request_file")
        return [
            file | {"file_name": file["file_name"].replace("/", "|")} for file in files
        ]

    def sql(self, name):
        """Run a packaged SQL statement in DuckDB and return an Arrow table."""
        return self.query(sql.build_statement(name))

    def query(self, statement, **extra_tables):
        with duckdb.connect() as conn:
            for name, table in (
                {name: self.arrow(name) for name in SCHEMAS} | extra_tables
            ).items():
                conn.register(name, table)
            return conn.sql(statement).to_arrow_table()

    def run(self, name, **options):
        """Run a job. Repeated runs of the same job share an output directory."""
        job, output_dir = JOBS[name], self.outputs / name
        dirs = {
            "data_dir": self.folder,
            "output_dir": output_dir,
            "inbox_dir": output_dir / "inbox",
        }
        defaults = {
            key: str(path) for key, path in dirs.items() if key in job.__annotations__
        }
        if "inbox_dir" in defaults and "inbox_dir" not in options:
            (output_dir / "inbox").mkdir(parents=True)
            for file in self.request_files():
                (output_dir / "inbox" / file["file_name"]).write_bytes(
                    file["body"].encode()
                )
        prior_ids = [
            query.executionId() for query in islice(_get_sql_executions(self.spark), 1)
        ]
        df = job(self.spark, **defaults | options)
        rows = df.collect()
        job_queries = takewhile(
            lambda query: [query.executionId()] > prior_ids,
            _get_sql_executions(self.spark),
        )
        return JobResult(
            df,
            rows,
            output_dir,
            [query.physicalPlanDescription() for query in job_queries],
        )

    def result(self, name):
        """Run a job with default options and cache the result across tests."""
        if name not in self._results:
            self._results[name] = self.run(name)
        return self._results[name]


def _get_sql_executions(spark):
    """Yield the SQL executions in Spark's status store, newest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while executions.hasNext():
        yield executions.next()


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value + 0.0:.9g}"
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match as multisets of tuples: order is ignored, duplicates count."""
    actual, expected = (
        Counter(map(_to_comparable, rows)) for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    rows_match = not extra and not missing
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    rows = df.select("n", column_fn(df["value"])).collect()
    return [row[1] for row in sorted(rows, key=lambda row: row.n)]


def read_text_lines(directory):
    """Read the lines of all text part files under a directory, in file order."""
    files = sorted(Path(directory).rglob("part-*"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_json_documents(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


def read_parquet_records(directory):
    """Read the rows of all Parquet part files under a directory, in file order."""
    files = sorted(Path(directory).rglob("part-*"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def delete_last_commit(output_dir):
    """Delete each streaming checkpoint's latest commit to simulate a crash just before it."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()
