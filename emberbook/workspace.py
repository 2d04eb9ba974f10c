"""Scratch storage and execution helpers for Spark jobs.

Intermediate tables are written to the shared directory configured by ``spark.checkpoint.dir``,
so they survive executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from emberbook.session import is_local
from emberbook.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8
# A bucket size that a task can sort in memory, and the multiple of it that counts as skew.
ROWS_PER_BUCKET, SKEW_FACTOR = 500_000, 4

T = TypeVar("T")
# Stores a DataFrame for as long as the caller needs it and returns a scan of the stored copy.
Materializer = Callable[[DataFrame], DataFrame]


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="emberbook-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured on a cluster."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if is_local(spark):
        return Location(spark, f"file://{_local_temp_folder().name}")
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared directory."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, defaulting to a new scratch directory."""
    return (
        Location(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, "output")
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a new scratch directory and delete it when the context exits."""
    folder = new_scratch_folder(spark, "scratch")
    try:
        yield folder
    finally:
        folder.remove()


def store(rows: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows`` and return a scan of it."""
    rows.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The copy is deleted on application exit.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the optimizer
    accurate size statistics.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    materialized_df = store(rows, folder)
    folder.remove_at_exit()
    return materialized_df


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``join_key`` to avoid reshuffling them in later joins.

    The input is returned unchanged if it fits in one bucket. The same applies if it has a hot
    key, since Spark can split a skewed join only if it shuffles both sides.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if row_count <= ROWS_PER_BUCKET:
        return rows
    num_buckets = max(
        row_count // ROWS_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
    )
    bucket_sizes_df = rows.groupBy(pmod(F.hash(join_key), lit(num_buckets))).count()
    if bucket_sizes_df.agg(F.max("count")).first()[0] > SKEW_FACTOR * ROWS_PER_BUCKET:
        return rows
    folder = new_scratch_folder(spark, "stage")
    table_name = f"spark_catalog.default.stage_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, join_key)
        .write.bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(table_name, format="parquet", path=folder.qualified())
    folder.remove_at_exit()
    # Bucketing requires a catalog table. The scan's bucket spec and the files survive the drop.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: store(rows, folder / uuid.uuid4().hex)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across multiple writes, and unpersist when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def once(step: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``step`` on first use and memoizes the result."""
    lock = threading.Lock()
    memoized_step = cache(step)

    def get_result() -> T:
        with lock:
            return memoized_step()

    return get_result


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata for building a query plan, raising instead of truncating above ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected
