"""Spark session helpers and the configuration that the jobs are tuned for."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One site or building may hold a third of all assets, so splitting skewed join partitions
    # is worth the occasional extra shuffle.
    SKEW_JOIN_SETTING: "true",
    # Attribute rows take only a few bytes each in Parquet, so the default 4 MB minimum split size
    # would put a micro-batch of half a million rows on a single core.
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh or request batch generates more classes than the default cache size of 100.
    # Caching them all avoids recompilation and JIT warm-up on the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation gives each stream its own class loader, preventing codegen cache reuse.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording Python call sites more than doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``; master and resources come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization for hot keys on an existing session, unless already set."""
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, SETTINGS[SKEW_JOIN_SETTING])


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs on a single machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a local relation from metadata rows, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
