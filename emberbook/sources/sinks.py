"""Idempotent writers that can be retried without losing or duplicating rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from emberbook.functions.columns import quoted
from emberbook.session import local_table
from emberbook.sources.files import Location


def quarantine(rows: DataFrame, output: Location) -> None:
    """Overwrite the quarantine folder with a batch job's rejected rows and their ``reason``."""
    rows.write.mode("overwrite").parquet((output / "quarantine").path)


def overwrite_partitions(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(file_format)
        .save(folder.path)
    )


@dataclass(frozen=True)
class BatchOutput:
    """The rows that one micro-batch appends to the output dataset ``name``."""

    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def write(self, output: Location, batch_id: int) -> None:
        """Write rows partitioned by batch ID, so a replayed batch overwrites its own files."""
        df = self.rows.withColumn("batch", lit(batch_id))
        folder = output / self.name
        overwrite_partitions(
            df, folder, [*self.partition_by, "batch"], self.file_format
        )


def read_output(
    folder: Location, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if the folder does not exist."""
    if not folder.exists():
        return local_table(folder.spark, schema)
    df = folder.spark.read.schema(schema).format(file_format).load(folder.path)
    return df.select(*map(quoted, StructType.fromDDL(schema).names))
