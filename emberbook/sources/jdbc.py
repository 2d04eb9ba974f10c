"""JDBC reads and writes for relational databases.

Connection settings come from the session: every ``spark.emberbook.jdbc.<option>`` becomes an
option of Spark's JDBC source, such as ``url``, ``user``, ``password`` or ``numPartitions``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id

from emberbook.functions.columns import quoted
from emberbook.session import is_single_process

SETTINGS_PREFIX = "spark.emberbook.jdbc."
DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}
TASK, ATTEMPT = "loading_task", "loading_attempt"
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table or view, in parallel ranges if given an integer ``partition_column``.

        The schema is inferred from the database.
        """
        if partition_column is None:
            return self._load(dbtable=table)
        column = self.quote(partition_column)
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        low, high = self._load(query=bounds_query).first()
        if low is None:
            return self._load(dbtable=table)
        return self._load(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=low,
            upperBound=high,
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, one transaction per task, creating the table if needed."""
        self._write(df, table, "append")

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, yield a subquery over it, and drop it on exit.

        If an executor is lost after committing its insert, the retried task writes duplicates.
        Rows are therefore tagged with their task attempt ID, and the subquery selects only one
        attempt per task.
        """
        table = f"stage_{uuid.uuid4().hex[:20]}"
        task_col = self.quote(TASK)
        attempt_col = self.quote(ATTEMPT)
        attempts_query = (
            f"SELECT MAX({attempt_col}) AS winner FROM {table} GROUP BY {task_col}"
        )
        tagged_df = _repartition_for_retries(df, int(self.options["numPartitions"]))
        self.append(tagged_df.limit(0), table)
        try:
            self.append(tagged_df, table)
            attempts = ", ".join(
                str(attempt)
                for (attempt,) in self._load(query=attempts_query).collect()
            )
            predicate = f"{attempt_col} IN ({attempts or -1})"
            yield f"(SELECT {self._listed(df)} FROM {table} WHERE {predicate}) staged"
        finally:
            self.execute(f"DROP TABLE {table}")

    def replace_where(
        self, table: str, conditions: Sequence[str], df: DataFrame
    ) -> None:
        """Delete rows matching any of the SQL conditions and insert ``df`` in one transaction."""
        self.append(df.limit(0), table)
        columns = self._listed(df)
        with self.staged(df) as subquery:
            self.execute(
                *(f"DELETE FROM {table} WHERE {condition}" for condition in conditions),
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {subquery}",
            )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's schema and data with ``df`` once all rows are staged."""
        columns = self._listed(df)
        with self.staged(df) as subquery:
            self._write(df.limit(0), table, "overwrite")
            self.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {subquery}"
            )

    def execute(self, *statements: str) -> None:
        """Run statements unsupported by Spark's JDBC source in a single transaction."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        connection_factory = self._dialect().createConnectionFactory(
            jdbc.JDBCOptions(scala_options)
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quote(self, identifier: str) -> str:
        return self._dialect().quoteIdentifier(identifier)

    def _listed(self, df: DataFrame) -> str:
        return ", ".join(map(self.quote, df.columns))

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(mode).save()

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options, **options).load()


def _repartition_for_retries(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition on all columns so retries get the same rows; add partition and attempt IDs."""

    @arrow_udf("bigint")
    def get_attempt_id(partition_ids: pa.Array) -> pa.Array:
        return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

    return (
        df.repartition(num_partitions, *map(quoted, df.columns))
        .withColumn(TASK, spark_partition_id())
        .withColumn(ATTEMPT, get_attempt_id.asNondeterministic()(TASK))
    )


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded one in local mode."""
    session_options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" in session_options:
        yield Database(spark, DEFAULT_OPTIONS | session_options)
    elif is_single_process(spark):
        with embedded_database(spark) as url:
            yield Database(spark, DEFAULT_OPTIONS | session_options | {"url": url})
    else:
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an empty in-memory Derby database local to the driver JVM."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:emberbook{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
