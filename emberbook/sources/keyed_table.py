"""Upserts on plain Parquet."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from emberbook.operators.joins import join_null_safe
from emberbook.session import local_table
from emberbook.sources.files import Location
from emberbook.workspace import scratch_tables

BUCKETS_SETTING = "spark.emberbook.keyedTable.buckets"
DEFAULT_BUCKETS = 8
MANIFEST = "_buckets.json"

# For each bucket, the parts that hold its current rows, oldest first.
Manifest = list[list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed by key.

    An upsert writes only the changed rows as a new part, then commits a manifest listing each
    bucket's parts, so an interrupted write leaves the table unchanged. A merge reads only the
    buckets containing its keys, and a bucket is compacted only after ``compact_every`` upserts
    have modified it. The number of buckets is taken from ``BUCKETS_SETTING`` on the first
    write. Concurrent writers are not supported.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = keys
        self.partition_by = partition_by
        self.compact_every = compact_every
        self._own_parts: set[str] = set()

    def next_version(self) -> int:
        return self._state()[0]

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Keys must be unique across both.

        Streams pass their batch ID as ``version``; already committed versions are skipped.
        """
        next_version, previous_manifest = self._state()
        version = next_version if version is None else version
        if version < next_version:
            # A replayed batch must still be consumed for the stream to update its state store.
            df.write.format("noop").mode("append").save()
            return
        changes_df = self._marked(df, deleted=False)
        if removed is not None:
            changes_df = changes_df.union(self._marked(removed, deleted=True))
        manifest = self._add_part(
            f"{version:012d}-changes", changes_df, previous_manifest
        )
        if to_compact := {
            n for n, parts in enumerate(manifest) if len(parts) > self.compact_every
        }:
            compacted_df = self._marked(
                self._current(_filter_manifest(manifest, to_compact)), deleted=False
            )
            retained_manifest = _filter_manifest(
                manifest, set(range(len(manifest))) - to_compact
            )
            self._add_part(f"{version:012d}-snapshot", compacted_df, retained_manifest)
            self._remove_own_parts(f"{version:012d}-snapshot", manifest)

    def merge(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Aggregate ``df`` with the existing rows for the same keys and upsert the result.

        ``aggregate`` must return one row per key and accept its own output as input.
        """
        incoming_df, (_, manifest) = aggregate(df), self._state()
        if not any(manifest):
            self.upsert(incoming_df, version)
            return
        with scratch_tables(self.folder.spark) as stage:
            incoming_df = stage(incoming_df)
            affected_buckets = (
                incoming_df.select(self._bucket(manifest)).distinct().collect()
            )
            parts_df = self._scan(
                _filter_manifest(manifest, {bucket for (bucket,) in affected_buckets})
            )
            existing_df = self._newest(
                join_null_safe(parts_df, incoming_df, self.keys, "left_semi")
            )
            self.upsert(
                aggregate(incoming_df.unionByName(self._present(existing_df))), version
            )

    def read(self) -> DataFrame:
        """Return the current rows. Filters push down to the scan of each bucket's oldest part."""
        return self._current(self._state()[1])

    def _state(self) -> tuple[int, Manifest]:
        """Return the next version and the manifest of the last committed part."""
        for part in reversed(self.folder.children()):
            if (part / MANIFEST).exists():
                version = int(part.name.removeprefix("part=").partition("-")[0])
                return version + 1, json.loads((part / MANIFEST).read_text())
        num_buckets = int(
            self.folder.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        return 0, [[] for _ in range(num_buckets)]

    def _current(self, manifest: Manifest) -> DataFrame:
        current_df = self._scan([parts[:1] for parts in manifest]).drop("part")
        if any(change_parts := [parts[1:] for parts in manifest]):
            changes_df = self._newest(self._scan(change_parts))
            unchanged_df = join_null_safe(
                current_df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            current_df = unchanged_df.unionByName(changes_df)
        return self._present(current_df)

    def _scan(self, manifest: Manifest) -> DataFrame:
        schema = f"{self.schema}, deleted boolean, part string"
        root = self.folder.path
        paths = [
            f"{root}/part={p}/bucket={n}"
            for n, parts in enumerate(manifest)
            for p in parts
        ]
        if not paths:
            return local_table(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).drop("bucket")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*self.columns, "deleted") if name not in self.keys
        ]
        latest_row = max_by(struct(*value_columns), "part").alias("_row")
        return df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "_row.*")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.where("NOT deleted").select(self.columns)

    def _marked(self, df: DataFrame, deleted: bool) -> DataFrame:
        return df.select(*self._typed(self.columns), lit(deleted).alias("deleted"))

    def _typed(self, columns: Iterable[str]) -> list[Column]:
        schema = StructType.fromDDL(self.schema)
        return [col(name).cast(schema[name].dataType) for name in columns]

    def _bucket(self, manifest: Manifest) -> Column:
        return pmod(xxhash64(*self._typed(self.keys)), lit(len(manifest)))

    def _add_part(self, name: str, df: DataFrame, manifest: Manifest) -> Manifest:
        part = self.folder / f"part={name}"
        # Rebalance to avoid small files: otherwise every task writes a file to every bucket.
        writer = (
            df.withColumn("bucket", self._bucket(manifest))
            .hint("rebalance", "bucket")
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("bucket", *self.partition_by).parquet(part.path)
        written_dirs = {child.name for child in part.children()}
        new_manifest = [
            [*parts, name] if f"bucket={bucket}" in written_dirs else parts
            for bucket, parts in enumerate(manifest)
        ]
        (part / MANIFEST).write_whole(json.dumps(new_manifest))
        self._own_parts.add(name)
        return new_manifest

    def _remove_own_parts(self, latest_part: str, previous_manifest: Manifest) -> None:
        """Delete this run's obsolete parts, retaining the previous state for in-flight readers."""
        for name in self._own_parts.difference([latest_part], *previous_manifest):
            (self.folder / f"part={name}").remove()
            self._own_parts.remove(name)


def _filter_manifest(manifest: Manifest, buckets: Collection[int]) -> Manifest:
    return [parts if bucket in buckets else [] for bucket, parts in enumerate(manifest)]
