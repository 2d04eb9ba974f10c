"""Connected components and shortest paths, using iterative joins with materialized results."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from emberbook.operators.grouping import aggregate_by
from emberbook.operators.joins import join_without_broadcast
from emberbook.workspace import materialize, scratch_folder, store

# Limits the edges a task buffers in memory: two arrays of 16 MB.
EDGES_PER_MERGE = 2_000_000


def group_by_shared_key(
    members: DataFrame,
    member_keys: DataFrame,
    id_column: str,
    edges_per_merge: int = EDGES_PER_MERGE,
) -> DataFrame:
    """Group members that are transitively connected through shared keys.

    ``member_keys`` pairs ``id_column`` with a ``key``. Each member gets an edge only to the
    minimum id sharing its key, which avoids generating all pairs. Returns every member with
    ``group_id`` (the minimum id in its group) and ``group_size``.
    """
    id_bounds = F.min(id_column).alias("low"), F.max(id_column).alias("highest")
    shared_keys = aggregate_by(member_keys, ["key"], *id_bounds).where(
        col("low") < col("highest")
    )
    edges = join_without_broadcast(member_keys, shared_keys, "key").select(
        col(id_column).alias("high"), "low"
    )
    roots = connected_components(edges, edges_per_merge)
    sizes = aggregate_by(roots, ["low"], (F.count("*") + 1).alias("group_size"))
    grouped = join_without_broadcast(roots, sizes, "low").unionByName(
        sizes.withColumn("high", col("low"))
    )
    grouped = grouped.withColumnRenamed("high", id_column)
    return join_without_broadcast(members, grouped, id_column, "left").select(
        id_column,
        coalesce("low", id_column).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Reduce ``(high, low)`` edges until each node points directly to its component's minimum.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically. Each task also runs a
    local union-find on its partition, which saves most of the iterations.
    """
    while True:
        edges = materialize(
            _merge_within_partitions(edges.where("high <> low"), edges_per_merge)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_node = F.min(least("node", "neighbour")).alias("least")
    min_by_node = aggregate_by(
        _symmetrise_edges(edges), ["node"], min_node
    ).withColumnRenamed("node", "low")
    return (
        join_without_broadcast(edges, min_by_node, "low")
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_by_node = aggregate_by(edges, ["high"], F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_without_broadcast(edges, min_by_node, "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return degrees.where("least < node AND degree > 1").isEmpty()


def _merge_within_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in batches]
        )
        nodes, edge_index = np.unique(endpoints, return_inverse=True)
        edge_index = edge_index.reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(*(roots := parent[edge_index])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        is_child = nodes != nodes[parent]
        return pa.record_batch(
            {"high": nodes[is_child], "low": nodes[parent][is_child]}
        )

    def merge_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                edge_count += len(buffer[-1])
                if edge_count >= chunk_size:
                    yield union_find(buffer)
                    buffer, edge_count = [], 0
        if buffer:
            yield union_find(buffer)

    return edges.select("high", "low").mapInArrow(
        merge_in_chunks, "high bigint, low bigint"
    )


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search over ``(source, target)`` edges from each ``node`` in ``origins``.

    Returns each reachable ``node`` with its distance in ``hops`` and its ``parent``, the
    smallest predecessor on a shortest path. Each level is written exactly once.
    """
    spark = edges.sparkSession
    node_type = origins.schema["node"].dataType.simpleString()
    visited_schema = f"node {node_type}, parent {node_type}, hops int"
    with scratch_folder(spark) as levels_dir:
        level = origins.select("node", lit(None).cast(node_type).alias("parent"))
        for hops in count():
            frontier = store(level, levels_dir / f"hops={hops}")
            visited = spark.read.schema(visited_schema).parquet(levels_dir.path)
            if frontier.isEmpty():
                return materialize(visited)
            level = (
                edges.join(
                    frontier.select(col("node").alias("source")), "source", "left_semi"
                )
                .groupBy(col("target").alias("node"))
                .agg(F.min("source").alias("parent"))
                .join(visited, "node", "left_anti")
            )
