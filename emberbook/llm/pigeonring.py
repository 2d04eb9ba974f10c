"""Find near-duplicate 64-bit fingerprints by Hamming distance.

Uses the pigeonring principle (Qin and Xiao, 2018): arrange the bits in a ring of m segments. If two
fingerprints differ in at most d bits, there is a starting segment from which every chain of l
consecutive segments differs in at most l * d / m bits. Chains with a threshold below one bit must
match exactly and form the bucket key; longer chains prune candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
)

from emberbook.functions.columns import collection_literal
from emberbook.workspace import materialize

BUCKET_LIMIT = 2048
MAX_DISTANCE = 5


@dataclass(frozen=True)
class Probe:
    """The exact-match bitmask and longer-chain bitmasks for one starting segment."""

    equal_bits: int = 0
    chains: Sequence[int] = ()


@dataclass(frozen=True)
class Ring:
    """A ring of 2d + 1 segments, the minimum that guarantees an exact two-segment match."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """The maximum Hamming distance for each chain length, from one segment to the full ring."""
        lengths = range(1, self.segments + 1)
        return [length * self.max_distance // self.segments for length in lengths]

    def probes(self, parent: Probe = Probe()) -> list[Probe]:
        """Return one probe per starting segment, over the bits not already fixed by ``parent``."""
        free_bits = [1 << bit for bit in range(64) if not parent.equal_bits >> bit & 1]
        bounds = [
            len(free_bits) * index // self.segments
            for index in range(self.segments + 1)
        ]
        masks = [sum(free_bits[start:end]) for start, end in zip(bounds, bounds[1:])]
        n_exact = self.budgets.count(0)
        rotations = (
            list(accumulate(masks[start:] + masks[:start]))
            for start in range(self.segments)
        )
        return [
            Probe(parent.equal_bits | chains[n_exact - 1], chains[n_exact:-1])
            for chains in rotations
        ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return ``(high, low)`` edges connecting distinct, near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the full list of near-duplicate pairs, but never
    outnumber the bucket entries. Buckets with more than ``bucket_limit`` entries are neither
    compared directly nor truncated. Their members can only differ outside the bucket key, so they
    are split again using a ring over the remaining bits. Each level fixes more bits, so all buckets
    fit within the limit after a few levels.
    """
    ring = Ring(max_distance)
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_limit < 2**ring.segments:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, "
            "and bucket_limit at least 2 ** (2 * max_distance + 1)"
        )
    members, parents, edges = fingerprints.withColumn("probe", lit(0)), {0: Probe()}, []
    while parents:
        probes = [probe for parent in parents.values() for probe in ring.probes(parent)]
        entries = _assign_buckets(members, list(parents), probes)
        bucket_sizes = entries.groupBy("probe", "bucket").count()
        oversized = materialize(
            bucket_sizes.where(col("count") > bucket_limit).drop("count")
        )
        buckets = (
            entries.join(oversized, ["probe", "bucket"], "left_anti")
            .groupBy(struct("probe", "bucket").alias("place"))
            .agg(collect_list("fingerprint").alias("members"))
            .where(F.size("members") > 1)
        )
        edges.append(
            _compare_within_buckets(
                buckets.select("place.probe", "members"), ring, probes
            )
        )
        probes_to_split = oversized.select("probe").distinct().collect()
        parents = {row.probe: probes[row.probe] for row in probes_to_split}
        if parents:
            members = materialize(
                entries.join(oversized, ["probe", "bucket"], "left_semi")
            )
    return reduce(DataFrame.unionByName, edges)


def _assign_buckets(
    members: DataFrame, parent_ids: list[int], probes: list[Probe]
) -> DataFrame:
    """Assign each fingerprint to one bucket per child of its current probe."""
    probes_per_parent = len(probes) // len(parent_ids)
    first_id = (
        array_position(collection_literal(parent_ids, "array<int>"), col("probe")) - 1
    ) * probes_per_parent
    probe_ids = sequence(first_id, first_id + probes_per_parent - 1).cast("array<int>")
    masks = (
        np.array([probe.equal_bits for probe in probes], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket = col("fingerprint").bitwiseAND(
        collection_literal(masks, "array<bigint>")[col("probe")]
    )
    entries = members.select("fingerprint", explode(probe_ids).alias("probe"))
    return entries.withColumn("bucket", bucket)


def _compare_within_buckets(
    buckets: DataFrame, ring: Ring, probes: list[Probe]
) -> DataFrame:
    chains = np.array([probe.chains for probe in probes], np.uint64).T

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            fingerprints = batch["members"].flatten().to_numpy()
            masks = chains[:, np.repeat(batch["probe"].to_numpy(), bucket_sizes)]
            nodes, node_ids = np.unique(fingerprints, return_inverse=True)
            components = _UnionFind(len(nodes))
            for left, right in find_near_pairs(
                fingerprints.view(np.uint64), bucket_sizes, masks, ring
            ):
                components.join(node_ids[left], node_ids[right])
            roots = nodes[components.roots(np.arange(len(nodes)))]
            yield pa.record_batch(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

    return buckets.mapInArrow(build_edges, "high bigint, low bigint")


def find_near_pairs(
    fingerprints: np.ndarray,
    bucket_sizes: np.ndarray,
    chain_masks: np.ndarray,
    ring: Ring,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate pairs within contiguous buckets of the given sizes.

    Comparisons are vectorised across all buckets, one index offset at a time, so the candidates
    held in memory never outnumber the fingerprints.
    """
    budgets = [budget for budget in ring.budgets[:-1] if budget]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    active = np.arange(len(fingerprints))
    for offset in count(1):
        left = active = active[active + offset < bucket_ends[active]]
        if not len(left):
            return
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, budget in zip(chain_masks, budgets):
            within_budget = np.bitwise_count(diff_bits & masks[left]) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        yield left, left + offset


class _UnionFind:
    """Disjoint sets of integer node ids, each rooted at its smallest id."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self.parent[nodes]
        while not np.array_equal(parents, grandparents := self.parent[parents]):
            self.parent[nodes] = parents = grandparents
        return parents

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while not np.array_equal(left := self.roots(left), right := self.roots(right)):
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))
