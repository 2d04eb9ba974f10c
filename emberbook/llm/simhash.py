"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from emberbook.llm.frames import document_key, join_decisions
from emberbook.llm.pigeonring import BUCKET_LIMIT, find_near_duplicate_edges
from emberbook.operators.graph import connected_components
from emberbook.operators.grouping import aggregate_by
from emberbook.workspace import materialize

HASH_SEED = 42
SHINGLES_PER_BLOCK = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Apply ``simhash`` to a text column, treating null as empty."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(col(text_column).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of a graph that links fingerprints within Hamming distance
    ``max_distance``. Texts are read once and never shuffled. Fingerprints are deduplicated before
    the search, so exact copies add no search cost; ``bucket_limit`` bounds the remaining work
    without losing any edges.

    Null, empty and blank texts share the fingerprint 0, which is matched like any other. Duplicate
    rows are preserved. A null id is used as ``component_id`` only if the group has no other id.
    """
    key = document_key(id_column, text_column)
    fingerprint_expr = fingerprint(text_column, shingle_words)
    return _with_representatives(
        docs, key, fingerprint_expr, max_distance, bucket_limit
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by the hash of the text, then by the hash of the other columns, so exactly one
    row per group remains.
    """
    key = document_key(id_column, text_column)
    fingerprint_expr = fingerprint(text_column, shingle_words)
    members_df = _with_representatives(
        docs, key, fingerprint_expr, max_distance, bucket_limit
    )
    key_counts_df = members_df.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys_df = materialize(
        key_counts_df.where(~col("leads") | (col("count") > 1))
    )
    unique_df = join_decisions(docs, key, duplicate_keys_df.select("key"), "left_anti")

    tied_keys_df = duplicate_keys_df.where("leads").select("key")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = join_decisions(docs, key, tied_keys_df, "left_semi")
    keyed_df = tied_df.select(key.alias("key"), struct("*").alias("row"))
    deduplicated_df = keyed_df.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _with_representatives(
    docs: DataFrame,
    key: Column,
    fingerprint_expr: Column,
    max_distance: int,
    bucket_limit: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, its group representative's key."""
    fingerprints_df = materialize(
        docs.select(key.alias("key"), fingerprint_expr.alias("fingerprint"))
    )
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, bucket_limit
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "root")

    root = coalesce("root", "fingerprint")
    members_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", root
    )
    leaders_df = aggregate_by(
        members_df, ["root"], F.min("best")["key"].alias("leader")
    )
    return fingerprints_df.join(
        members_df.join(leaders_df, "root").select("fingerprint", "leader"),
        "fingerprint",
    )
