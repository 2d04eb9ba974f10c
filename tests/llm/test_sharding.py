import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from emberbook.llm.jobs import document_shards
from emberbook.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, read_parquet_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    create_texts_df,
)


def size_in_bytes(text):
    return len((text or "").encode()) + 1


def reference_shard_positions(sizes, num_shards):
    total = sum(sizes)
    offset = 0
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        yield shard, row_counts[shard]
        row_counts[shard] += 1
        offset += size


def test_job_matches_sequential_reference_on_sorted_corpus(corpus, many_tasks):
    docs = sorted((row["doc_id"], row["text"]) for row in corpus.rows("documents"))
    sizes = [size_in_bytes(text) for _, text in docs]
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", *position, None)
        for (doc_id, text), size, position in zip(
            docs, sizes, reference_shard_positions(sizes, 8)
        )
    ]
    rows = corpus.run(document_shards)
    assert_same_rows(rows, expected)
    for shard in range(8):
        shard_size = sum(row.size for row in rows if row.shard == shard)
        assert abs(shard_size - sum(sizes) / 8) <= max(sizes)


def test_handles_nulls_ties_duplicates_and_oversized_row(spark, many_tasks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (3, "x"),
        (3, "x"),
        (3, "tie"),
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0], size_in_bytes(row[1])))
    positions = reference_shard_positions([size_in_bytes(text) for _, text in rows], 5)
    expected = [(*row, *position) for row, position in zip(rows, positions)]
    assert_same_rows(assign_shards(documents(spark, rows), 5).collect(), expected)


def test_skewed_source_spans_partitions_and_files_preserve_order(
    spark, many_tasks, tmp_path
):
    rows = [(n, prose(n, n % 40), "hot" if n % 5 else f"s{n % 3}") for n in range(300)]
    docs = documents(spark, rows, schema="doc_id bigint, text string, source string")
    sharded_df = assign_shards(docs, 4, order=["source", "doc_id"])
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("SinglePartition", "Join", "Python")
    )
    partition_ids = (
        sharded_df.where("source = 'hot'").select(spark_partition_id()).distinct()
    )
    assert partition_ids.count() > 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_ids = [row["doc_id"] for row in read_parquet_records(tmp_path / "shards")]
    assert written_ids == [
        row[0] for row in sorted(rows, key=lambda row: (row[2], row[0]))
    ]


def test_heavily_duplicated_row_spans_partitions(spark, many_tasks):
    rows = [(None, "same")] * 200 + [(n, prose(n, n % 9)) for n in range(200)]
    positions = reference_shard_positions([size_in_bytes(text) for _, text in rows], 8)
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("_key", lit("kept")), 8
    )
    actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    expected = [(*row, "kept", *position) for row, position in zip(rows, positions)]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) <= len(rows) / 4


def test_overwrites_colliding_columns_and_preserves_others(spark):
    extra_cols = {
        name: lit(name) for name in ("Shard", "_place", "_range", "key", "size")
    }
    [row] = assign_shards(
        create_texts_df(spark, ["a"]).withColumns(extra_cols), 1
    ).collect()
    preserved_cols = {name: name for name in ("_place", "_range", "key", "size")}
    assert row.asDict() == {
        "doc_id": 0,
        "text": "a",
        "shard": 0,
        "slot": 0,
        **preserved_cols,
    }


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_texts_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_texts_df(spark, []), 0)
