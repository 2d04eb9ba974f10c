import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from emberbook.llm.jobs import simhash_groups
from emberbook.llm.pigeonring import Ring, find_near_duplicate_edges, find_near_pairs
from emberbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from emberbook.session import local_table
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, create_texts_df


def reference_fingerprint(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(fingerprints, max_distance=2):
    """Map each key of ``fingerprints`` to the smallest key in its connected component."""
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def assert_job_equals_all_pairs(corpus):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in corpus.rows("documents")
    }
    group_ids = brute_force_groups(fingerprints)
    assert len(set(group_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", group_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(corpus.run(simhash_groups), expected)


def test_job_matches_brute_force_on_corpus(corpus):
    assert_job_equals_all_pairs(corpus)


def test_job_matches_brute_force_on_edge_cases(make_corpus):
    assert_job_equals_all_pairs(
        make_corpus(documents=enumerate([*EDGE_CASE_TEXTS, "TWO\twords"]))
    )


@given(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=30))
def test_simhash_matches_reference_fingerprint(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@given(st.integers(0, 5), st.data())
def test_every_near_pair_matches_a_probe_at_each_level(distance, data):
    flipped_bits = data.draw(st.sets(st.integers(0, 63), max_size=distance))
    diff_mask = sum(1 << bit for bit in flipped_bits)
    ring = Ring(distance)

    def accepts(probe):
        masks = np.array([probe.chains] * 2, np.uint64).T
        pairs = find_near_pairs(
            np.array([0, diff_mask], np.uint64), np.array([2]), masks, ring
        )
        return not diff_mask & probe.equal_bits and any(len(left) for left, _ in pairs)

    probes = ring.probes()
    for _ in range(3):
        probes = ring.probes(next(filter(accepts, probes)))


def test_prunes_pair_in_bucket_when_chain_exceeds_threshold():
    ring = Ring(2)
    probe = ring.probes()[0]
    pair_differing_in_third_segment = np.array([0, 0b11 << 30], np.uint64)
    assert not int(pair_differing_in_third_segment[1]) & probe.equal_bits
    masks = np.array([probe.chains] * 2, np.uint64).T
    [(left, _)] = find_near_pairs(
        pair_differing_in_third_segment, np.array([2]), masks, ring
    )
    assert len(left) == 0


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    centre = -rng.getrandbits(62)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(700)
    }
    df = local_table(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = find_near_duplicate_edges(df, 2, bucket_limit=32).collect()
    expected = brute_force_groups({value: value for value in fingerprints})
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert reference_connected_components(fingerprints, edges) == expected


def test_deduplication_handles_duplicate_texts_rows_and_null_ids(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    rows = [
        *[(5, text_a), (5, text_a), (7, text_a.upper()), (None, text_a)],
        *[(None, text_b), (None, text_b), (None, text_c), (5, text_d)],
        *[(8, None), (9, "")],
    ]
    extra_cols = {
        name: lit(name) for name in ("key", "_key", "fingerprint", "row", "leader")
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumns(extra_cols)
    )
    expected = [(5, text_a), (None, text_b), (None, text_c), (5, text_d), (8, None)]
    assert_same_rows(
        deduplicated_df.collect(), [(*row, *extra_cols) for row in expected]
    )

    groups = (
        find_near_duplicate_groups(documents(spark, rows)).drop("fingerprint").collect()
    )
    group_ids = [5, 5, 5, 5, None, None, None, 5, 8, 8]
    assert_same_rows(
        groups, [(row[0], group_id) for row, group_id in zip(rows, group_ids)]
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert find_near_duplicate_groups(create_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicate_edges(
            local_table(spark, "fingerprint bigint"), 3, bucket_limit=32
        )
