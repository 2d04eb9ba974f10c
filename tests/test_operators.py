"""Tests for skew-handling operators, run across many tasks and compared with brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, first, lag, lit, row_number

from emberbook.operators.graph import group_by_shared_key
from emberbook.operators.intervals import find_events_within
from emberbook.operators.ordering import SlicedRows
from emberbook.operators.pivot import PivotLayout, deduplicate_column_names
from emberbook.operators.sampling import stratified_sample
from tests.awkward import BASE_TIME
from tests.helpers import assert_same_rows
from tests.plain_messages import strip


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def get_candidate_pairs(rows, blocking_key):
    blocks = defaultdict(list)
    for row in rows:
        blocks[blocking_key(row)].append(row)
    return [
        pair
        for k, block in blocks.items()
        if None not in k
        for pair in combinations(block, 2)
    ]


def normalize_name(text):
    return strip(text).lower() or None


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    same_length = len(a) == len(b)
    return any(
        a[:i] + a[i + same_length :] == b[:i] + b[i + 1 :] for i in range(len(b))
    )


def find_similar_pairs(buildings):
    def get_trigrams(building):
        name = normalize_name(building["building_name"]) or ""
        return {name[i : i + 3] for i in range(len(name) - 2)}

    for left, right in get_candidate_pairs(
        buildings, lambda building: (building["site_id"],)
    ):
        a, b = get_trigrams(left), get_trigrams(right)
        if a and 4 * len(a & b) >= 3 * len(a | b):
            ids = sorted((left["building_id"], right["building_id"]))
            yield *ids, left["site_id"], len(a & b) / len(a | b)


def test_ordered_scan_matches_window_functions_and_splits_hot_key(spark, many_tasks):
    choice = random.Random(1).choice
    df = spark.createDataFrame(
        [
            (choice(["hot"] * 6 + [None] * 3 + ["a"]), n, choice([None, 1, 2]))
            for n in range(600)
        ],
        "key string, n int, value int",
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("n")
    ordered = SlicedRows.of(df, ["key"], ["n"])
    scanned = ordered.scan(
        running={"no": lit(1)}, previous={"lag": value}, first={"top": value}
    )
    expected_df = df.select(
        "*",
        *(column.over(window) for column in (row_number(), lag(value), first(value))),
    )
    assert_same_rows(scanned.rows.collect(), expected_df.collect())
    assert max(Counter(row._slice for row in ordered.sliced.collect()).values()) < 120


@pytest.mark.parametrize("links_per_merge", [1, 1000])
def test_connected_components_span_long_chains(spark, many_tasks, links_per_merge):
    ids = random.Random(2).sample(range(-50, 500), 150)
    chain = list(zip(ids[:60], ids[1:60]))
    star = [(ids[70], leaf) for leaf in ids[71:130]]
    node_keys = [(node, n) for n, edge in enumerate(chain + star) for node in edge]
    components_df = group_by_shared_key(
        spark.createDataFrame([(node,) for node in ids], "id bigint"),
        spark.createDataFrame(node_keys, "id bigint, key int"),
        "id",
        links_per_merge,
    )
    assert_same_rows(
        components_df.collect(), find_connected_components(ids, chain + star)
    )


def test_site_parcel_groups(data):
    def get_parcel_key(building):
        municipality = building["municipality"]
        cadastral_ref = strip(building["cadastral_ref"])
        has_parcel = strip(municipality) and cadastral_ref not in ("", "0 / 0 / 0")
        return (
            (municipality.rstrip(" ").lower(), cadastral_ref) if has_parcel else (None,)
        )

    site_ids = {site["site_id"] for site in data.table("site")}
    buildings = [
        building
        for building in data.table("building")
        if building["site_id"] in site_ids
    ]
    pairs = [
        (a["site_id"], b["site_id"])
        for a, b in get_candidate_pairs(buildings, get_parcel_key)
    ]
    assert_same_rows(
        data.result("site_parcel_groups").rows,
        find_connected_components(site_ids, pairs),
    )


def test_person_duplicate_groups(data):
    persons = data.table("person")
    candidates = get_candidate_pairs(
        [person for person in persons if normalize_name(person["last_name"])],
        lambda p: (p["tenant_id"], p["company_id"], normalize_name(p["first_name"])),
    )
    pairs = [
        (a["person_id"], b["person_id"])
        for a, b in candidates
        if is_one_edit_apart(
            normalize_name(a["last_name"]), normalize_name(b["last_name"])
        )
    ]
    expected = find_connected_components(
        [person["person_id"] for person in persons], pairs
    )
    assert_same_rows(data.result("person_duplicate_groups").rows, expected)


def test_similar_names(data):
    expected = find_similar_pairs(data.table("building"))
    assert_same_rows(data.result("similar_building_names").rows, expected)


def test_similar_names_near_jaccard_threshold(build):
    rng = random.Random(3)
    names = [
        "".join(rng.choices("ab🔥", [4, 4, 1], k=rng.randint(2, 14)))
        for _ in range(200)
    ]
    data = build(building=[(n, 1, name) for n, name in enumerate(names)])
    assert_same_rows(
        data.run("similar_building_names").rows,
        find_similar_pairs(data.table("building")),
    )


def test_building_duplicate_groups(data):
    buildings = data.table("building")
    pairs = [pair[:2] for pair in find_similar_pairs(buildings)]
    expected = find_connected_components(
        [building["building_id"] for building in buildings], pairs
    )
    assert_same_rows(data.result("building_duplicate_groups").rows, expected)


def test_thousands_of_duplicate_names_form_one_group(build, many_tasks):
    duplicates = [(n, 1, "Main warehouse") for n in range(20_000)]
    edge_cases = [
        (-1, 1, " MAIN WAREHOUSES"),
        (-2, 2, "Main warehouse"),
        (-3, None, None),
    ]
    rows = build(building=duplicates + edge_cases).run("building_duplicate_groups").rows
    assert Counter(row[1:] for row in rows) == {
        (-1, 20_001): 20_001,
        (-2, 1): 1,
        (-3, 1): 1,
    }


def test_spot_check_sample_meets_stratum_quotas(data):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for asset in data.table("asset"):
        type_code = asset["type_code"] and asset["type_code"].rstrip(" ")
        strata[asset["tenant_id"], type_code].add(asset["asset_id"])
    for row in data.result("spot_check_sample").rows:
        samples[row.tenant_id, row.type_code].append(row)
    assert set(samples) == set(strata)
    for stratum, asset_ids in strata.items():
        quota, rows = -(-len(asset_ids) // 50), samples[stratum]
        assert sorted(row.draw_no for row in rows) == list(range(1, quota + 1))
        assert len({row.asset_id for row in rows} & asset_ids) == quota
        assert {row.stratum_size for row in rows} == {len(asset_ids)}


def test_samples_depend_on_the_seed_but_not_on_row_order(spark):
    def sample_ids(df, seed):
        return {
            row.id for row in stratified_sample(df, ["all"], "id", 50, seed).collect()
        }

    df = spark.range(20_000).withColumn("all", col("id") < 0)
    sample = sample_ids(df, 42)
    assert (
        sample
        == sample_ids(df.orderBy(desc("id")).repartition(3), 42)
        != sample_ids(df, 43)
    )
    assert 0.4 < sum(row_id < 10_000 for row_id in sample) / len(sample) < 0.6


def test_finds_events_within_interval(spark, many_tasks):
    rng = random.Random(4)
    interval = timedelta(hours=1)
    starts, events = (
        [
            (n, rng.choice("aab"), BASE_TIME + rng.randrange(40) * interval / 6)
            for n in range(size)
        ]
        for size in (80, 25)
    )
    schema = "n int, k string, sent_at timestamp_ntz"
    dfs = (spark.createDataFrame(rows, schema) for rows in (starts, events))
    expected = []
    for key, start in {row[1:] for row in starts}:
        matches = [
            (ts, n)
            for n, k, ts in events
            if k == key and start <= ts <= start + interval
        ]
        expected.append((key, start, len(matches), min(matches, default=None)))
    assert_same_rows(find_events_within(*dfs, ["k"], "n", interval).collect(), expected)


def test_duplicate_column_names_get_unique_suffixes():
    assert deduplicate_column_names(["a", "A", "A_2", "Key"], ["key"]) == [
        "a",
        "A_3",
        "A_2",
        "Key_2",
    ]
    layout = PivotLayout.of(["x", "x_tekst"], [], ["x"])
    assert layout == PivotLayout({"x": "x", "x_tekst": "x_tekst"}, {"x": "x_tekst_2"})
