import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from emberbook.llm.decontamination import drop_contaminated, find_contamination
from emberbook.llm.jobs import benchmark_leaks
from emberbook.llm.tiling import find_greedy_tiles
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, create_texts_df


def words(text):
    return [word.lower() for word in re.findall(r"\w+", text or "")]


def reference_tiles(pattern, text, min_length):
    """Run brute-force greedy string tiling: repeatedly find and mask the longest match."""
    pattern, text, tiles = [*pattern, object()], [*text, object()], []
    while True:
        longest = (0, 0, 0)
        for i, word in enumerate(pattern):
            for j in (j for j, text_word in enumerate(text) if text_word == word):
                length = 1
                while pattern[i + length] == text[j + length]:
                    length += 1
                longest = (i, j, length) if length > longest[2] else longest
        i, j, length = longest
        if length < min_length:
            return tiles
        tiles.append(longest)
        for offset in range(length):
            pattern[i + offset], text[j + offset] = object(), object()


def reference_leaks(docs, items, min_length=5, min_coverage=0.5):
    for doc_id, text in docs:
        for item_id, item in items:
            covered_words = sum(
                tile[2]
                for tile in reference_tiles(words(item), words(text), min_length)
            )
            if covered_words and covered_words / len(words(item)) >= min_coverage:
                yield doc_id, item_id, covered_words / len(words(item))


def benchmark(spark, items):
    return documents(spark, items, schema="item_id bigint, text string")


short_word_lists = st.lists(st.sampled_from("abc"), max_size=25)


@given(short_word_lists, short_word_lists, st.integers(1, 4))
@settings(deadline=None)
def test_greedy_tiles_match_brute_force_reference(pattern, text, min_length):
    assert find_greedy_tiles(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_finds_reordered_passages_with_spans(spark):
    first = prose(1, 12)
    second = prose(2, 7)
    third = prose(3, 5)
    item = f"{first}. {second}? {third}!"
    reordered = f"😀 é {third.upper()}\n{prose(4)} — {first.replace(' ', ', ')} {prose(5)} {second}"
    docs_df = create_texts_df(spark, [reordered, f"{second} " * 9, prose(6)])
    [leak] = find_contamination(docs_df, benchmark(spark, [(7, item)])).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage) == (0, 7, 1.0)
    actual = [
        (tile.item_word, words(reordered[tile.start : tile.end])) for tile in leak.tiles
    ]
    assert actual == [(0, words(first)), (12, words(second)), (19, words(third))]


def test_shared_passages_have_per_document_spans(spark, many_tasks):
    first, second = prose(1, 12), prose(2, 7)
    texts = [
        f"{prose(n + 10, n % 7)} {second} {prose(n + 50, n + 1)} {first}"
        for n in range(30)
    ]
    docs_df = create_texts_df(spark, texts * 2)
    benchmark_df = benchmark(spark, [(7, f"{first} {second}")])
    actual = [
        (
            leak.doc_id,
            [texts[leak.doc_id % 30][tile.start : tile.end] for tile in leak.tiles],
        )
        for leak in find_contamination(docs_df.union(docs_df), benchmark_df).collect()
    ]
    assert_same_rows(actual, [(doc_id, [first, second]) for doc_id in range(60)])


def test_excluding_boilerplate_seeds_from_join_preserves_matches(spark, many_tasks):
    boilerplate = "which of the following statements about this is true"
    items = [(n, f"{boilerplate} {prose(n, 4 + n // 2)}") for n in range(40)]
    docs = [
        (0, f"{prose(100, 20)} {boilerplate}"),
        (1, " ".join(words(items[20][1])[:12])),
        (2, " ".join(words(items[20][1])[:11])),
        (3, " ".join([*words(items[30][1])[-5:], "and", boilerplate])),
        (4, prose(101)),
    ]
    expected = list(reference_leaks(docs, items))
    assert {(1, 20), (3, 30)} <= {leak[:2] for leak in expected}
    leaks_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(leaks_df.drop("tiles").collect(), expected)


def test_job_flags_only_documents_containing_benchmark_items(corpus):
    items = [" ".join(words(row["text"])) for row in corpus.rows("benchmark")]
    texts = {
        row["doc_id"]: " ".join(words(row["text"])) for row in corpus.rows("documents")
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(match_counts.values())
    expected = [(doc_id, count > 0, count) for doc_id, count in match_counts.items()]
    assert_same_rows([row[:3] for row in corpus.run(benchmark_leaks)], expected)


def test_drop_contaminated_handles_edge_cases_and_duplicate_ids(spark):
    item = prose("item", 20)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (50, prose(2)),
        (50, prose(2)),
    ]
    contaminated_rows = [
        (None, item),
        (50, item),
        (50, item),
        (51, f"{EDGE_CASE_TEXTS[-1]} {item}"),
    ]
    benchmark_df = benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "Two Words")]
    )
    extra_cols = {name: lit(name) for name in ("key", "_key", "item_id", "coverage")}
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows).withColumns(extra_cols),
        benchmark_df,
    )
    assert_same_rows(clean_df.collect(), [(*row, *extra_cols) for row in clean_rows])


def test_handles_empty_inputs_and_rejects_invalid_min_coverage(spark):
    docs_df = create_texts_df(spark, [prose(0)])
    benchmark_df = benchmark(spark, [(0, prose(0))])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    with pytest.raises(ValueError):
        find_contamination(docs_df, benchmark_df, min_coverage=0)
