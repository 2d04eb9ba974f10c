import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from emberbook.cli import build_parser, find_module_jobs
from emberbook.llm import frames, jobs
from emberbook.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, get_executed_plan, prose, create_texts_df


def run_stages(corpus, docs_df):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(corpus.spark, docs_df, str(corpus.folder)))
        yield docs_df.collect()


def test_each_stage_transforms_corpus(corpus):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    input_df = corpus.frame("documents")
    lang_filtered, deduped, clean, mixed, sharded = run_stages(corpus, input_df)
    assert (
        set(mixed)
        < set(clean)
        < set(deduped)
        < set(lang_filtered)
        <= set(input_df.collect())
    )
    assert len(lang_filtered) > 0.99 * input_df.count()
    assert len({row.text for row in deduped}) == len(deduped)

    items = [normalize_text(row["text"]) for row in corpus.rows("benchmark")]
    texts = {row: normalize_text(row.text) for row in deduped}
    assert set(clean) == {
        row for row in deduped if not any(item in texts[row] for item in items)
    }

    toxic_ids = {row["doc_id"] for row in corpus.rows("labels") if row["toxic"]}
    toxic_before, toxic_after = (
        sum(row.doc_id in toxic_ids for row in rows) for rows in (clean, mixed)
    )
    assert toxic_after < toxic_before / 2 and len(mixed) > 0.75 * len(clean)

    assert_same_rows([row[:-2] for row in sharded], mixed)
    shard_sizes = Counter(row.shard for row in sharded)
    expected_positions = {
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    }
    assert {row[-2:] for row in sharded} == expected_positions


def test_all_stages_handle_edge_cases_and_column_collisions(make_corpus):
    valid_rows = [(100 + n, prose(n), "north") for n in range(5)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose("no id")),
        valid_rows[0],
        (200, valid_rows[1][1].upper()),
    ]
    corpus = make_corpus(
        documents=valid_rows + edge_case_rows,
        benchmark=[(0, valid_rows[2][1]), (None, None)],
    )
    extra_cols = (
        "score",
        "lang_pred",
        "fingerprint",
        "coverage",
        "rate",
        "key",
        "_carried_0",
        "a.b",
    )
    docs_df = corpus.frame("documents").select(
        "*", *(lit(name).alias(name) for name in extra_cols)
    )
    *_, mixed, sharded = run_stages(corpus, docs_df.withColumn("shard", lit("old")))
    ids_with_letters = [
        n for n, text in enumerate(EDGE_CASE_TEXTS) if any(map(str.isalpha, text or ""))
    ]
    assert Counter(row.doc_id for row in sharded) == Counter(
        [None, 100, 101, 103, 104, *ids_with_letters]
    )
    assert {row[5:] for row in mixed} == {(*extra_cols, "old")}
    assert {row[5:-2] for row in sharded} == {extra_cols}


def test_empty_corpus_produces_no_rows(make_corpus):
    assert make_corpus().run(corpus_pipeline.run) == []


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_decisions_broadcasts_only_within_row_limit(
    spark, many_tasks, monkeypatch, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    docs_df = create_texts_df(spark, ["a", "b", None])
    join_key = frames.document_key("doc_id", "text")
    rejected_df = docs_df.where("doc_id > 0").select(join_key.alias("key"))
    filtered_df = frames.join_decisions(docs_df, join_key, rejected_df, "left_anti")
    assert join in get_executed_plan(filtered_df) and filtered_df.collect() == [
        (0, "a")
    ]


def test_every_job_has_cli_command():
    commands = find_module_jobs(jobs)
    assert len(commands) == 10
    for name in commands:
        assert (
            build_parser(commands).parse_args([name, "--data-dir", "here"]).data_dir
            == "here"
        )
