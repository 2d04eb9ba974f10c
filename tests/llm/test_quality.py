import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from emberbook.llm import quantile_sketch
from emberbook.llm.jobs import document_quality
from emberbook.llm.quality import QualityRules, filter_by_quality, evaluate_quality
from emberbook.llm.text_statistics import text_statistics
from tests.helpers import assert_same_rows, evaluate
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_text_statistics_match_expected_counts(spark):
    texts = ["a b c x a b c\nÉ #|\n\n\nÉ #|", "a a a", "a a a a", None]
    assert [tuple(row) for row in evaluate(spark, text_statistics, texts)] == [
        (11, 13, 4, 2, 3, 1, 6),
        (3, 3, 0, 0, 1, 0, 0),
        (4, 4, 0, 0, 1, 0, 4),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_job_matches_reference_sql_and_labels(corpus):
    rows = corpus.run(document_quality)
    assert_same_rows([row[:7] for row in rows], corpus.sql("base_quality_counts"))
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {row["doc_id"]: row["quality"] for row in corpus.rows("labels")}
    labeled_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id]]) > 0.97
    assert np.mean([row.kept for row in labeled_rows if not labels[row.doc_id]]) < 0.1


def test_job_matches_reference_sql_on_edge_cases_and_repetitive_texts(make_corpus):
    rng = random.Random(5)
    fragments = ["a ", "b ", "c\n", "A\t", "é ", "\n", " "]
    repetitive_texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    corpus = make_corpus(documents=enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]))
    rows = corpus.run(document_quality)
    assert_same_rows([row[:7] for row in rows], corpus.sql("base_quality_counts"))


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    df = documents(spark, rows, schema="scope string, part int, value double")
    quantiles = {"p05": 0.05, "p50": 0.5, "p99": 0.99}

    def estimate(keys):
        sketches = quantile_sketch.build_sketch(df, keys, col("value"))
        return quantile_sketch.estimate_quantiles(
            sketches, ["scope"], quantiles
        ).first()

    merged = estimate(["scope", "part"])
    exact = np.quantile(values, [*quantiles.values()], method="inverted_cdf")
    assert merged == estimate(["scope"]) and merged["count"] == len(values)
    assert merged[2:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def markup(seed):
        return prose(seed).replace(" ", "> ")

    rows = [
        *((n, prose(n), "north", "novels") for n in range(300)),
        *((n, markup(n), "code", None) for n in range(300, 330)),
        (400, markup(400), "north", "novels"),
        (401, markup(401), "code", "tiny source"),
        (402, markup(402), "north", "tiny source"),
        (403, markup(403), None, None),
        (404, prose(404).upper(), "north", "novels"),
        (405, prose(405, 49), "north", "novels"),
    ]
    quality_df = evaluate_quality(
        documents(spark, rows, schema=SCHEMA), QualityRules(min_group_size=20)
    )
    rejected = {
        row.doc_id: row.outliers for row in quality_df.where("NOT kept").collect()
    }
    assert rejected == dict.fromkeys([400, 402, 403], ["symbols"]) | {
        404: ["capitals"],
        405: [],
    }


def test_filter_preserves_duplicates_null_ids_and_all_columns(spark):
    valid_rows = [(None, prose(0), None, None), *[(1, prose(1), "north", None)] * 2]
    invalid_rows = [(None, None, None, None), (1, "too short", "north", None)]
    extra_cols = {name: lit(name) for name in ("kept", "n_words", "group", "key")}
    docs = documents(spark, valid_rows + invalid_rows, schema=SCHEMA).withColumns(
        extra_cols
    )
    assert_same_rows(
        filter_by_quality(docs).collect(), [(*row, *extra_cols) for row in valid_rows]
    )
    assert evaluate_quality(docs.limit(0)).collect() == []
