import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from emberbook.llm.byte_network import ByteNetwork, NetworkConfig, PackedTexts
from emberbook.llm.frames import balanced_sample
from emberbook.llm.jobs import document_languages
from emberbook.llm.language import (
    filter_by_language,
    identify_language,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_executed_plan,
    prose,
    create_texts_df,
)

FAST_NETWORK_SHAPE = NetworkConfig(training_steps=120)
LABELLED_ROWS = [
    (prose(n, 60, language), language) for language in SYLLABLES for n in range(20)
]


def create_labelled_df(spark, rows=LABELLED_ROWS, num_partitions=3):
    return documents(spark, rows, num_partitions, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_labelled_df(spark), shape=FAST_NETWORK_SHAPE)


def test_gradients_match_finite_differences():
    network = ByteNetwork(3, NetworkConfig(window_bytes=16, filters_per_width=4))
    texts = PackedTexts.of(pa.array(["abcdefghijklmnop", "zyxwv ño"]))
    labels = np.array([0, 2])
    windows = texts.windows(texts.starts, texts.ends, network.input_length)

    def loss():
        return -np.log(network.probabilities(texts)[[0, 1], labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = loss()
        weights[index] += 1e-3
        assert (loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        weights[index] -= 1e-3


def test_identifies_language_of_held_out_documents(corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in corpus.rows("documents")}
    rows = corpus.run(document_languages)
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_are_excluded_from_training(make_corpus):
    def get_label(doc_id):
        return "east" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "north"

    corpus = make_corpus(
        documents=[(n, prose(n, 30, get_label(n)), get_label(n)) for n in range(20)]
    )
    assert {row.lang_pred for row in corpus.run(document_languages)} == {"north"}


def test_inference_scores_full_text_without_shuffle(spark, model):
    text = f"{prose(1, 2000, 'north')} {prose(1, 8000, 'south')}"
    predictions_df = identify_language(
        spark.range(1).withColumn("text", lit(text)), model
    )
    row = predictions_df.first()
    assert row.lang_pred == "south" and 0.7 < row.score < 0.9
    plan = get_executed_plan(predictions_df.where("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_training_ignores_partitioning_duplicates_and_invalid_rows(spark, model):
    noise_rows = [
        (None, "north"),
        ("12345", "digits"),
        (prose(0), None),
        *LABELLED_ROWS[:5],
    ]
    retrained = train_language_model(
        create_labelled_df(spark, LABELLED_ROWS[::-1] + noise_rows, 5),
        shape=FAST_NETWORK_SHAPE,
    )
    assert retrained.languages == model.languages == sorted(SYLLABLES)
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_balanced_sample_is_bounded_and_favours_rare_labels(spark):
    label = when(col("id") < 20, "rare").otherwise("hot")
    examples_df = spark.range(5000).select(
        label.alias("label"), xxhash64("id").alias("draw")
    )
    label_counts = dict(
        balanced_sample(examples_df, 100).groupBy("label").count().collect()
    )
    assert label_counts["rare"] == 20 and 30 <= label_counts["hot"] <= 80
    assert (
        balanced_sample(examples_df.withColumn("label", col("draw")), 100).count()
        == 100
    )


def test_inference_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    docs_df = create_texts_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"SCORE": lit("old"), "_fields": lit(1)}
    )
    rows = identify_language(docs_df.union(docs_df), model).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row["_fields"] == 1
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(spark, model):
    segments = (prose(9, 900, language).encode()[:4000] for language in SYLLABLES)
    mixed_text = b" ".join(segments).decode(errors="ignore")
    docs_df = create_texts_df(
        spark, [prose(99), prose(99, 80, "east"), mixed_text, "1 2 3", None]
    )
    assert {row.doc_id for row in filter_by_language(docs_df, model).collect()} == {
        0,
        1,
    }
    [east_row] = filter_by_language(docs_df, model, languages=["east"]).collect()
    assert east_row.doc_id == 1
    assert filter_by_language(docs_df.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(spark):
    empty_model = train_language_model(create_labelled_df(spark, []))
    docs_df = create_texts_df(spark, ["word", "1"])
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_model).collect()
    } == {"und"}
    assert [row.text for row in filter_by_language(docs_df, empty_model).collect()] == [
        "word"
    ]
