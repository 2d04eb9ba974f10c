from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from emberbook.llm.domains import train_domain_model
from emberbook.llm.jobs import DOMAIN_WEIGHTS, fit_labelled_mixture, mixture_rates
from emberbook.llm.mixing import fit_mixture
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, create_texts_df

DOMAIN_KEYWORDS = {
    "code": "def return import class",
    "news": "said minister today report",
}
DOMAINS = [*DOMAIN_KEYWORDS, "unlabelled"]
TEXTS = [
    *(f"{DOMAIN_KEYWORDS['code']} {prose(n, 5 + n % 20)}" for n in range(100)),
    *(f"{DOMAIN_KEYWORDS['news']} {prose(n, 5 + n % 30)}" for n in range(100, 400)),
    *(f"def said {'today' * (n % 2)} {prose(n, 20)}" for n in range(400, 460)),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, "code" if n < 100 else "news") for n in range(400)]
    edge_case_rows = [(None, "code"), (1, None), (2, "other"), (9999, "news")]
    labels_df = documents(
        spark, rows + edge_case_rows, schema="doc_id bigint, domain string"
    )
    return train_domain_model(create_texts_df(spark, TEXTS), labels_df, DOMAINS)


def token_counts_by_domain(rows):
    """Return posterior-weighted token counts as a domain-by-document matrix."""
    return np.array(
        [np.multiply(row.posteriors, row.n_rows * row.n_tokens) for row in rows]
    ).T


def test_job_matches_target_domain_weights(corpus):
    rows = corpus.run(mixture_rates)
    assert len(rows) == len(corpus.rows("documents"))
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in rows)
    tokens = np.array(
        [[row.n_tokens * row[f"p_{d}"] for row in rows] for d in DOMAIN_WEIGHTS]
    )
    for column, tolerance in (("rate", 0.001), ("copies", 0.02)):
        totals = tokens @ [row[column] for row in rows]
        assert totals / totals.sum() == pytest.approx(
            [*DOMAIN_WEIGHTS.values()], abs=tolerance
        )


def test_predicts_held_out_labels_and_downsamples_toxic_text(corpus):
    labels_df = corpus.frame("labels")
    rates_df = fit_labelled_mixture(
        corpus.frame("documents"), labels_df.where("doc_id % 4 > 0")
    ).rates
    rows = rates_df.join(
        labels_df.where("doc_id % 4 = 0"), col("key.id") == col("doc_id")
    ).collect()
    true_labels = [2 if row.toxic else 1 - row.quality for row in rows]
    assert (
        np.mean(np.argmax([row.posteriors for row in rows], axis=1) == true_labels)
        > 0.85
    )
    assert np.mean([row.rate for row in rows if row.toxic]) < 0.5
    assert np.mean([row.rate for row in rows if row.quality and not row.toxic]) > 0.9


def test_upsampling_meets_token_targets_and_replicates_rows(spark, model):
    extra_cols = {name: lit(name) for name in ("key", "rate", "copies", "_copies")}
    docs_df = create_texts_df(spark, TEXTS).withColumns(extra_cols)
    weights = {"code": 3, "news": 1, "unlabelled": 5}
    mixture = fit_mixture(docs_df, model, weights, total_tokens=8000, max_rate=4)
    rows = mixture.rates.collect()
    assert any(0.1 < row.posteriors[0] < 0.9 for row in rows)
    assert token_counts_by_domain(rows) @ [row.rate for row in rows] == pytest.approx(
        [6000, 2000, 0], rel=1e-3
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)

    mixed_df = mixture.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected_copies = {row.key.id: row.copies for row in rows if row.copies}
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_infeasible_targets_yield_least_squares_mixture(spark, model):
    mixture = fit_mixture(
        create_texts_df(spark, TEXTS), model, {"code": 1}, total_tokens=9000
    )
    rows = mixture.rates.collect()
    tokens = token_counts_by_domain(rows)[:2]
    targets = np.array([9000, 0])
    token_shares = tokens / tokens.sum(axis=1, keepdims=True)

    def loss(rates):
        return ((tokens @ rates - targets) ** 2 / tokens.sum(axis=1)).sum()

    optimal_rates = np.ones(len(rows))
    for n in [*range(len(rows))] * 20:
        step = (
            token_shares[:, n]
            @ (tokens @ optimal_rates - targets)
            / (token_shares[:, n] @ tokens[:, n])
        )
        optimal_rates[n] = np.clip(optimal_rates[n] - step, 0, 1)
    assert loss([row.rate for row in rows]) == pytest.approx(
        loss(optimal_rates), rel=0.01
    )
    assert mixture.expected_tokens["code"] < mixture.target_tokens["code"] == 9000


def test_low_confidence_model_with_infeasible_weights_retains_most_documents(
    spark, model
):
    low_confidence_model = replace(model, temperature=1e9)
    rates_df = fit_mixture(
        create_texts_df(spark, TEXTS), low_confidence_model, {"code": 0.2, "news": 0.8}
    ).rates
    assert rates_df.agg(avg("rate")).first()[0] > 0.8


def test_noisy_labels_increase_model_temperature(spark, model):
    rows = [(n, "code" if (n < 400) == (n % 3 > 0) else "news") for n in range(800)]
    labels_df = documents(spark, rows, schema="doc_id bigint, domain string")
    docs_df = create_texts_df(
        spark, [f"{prose(n < 400, 30)} {prose(n, 30)}" for n in range(800)]
    )
    assert (
        train_domain_model(docs_df, labels_df, list(DOMAIN_KEYWORDS)).temperature
        > model.temperature
        == 1
    )


def test_edge_case_rows_are_counted_and_assigned_sampling_rates(spark, model):
    rows = [
        *enumerate([*TEXTS[95:105], *EDGE_CASE_TEXTS[:-1]]),
        (None, TEXTS[0]),
        (0, TEXTS[95]),
    ]
    mixture = fit_mixture(documents(spark, rows), model, {"code": 1, "news": 1})
    rates_by_id = {row.key.id: row for row in mixture.rates.collect()}
    assert len(rates_by_id) == len(rows) - 1 and rates_by_id[0].n_rows == 2
    assert rates_by_id[0].posteriors[0] > 0.9 and rates_by_id[None].posteriors[0] > 0.9
    assert rates_by_id[10].n_tokens == 0 and rates_by_id[
        10
    ].posteriors == pytest.approx(model.priors)
    assert all(sum(row.posteriors) == pytest.approx(1) for row in rates_by_id.values())
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, rel=0.1)


def test_handles_empty_inputs_and_rejects_unknown_domain(make_corpus, spark, model):
    corpus = make_corpus(documents=enumerate(EDGE_CASE_TEXTS))
    docs_df = corpus.frame("documents")
    mixed_df = fit_labelled_mixture(docs_df, corpus.frame("labels")).apply(docs_df)
    assert_same_rows(mixed_df.collect(), docs_df.collect())
    assert (
        fit_mixture(create_texts_df(spark, []), model, {"code": 1}).rates.collect()
        == []
    )
    with pytest.raises(ValueError):
        fit_mixture(docs_df, model, {"poetry": 1})
