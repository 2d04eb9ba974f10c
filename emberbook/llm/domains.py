"""Soft domain memberships from a naive Bayes classifier, trained and applied in Spark SQL."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from emberbook.functions.columns import let, with_column_evaluated_once
from emberbook.llm.frames import balanced_sample, document_key
from emberbook.workspace import materialize

# A token is a run of letters and digits, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
# Feature selection threshold: the minimum chi-square statistic per degree of freedom.
MIN_CHI_SQUARE = 15
# Together with the feature count, this bounds the size of the broadcast model.
MAX_FEATURE_LENGTH = 256
# Pseudocount added to every feature, split across domains in proportion to their size.
SMOOTHING = 2.0
# One in HOLDOUT_MODULUS examples is held out to choose among the calibration temperatures.
HOLDOUT_MODULUS = 5
TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 16.0, 32.0)


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model. Each list, and each array in ``features``, has one entry per domain."""

    domains: Sequence[str]
    priors: Sequence[float]
    # ``token`` and ``weights``, its log-likelihoods relative to an out-of-vocabulary (OOV) token.
    features: DataFrame
    unlisted_weights: Sequence[float]
    temperature: float = 1.0


def train_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 15_000,
    max_features: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DomainModel:
    """Train a domain classifier from a table of document ids and their ``domain`` labels.

    Priors are estimated from all labels. Token weights use a class-balanced sample of at most
    ``max_examples`` labelled documents, keeping the top ``max_features`` by chi-square. A token
    counts once per document, and duplicates count once. Labels that are null, are not in
    ``domains`` or have a null id are ignored. A domain without labels has a prior of 0.

    Naive Bayes is overconfident on correlated tokens, and mixing depends on accurate posteriors,
    so the log-likelihoods are calibrated by temperature scaling on held-out examples.
    """
    valid_labels = labels.where(
        col("domain").isin(list(domains)) & col(id_column).isNotNull()
    )
    valid_labels = valid_labels.select(
        col(id_column).alias("id"), col("domain").alias("label")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sample = balanced_sample(
        valid_labels.withColumn("draw", xxhash64("id")), max_examples
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = materialize(
        texts.join(broadcast(sample), "id").select("label", "text").distinct()
    )
    priors = [
        label_counts.get(domain, 0) / max(1, sum(label_counts.values()))
        for domain in domains
    ]
    is_held_out = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
    model = _fit_feature_weights(
        examples.where(~is_held_out), domains, priors, max_features
    )
    return replace(
        model, temperature=_calibrate_temperature(examples.where(is_held_out), model)
    )


def _fit_feature_weights(
    examples: DataFrame,
    domains: Sequence[str],
    priors: Sequence[float],
    max_features: int,
) -> DomainModel:
    domain_counts = array(*(count_if(col("label") == domain) for domain in domains))
    tokens = examples.select(
        "label", explode(array_distinct(_tokenize("text"))).alias("token")
    )
    token_counts = materialize(
        tokens.groupBy("token").agg(domain_counts.alias("counts"))
    )
    totals = _smoothed_totals(token_counts, len(domains))
    fractions = [total / sum(totals) for total in totals]

    observed = [col("counts")[i] for i in range(len(domains))]
    expected = [sum(observed) * fraction for fraction in fractions]
    chi_square = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
    is_significant = chi_square >= MIN_CHI_SQUARE * max(1, len(domains) - 1)
    candidates = token_counts.where(
        is_significant & (length("token") <= MAX_FEATURE_LENGTH)
    )
    vocab = materialize(
        candidates.orderBy(chi_square.desc(), "token").limit(max_features)
    )
    vocab_totals = _smoothed_totals(vocab, len(domains))
    oov_weights = [
        math.log((total - in_vocab + 1) / total)
        for total, in_vocab in zip(totals, vocab_totals)
    ]
    weights = (
        log((obs + SMOOTHING * fraction) / total) - oov_weight
        for obs, fraction, total, oov_weight in zip(
            observed, fractions, totals, oov_weights
        )
    )
    features = vocab.select("token", array(*weights).alias("weights"))
    return DomainModel(list(domains), priors, features, oov_weights)


def _calibrate_temperature(examples: DataFrame, model: DomainModel) -> float:
    """Return the temperature that minimizes log loss, weighting each domain by its prior."""
    scores = _sum_token_weights(
        examples.select(document_key("label", "text"), "text"), model
    )
    domain_idx = array_position(lit(model.domains), col("key.id")) - 1
    true_label_prob = _compute_posteriors(model, col("temperature"))[col("number")]
    losses = (
        scores.withColumn("number", domain_idx)
        .withColumn("temperature", explode(lit(list(TEMPERATURES))))
        .groupBy("temperature", "number")
        # The epsilon prevents a single mislabelled example from dominating the loss.
        .agg(avg(-log(true_label_prob + 1e-3)))
        .collect()
    )
    weighted_losses = dict.fromkeys(TEMPERATURES, 0.0)
    for temperature, domain_idx, loss in sorted(losses):
        weighted_losses[temperature] += model.priors[domain_idx] * round(loss, 6)
    return min(weighted_losses, key=weighted_losses.get)


def predict_domain_posteriors(
    docs: DataFrame,
    model: DomainModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``n_rows``, ``n_tokens`` and ``posteriors`` by domain.

    Duplicate rows are collapsed into one and counted in ``n_rows``. A null or empty text has no
    tokens and falls back to the priors. If no domain has a label, all posteriors are 0.
    """
    scores = _sum_token_weights(
        docs.select(document_key(id_column, text_column), text_column), model
    )
    posteriors = _compute_posteriors(model, lit(model.temperature))
    return scores.select("key", "n_rows", "n_tokens", posteriors.alias("posteriors"))


def _sum_token_weights(keyed_texts: DataFrame, model: DomainModel) -> DataFrame:
    """Sum the ``weights`` of each key's in-vocabulary tokens, and count its rows and tokens."""
    domain_indices = range(len(model.domains))
    tokenized = with_column_evaluated_once(
        keyed_texts.toDF("key", "text"), "tokens", _tokenize("text")
    )
    # Append an empty sentinel token so that every row survives the inner join and can be counted.
    with_sentinel = array_append(array_distinct("tokens"), "")
    doc_tokens = with_column_evaluated_once(
        tokenized, "distinct", with_sentinel
    ).select(
        "key",
        size("tokens").cast("long").alias("n_tokens"),
        (size("distinct") - 1).alias("n_distinct"),
        "distinct",
    )
    sentinel_feature = keyed_texts.sparkSession.range(1).select(
        lit("").alias("token"),
        array_repeat(lit(0.0), len(domain_indices)).alias("weights"),
    )
    return (
        doc_tokens.select(
            "key", "n_tokens", "n_distinct", explode("distinct").alias("token")
        )
        .join(broadcast(model.features.union(sentinel_feature)), "token")
        .groupBy("key", "n_tokens", "n_distinct")
        .agg(
            count_if(col("token") == "").alias("n_rows"),
            array(*(F.sum(col("weights")[i]) for i in domain_indices)).alias("weights"),
        )
    )


def _compute_posteriors(model: DomainModel, temperature: Column) -> Column:
    def compute_logit(domain_idx: int) -> Column:
        if not model.priors[domain_idx]:
            return lit(None).cast("double")
        log_likelihood = col("weights")[domain_idx] / col("n_rows")
        log_likelihood += col("n_distinct") * model.unlisted_weights[domain_idx]
        return math.log(model.priors[domain_idx]) + log_likelihood / temperature

    return let(array(*map(compute_logit, range(len(model.domains)))), _softmax)


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(coalesce(text_column, lit("")), lit(TOKEN_PATTERN), 0)


def _smoothed_totals(token_counts: DataFrame, num_domains: int) -> list[int]:
    """Sum ``counts`` per domain, adding one to avoid zero totals."""
    totals = token_counts.agg(
        *(F.sum(col("counts")[i]) for i in range(num_domains))
    ).first()
    return [(total or 0) + 1 for total in totals]


def _softmax(logits: Column) -> Column:
    """Apply softmax to an array of logits. Null logits get probability 0."""
    exp_logits = transform(logits, lambda logit: F.exp(logit - array_max(logits)))
    total = aggregate(array_compact(exp_logits), lit(0.0), lambda acc, x: acc + x)
    return let(
        total, lambda denom: transform(exp_logits, lambda x: zeroifnull(x / denom))
    )
