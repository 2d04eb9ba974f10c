"""Resample a corpus to match target domain weights, using soft domain assignments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    xxhash64,
    zeroifnull,
)

from emberbook.functions.columns import collection_literal, with_column_evaluated_once
from emberbook.llm.domains import DomainModel, predict_domain_posteriors
from emberbook.llm.frames import (
    document_key,
    join_decisions,
    unique_column_name,
    hash_to_uniform,
)
from emberbook.workspace import materialize

# Line search candidates, as multiples of the step size that is guaranteed not to overshoot.
STEP_SIZES = (1, 1.5, 2, 4, 8, 16, 64)
# Minimum target size when there is no token budget, as a fraction of the largest mixture that the
# scarcest domain allows. Prevents discarding the corpus to approach infeasible weights.
MIN_YIELD = 0.9
# Rates are checkpointed at this interval. Each pass replays the steps since the last checkpoint.
STEPS_PER_CHECKPOINT = 8

_RESOLUTION = 1 << 20


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    # ``key``, ``n_rows``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` per document.
    rates: DataFrame
    key: Column
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of the fitted corpus ``copies`` times, with its columns unchanged."""
        copies_column = unique_column_name(docs.columns, "_copies")
        decisions = self.rates.where("copies <> 1").select(
            "key", col("copies").alias(copies_column)
        )
        copies = array_repeat(lit(True), coalesce(copies_column, lit(1)))
        joined = join_decisions(docs, self.key, decisions, "left")
        return joined.withColumn(copies_column, explode(copies)).drop(copies_column)


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Mixture:
    """Fit per-document sampling rates from 0 to ``max_rate`` to match the domain weights.

    A document contributes rate * tokens * posterior to each domain. Projected gradient descent
    minimises the squared errors of those totals, each normalised by the domain's available tokens.
    Each step is one aggregation over a narrow table, and only the totals are collected. Fitting
    stops when every domain is within ``tolerance`` of its target, or at the closest feasible
    mixture; compare ``expected_tokens`` with ``target_tokens`` to check.

    If ``total_tokens`` is omitted, the size is also fitted to minimise changes to the corpus.
    ``copies`` is the rate, stochastically rounded using a hash of the document and ``seed``.

    Domains missing from ``weights`` have weight 0. The weight of a domain with no tokens is
    redistributed to the others; if no requested domain has tokens, every rate stays 1. Documents
    with no tokens do not affect the totals and get a rate based on their priors. Duplicate rows are
    all counted and share one rate and one random draw. Empty input produces no rates.
    """
    if set(weights) - set(model.domains) or min(weights.values()) < 0 or max_rate <= 0:
        raise ValueError(
            "weights must name known domains and not be negative; max_rate exceed 0"
        )
    posteriors = predict_domain_posteriors(
        docs, model, id_column=id_column, text_column=text_column
    )
    target_weights = [weights.get(domain, 0.0) for domain in model.domains]
    solver = _GradientDescent(posteriors, target_weights, total_tokens, max_rate)
    for _ in range(max_steps):
        if solver.goal.is_met(solver.totals, tolerance) or not solver.step(tolerance):
            break

    copies = floor(col("rate") + hash_to_uniform(xxhash64("key", lit(seed)))).cast(
        "int"
    )
    return Mixture(
        solver.rows().withColumn("copies", copies),
        document_key(id_column, text_column),
        dict(zip(model.domains, solver.goal.targets(solver.totals))),
        dict(zip(model.domains, solver.totals)),
    )


@dataclass(frozen=True)
class _Objective:
    """Least-squares objective over the per-domain token totals."""

    weights: Sequence[float]
    supply: Sequence[float]
    total_tokens: float | None

    def targets(self, totals: Sequence[float]) -> list[float]:
        """Return target tokens per domain. With no token budget, fit the size to ``totals``."""
        effective_weights = [
            weight if tokens else 0.0
            for weight, tokens in zip(self.weights, self.supply)
        ]
        active_domains = [
            domain
            for domain in zip(effective_weights, self.supply, totals)
            if domain[0]
        ]
        if not active_domains:
            return list(totals)
        if self.total_tokens is not None:
            return [
                self.total_tokens * weight / sum(effective_weights)
                for weight in effective_weights
            ]
        scale = sum(weight * total / tokens for weight, tokens, total in active_domains)
        scale /= sum(weight * weight / tokens for weight, tokens, _ in active_domains)
        min_scale = MIN_YIELD * min(
            tokens / weight for weight, tokens, _ in active_domains
        )
        return [max(scale, min_scale) * weight for weight in effective_weights]

    def relative_misses(self, totals: Sequence[float]) -> list[float]:
        residuals = (
            total - target for total, target in zip(totals, self.targets(totals))
        )
        return [
            residual / tokens if tokens else 0.0
            for residual, tokens in zip(residuals, self.supply)
        ]

    def loss(self, totals: Sequence[float]) -> float:
        errors = self.relative_misses(totals)
        return sum(error * error * tokens for error, tokens in zip(errors, self.supply))

    def is_met(self, totals: Sequence[float], tolerance: float) -> bool:
        targets = self.targets(totals)
        return all(
            abs(total - target) <= tolerance * (target or sum(targets))
            for total, target in zip(totals, targets)
        )


class _GradientDescent:
    """Projected gradient descent on sampling rates, stored as a checkpoint plus pending steps.

    Each document's gradient is normalised by its token count. A step then updates its rate by the
    dot product of its posteriors with one small vector, and a step size of 1 never overshoots.
    """

    def __init__(
        self,
        posteriors: DataFrame,
        weights: Sequence[float],
        total_tokens: float | None,
        max_rate: float,
    ):
        self.domains = range(len(weights))
        self.max_rate = float(max_rate)
        initial_rate = min(1.0, self.max_rate)
        self.stored = materialize(posteriors.withColumn("rate", lit(initial_rate)))
        self.steps = []
        self.last_step = [0.0] * len(weights)
        [supply] = self.stored.agg(self._expected_tokens(lit(1.0))).first()
        self.goal = _Objective(weights, supply, total_tokens)
        self.totals = [initial_rate * tokens for tokens in supply]

    def rows(self) -> DataFrame:
        steps = collection_literal(self.steps, "array<array<double>>")
        replayed = with_column_evaluated_once(
            self.stored, "moved", aggregate(steps, "rate", self._moved)
        )
        return replayed.drop("rate").withColumnRenamed("moved", "rate")

    def step(self, min_improvement: float) -> bool:
        """Apply the best step and return whether the relative loss drop exceeds ``min_improvement``.

        Each step size is tried with and without momentum, which prevents oscillation once most of
        a domain's rates have reached a bound.
        """
        if len(self.steps) == STEPS_PER_CHECKPOINT:
            self.stored, self.steps = materialize(self.rows()), []
        errors = self.goal.relative_misses(self.totals)
        candidates = [
            [
                size * error + momentum * previous
                for error, previous in zip(errors, self.last_step)
            ]
            for size in STEP_SIZES
            for momentum in (0, 1)
        ]
        exploded_steps = posexplode(
            collection_literal(candidates, "array<array<double>>")
        ).alias("number", "step")
        totals = self._expected_tokens(self._moved(col("rate"), col("step")))
        results = sorted(
            self.rows()
            .select("*", exploded_steps)
            .groupBy("number")
            .agg(totals)
            .collect()
        )

        previous_loss = self.goal.loss(self.totals)
        best_index, self.totals = min(
            results, key=lambda result: self.goal.loss(result[1])
        )
        self.last_step = candidates[best_index]
        self.steps.append(self.last_step)
        return self.goal.loss(self.totals) < (1 - min_improvement) * previous_loss

    def _moved(self, rate: Column, step: Column) -> Column:
        delta = sum(col("posteriors")[domain] * step[domain] for domain in self.domains)
        return least(greatest(rate - delta, lit(0.0)), lit(self.max_rate))

    def _expected_tokens(self, rate: Column) -> Column:
        """Sum expected tokens per domain. Order-independent decimal sums keep fits reproducible."""
        tokens = rate * col("n_rows") * col("n_tokens")
        contributions = (tokens * col("posteriors")[domain] for domain in self.domains)
        sums = (
            F.sum(floor(value * _RESOLUTION).cast("decimal(20,0)"))
            for value in contributions
        )
        return array(
            *(zeroifnull(total).cast("double") / _RESOLUTION for total in sums)
        )
