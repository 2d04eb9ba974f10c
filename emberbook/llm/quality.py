"""Quality rules whose thresholds adapt to each language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from emberbook.llm import quantile_sketch
from emberbook.llm.frames import document_key, join_decisions, with_struct_fields
from emberbook.llm.text_statistics import text_statistics
from emberbook.workspace import materialize

QUANTILES = {"low": 0.15, "median": 0.5, "high": 0.85}


@dataclass(frozen=True)
class Signal:
    """A ratio of two ``text_statistics`` counts, where high values indicate poor quality.

    ``least_spread`` keeps the thresholds from collapsing when most documents share a value, such
    as 0. With ``two_sided``, unusually low values are also flagged.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", least_spread=0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", least_spread=0.025),
    Signal("capitals", "n_capitals", "word_chars", least_spread=0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.075),
    Signal("repeated_words", "n_repeat_words", "n_words", least_spread=0.075),
)


@dataclass(frozen=True)
class QualityRules:
    """Signals, grouping columns and outlier settings for quality filtering.

    ``groups`` is ordered from coarse to fine. A group with fewer than ``min_group_size`` documents
    falls back to its parent group's thresholds, and ultimately to those of the whole corpus. Each
    threshold is ``reach`` spreads from the group median, where a spread is the distance to the 15th
    or 85th percentile. This removes only outliers rather than a fixed fraction of every source.

    Two hard limits reject texts that are unusable in any group: ``min_words``, and
    ``max_repeat_percent`` of words in repeated windows. Texts that fail either are excluded when
    computing thresholds.
    """

    groups: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = SIGNALS
    reach: float = 4.0
    min_group_size: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``text_statistics``, ``base_failed``, ``outliers`` and ``kept``.

    ``base_failed`` flags rows that fail either hard limit, ``outliers`` lists the signals outside
    the group's thresholds, and ``kept`` is true if neither applies. Texts are read once and never
    shuffled. Sketches are built without sampling and merged map-side before the shuffle, so skewed
    sources add no extra cost.

    Null or empty text has counts of 0 and fails. A null language or source forms its own group.
    Thresholds are inclusive. Duplicate rows are all counted and get identical results.
    """
    flagged = _with_quality_flags(
        docs, rules, document_key(id_column, text_column), text_column
    )
    return flagged.select(col("key.id").alias(id_column), *flagged.drop("key").columns)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    group_hash = xxhash64(to_json(_group_key(rules)))
    key = document_key(id_column, text_column).withField("group", group_hash)
    rejected = _with_quality_flags(docs, rules, key, text_column).where("NOT kept")
    return join_decisions(docs, key, rejected.select("key"), "left_anti")


def compute_adaptive_thresholds(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``thresholds`` per ``group``, mapping each signal to ``least`` and ``most`` bounds.

    ``stats`` must contain the ``text_statistics`` columns and ``group``, an array of the row's
    grouping column values.
    """
    signal_values = stats.select(
        "group", *(signal.value.alias(signal.name) for signal in rules.signals)
    )
    unpivoted = signal_values.unpivot("group", None, "signal", "value")
    sketches = materialize(
        quantile_sketch.build_sketch(unpivoted, ["group", "signal"], col("value"))
    )

    def explode_group_prefixes(df: DataFrame) -> DataFrame:
        depths = sequence(lit(0), size("group"))
        scopes = transform(depths, lambda depth: F.slice("group", 1, depth))
        return df.withColumn("scope", explode(scopes))

    quantiles = quantile_sketch.estimate_quantiles(
        explode_group_prefixes(sketches), ["scope", "signal"], QUANTILES
    )
    eligible_scopes = quantiles.where(
        (col("count") >= rules.min_group_size) | (size("scope") == 0)
    )
    group_bounds = (
        explode_group_prefixes(sketches.select("group", "signal").distinct())
        .join(eligible_scopes, ["scope", "signal"])
        .groupBy("group", "signal")
        .agg(max_by(_outlier_bounds(rules), size("scope")).alias("fences"))
    )
    bounds_by_signal = map_from_entries(collect_list(struct("signal", "fences")))
    return group_bounds.groupBy("group").agg(bounds_by_signal.alias("thresholds"))


def _group_key(rules: QualityRules) -> Column:
    return array(*(col(name).cast("string") for name in rules.groups)).cast(
        "array<string>"
    )


def _outlier_bounds(rules: QualityRules) -> Column:
    median, cases = col("median"), []
    for signal in rules.signals:
        lower_margin = rules.reach * greatest(
            median - col("low"), lit(signal.least_spread)
        )
        upper_margin = rules.reach * greatest(
            col("high") - median, lit(signal.least_spread)
        )
        lower_bound = median - lower_margin if signal.two_sided else lit(0.0)
        bounds = struct(
            lower_bound.alias("least"), (median + upper_margin).alias("most")
        )
        cases.append(when(col("signal") == signal.name, bounds))
    return coalesce(*cases)


def _with_quality_flags(
    docs: DataFrame, rules: QualityRules, key: Column, text_column: str
) -> DataFrame:
    texts = docs.select(
        key.alias("key"), _group_key(rules).alias("group"), col(text_column)
    )
    counts = with_struct_fields(
        texts.toDF("key", "group", "text"), text_statistics("text")
    ).drop("text")
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats = materialize(counts.withColumn("base_failed", too_short | too_repetitive))
    thresholds = materialize(
        compute_adaptive_thresholds(stats.where("NOT base_failed"), rules)
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("thresholds")[signal.name]
        return when(~signal.value.between(bounds["least"], bounds["most"]), signal.name)

    return (
        stats.join(thresholds, "group", "left")
        .withColumn("outliers", array_compact(array(*map(flag_outlier, rules.signals))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("group", "thresholds")
    )
