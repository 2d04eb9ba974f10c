"""Five-stage pipeline that turns raw documents into training shards.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
stages but the last preserve the columns of ``docs``, regardless of their names. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from emberbook.llm.corpus import read_corpus
from emberbook.llm.decontamination import drop_contaminated
from emberbook.llm.frames import apply_preserving_columns
from emberbook.llm.jobs import NUM_SHARDS, fit_labelled_mixture
from emberbook.llm.language import filter_by_language, train_language_model
from emberbook.llm.sharding import assign_shards
from emberbook.llm.simhash import drop_near_duplicates
from emberbook.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. Rows without a ``lang`` label are classified
    by their text like any other row.
    """
    model = train_language_model(docs)
    return apply_preserving_columns(
        docs, ["text"], lambda df: filter_by_language(df, model)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample noisy and toxic text to its target weight. Without labels, all rows are kept."""
    return fit_labelled_mixture(docs, read_corpus(spark, sf_dir, "labels")).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
