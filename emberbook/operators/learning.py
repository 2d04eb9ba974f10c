"""Model training helpers shared by the machine learning jobs."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from emberbook.sources.files import Location
from emberbook.workspace import store

HOLDOUT_MODULUS = 5
# Vocabulary size assumed for Laplace (add-one) smoothing in every class.
SMOOTHING_VOCABULARY_SIZE = 1 << 15


def is_held_out(id_column: str) -> Column:
    """Flag holdout rows, which are scored as usual but excluded from training."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def filter_training_rows(df: DataFrame, target_column: str) -> DataFrame:
    return df.where(~col("held_out") & col(target_column).isNotNull())


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def save_and_reload(stages: list[Transformer], model_dir: Location) -> PipelineModel:
    """Save a pipeline model and reload it, so that scoring uses the persisted model."""
    PipelineModel(stages).write().overwrite().save(model_dir.path)
    return PipelineModel.load(model_dir.path)


def classify_tokens(
    df: DataFrame,
    id_column: str,
    target_column: str,
    prediction_column: str,
    model_dir: Location,
) -> DataFrame:
    """Train on ``tokens`` to predict the string ``target_column``, and add ``prediction_column``.

    Uses naive Bayes with the model persisted as two tables, so neither the class count nor the
    vocabulary needs a limit. Each row is scored against the classes that share a token with it,
    plus the majority class. The prediction is null if there is no training data.
    """
    training_df = filter_training_rows(df, target_column).select(
        col(target_column).alias("class"), "tokens"
    )
    by_token_class = training_df.select(
        "class", explode("tokens").alias("token")
    ).groupBy("token", "class")
    weights = store(
        by_token_class.agg(log1p(count("*")).alias("weight")), model_dir / "weights"
    )
    class_aggregates = count("*").alias("examples"), F.sum(size("tokens")).alias(
        "length"
    )
    class_stats = store(
        training_df.groupBy("class").agg(*class_aggregates), model_dir / "classes"
    )
    majority_class = class_stats.orderBy(desc("examples"), "class").first()

    documents = df.select(id_column, size("tokens").alias("size"), "tokens")
    matched_tokens = documents.withColumn("token", explode("tokens")).join(
        weights, "token"
    )
    fallback = documents.select(
        id_column, "size", lit(majority_class and majority_class["class"]), lit(0.0)
    )
    # Sum as decimals so that near ties don't depend on row order.
    weight_sum = F.sum(col("weight").cast("decimal(8,6)")).alias("evidence")
    log_denominator = col("size") * log(col("length") + SMOOTHING_VOCABULARY_SIZE)
    score = log("examples") + col("evidence") - log_denominator
    predictions = (
        matched_tokens.select(id_column, "size", "class", "weight")
        .union(fallback)
        .groupBy(id_column, "size", "class")
        .agg(weight_sum)
        .join(class_stats, "class")
        .groupBy(id_column)
        .agg(F.max(struct(score, "class"))["class"].alias(prediction_column))
    )
    return df.join(predictions, id_column, "left")
