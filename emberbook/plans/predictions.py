"""Models that predict missing values in the register and the message stream.

Each job holds out 20% of the ids, trains on the remaining labelled rows, saves the model under
``<output_dir>/model`` and scores every row with the reloaded model.
"""

import math

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    when,
)

from emberbook.functions.text import normalise, strip
from emberbook.operators import envelopes
from emberbook.operators.learning import (
    classify_tokens,
    is_held_out,
    save_and_reload,
    filter_training_rows,
    words,
)
from emberbook.plans.register import (
    DEFECTIVE_STATES,
    EXTINGUISHER,
    PASSING_STATES,
    Register,
)
from emberbook.sources.tables import read_table
from emberbook.workspace import materialize, output_folder

KNOWN_TOPICS = ("inspection", "reading", "alarm", "note", "queryrequest", "queryresult")

# An area that differs from its initial estimate by at least this factor is treated as a typo.
OUTLIER_FACTOR = 4


def _positive_or_null(name: str) -> Column:
    """Return the value if finite and positive, else null. The register uses 0 for unknown."""
    return when((col(name) > 0) & (col(name) < math.inf), col(name))


def _feature_stages(
    numeric_columns: list[str], categorical_columns: list[str], buckets: int
) -> list[Transformer]:
    return [
        FeatureHasher(
            inputCols=categorical_columns, outputCol="categories", numFeatures=buckets
        ),
        VectorAssembler(
            inputCols=[*numeric_columns, "categories"], outputCol="features"
        ),
    ]


def _impute_with_missing_flags(features: dict[str, Column]) -> dict[str, Column]:
    """Impute nulls with 0 and add missing-value indicators so the model can learn their effect."""
    imputed = {name: coalesce(value, lit(0.0)) for name, value in features.items()}
    flags = {
        f"{name}_unknown": value.isNull().cast("double")
        for name, value in features.items()
    }
    return imputed | flags


def predict_service_need(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each extinguisher's risk of needing service from its age, maker, agent and size."""
    text = strip("value_text")
    state = col("service_state")
    year = regexp_substr(text, lit(r"\b(19|20)[0-9]{2}\b")).cast("int")
    category = regexp_replace(normalise("value_text"), r"[\s\xa0]", "")
    categorical_features = dict.fromkeys(("maker", "agent", "size"), category)
    numeric_features = _impute_with_missing_flags(
        {"decade": (col("produced") - 2015) / 10}
    )
    needs_service = when(state.isin(*DEFECTIVE_STATES), True).when(
        state.isin(*PASSING_STATES), False
    )
    assets = materialize(
        Register.in_folder(spark, data_dir)
        .assets_with(
            {"service_state": text, "produced": year, **categorical_features},
            EXTINGUISHER,
        )
        .withColumns(
            {"held_out": is_held_out("asset_id"), "needs_service": needs_service}
        )
        .withColumns(numeric_features)
        .select(
            "asset_id",
            "held_out",
            "needs_service",
            *numeric_features,
            *categorical_features,
        )
    )

    train_df = filter_training_rows(assets, "needs_service")
    train_df = train_df.withColumn("label", col("needs_service").cast("double"))
    total_count, defective_count = train_df.agg(
        F.count("*"), count_if("needs_service")
    ).first()
    if 0 < defective_count < total_count:
        stages = _feature_stages(
            list(numeric_features), list(categorical_features), buckets=1024
        )
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        fitted = estimator.fit(PipelineModel(stages).transform(train_df))
        model = save_and_reload(
            [*stages, fitted], output_folder(spark, output_dir) / "model"
        )
        assets = model.transform(assets)
        risk = vector_to_array(col("probability"))[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        risk = lit((defective_count + 1) / (total_count + 2))
    return assets.select("asset_id", "held_out", "needs_service", risk.alias("risk"))


def classify_building_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each building's type from its name, construction, size and equipment."""
    register = Register.in_folder(spark, data_dir)
    equipment = (
        register.assets.select(
            "building_id", concat(lit("has "), "type_code").alias("token")
        )
        .distinct()
        .groupBy("building_id")
        .agg(collect_list("token").alias("equipment"))
    )
    size_tokens = (
        concat(lit(f"{name} "), floor(log2(_positive_or_null(name))).cast("string"))
        for name in ("footprint", "gross_area", "floors")
    )
    tokens = concat(
        words(col("building_name")),
        array_compact(
            array(concat(lit("built of "), normalise("construction")), *size_tokens)
        ),
        coalesce("equipment", array()),
    )
    buildings = materialize(
        register.table("building")
        .join(equipment, "building_id", "left")
        .select(
            "building_id",
            is_held_out("building_id").alias("held_out"),
            normalise("building_type").alias("known_type"),
            tokens.alias("tokens"),
        )
    )
    model_path = output_folder(spark, output_dir) / "model"
    scored = classify_tokens(
        buildings, "building_id", "known_type", "predicted_type", model_path
    )
    return scored.select("building_id", "held_out", "known_type", "predicted_type")


def estimate_gross_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each building's gross area, to impute missing areas and detect typos.

    Area is roughly footprint times levels, so the model is linear in log space. It is fitted
    twice, with outliers from the first fit heavily down-weighted in the second.
    """
    floors = _positive_or_null("floors")
    level_counts = regexp_extract_all("extra_levels", lit(r"\b[0-9]{1,2}\b"), 0)
    extra_levels = aggregate(
        level_counts, lit(0), lambda acc, count: acc + count.cast("int")
    )
    numeric_features = _impute_with_missing_flags(
        {
            "log_footprint": log(_positive_or_null("footprint")),
            "log_floors": log(floors),
            "log_extra": log1p(extra_levels / greatest(floors, lit(1.0))),
        }
    )
    categorical_features = {
        name: normalise(name) for name in ("building_type", "construction")
    }
    eval_columns = {
        "held_out": is_held_out("building_id"),
        "known_area": _positive_or_null("gross_area"),
    }
    buildings = materialize(
        read_table(spark, data_dir, "building")
        .withColumns(eval_columns | numeric_features | categorical_features)
        .select("building_id", *eval_columns, *numeric_features, *categorical_features)
    )

    train_df = filter_training_rows(buildings, "known_area").withColumn(
        "label", log("known_area")
    )
    min_area, max_area = train_df.agg(F.min("known_area"), F.max("known_area")).first()
    if min_area == max_area:
        estimate = lit(min_area).cast("double")
    else:
        stages = _feature_stages(
            list(numeric_features), list(categorical_features), buckets=128
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        train_df = PipelineModel(stages).transform(train_df)
        error = F.abs(col("label") - col("prediction"))
        weight = when(error < math.log(OUTLIER_FACTOR), 1.0).otherwise(1e-3)
        weighted_df = (
            estimator.fit(train_df).transform(train_df).withColumn("weight", weight)
        )
        fitted = estimator.setWeightCol("weight").fit(weighted_df.drop("prediction"))
        model = save_and_reload(
            [*stages, fitted], output_folder(spark, output_dir) / "model"
        )
        buildings = model.transform(buildings)
        # Clamp the prediction so extreme inputs cannot overflow to infinity or underflow to zero.
        estimate = exp(greatest(lit(-700.0), least("prediction", lit(700.0))))
    return buildings.select(
        "building_id", *eval_columns, estimate.alias("estimated_area")
    )


def suggest_message_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a topic from the payload alone, so messages with a malformed topic can be routed."""
    raw_messages = read_table(spark, data_dir, "hub_message")

    def tokenize_entry(entry: Column) -> Column:
        key = concat(lit("key "), entry["key"])
        key_tokens = array(key, concat_ws(" ", key, entry["kind"]))
        return concat(key_tokens, words(entry["text"]))

    messages = materialize(
        envelopes.with_entries(envelopes.parse_json_messages(raw_messages))
        .where(array_size("entries") > 0)
        .select(
            "message_id",
            is_held_out("message_id").alias("held_out"),
            when(col("topic").isin(*KNOWN_TOPICS), col("topic")).alias("known_topic"),
            array_distinct(flatten(transform("entries", tokenize_entry))).alias(
                "tokens"
            ),
        )
    )
    model_path = output_folder(spark, output_dir) / "model"
    scored = classify_tokens(
        messages, "message_id", "known_topic", "suggested_topic", model_path
    )
    return scored.select("message_id", "held_out", "known_topic", "suggested_topic")
