"""Language identification using a byte-level convolutional network over the full text."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from emberbook.llm.byte_network import ByteNetwork, NetworkConfig, PackedTexts
from emberbook.llm.frames import balanced_sample, with_struct_fields

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. The network config determines the model size."""

    languages: Sequence[str]
    network: ByteNetwork


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 12_000,
    excerpt_bytes: int = 1024,
    shape: NetworkConfig = NetworkConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled documents that contain at least one letter.

    Training uses at most ``max_examples`` documents, balanced by language, taking ``excerpt_bytes``
    from a pseudorandom offset in each. Only this sample is collected to the driver. Sampling is
    hash-based, so the same texts and labels always produce the same model, and duplicates count
    once. If no document is usable, the model has no languages.
    """
    content = col(text_column).cast("binary")
    text_hash = xxhash64(text_column)
    start = pmod(text_hash, greatest(length(content) - excerpt_bytes + 1, lit(1))).cast(
        "int"
    )
    excerpt = substring(content, start + 1, lit(excerpt_bytes))
    # Drop texts without letters only after sampling, so the label count can prune the text column.
    examples = docs.select(
        col(label_column).alias("label"),
        text_hash.alias("draw"),
        when(_has_letter(text_column), excerpt).alias("excerpt"),
    )
    sample = [
        row for row in balanced_sample(examples, max_examples).collect() if row.excerpt
    ]
    sample.sort(key=lambda row: (row.label, row.draw))

    label_to_idx = {
        label: i for i, label in enumerate(sorted({row.label for row in sample}))
    }
    network = ByteNetwork(len(label_to_idx), shape)
    if sample:
        excerpts = PackedTexts.of(pa.array([bytes(row.excerpt) for row in sample]))
        network.fit(excerpts, np.array([label_to_idx[row.label] for row in sample]))
    return LanguageModel(list(label_to_idx), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability averaged over all windows of the text.

    Prediction uses the full text and no other column, and needs no shuffle. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties are broken alphabetically. Duplicate rows get identical results.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, unknown)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.network.probabilities(PackedTexts.of(texts))
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = pa.array(probabilities.max(axis=1).round(4).clip(0, 1))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    prediction = when(_has_letter(text_column), predict(text_column)).otherwise(unknown)
    return with_struct_fields(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Run ``identify_language`` and keep rows in ``languages`` that score at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    predictions = identify_language(docs, model, text_column=text_column)
    docs_with_letters = predictions.where(_has_letter(text_column))
    if not model.languages:
        return docs_with_letters
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return docs_with_letters.where(is_allowed & (col("score") >= min_score))


def _has_letter(text_column: str) -> Column:
    return col(text_column).rlike(r"\p{L}")
