"""Near-duplicate text detection without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
)

from emberbook.operators.grouping import aggregate_by
from emberbook.operators.joins import join_without_broadcast
from emberbook.workspace import materialize

NGRAM_LENGTH = 3


def with_single_edit_keys(df: DataFrame, text_column: str) -> DataFrame:
    """Emit one row per split of ``text_column`` into ``before``, at most one character, ``after``.

    Two strings share a ``(before, after)`` pair if and only if their Levenshtein distance is at
    most 1, so the pair is a join key that produces no false positives.
    """
    position = expr("_gap div 2").cast("int")
    gap_width = col("_gap") % 2
    return (
        df.withColumn("_gap", explode(sequence(lit(0), 2 * length(text_column))))
        .withColumns(
            {
                "before": left(text_column, position),
                "after": substr(text_column, position + gap_width + 1),
            }
        )
        .drop("_gap")
    )


def grams(text: Column) -> Column:
    """Return the distinct character trigrams of a string of at least three characters."""
    return array_distinct(
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1)
    )


def find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct ``text`` values with similar trigram sets within each ``block``.

    Returns ``block``, ``text``, ``other_text`` and their Jaccard ``similarity``, for exactly
    the pairs at or above ``threshold``.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008): with each text's trigrams sorted by ascending frequency within its block,
    two similar texts must share a trigram in their prefixes. Only prefix trigrams are join keys,
    which keeps common trigrams from generating candidate pairs.
    """
    texts = (
        texts.where(length("text") >= NGRAM_LENGTH).select("block", "text").distinct()
    )
    postings = texts.select("block", "text", explode(grams(col("text"))).alias("gram"))
    frequencies = aggregate_by(
        postings, ["block", "gram"], F.count("*").alias("frequency")
    )
    ranked_trigrams = materialize(
        join_without_broadcast(postings, frequencies, ["block", "gram"])
        .groupBy("block", "text")
        .agg(sort_array(collect_list(struct("frequency", "gram"))).alias("ranked"))
    )

    # At threshold t, a text's minimum overlap is t with a smaller match and 2t/(1+t) with a larger.
    larger = _prefix_filter_trigrams(ranked_trigrams, threshold)
    smaller = _prefix_filter_trigrams(
        ranked_trigrams, 2 * threshold / (1 + threshold)
    ).withColumnsRenamed({"text": "other_text", "grams": "other_grams"})
    size = F.size("grams")
    other_size = F.size("other_grams")
    overlap = F.size(array_intersect("grams", "other_grams"))
    is_larger = (size > other_size) | (
        (size == other_size) & (col("text") > col("other_text"))
    )
    return (
        join_without_broadcast(larger, smaller, ["block", "gram"])
        .where(is_larger & _meets_threshold(other_size, size, threshold))
        .where(
            _meets_threshold(overlap, size + other_size, threshold / (1 + threshold))
        )
        .withColumn("similarity", overlap / (size + other_size - overlap))
        .select("block", "text", "other_text", "similarity")
        .distinct()
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def _prefix_filter_trigrams(
    ranked_trigrams: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return one row per text and prefix trigram for ``min_overlap``, skipping unique trigrams."""
    max_mismatch = 1 - min_overlap
    prefix_length = (
        floor(
            F.size("ranked") * max_mismatch.numerator / max_mismatch.denominator
        ).cast("int")
        + 1
    )
    return (
        ranked_trigrams.select(
            "block",
            "text",
            col("ranked.gram").alias("grams"),
            inline(F.slice("ranked", 1, prefix_length)),
        )
        .where(col("frequency") > 1)
        .drop("frequency")
    )
