"""Detect benchmark contamination in documents, even when an item's passages are reordered."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    md5,
    posexplode,
    sequence,
    shiftright,
    size,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from emberbook.llm.frames import (
    document_key,
    join_decisions,
    get_shuffle_partitions,
    with_struct_fields,
)
from emberbook.llm.tiling import HashedWords, find_greedy_tiles
from emberbook.operators.grouping import aggregate_by
from emberbook.workspace import materialize

WORD_PATTERN = re.compile(r"\w+")
# Seeds with more benchmark occurrences than this are boilerplate and are excluded from the join.
COMMON_SEED_THRESHOLD = 32

_CANDIDATE_TYPE = pa.struct(
    [
        ("seeds", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int32())),
        ("passages", pa.list_(pa.string())),
    ]
)
_TILE_FIELDS = "item_word", "n_words", "passage", "start", "end"


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase words, so that matching ignores whitespace and punctuation."""
    return list(map(str.lower, WORD_PATTERN.findall(text or "")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile_words: int = 5,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    ``coverage`` is the fraction of the item's words covered by greedy tiles of at least
    ``min_tile_words``, and must reach ``min_coverage``. ``tiles`` lists them longest first: start
    word index in the item, word count, and document span in code points (end exclusive).

    Every tile consists of *seeds*, n-grams of ``min_tile_words`` words. A single corpus scan keeps
    the passages whose seeds pass a Bloom filter of the benchmark. Only those are shuffled: they are
    joined to items by seed, and pairs with enough overlap are tiled. No step introduces false
    negatives. Documents with identical passages, at any offsets, are joined and tiled only once.

    Null texts, and texts or items shorter than a tile, never match. Duplicate documents or items
    count once, and null ids are preserved. Empty input produces an empty result.
    """
    key = document_key(id_column, text_column)
    leaks = _find_leaks(docs, key, text_column, benchmark, min_tile_words, min_coverage)
    return leaks.select(col("key.id").alias(id_column), "item_id", "coverage", "tiles")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile_words: int = 5,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``. Clean rows with the same id are kept."""
    key = document_key(id_column, text_column)
    leaks = _find_leaks(docs, key, text_column, benchmark, min_tile_words, min_coverage)
    return join_decisions(docs, key, leaks.select("key").distinct(), "left_anti")


@dataclass(frozen=True)
class SeedBloomFilter:
    """A Bloom filter capped at 16 MB. Larger benchmarks only raise the false positive rate."""

    MAX_BITS = 1 << 27
    BITS_PER_SEED = 64
    # Each probe derives its bit index from a different slice of the seed hash.
    SHIFTS = (0, 12, 24, 36)

    bitmap: np.ndarray

    @classmethod
    def of(cls, bitmap_words: pa.Table, num_bits: int) -> SeedBloomFilter:
        bitmap = np.zeros(num_bits // 64, "<i8")
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bitmap.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        indices = np.arange(len(seeds))
        for shift in self.SHIFTS:
            bit_idx = (seeds[indices] >> shift).view(np.int64) & (
                8 * len(self.bitmap) - 1
            )
            indices = indices[self.bitmap[bit_idx >> 3] >> (bit_idx & 7) & 1 == 1]
        return indices


def _find_leaks(
    docs: DataFrame,
    key: Column,
    text_column: str,
    benchmark: DataFrame,
    ngram_size: int,
    min_coverage: float,
) -> DataFrame:
    if ngram_size < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile_words must be at least 1, and min_coverage above 0 and up to 1"
        )
    items = materialize(_with_item_seeds(benchmark, ngram_size))
    item_seeds = items.select(
        "item", "n_words", posexplode("seeds").alias("position", "seed")
    )
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    candidates = _find_candidate_passages(
        texts, _build_seed_filter(item_seeds), ngram_size
    )
    candidates = materialize(
        candidates.withColumn("excerpt", unhex(md5(to_json("passages"))))
    )
    excerpts = materialize(candidates.select("excerpt", "seeds", "passages").distinct())

    seed_matches = (
        excerpts.select("excerpt", explode("seeds").alias("seed"))
        .join(_drop_boilerplate_seeds(item_seeds, ngram_size, min_coverage), "seed")
        .groupBy("excerpt", "item", "n_words", "assumed")
        .agg(collect_set("position").alias("positions"))
    )
    max_covered_words = _count_covered_words(col("positions"), ngram_size) + col(
        "assumed"
    )
    pairs = (
        seed_matches.where(max_covered_words / col("n_words") >= min_coverage)
        .join(excerpts.select("excerpt", "passages"), "excerpt")
        .join(items.select("item", "text"), "item")
    )
    # Pairs are small but CPU-intensive, so prevent Spark from coalescing partitions by size.
    pairs = pairs.repartition(get_shuffle_partitions(pairs), "excerpt", "item")
    tiled = with_struct_fields(pairs, _compute_tiling(ngram_size)).where(
        col("coverage") >= min_coverage
    )
    leaks = materialize(
        tiled.selectExpr("excerpt", "item.id AS item_id", "coverage", "tiles")
    )
    doc_excerpts = candidates.select("key", "excerpt", "offsets").distinct()
    tiles = transform("tiles", _to_document_offsets).alias("tiles")
    return doc_excerpts.join(leaks, "excerpt").select(
        "key", "item_id", "coverage", tiles
    )


def _to_document_offsets(tile: Column) -> Column:
    """Convert a tile's span from passage-relative to document-relative using ``offsets``."""
    offset = col("offsets")[tile["passage"]]
    shifted = tile.withField("start", offset + tile["start"]).withField(
        "end", offset + tile["end"]
    )
    return shifted.dropFields("passage")


def _with_item_seeds(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_seeds(texts: pa.Array) -> pa.Array:
        hashed_texts = (HashedWords(tokenize_words(text.as_py())) for text in texts)
        seeds = [
            words.window_hashes(ngram_size).view(np.int64) for words in hashed_texts
        ]
        return pa.array(seeds, pa.list_(pa.int64()))

    items = benchmark.select(
        document_key("item_id", "text").alias("item"), "text"
    ).distinct()
    items_with_seeds = items.withColumn("seeds", compute_seeds("text"))
    return items_with_seeds.withColumn("n_words", size("seeds") + ngram_size - 1)


def _build_seed_filter(item_seeds: DataFrame) -> SeedBloomFilter:
    target_bits = SeedBloomFilter.BITS_PER_SEED * max(1, item_seeds.count())
    num_bits = min(SeedBloomFilter.MAX_BITS, 1 << target_bits.bit_length())
    probes = (
        shiftright("seed", shift).bitwiseAND(num_bits - 1)
        for shift in SeedBloomFilter.SHIFTS
    )
    bitmap_words = (
        item_seeds.select(explode(array(*probes).cast("array<int>")).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))").alias("bits"))
    )
    return SeedBloomFilter.of(bitmap_words.toArrow(), num_bits)


def _find_candidate_passages(
    texts: DataFrame, seed_filter: SeedBloomFilter, ngram_size: int
) -> DataFrame:
    """Return ``seeds``, ``offsets`` and ``passages`` for each document with a Bloom filter hit."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(seed_filter.bitmap)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_filter = SeedBloomFilter(broadcast_bitmap.value).passing
        for batch in batches:
            row_indices, candidates = [], []
            for row_idx, value in enumerate(batch["text"]):
                hashes = HashedWords(
                    tokenize_words(text := value.as_py())
                ).window_hashes(ngram_size)
                if len(starts := probe_filter(hashes)):
                    seeds = np.unique(hashes[starts]).view(np.int64)
                    row_indices.append(row_idx)
                    candidates.append(
                        (seeds, *_extract_passages(text, starts, ngram_size))
                    )
            keys = batch["key"].take(pa.array(row_indices, pa.int32()))
            columns = pa.array(candidates, _CANDIDATE_TYPE).flatten()
            yield pa.record_batch([keys, *columns], ["key", *_CANDIDATE_TYPE.names])

    return texts.mapInArrow(
        scan_batches,
        StructType([texts.schema["key"], *from_arrow_type(_CANDIDATE_TYPE)]),
    )


def _extract_passages(
    text: str, seed_starts: np.ndarray, ngram_size: int
) -> tuple[list[int], list[str]]:
    """Merge overlapping or adjacent seeds into passages, and return their offsets and texts."""
    spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    runs = np.split(seed_starts, np.flatnonzero(np.diff(seed_starts) > ngram_size) + 1)
    bounds = [(spans[run[0]][0], spans[run[-1] + ngram_size - 1][1]) for run in runs]
    return [start for start, _ in bounds], [text[start:end] for start, end in bounds]


def _drop_boilerplate_seeds(
    item_seeds: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Drop boilerplate seeds, which would cause a many-to-many join explosion.

    Their words are ``assumed`` to match instead. An item whose boilerplate alone would reach
    ``min_coverage`` keeps all of its seeds, so the join never misses a qualifying pair.
    """
    seed_counts = aggregate_by(item_seeds, ["seed"], count("*").alias("places"))
    seeds = item_seeds.join(seed_counts, "seed")
    is_common = col("places") > COMMON_SEED_THRESHOLD
    assumed_matches = (
        seeds.where(is_common)
        .groupBy("item", "n_words")
        .agg(_count_covered_words(collect_set("position"), ngram_size).alias("assumed"))
        .where(col("assumed") / col("n_words") < min_coverage)
    )
    joined = seeds.join(assumed_matches, ["item", "n_words"], "left")
    filtered_seeds = joined.where(~is_common | col("assumed").isNull()).drop("places")
    return materialize(filtered_seeds.fillna({"assumed": 0}))


def _count_covered_words(positions: Column, ngram_size: int) -> Column:
    windows = transform(
        positions, lambda start: sequence(start, start + ngram_size - 1)
    )
    return size(array_distinct(flatten(windows)))


def _compute_tiling(min_tile_words: int) -> Column:
    """Compute the ``coverage`` and ``tiles`` of an item's ``text`` in a document's ``passages``."""
    tile_type = pa.struct([(name, pa.int32()) for name in _TILE_FIELDS])
    result_type = pa.struct(
        [("coverage", pa.float64()), ("tiles", pa.list_(tile_type))]
    )
    tile_schema = ",".join(f"{name}:int" for name in _TILE_FIELDS)

    @arrow_udf(f"coverage double, tiles array<struct<{tile_schema}>>")
    def tile_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = (
            (item.as_py(), excerpt.as_py()) for item, excerpt in zip(items, passages)
        )
        return pa.array(
            [_tile_passages(*pair, min_tile_words) for pair in pairs], result_type
        )

    return tile_pairs("text", "passages")


def _tile_passages(
    item: str, passages: list[str], min_tile_words: int
) -> tuple[float, list]:
    words, spans = [], []
    for passage_idx, passage in enumerate(passages):
        # The empty string is a sentinel that no item contains, so tiles cannot span passages.
        words += [*tokenize_words(passage), ""]
        spans += [
            *((passage_idx, *word.span()) for word in WORD_PATTERN.finditer(passage)),
            None,
        ]
    item_words, tiles = tokenize_words(item), []
    for item_pos, doc_pos, length in find_greedy_tiles(
        item_words, words, min_tile_words
    ):
        (passage_idx, start, _), (_, _, end) = (
            spans[doc_pos],
            spans[doc_pos + length - 1],
        )
        tiles.append((item_pos, length, passage_idx, start, end))
    return sum(tile[1] for tile in tiles) / len(item_words), tiles
