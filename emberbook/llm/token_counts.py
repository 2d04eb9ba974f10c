"""Count a document's tokens and attribute them to its fields or sections.

Tokens can cross section boundaries, so encoding each section separately would not give the tokens
a model sees. Instead, the whole document is encoded once and tokens are assigned by their offsets.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    lit,
    split,
    struct,
    transform,
)

from emberbook.llm.frames import with_struct_fields

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Section boundaries by unit. The patterns are zero-width, so splitting preserves every character.
BOUNDARY_PATTERNS = {"line": r"(?<=\n)", "sentence": r"(?<=[.!?] |\n)"}
CROSSING_RULES = ("first", "last", "most")

_RESULT_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_outside bigint,
    sections array<struct<name:string,start:bigint,end:bigint,n_tokens:bigint>>"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary (one base64 token and rank per line) and its split pattern."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_bytes())


def field_parts(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build an array of document parts, one per column, with unnamed separators between them."""
    separator_part = _make_part(None, lit(separator))
    parts = [
        part
        for name in columns
        for part in (separator_part, _make_part(name, col(name)))
    ]
    return array(*parts[1:])


def section_parts(text: Column | str, unit: str) -> Column:
    """Split a text into parts after each ``line`` or ``sentence``, using ``unit`` as their name."""
    segments = array_remove(split(text, BOUNDARY_PATTERNS[unit]), "")
    return transform(segments, lambda segment: _make_part(unit, segment))


def count_tokens(
    docs: DataFrame, parts: Column, vocabulary: Vocabulary, *, crossing: str = "most"
) -> DataFrame:
    """Add ``n_tokens`` and ``sections``, which holds each section's ``name``, span and ``n_tokens``.

    ``parts`` is an array of ``(name, text)`` structs; see ``field_parts`` and ``section_parts``. The
    document is their concatenation, and the named parts are its sections. Spans are code point
    offsets with an exclusive end.

    A token that overlaps several sections is counted in ``n_crossing`` and assigned to exactly one
    according to ``crossing``: the ``first``, the ``last``, or the one with ``most`` of its
    characters (the earliest on a tie). A token that overlaps no section is counted in
    ``n_outside``, so the section counts and ``n_outside`` sum to ``n_tokens``.

    A null text is an empty section, and a null ``parts`` array is an empty document. Special tokens
    are encoded as plain text. Duplicate rows get identical results, and no shuffle is needed.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    @arrow_udf(_RESULT_SCHEMA)
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = OffsetEncoder(broadcast_ranks.value, pattern)
        for documents in batches:
            yield _count_batch_tokens(documents, encoder, crossing)

    return with_struct_fields(docs, count_tokens_udf(parts))


class OffsetEncoder:
    """A tokenizer that returns token offsets."""

    # The regex engine fails on whitespace runs of about a million characters, so encode them in chunks.
    _BLANKS = re.compile(r"(?<!\s)\s{500000,}")
    _BLANKS_PER_PIECE = 1 << 18

    def __init__(self, ranks: bytes, pattern: str):
        pairs = map(bytes.split, ranks.splitlines())
        token_ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=token_ids, special_tokens={}
        )
        self.token_bytes = np.zeros(max(token_ids.values()) + 1, np.int64)
        self.token_bytes[list(token_ids.values())] = list(map(len, token_ids))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token starts and ends in code points. Spans overlap where tokens split a character."""
        byte_lengths = self.token_bytes[self._encode(text)]
        byte_ends = byte_lengths.cumsum()
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        char_counts = (np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80).cumsum()
        return char_counts[byte_ends - byte_lengths] - 1, char_counts[byte_ends - 1]

    def _encode(self, text: str) -> np.ndarray:
        whitespace_runs = self._BLANKS.finditer(text)
        split_offsets = [
            offset
            for run in whitespace_runs
            for offset in range(*run.span(), self._BLANKS_PER_PIECE)
        ]
        chunks = (
            text[start:end]
            for start, end in zip([0, *split_offsets], [*split_offsets, len(text)])
        )
        encode = self.encoding.encode_to_numpy
        return np.concatenate(
            [encode(chunk, disallowed_special=()) for chunk in chunks]
        )


def allocate_tokens(
    tokens: tuple[np.ndarray, np.ndarray],
    sections: tuple[np.ndarray, np.ndarray],
    crossing: str,
) -> tuple[np.ndarray, int]:
    """Assign sorted token spans to sorted, disjoint section spans, both given as ``(starts, ends)``.

    Return the token count per section and the number of tokens that overlap multiple sections.
    """
    non_empty = np.flatnonzero(sections[0] < sections[1])
    starts = sections[0][non_empty]
    ends = sections[1][non_empty]
    first = np.searchsorted(ends, tokens[0], side="right")
    last = np.searchsorted(starts, tokens[1], side="left") - 1
    assignments = (last if crossing == "last" else first).copy()

    crossing_indices = np.flatnonzero(first < last)
    if crossing == "most" and len(crossing_indices):
        section_offsets = np.arange((last - first).max() + 1)
        candidates = np.minimum(
            first[crossing_indices, None] + section_offsets,
            last[crossing_indices, None],
        )
        overlaps = np.minimum(ends[candidates], tokens[1][crossing_indices, None])
        overlaps -= np.maximum(starts[candidates], tokens[0][crossing_indices, None])
        assignments[crossing_indices] += overlaps.argmax(axis=1)
    return np.bincount(
        non_empty[assignments[first <= last]], minlength=len(sections[0])
    ), len(crossing_indices)


def _make_part(name: str | None, text: Column) -> Column:
    return struct(
        lit(name).cast("string").alias("name"), text.cast("string").alias("text")
    )


def _count_batch_tokens(
    documents: pa.ListArray, encoder: OffsetEncoder, crossing: str
) -> pa.Array:
    names, texts = documents.flatten().flatten()
    is_section = names.is_valid().to_numpy(zero_copy_only=False)
    doc_offsets = np.concatenate(
        [[0], documents.value_lengths().fill_null(0).to_numpy().cumsum()]
    )
    starts, ends, counts = np.zeros((3, len(texts)), np.int64)
    totals = np.zeros((3, len(documents)), np.int64)
    for doc_index, doc_slice in enumerate(map(slice, doc_offsets, doc_offsets[1:])):
        part_texts = [text or "" for text in texts[doc_slice].to_pylist()]
        lengths = np.fromiter(map(len, part_texts), np.int64)
        starts[doc_slice] = lengths.cumsum() - lengths
        ends[doc_slice] = starts[doc_slice] + lengths * is_section[doc_slice]
        tokens = encoder.spans("".join(part_texts))
        counts[doc_slice], num_crossing = allocate_tokens(
            tokens, (starts[doc_slice], ends[doc_slice]), crossing
        )
        totals[:, doc_index] = (
            len(tokens[0]),
            num_crossing,
            len(tokens[0]) - counts[doc_slice].sum(),
        )

    fields = [
        names.drop_null(),
        starts[is_section],
        ends[is_section],
        counts[is_section],
    ]
    section_offsets = np.concatenate([[0], is_section.cumsum()])[doc_offsets].astype(
        np.int32
    )
    sections = pa.StructArray.from_arrays(fields, ["name", "start", "end", "n_tokens"])
    columns = [*totals, pa.ListArray.from_arrays(section_offsets, sections)]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_crossing", "n_outside", "sections"]
    )
