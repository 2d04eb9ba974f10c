import base64
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from emberbook.llm.jobs import section_token_counts
from emberbook.llm.token_counts import (
    CROSSING_RULES,
    OffsetEncoder,
    Vocabulary,
    allocate_tokens,
    count_tokens,
    field_parts,
    section_parts,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_texts_df

# All single-byte tokens, plus the BPE merges that build "abcde".
TOKENS = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc", b"abcd", b"abcde"]
TINY_VOCABULARY = Vocabulary(
    b"\n".join(b"%s %d" % (base64.b64encode(t), n) for n, t in enumerate(TOKENS))
)


def reference_allocation(tokens, sections, crossing):
    """Allocate tokens to sections by checking every token-section pair for overlap."""
    counts, n_crossing = [0] * len(sections), 0
    for start, end in tokens:
        overlaps = {
            n: min(end, high) - max(start, low)
            for n, (low, high) in enumerate(sections)
        }
        if overlapping := [n for n, overlap in overlaps.items() if overlap > 0]:
            best_match = max(overlapping, key=overlaps.get)
            section_by_rule = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "most": best_match,
            }
            counts[section_by_rule[crossing]] += 1
            n_crossing += len(overlapping) > 1
    return counts, n_crossing


@given(
    st.sets(st.integers(0, 30)).map(sorted),
    st.lists(st.integers(0, 30)).map(sorted),
    st.sampled_from(CROSSING_RULES),
)
def test_interval_join_matches_brute_force(offsets, bounds, crossing):
    tokens = list(zip(offsets, offsets[1:]))
    sections = list(zip(bounds[::2], bounds[1::2]))
    span_arrays = (
        np.array(spans, int).reshape(-1, 2).T for spans in (tokens, sections)
    )
    counts, n_crossing = allocate_tokens(*span_arrays, crossing)
    assert (counts.tolist(), n_crossing) == reference_allocation(
        tokens, sections, crossing
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_job_matches_huggingface_tokenizer_offsets(corpus):
    stem = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    reference_tokenizer = Tokenizer.from_file(f"{stem}.json")
    reference_tokenizer.post_processor = None
    texts = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    rows = corpus.run(section_token_counts, vocabulary_file=f"{stem}.tiktoken")
    assert len(rows) == len(texts) and any(row.n_crossing for row in rows)
    for row in rows:
        tokens = reference_tokenizer.encode(
            texts[row.doc_id], add_special_tokens=False
        ).offsets
        counts = [section.n_tokens for section in row.sections]
        spans = [(section.start, section.end) for section in row.sections]
        assert row.n_tokens == len(tokens) == sum(counts)
        assert (
            "".join(texts[row.doc_id][start:end] for start, end in spans)
            == texts[row.doc_id]
        )
        if len(tokens) < 1000:
            assert (counts, row.n_crossing) == reference_allocation(
                tokens, spans, "most"
            )


@pytest.mark.parametrize(
    "crossing, counts", [("first", [1, 0, 0]), ("most", [0, 1, 0]), ("last", [0, 0, 1])]
)
def test_token_spanning_three_fields_is_allocated_to_one(spark, crossing, counts):
    docs = documents(spark, [("a", "bcd", "e")], schema="x string, y string, z string")
    row = count_tokens(
        docs, field_parts(["x", "y", "z"], ""), TINY_VOCABULARY, crossing=crossing
    ).first()
    assert (row.n_tokens, row.n_crossing, row.n_outside) == (1, 1, 0)
    assert [section.n_tokens for section in row.sections] == counts


def test_sections_exclude_separators_and_treat_null_fields_as_empty(spark):
    docs = documents(
        spark, [("é", None, "abcde")], schema="x string, y string, z string"
    )
    row = count_tokens(docs, field_parts(["x", "y", "z"]), TINY_VOCABULARY).first()
    assert (row.n_tokens, row.n_outside) == (5, 2)
    assert row.sections == [("x", 0, 1, 2), ("y", 2, 2, 0), ("z", 3, 8, 1)]


def test_handles_edge_cases_duplicates_column_collisions_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs = create_texts_df(spark, texts).withColumn("sections", lit("old"))
    rows = count_tokens(
        docs.union(docs), section_parts("text", "line"), TINY_VOCABULARY
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        lines = [row.text[section.start : section.end] for section in row.sections]
        assert "".join(lines) == (row.text or "")
        assert [section.n_tokens for section in row.sections] == [
            len(x.encode()) for x in lines
        ]
    assert (
        count_tokens(
            docs.limit(0), section_parts("text", "line"), TINY_VOCABULARY
        ).collect()
        == []
    )


def test_encoder_handles_very_long_whitespace_run():
    starts, ends = OffsetEncoder(TINY_VOCABULARY.ranks, TINY_VOCABULARY.pattern).spans(
        "x" + "\t" * 1_200_000 + "abcde"
    )
    assert (len(starts), starts[-1], ends[-1]) == (1_200_002, 1_200_001, 1_200_006)
