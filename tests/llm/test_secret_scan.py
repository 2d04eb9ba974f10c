"""Tests for secret scanning. All credentials are fake or derived from synthetic bytes."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from emberbook.llm.checksums import BASE58, BASE62, has_bech32_check
from emberbook.llm.jobs import document_secrets
from emberbook.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_texts_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "token",
        "to\u212aen",
        "api_key",
        "APIKEY",
        "api",
    ],
    *[
        "AKIA",
        "akia",
        "Q7Q7Q7Q7",
        "0123456789ab",
        "cafe",
        "F",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        ".",
    ],
]


def reference_spans(text):
    """Return secret spans by running every regex over the full text, without a prefilter."""
    matches = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def spelled(number, alphabet, length):
    powers = reversed(range(length))
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)] for power in powers
    )


def platform_token():
    body = "MadeUp" * 5
    return f"ghp_{body}{spelled(zlib.crc32(body.encode()), BASE62, 6)}"


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return spelled(int.from_bytes(payload + checksum, "big"), BASE58, 111)


# Example key from the age specification (32 identical bytes).
AGE_KEY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert Scanner(BASE_RULES).spans(text) == reference_spans(text)


def test_match_below_min_length_still_consumes_input():
    assert Scanner(RULES).spans("token:token:longenough") == []
    assert Scanner(RULES).spans("😀 secret=token=abc") == [("assign", 2, 18)]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("platform_token", platform_token()),
        ("wallet_key", wallet_key()),
        ("age_key", AGE_KEY),
        ("card", "4111 1111 1111 1111"),
        ("card", "4111111111111111"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    assert Scanner(RULES).spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert Scanner(RULES).spans(f"é {secret[:-1]}7.") == []


def test_bech32_checksum_on_published_vectors():
    assert has_bech32_check("A12UEL5L")
    assert has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_check("A1G7SGD8")


def assert_job_equals_full_scans(corpus):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    rows = corpus.run(document_secrets)
    assert any(row.n_assign for row in rows) and any(row.n_hex for row in rows)
    base_span_pattern = re.compile(r"(?:assign|access|hex):[\d:]+")
    actual = [
        (*row[:5], ",".join(base_span_pattern.findall(row.spans))) for row in rows
    ]
    assert_same_rows(actual, map(build_expected_row, corpus.rows("documents")))


def test_job_matches_full_scan_on_corpus(corpus):
    assert_job_equals_full_scans(corpus)


def test_job_matches_full_scan_on_edge_cases(make_corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 300_000,
        EDGE_CASE_TEXTS[-1] + " Token = 'AKIA" + "Z" * 16,
    ]
    assert_job_equals_full_scans(make_corpus(documents=enumerate(texts)))


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"é token = {'ab' * 15} and {platform_token()}!", "nothing here", "", None]
    redacted = ["é [assign] and [platform_token]!", *texts[1:]]
    assert_same_rows(
        redact_secrets(create_texts_df(spark, texts)).collect(), enumerate(redacted)
    )


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    docs = create_texts_df(spark, ["passwd=madeup"]).withColumn("secrets", lit("old"))
    rows = find_secrets(docs.union(docs)).collect()
    assert_same_rows(rows, [(0, "passwd=madeup", [("assign", 0, 13)])] * 2)
    assert find_secrets(docs.limit(0)).collect() == []
