"""Detect credentials in text using a keyword prefilter, regex matching and checksum validation."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from emberbook.llm.checksums import (
    has_base58_check,
    has_bech32_check,
    has_crc32_suffix,
    has_luhn_digit,
)
from emberbook.llm.frames import with_struct_fields

# Keyword matching is case-insensitive and maps every hexadecimal digit to 0, so a run of digits
# can serve as the keyword for secrets that have no prefix.
_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of ``pattern`` must start with one of the ``keywords``.

    A match is accepted if its value has at least ``min_length`` characters and passes ``checksum``.
    The value is the capture group named ``value``, falling back to the whole match.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, match: re.Match) -> bool:
        value = match.groupdict().get("value") or match[0]
        return len(value) >= self.min_length and (
            self.checksum is None or self.checksum(value)
        )


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

CHECKSUM_RULES = (
    SecretRule(
        "platform_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        r"\b[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=has_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=has_bech32_check,
    ),
    SecretRule(
        "card",
        ("00000000000000", "0000 0000 0000", "0000-0000-0000"),
        r"(?<!\d\.)\b([2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4}|3[47]\d{13})\b",
        checksum=has_luhn_digit,
    ),
)

RULES = BASE_RULES + CHECKSUM_RULES


class Scanner:
    """A secret scanner that matches all rules' keywords with a single Aho-Corasick automaton."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            # Hits arrive in end-offset order. Truncating a rule's keywords to the same length
            # ensures its hits are also in start-offset order.
            length = min(map(len, rule.keywords))
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalise_for_keywords(keyword[:length])].add(
                    rule_id
                )
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return each rule's leftmost non-overlapping matches, sorted by start, then rule order.

        A match that is too short or fails its checksum is dropped, but still consumes its text.
        """
        matches, resume_at = [], [0] * len(self.rules)
        for last_index, (length, rule_ids) in self.automaton.iter(
            _normalise_for_keywords(text)
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                match = start >= resume_at[rule_id] and self.patterns[rule_id].match(
                    text, start
                )
                if match:
                    resume_at[rule_id] = match.end()
                    if self.rules[rule_id].accepts(match):
                        matches.append((start, rule_id, match.end()))
        return [
            (self.rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each match from ``Scanner.spans``.

    Offsets are zero-based code point indices with an exclusive end. Different kinds may overlap.
    Each text is scanned in full once, regardless of the number of rules, with no shuffle. Null or
    empty text produces an empty list, and duplicate rows get identical results.
    """
    _validate_rules(rules)

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts],
                pa.list_(_SPAN_TYPE),
            )

    return with_struct_fields(docs, struct(scan(text_column).alias("secrets")))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Replace each secret with ``[kind]``. Overlapping matches share the first one's placeholder.

    Null text stays null, and text without secrets is unchanged.
    """
    _validate_rules(rules)

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = (scalar.as_py() for scalar in batch)
            redacted = [
                text and _redact_spans(text, scanner.spans(text)) for text in texts
            ]
            yield pa.array(redacted, batch.type)

    return docs.withColumn(text_column, redact(text_column))


def _validate_rules(rules: Sequence[SecretRule]) -> None:
    if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
        raise ValueError("At least one rule is needed, and every rule needs keywords")


def _normalise_for_keywords(text: str) -> str:
    """Normalise text for keyword matching, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
