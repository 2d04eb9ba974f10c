"""Example-based and property-based tests for column functions."""

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit
from pyspark.sql.types import DoubleType, TimestampNTZType

from emberbook.functions import dates, forms, json_text, text
from tests import plain_messages as plain
from tests.helpers import evaluate

NUMBERS = st.sampled_from(
    ["0", "-0", "7", "1.50", "1e3", "-2.0E-7", "0.00001", "9" * 25]
)
STRINGS = st.text(
    st.sampled_from('a ø🔥"\\/\n:,{}[]1.5') | st.just("u"), max_size=8
) | st.just(r'["🔥"]')
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS.map(plain.JsonNumber) | STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(STRINGS, inner, max_size=3),
    max_leaves=8,
)
OBJECTS = st.dictionaries(STRINGS, VALUES, max_size=4).map(plain.compact)


@st.composite
def damaged(draw, documents):
    document = draw(documents)
    offset = draw(st.integers(0, len(document)))
    token = draw(st.sampled_from(["", ",", '"', "}", "]", "1.5", " ", "\\"]))
    return document[:offset] + token + document[offset + draw(st.integers(0, 2)) :]


def check(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(OBJECTS | damaged(OBJECTS), min_size=25, max_size=40))
def test_json_entries_match_strict_parser(spark, documents):
    for document, entries in zip(
        documents, evaluate(spark, json_text.entries, documents)
    ):
        parsed = plain.parse_json_object(document)
        if parsed is None:
            assert entries is None, document
        else:
            assert {
                entry.key: entry.text for entry in entries
            } == plain.extract_payload_entries(parsed), document


def test_json_entries_report_types_and_deduplicate_keys(spark):
    document = '{"a": "1", "b": 1.10, "c": true, "d": [ ], "e": {}, "f": "{}", "a": 2, "g": null}'
    (entries,) = evaluate(spark, json_text.entries, [document])
    assert [tuple(entry) for entry in entries] == [
        ("a", "1", "string"),
        ("b", "1.10", "number"),
        ("c", "true", "boolean"),
        ("d", "[]", "list"),
        ("e", "{}", "object"),
        ("f", "{}", "string"),
    ]


def test_malformed_json_returns_null(spark):
    documents = [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01.5}',
        "{1.5:2.5}",
        '{"a":"\t"}',
        "{}]}",
        "{},{}",
        "",
    ]
    assert evaluate(spark, json_text.members, documents) == [None] * len(documents)


def test_renders_values_as_strings(spark):
    doubles = {
        9750.0: "9750.0",
        2.5: "2.5",
        1.2e7: "12000000.0",
        -1e-5: "-0.00001",
        None: "",
    }
    check(spark, lambda col: text.render(col, DoubleType()), doubles, "double")
    timestamps = {
        datetime(1753, 1, 1): "1753-01-01 00:00:00.0",
        datetime(2024, 3, 31, 2, 30, 0, 120000): "2024-03-31 02:30:00.12",
    }
    check(
        spark,
        lambda col: text.render(col, TimestampNTZType()),
        timestamps,
        "timestamp_ntz",
    )
    check(spark, text.render_text, {"\0\t a \r\n": "a", "a\xa0": "a\xa0", None: ""})


def test_pack_and_unpack_code(spark):
    cases = {
        "A@@@@ok": ["A", "ok"],
        "@@@@x": ["", "x"],
        "A": ["A", ""],
        "A@@@@@b": ["A", "@b"],
    }
    check(spark, lambda col: array(*text.unpack_code(col)), cases)
    check(
        spark, lambda code: text.pack_code(code, lit(None)), {"A": "A@@@@", None: None}
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = [
        "note",
        "",
        ".",
        "..",
        "../up",
        "__/up",
        "a b",
        "a_b",
        "ø",
        "æ",
        "🔥",
        "x" * 300,
    ]
    folders = evaluate(spark, text.folder_name, names)
    assert folders == [text.folder_name_from_str(name) for name in names]
    assert len(set(folders)) == len(names) and folders[0] == "note"
    assert all(
        f.isascii() and 0 < len(f) < 80 and not set(f) & set("./") for f in folders
    )


def test_date_parsing_rejects_invalid_values_and_formats(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2023-6-1", "2023-06-01\n", "2023", "0000-01-01"]
    )
    check(spark, dates.real_date, {"2024-02-29": date(2024, 2, 29), **invalid})
    invalid = dict.fromkeys(
        ["2024-03-01 24:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00:00.5"]
    )
    check(
        spark,
        dates.real_time,
        {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30), **invalid},
    )


def test_month_bounds_handle_leap_years(spark):
    cases = {"2024-02": date(2024, 2, 29), "2100-02": date(2100, 2, 28)}
    check(spark, lambda month: dates.month_bounds(month)[1], cases)


def test_url_decoding(spark):
    invalid = dict.fromkeys(["%", "%G1", "%+1", "%C3", "%FF%EF%BF%BD"])
    check(spark, forms.url_decode, {"a+%2B%c3%b8": "a +ø", "%EF%BF%BD": "�", **invalid})
