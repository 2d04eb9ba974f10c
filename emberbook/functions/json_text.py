"""Strict, lossless JSON parsing with built-in expressions.

``from_json`` alone is too permissive for message payloads. It ignores content after the first
value, returns partial results for malformed documents, reformats numbers (``1.50`` as ``1.5``)
and does not report whether a value was a string. These functions address those limitations
without leaving the JVM.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    translate,
    when,
    zip_with,
)

from emberbook.functions import trees
from emberbook.functions.columns import let
from emberbook.functions.text import is_not_blank

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The default limits would reject deeply nested documents and long numbers as malformed.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
OBJECT_TYPE = "map<string, string>"

# Unicode reserves this code point for a program's internal use.
_SENTINEL = "\ufdd0"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PLAIN_INTEGER = r"(?!-0)-?\d++(?![.eE])"
_MAY_CONTAIN_FRACTION = r"[-.eE][-+\d]++\s*+[,\]}]"
_UP_TO_FRACTION = rf'\G((?:[^"\d-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})(?!\s*+:)'
_SURROGATE = r"\\uD[89A-F][0-9A-F]{2}"
_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."
_KEY = rf"(?:{_STRING}\s*+:\s*+)?+"
_SCALAR_MEMBER = rf"{_KEY}(?:{_STRING}|[-+.\w]++)"


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one well-formed value of ``data_type``, or return null.

    The input is wrapped in a fixed envelope so that any trailing content fails validation.
    """
    wrapped = concat(lit('{"items":['), text, lit(f'],"{_SENTINEL}":true}}'))
    schema = f"items array<{data_type}>, `{_SENTINEL}` boolean, broken string"
    options = {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    return let(
        from_json(wrapped, schema, options),
        lambda doc: when(
            doc[_SENTINEL] & doc["broken"].isNull() & (size(doc["items"]) == 1),
            doc["items"][0],
        ),
    )


def protect_numbers(text: Column) -> Column:
    """Quote numbers that the parser would reformat. Reversed by ``restore_numbers``."""
    quoted = regexp_replace(text, _UP_TO_FRACTION, f'$1"{_SENTINEL}$2"')
    return when(text.rlike(_MAY_CONTAIN_FRACTION), quoted).otherwise(text)


def restore_numbers(value: Column) -> Column:
    unquoted = regexp_replace(
        value, f'^{_SENTINEL}({_NUMBER})$|"{_SENTINEL}({_NUMBER})"', "$1$2"
    )
    return when(value.contains(_SENTINEL), unquoted).otherwise(value)


def members(text: Column, inside: str | None = None) -> Column:
    """Parse a JSON object, or its nested object ``inside``, into a map of strings.

    Strings are unquoted and other values become compact JSON, with the original number
    formatting preserved. Returns null if there is no such object.
    """
    member_map = _read_object(parse, protect_numbers(text), inside)
    return transform_values(member_map, lambda _, value: restore_numbers(value))


def _read_object(
    parser: Callable[[Column, str], Column], text: Column, inside: str | None
) -> Column:
    return (
        parser(text, f"struct<{inside}: {OBJECT_TYPE}>")[inside]
        if inside
        else parser(text, OBJECT_TYPE)
    )


def parse_for_kinds(text: Column, data_type: str) -> Column:
    """Like ``parse``, but the string-typed leaves are only usable as input to ``kind``.

    A space is inserted after every quote. It is ignored between tokens, but inside a string
    it becomes a leading character that no other JSON type can have.
    """
    padded_schema = re.sub(r"(\w+):", r"` \1`:", data_type)
    return parse(replace(text, lit('"'), lit('" ')), padded_schema).cast(data_type)


def kind(leaf: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``object`` or ``list``; null for null input."""
    first_char = substring(leaf, 1, 1)
    return (
        when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "list")
        .when(first_char.isin("t", "f"), "boolean")
        .when(leaf.isNotNull(), "number")
    )


def deduplicate_by_key(pairs: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the first occurrence."""

    def deduplicate(items: Column) -> Column:
        keys = items["key"]
        deduped = F.filter(
            items, lambda item, i: array_position(keys, item["key"]) == i + 1
        )
        return when(size(array_distinct(keys)) == size(items), items).otherwise(deduped)

    return let(pairs, deduplicate)


def _unescape_surrogates(compact_json: Column) -> Column:
    """Decode the surrogate pairs (e.g. emoji) that Spark escapes when writing nested JSON."""
    pattern = rf"(?:{_SURROGATE})++|(?:[^\\]++|(?!{_SURROGATE})\\.)++"

    def unescape(segment: Column) -> Column:
        decoded = get_json_object(concat(lit('"'), segment, lit('"')), "$")
        return when(segment.rlike(f"^{_SURROGATE}"), decoded).otherwise(segment)

    return array_join(
        transform(regexp_extract_all(compact_json, lit(pattern), 0), unescape), ""
    )


def typed_members(text: Column, inside: str | None = None) -> Column:
    """Like ``members``, but return an array of ``(key, text, kind)`` deduplicated by key."""

    def to_typed_member(member: Column, leaf: Column) -> Column:
        value = member["value"]
        is_escaped = value.contains("\\uD") & ~leaf.startswith(" ")
        return struct(
            member["key"].alias("key"),
            when(is_escaped, _unescape_surrogates(value))
            .otherwise(value)
            .alias("text"),
            kind(leaf).alias("kind"),
        )

    leaves = map_values(_read_object(parse_for_kinds, text, inside))
    return deduplicate_by_key(
        zip_with(map_entries(members(text, inside)), leaves, to_typed_member)
    )


def entries(text: Column) -> Column:
    """Return the ``typed_members`` that have a non-blank key and a non-null value."""
    return F.filter(
        typed_members(text),
        lambda entry: is_not_blank(entry["key"]) & entry["text"].isNotNull(),
    )


def quote(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def scalar_text(token: Column) -> Column:
    """Return the decoded content of a JSON string, or the raw text of any other scalar."""
    unescaped = get_json_object(token, "$")
    return when(token.contains("\\"), unescaped).otherwise(btrim(token, lit('"')))


def has_lone_surrogate(token: Column) -> Column:
    """Check whether a JSON string contains an unpaired surrogate, which UTF-8 cannot encode."""
    valid_prefix = rf"(?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+"
    return token.contains("\\u") & token.rlike(rf"(?i)\A{valid_prefix}{_SURROGATE}")


def fold_member(
    text: Column,
    member_name: str,
    value_type: str,
    scalar_fn: Callable[[Column], Column],
    branch_fn: Callable[[Column, Column], Column],
) -> Column:
    """Fold one object member bottom-up, however deeply it nests. Return null if it is missing.

    ``scalar_fn`` receives each raw scalar token. ``branch_fn`` receives the folded children (object
    members deduplicated by key, or list items, which have no key) and their opening bracket.
    """

    def extract_key(member: Column) -> Column:
        raw_keys = regexp_extract_all(member, lit(rf"\A({_STRING})\s*+:"))
        return get(transform(raw_keys, scalar_text), 0)

    def parse_leaf(member: Column) -> Column:
        return trees.node(
            extract_key(member),
            let(regexp_replace(member, rf"\A{_KEY}", ""), scalar_fn),
        )

    def parse_step(segment: Column, index: Column) -> Column:
        bracket = regexp_extract(segment, rf"\A{_KEY}(.)", 1)
        scalars = regexp_extract_all(
            segment, lit(rf"\G(?:\A{_KEY}.)?+[\s,]*+({_SCALAR_MEMBER})")
        )
        # Skip the outermost brackets so that the fold returns the top-level members.
        is_opening = when(index > 0, bracket.isin("[", "{"))
        open_bracket = translate(bracket, "]}", "[{")
        return trees.step(
            is_opening,
            open_bracket,
            extract_key(segment),
            transform(scalars, parse_leaf),
        )

    def fold_branch(children: Column, bracket: Column) -> Column:
        deduped = when(bracket == "{", deduplicate_by_key(children)).otherwise(children)
        return let(deduped, lambda child_nodes: branch_fn(child_nodes, bracket))

    def reduce_member(document: Column) -> Column:
        segment_pattern = rf"{_KEY}[\[\]{{}}](?:[\s,]*+{_SCALAR_MEMBER})*+"
        segments = regexp_extract_all(document, lit(segment_pattern), 0)
        inner_segments = let(segments, lambda items: F.slice(items, 1, size(items) - 1))
        nodes = trees.fold(
            transform(inner_segments, parse_step), value_type, fold_branch
        )
        is_object = parse(document, f"struct<`{_SENTINEL}`: string>").isNotNull()
        matches = F.filter(nodes, lambda node: node["key"] == member_name)
        return when(is_object, get(matches, 0)["value"])

    return let(text, reduce_member)


def leaves(text: Column, inside: str) -> Column:
    """Return the path, kind and text of every scalar nested under the member ``inside``."""

    def to_leaf(token: Column) -> Column:
        leaf_kind = (
            when(token.startswith('"'), "string")
            .when(token.isin("true", "false"), "boolean")
            .when(token == "null", "null")
            .otherwise("number")
        )
        return trees.leaf(leaf_kind, scalar_text(token))

    return fold_member(
        text,
        inside,
        trees.LEAVES_TYPE,
        to_leaf,
        lambda nodes, _: trees.flatten_leaves(nodes),
    )
