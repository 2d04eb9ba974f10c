"""Parse XML documents of arbitrary structure and depth with built-in expressions.

``from_xml`` requires a fixed schema and keeps only one of several elements with the same name, and
``xpath`` fails the whole task on a truncated line. These functions return null for malformed
documents. Custom entities are never expanded, which prevents external entity (XXE) and entity
expansion attacks; a document that references one is treated as malformed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    forall,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from emberbook.functions import json_text, trees
from emberbook.functions.columns import let
from emberbook.functions.text import full_match, replace_all, strip

# Predefined XML entities. Order matters: the ampersand must be resolved last.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}
FORBIDDEN_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
# XML names may contain any letter except these three.
LETTER = r"[\p{L}&&[^ªµº]]"

_NAME = rf"[{LETTER}_:][{LETTER}\p{{Nd}}\p{{M}}_:.·-]*+"
_REFERENCE = r"&(?:lt|gt|quot|apos|amp|#[0-9]++|#x\p{XDigit}++);"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_ATTRIBUTE = (
    rf"\s++(?<attribute>{_NAME})(?!(?:{_QUOTED}|(?!\s\k<attribute>\s*+=)[^>])*+\s)"
    rf"""\s*+=\s*+(?:"(?:[^<&"]++|{_REFERENCE})*+"|'(?:[^<&']++|{_REFERENCE})*+')"""
)
_TAG = rf"</{_NAME}\s*+>|<{_NAME}(?:{_ATTRIBUTE})*+\s*+/?>"
_CDATA = r"<!\[CDATA\[(?s:.*?)\]\]>"
_COMMENT_OR_PI = rf"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]){_NAME}(?s:.*?)\?>"
_DOCTYPE = (
    rf"""<!DOCTYPE\s(?:{_QUOTED}|\[(?:{_COMMENT_OR_PI}|{_QUOTED}|[^\]])*+\]|[^>])*+>"""
)
_PROLOG = rf"\ufeff?+(?:<\?xml\s++version[^?]*+\?>)?+(?:\s|{_COMMENT_OR_PI})*+(?:{_DOCTYPE})?+"
_TOKENS = (
    rf"{_PROLOG}(?:[^<&\]]++|{_TAG}|{_REFERENCE}|\](?!\]>)|{_CDATA}|{_COMMENT_OR_PI})*+"
)
_COMPLEX_MARKUP = r"<(?!/?+[^\s/>!?]++>)"

# XML forbids these characters, so they are safe to use as markers in a validated document.
_NEXT_NODE = "\x01"
_NAME_END = "\x02"
_NOTHING = "\x03"
_UNQUOTED_JSON_LITERAL = r"true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?"
_TEXT_NODES_TYPE = "array<struct<key: string, value: string>>"


def child_texts(document: Column, root: str) -> Column:
    """Return the name and full text content of each child of the root as ``(key, value)``."""
    return _filter_elements(
        _fold(document, root, "string", lambda text: text, _concat_values)
    )


def child_fields(document: Column, root: str) -> Column:
    """Like ``child_texts``, but each value is a struct of the child's ``text`` and ``fields``."""

    def make_value(text: Column, fields: Column) -> Column:
        return struct(text.alias("text"), fields.alias("fields"))

    def fold_branch(children: Column) -> Column:
        return let(
            _to_text_nodes(children),
            lambda texts: make_value(_concat_values(texts), _filter_elements(texts)),
        )

    value_type = f"struct<text: string, fields: {_TEXT_NODES_TYPE}>"
    empty_fields = array().cast(_TEXT_NODES_TYPE)
    return _filter_elements(
        _fold(
            document,
            root,
            value_type,
            lambda text: make_value(text, empty_fields),
            fold_branch,
        )
    )


def child_values(document: Column, root: str) -> Column:
    """Like ``child_texts``, but children with nested elements are serialised as JSON."""

    def make_value(text: Column, is_json: bool) -> Column:
        return struct(text.alias("text"), lit(is_json).alias("is_json"))

    def to_json_node(child: Column) -> Column:
        text = child["value"]["text"]
        is_json = child["value"]["is_json"]
        return trees.node(
            child["key"], when(is_json, text).otherwise(_to_json_scalar(text))
        )

    def fold_branch(children: Column) -> Column:
        return make_value(
            _to_json_object(transform(_filter_elements(children), to_json_node)), True
        )

    value_type = "struct<text: string, is_json: boolean>"
    nodes = _fold(
        document, root, value_type, lambda text: make_value(text, False), fold_branch
    )
    return _to_text_nodes(_filter_elements(nodes))


def to_json(document: Column, root: str) -> Column:
    """Convert the root's content to JSON. Repeated names become arrays; ``007`` stays a string."""
    return _root_value(
        _fold(document, root, "string", _to_json_scalar, _to_json_object),
        _to_json_object,
    )


def leaves(document: Column, root: str) -> Column:
    """Return the root-relative path and the text of every leaf element."""

    def fold_branch(children: Column) -> Column:
        return trees.flatten_leaves(_filter_elements(children))

    def to_leaf(text: Column) -> Column:
        return trees.leaf(lit("string"), text)

    return _root_value(
        _fold(document, root, trees.LEAVES_TYPE, to_leaf, fold_branch), fold_branch
    )


def from_json(document: Column, root: str) -> Column:
    """Convert the JSON object under key ``root`` to single-line XML; null if not representable."""
    # Errors are marked with a forbidden character, so a single final check detects them all.
    error_marker = lit(_NOTHING)

    def make_value(bracket: Column, contents: Column) -> Column:
        return struct(bracket.alias("bracket"), contents.alias("contents"))

    def render_scalar(token: Column) -> Column:
        text = replace_all(json_text.scalar_text(token), ESCAPES)
        content = when(json_text.has_lone_surrogate(token), error_marker).otherwise(
            text
        )
        return make_value(lit(""), array(content))

    def render_elements(member: Column) -> Column:
        name = member["key"]
        elements = transform(
            member["value"]["contents"], lambda content: _wrap_in_tag(name, content)
        )
        is_valid_name = full_match(name, rf"[{LETTER}_][{LETTER}\p{{Nd}}_.-]*+")
        return when(is_valid_name, array_join(elements, "")).otherwise(error_marker)

    def render_item(member: Column) -> Column:
        value = member["value"]
        return when(value["bracket"] == "[", error_marker).otherwise(
            value["contents"][0]
        )

    def fold_branch(members: Column, bracket: Column) -> Column:
        content = array(array_join(transform(members, render_elements), ""))
        return make_value(
            bracket,
            when(bracket == "{", content).otherwise(transform(members, render_item)),
        )

    def render_root(root_value: Column) -> Column:
        content = get(root_value["contents"], 0)
        is_valid = (root_value["bracket"] == "{") & ~content.rlike(FORBIDDEN_CHARS)
        return when(is_valid, _wrap_in_tag(lit(root), content))

    value_type = "struct<bracket: string, contents: array<string>>"
    return let(
        json_text.fold_member(document, root, value_type, render_scalar, fold_branch),
        render_root,
    )


def _fold(
    document: Column,
    root: str,
    value_type: str,
    leaf_fn: Callable[[Column], Column],
    branch_fn: Callable[[Column], Column],
) -> Column:
    """Return the root's folded child nodes. Text between elements becomes a leaf with a null key.

    A single regex replacement marks all leaf elements, so only the tags of non-leaf elements (two
    in a typical message) need a fold step.
    """

    def parse_leaf(part: Column) -> Column:
        name = when(part.contains(_NAME_END), substring_index(part, _NAME_END, 1))
        return trees.node(
            name,
            let(_resolve_references(substring_index(part, _NAME_END, -1)), leaf_fn),
        )

    def parse_step(segment: Column) -> Column:
        tag = substring_index(segment, ">", 1)
        name = substring_index(tag, "/", -1)
        is_opening = when(tag != "", ~tag.startswith("/"))
        parts = array_remove(split(substr(segment, length(tag) + 2), _NEXT_NODE), "")
        return trees.step(is_opening, name, name, transform(parts, parse_leaf))

    def extract_root_content(text: Column) -> Column:
        validated = when(_has_valid_tokens(text), _normalise_markup(text))
        root_pattern = rf"(?s)\A\ufeff?+\s*+<{root}>(.*)</{root}>\s*+\z"
        return get(regexp_extract_all(validated, lit(root_pattern)), 0)

    marked = regexp_replace(
        let(document, extract_root_content),
        r"<([^/>]++)>([^<]*+)</\1>",
        f"{_NEXT_NODE}$1{_NAME_END}$2{_NEXT_NODE}",
    )
    steps = transform(split(concat(lit(f">{_NOTHING}"), marked), "<"), parse_step)
    return trees.fold(steps, value_type, lambda children, _: branch_fn(children))


def _has_valid_tokens(document: Column) -> Column:
    def is_allowed(reference: Column) -> Column:
        return coalesce(
            ~_decode_char_reference(reference).rlike(FORBIDDEN_CHARS), lit(False)
        )

    references = regexp_extract_all(
        document, lit(rf"{_CDATA}|{_COMMENT_OR_PI}|&#(\w++);")
    )
    has_valid_references = forall(array_remove(references, ""), is_allowed)
    has_valid_syntax = full_match(document, _TOKENS) & ~document.rlike(FORBIDDEN_CHARS)
    return has_valid_syntax & (~document.contains("&#") | has_valid_references)


def _normalise_markup(document: Column) -> Column:
    """Reduce markup to ``<name>``, ``</name>`` and text, and normalise line endings to LF."""

    def normalise_token(token: Column) -> Column:
        escaped = replace_all(
            regexp_extract(token, r"(?s)\[CDATA\[(.*)\]\]>", 1), ESCAPES
        )
        name = regexp_extract(token, r"<(/?[^\s/>]++)", 1)
        return (
            when(~token.startswith("<"), token)
            .when(token.startswith("<!["), concat(lit(_NOTHING), escaped))
            .when(token.startswith("<!") | token.startswith("<?"), "")
            .when(token.endswith("/>"), _wrap_in_tag(name, lit("")))
            .otherwise(concat(lit("<"), name, lit(">")))
        )

    text = replace_all(document, {"\r\n": "\n", "\r": "\n"})
    pattern = rf"[^<]++|{_TAG}|{_CDATA}|{_COMMENT_OR_PI}|{_DOCTYPE}|<\?[^>]*+>"
    normalised = array_join(
        transform(regexp_extract_all(text, lit(pattern), 0), normalise_token), ""
    )
    return when(document.rlike(_COMPLEX_MARKUP), normalised).otherwise(text)


def _resolve_references(text: Column) -> Column:
    """Decode the entity and character references in ``text``."""

    def resolve(part: Column) -> Column:
        character = _decode_char_reference(btrim(part, lit("&#;")))
        return when(part.startswith("&#"), character).otherwise(
            replace_all(part, ENTITIES)
        )

    parts = regexp_extract_all(text, lit("&[^;]++;|[^&]++"), 0)
    resolved = when(text.contains("&"), array_join(transform(parts, resolve), ""))
    return replace(resolved.otherwise(text), lit(_NOTHING))


def _decode_char_reference(reference: Column) -> Column:
    """Decode a decimal or ``x``-prefixed hexadecimal code point, returning null if invalid."""

    def decode(code_point: Column) -> Column:
        is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        # Prepend a space so that the decoder doesn't consume U+FEFF as a byte order mark.
        utf32_bytes = unhex(concat(lit("00000020"), lpad(F.hex(code_point), 8, "0")))
        return when(is_valid, substr(F.decode(utf32_bytes, "UTF-32"), lit(2)))

    hex_as_decimal = conv(regexp_extract(reference, r"\Ax0*(\w{1,6})\z", 1), 16, 10)
    decimal = when(reference.startswith("x"), hex_as_decimal).otherwise(reference)
    return let(decimal.try_cast("int"), decode)


def _filter_elements(nodes: Column) -> Column:
    return F.filter(nodes, lambda node: node["key"].isNotNull())


def _to_text_nodes(nodes: Column) -> Column:
    return transform(nodes, lambda node: trees.node(node["key"], node["value"]["text"]))


def _concat_values(nodes: Column) -> Column:
    return array_join(nodes["value"], "")


def _wrap_in_tag(name: Column, content: Column) -> Column:
    return concat(lit("<"), name, lit(">"), content, lit("</"), name, lit(">"))


def _root_value(nodes: Column, branch_fn: Callable[[Column], Column]) -> Column:
    """Return the root's value. Its first node is always text, so a lone node means a leaf root."""
    return let(
        nodes,
        lambda children: when(size(children) == 1, children[0]["value"]).otherwise(
            branch_fn(children)
        ),
    )


def _to_json_scalar(text: Column) -> Column:
    text = strip(text)
    return when(full_match(text, _UNQUOTED_JSON_LITERAL), text).otherwise(
        json_text.quote(text)
    )


def _to_json_object(nodes: Column) -> Column:
    def render_members(children: Column) -> Column:
        def merge_by_name(name: Column) -> Column:
            values = F.filter(children, lambda child: child["key"] == name)["value"]
            json_array = concat(lit("["), array_join(values, ","), lit("]"))
            return trees.node(
                name, when(size(values) > 1, json_array).otherwise(values[0])
            )

        names = array_distinct(children["key"])
        merged = when(size(names) < size(children), transform(names, merge_by_name))
        return transform(
            merged.otherwise(children),
            lambda child: concat(lit('"'), child["key"], lit('":'), child["value"]),
        )

    return concat(
        lit("{"),
        array_join(let(_filter_elements(nodes), render_members), ","),
        lit("}"),
    )
