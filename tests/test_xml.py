"""Tests for the XML functions, including parity with ElementTree and deeply nested documents."""

import json
from xml.etree import ElementTree

from hypothesis import given, settings
from hypothesis import strategies as st

from emberbook.functions import json_text, xml_text
from tests.helpers import evaluate

TEXTS = st.sampled_from(
    [
        *["", " a ", "007", "ø🔥", "a>b]", "\r\n", "\r", "&amp;lt;"],
        *[
            "&#248;&#x1F525;&#13;&#xFEFF;",
            "<![CDATA[<a>&#0;]]>",
            "<!-- <a> -->",
            "<?note <a> ?>",
        ],
    ]
)
NAMES = st.sampled_from(["a", "RTW", "ø.1"])
ATTRIBUTES = st.sampled_from(["", "", " ", ' k="/>"', " k='1' j = \" k=&lt;\""])
CONTENT = st.recursive(
    TEXTS | st.builds("<e{}/>".format, ATTRIBUTES),
    lambda children: st.lists(children, max_size=3).map("".join)
    | st.builds("<{0}{1}>{2}</{0}>".format, NAMES, ATTRIBUTES, children),
    max_leaves=8,
)
DOCUMENTS = st.builds(
    "{}<RTW>{}<PAYLOAD>{}</PAYLOAD></RTW>{}".format,
    st.sampled_from(
        ["", '<?xml version="1.0"?>\n', "<!-- <RTW> -->", "<!DOCTYPE RTW>"]
    ),
    CONTENT,
    CONTENT,
    st.sampled_from(["", "", "\n<!-- end -->", "x", "<RTW/>", "<![CDATA[]]>", "&#32;"]),
)
MALFORMED_FRAGMENTS = [
    "<",
    "&",
    "&x;",
    "&#0;",
    "&#xD800;",
    "&#99999999999;",
    "]]>",
    "\x02",
    "</a>",
    "<a>",
]
MALFORMED_FRAGMENTS += ["<1/>", "<a b>", "</a/>"]
MALFORMED_FRAGMENTS += [
    '<a k="1" k="2"/>',
    "<a k=1/>",
    "<!-- -- -->",
    "<?xml ?>",
    "<a></A>",
    "<a><b></a></b>",
]


def parse_expected_fields(document):
    def get_text(element):
        return "".join(element.itertext())

    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return [
        (child.tag, (get_text(child), [(e.tag, get_text(e)) for e in child]))
        for child in root
    ]


def apply(spark, function, documents):
    return evaluate(spark, lambda document: function(document, "RTW"), documents)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(DOCUMENTS, min_size=40, max_size=60))
def test_child_fields_matches_elementtree(spark, documents):
    documents += [document[: len(document) * 3 // 4] for document in documents[:10]]
    documents += [f"<RTW>{fragment}</RTW>" for fragment in MALFORMED_FRAGMENTS] + [
        "",
        "<RTW/>",
    ]
    for document, actual in zip(
        documents, apply(spark, xml_text.child_fields, documents)
    ):
        assert actual == parse_expected_fields(document), document


def test_declared_entities_are_never_expanded(spark):
    external_entity_xml = '<!DOCTYPE RTW [<!ENTITY x SYSTEM "file:///etc/hostname">]><RTW><a>&x;</a></RTW>'
    unused_entity_xml = external_entity_xml.replace("&x;", "1")
    assert apply(
        spark, xml_text.to_json, [external_entity_xml, unused_entity_xml, "<OTHER/>"]
    ) == [None, '{"a":1}', None]


def test_converts_xml_to_json(spark):
    cases = {
        "<RTW/>": '""',
        "<RTW>x<a>007 </a><b><c>1.50</c></b><a>true</a></RTW>": '{"a":["007",true],"b":{"c":1.50}}',
        '<RTW><a>["\\]</a></RTW>': r'{"a":"[\"\\]"}',
    }
    assert apply(spark, xml_text.to_json, cases) == list(cases.values())


def test_converts_json_to_xml_only_when_representable(spark):
    cases = {
        '{"RTW":{"a":[1.50,1e3],"b":[],"c":{}}}': "<RTW><a>1.50</a><a>1e3</a><c></c></RTW>",
        '{ "1" : [[]], "RTW" : { "a" : "\\"{<\\n" , "a" : 2 } }': '<RTW><a>"{&lt;&#10;</a></RTW>',
        r'{"R\u0054W":{"ø":"\ud83d\udd25\\ud83d"}}': "<RTW><ø>🔥\\ud83d</ø></RTW>",
    }
    invalid_members = [
        '"µ":1',
        '"":1',
        '"a b":[]',
        '"a":[[1]]',
        r'"a":"\u0001"',
        r'"a":"\ud83d"',
        '"a":1,',
    ]
    cases |= dict.fromkeys([f'{{"RTW":{{{member}}}}}' for member in invalid_members])
    cases |= dict.fromkeys(['{"RTW":[{}]}', '{"RTW":"{}"}', "[]", "7", ""])
    assert dict(zip(cases, apply(spark, xml_text.from_json, cases))) == cases


def test_handles_deeply_nested_documents(spark):
    depth = 3000
    xml = "<RTW>" + "<a>" * depth + "x" + "</a>" * depth + "</RTW>"
    content = '{"a":' * depth + json.dumps("x") + "}" * depth
    envelope = f'{{"RTW":{content}}}'
    leaves = [[("/a" * depth, "string", "x")]]
    assert apply(spark, xml_text.to_json, [xml]) == [content]
    assert apply(spark, xml_text.from_json, [envelope]) == [xml]
    assert apply(spark, xml_text.leaves, [xml]) == leaves
    assert apply(spark, json_text.leaves, [envelope]) == leaves
