"""Envelopes read one at a time in plain Python, to compare the jobs with."""

import json
import re
from datetime import datetime
from urllib.parse import unquote_to_bytes
from xml.dom import minidom
from xml.parsers.expat import ExpatError

MOJIBAKE_REPAIRS = {
    "Ã¦": "æ",
    "Ã¸": "ø",
    "Ã¥": "å",
    "Ã&#134;": "Æ",
    "Ã&#152;": "Ø",
    "Ã&#133;": "Å",
}


class JsonNumber(str):
    """A JSON number as written."""


def strip(text):
    return (text or "").strip("".join(map(chr, range(33))))


def parse_json_object(text):
    try:
        value = json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value):
    return value if value is None or type(value) is str else compact(value)


def get_root(content):
    root = (content or {}).get("RTW")
    return root if isinstance(root, dict) else None


def json_envelope(body):
    return get_root(parse_json_object(strip(body)))


def get_payload(members):
    payload = (members or {}).get("PAYLOAD")
    if type(payload) is str:
        return parse_json_object(payload)
    return payload if isinstance(payload, dict) else None


def extract_payload_entries(payload):
    return {
        key: to_text(v) for key, v in payload.items() if strip(key) and v is not None
    }


def extract_request(members):
    payload = get_payload(members)
    return payload if get_root(payload) is None else get_payload(get_root(payload))


def parse_xml_root(body):
    try:
        root = minidom.parseString(strip(body)).documentElement
    except ExpatError:
        return None
    return root if root.tagName == "RTW" else None


def children(element):
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def all_text(node):
    return (
        node.data
        if isinstance(node, minidom.Text)
        else "".join(map(all_text, node.childNodes))
    )


def url_decode(text):
    if re.search("%(?![0-9a-fA-F]{2})", text):
        raise ValueError(text)
    return unquote_to_bytes(text.replace("+", " ")).decode()


def parse_envelope(line):
    """The envelope of a hub line of any format, or None."""
    if line["wire_format"] == "json":
        return json_envelope(line["body"])
    root = parse_xml_root(line["body"])
    if root is None or line["wire_format"] not in ("xml", "xml_url"):
        return None
    decode = url_decode if line["wire_format"] == "xml_url" else str
    try:
        return {child.tagName: decode(all_text(child)) for child in children(root)}
    except ValueError:
        return None


def get_header(members, *names):
    return next(
        (to_text(members[n]) for n in names if members.get(n) is not None), None
    )


def get_topic(members):
    return get_header(members or {}, "TOPIC", "TEMA")


def parse_sent_time(members):
    text = get_header(members, "TIMESTAMP") or ""
    try:
        written_right = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?", text)
        return datetime.fromisoformat(text) if written_right else None
    except ValueError:
        return None


def extract_headers(members):
    sender = get_header(members, "SENDER", "SENTFROM")
    receiver = get_header(members, "RECEIVER", "MOTTAKER")
    return (
        parse_sent_time(members),
        sender,
        receiver,
        get_topic(members),
        get_header(members, "REFID"),
    )


def repair_text(text):
    return strip(
        re.sub(
            "|".join(MOJIBAKE_REPAIRS), lambda found: MOJIBAKE_REPAIRS[found[0]], text
        )
    )


def messages(data, *wire_formats):
    """The lines of the given formats that are envelopes, each with its members."""
    lines = (
        line
        for line in data.table("hub_message")
        if line["wire_format"] in wire_formats
    )
    return [
        (line, found) for line in lines if (found := parse_envelope(line)) is not None
    ]
