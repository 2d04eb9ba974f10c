"""Small edge-case tables for tests. All data, including the mis-encoded text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from urllib.parse import quote_plus

_random = random.Random(7)

# Just before Norway's DST transition, when clocks skip from 02:00 to 03:00.
BASE_TIME = datetime(2024, 3, 31, 1, 30)


def envelope(payload=None, **headers):
    return json.dumps({"RTW": {**headers, "PAYLOAD": payload}}, ensure_ascii=False)


def request(name, template, *filters, **extra_fields):
    filter_dicts = [
        dict(zip(("id", "field", "type", "values"), spec)) for spec in filters
    ]
    return {
        "request_name": name,
        "template": template,
        "filters": filter_dicts,
        **extra_fields,
    }


def _building(building_id, site_id, name, **extra_fields):
    return {
        "building_id": building_id,
        "site_id": site_id,
        "building_name": name,
        **extra_fields,
    }


SITES = [
    (1, 30, "Ås  ", "S1", "0100 "),
    (2, 30, "Ås", "S1", "100"),
    (3, 31, None, None, None),
    (4, None, "BjÃ¸rk Ã&#152;y\t", "", "0100"),
    (5, 30, "", "S5", ""),
]
BUILDINGS = [
    _building(
        10,
        1,
        "Østre hall",
        building_ref="A   ",
        floors=3.0,
        building_type="School ",
        municipality="Ål",
        cadastral_ref="1 / 2 / 0",
        year_built=1999,
        gross_area=12e6,
        completed_at=datetime(1999, 1, 1),
        special_fire_risk="1",
        street='"Quote" \\ lane',
    ),
    _building(
        11,
        2,
        "Østre hall  ",
        building_ref="A",
        floors=2.5,
        building_type="nursery",
        municipality="ÅL ",
        cadastral_ref=" 1 / 2 / 0",
        year_built=0,
        footprint=0.0001,
        completed_at=datetime(1999, 1, 1, 0, 0, 0, 120000),
    ),
    _building(
        12,
        3,
        None,
        municipality="Øye",
        cadastral_ref="0 / 0 / 0",
        gross_area=50.0,
        completed_at=datetime(1753, 1, 1),
    ),
    _building(
        13,
        3,
        "",
        municipality="Æra",
        building_type="school",
        gross_area=0.0,
        completed_at=datetime(2024, 3, 31, 2, 30),
    ),
    _building(
        14,
        4,
        "Stall\t",
        municipality="Øye",
        cadastral_ref="0 / 0 / 0",
        street="Ã¥sen Ã˜",
        completed_at=datetime(2023, 10, 29, 2, 30),
        gross_area=900.5,
        footprint=300.0,
    ),
    _building(
        15, None, "n\\s [old] 100% 🔥", special_fire_risk=" 1 ", municipality="zon"
    ),
    _building(16, 99, "Stall", special_fire_risk="1", municipality=""),
    _building(17, 4, "Stall", special_fire_risk="1", municipality=" Ål"),
    _building(18, 1, "ØSTRE HALLS", special_fire_risk="0"),
]
ASSET_TYPES = [
    (30, "EXT", "Extinguisher"),
    (30, "EXT  ", "Portable "),
    (31, "EXT", None),
    (30, "DØR-2", " Door"),
    (30, "ext", "Lower case"),
    (30, "BARE", "No tags"),
    (30, "../x", "Path-like"),
    (31, "IDLE", "No assets"),
]
ASSETS = [
    (100, 10, 1, 30, "EXT"),
    (101, 10, 1, 30, "EXT "),
    (102, 11, 2, 30, "EXT"),
    (103, 12, 3, 31, "EXT"),
    (104, 13, 3, 31, "EXT"),
    (105, 14, 4, 30, "DØR-2"),
    (106, 17, 4, 30, "DØR-2"),
    (107, 17, 4, 30, "ext"),
    (108, 10, 1, 30, "BARE"),
    (109, 10, 1, 30, "../x"),
    (110, 10, 2, 30, "EXT"),
    (111, 16, 99, 30, None),
    (112, None, None, None, "EXT"),
    (113, 15, None, 30, " "),
    (114, 10, 1, 32, "EXT"),
]
FIELDS = [
    (1, 30, "EXT ", " Location ", "location  ", "text", None),
    (2, 30, "EXT", "Service state", "service_state", "combobox  ", "SVC "),
    (3, 31, "EXT", "Service State", "service_state", "text", "ALT"),
    (4, 30, "EXT", "Next check", "next_check", "date", ""),
    (5, 30, "EXT", "Size", "Size", "number", None),
    (6, 30, "EXT", "Room no.", "size", " number ", None),
    (7, 30, "EXT", "type_text", "site_name", "text", None),
    (8, 30, "EXT", "Keeper`s key", "service_state_tekst", "text", None),
    (9, 30, "EXT", None, "loaded_at", None, None),
    (10, 30, "EXT", "Agent", "agent", "combobox", "SVC"),
    (11, 30, "DØR-2", "Nozzle", "a.b `c` [d]", "combobox", "SVC"),
    (12, 30, "DØR-2", "  ", "size_2", "text", None),
    (13, 30, "ext", "Location", "location", "text", None),
    (14, 30, "BARE", "Untagged", "\t", "text", None),
    (15, 30, "../x", "cells", "cells", "text", None),
    (16, 30, "IDLE", "Unused", "unused", "combobox", "SVC"),
    (17, None, None, "Typeless", "typeless", "combobox", None),
]
CODES = [
    (30, "SVC", "A", "Passed  "),
    (30, "SVC ", "A ", "Approved"),
    (30, "SVC", "A1", " Passed with remark"),
    (30, "SVC", "B", None),
    (30, "ALT", "K", "Scrap"),
    (31, "SVC", "K", "Condemned"),
    (30, "SVC", "", "No code"),
    (0, "POST", "0100", "Åsby  "),
    (0, "POST ", "0100 ", "Aby"),
    (0, "ROLE", "1", "Owner "),
    (0, "ROLE", "02", "Padded id"),
    (0, "ROLE", "3", None),
    (0, "FIRM", "7 ", "Ek & Co"),
]
_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "A",
    "A  ",
    "A1",
    "B",
    "K",
    " K",
    "a",
    "9",
    "10",
    "+007",
    "-3 ",
    " 4",
    "2.5",
    "2147483648",
    "5\n",
    "2024-03-31",
    "2024-04-01 ",
    "2024-04-30",
    "2024-05-01",
    "2023-02-30",
    "1753-01-01",
    "2023-6-1",
    "blÃ¥ dÃ¸r ",
    'say "hi"\\\r\n',
    "x" * 501,
    "🔥",
    "ﬀ",
]
_CELLS = [
    (asset_id, field_id)
    for asset_id in [*range(100, 115), 999, None]
    for field_id in [*range(1, 16), 17, 999, None]
    for _ in range(_random.choice([0, 1, 1, 2, 4]))
]
_random.shuffle(_CELLS)
VALUES = [(n, *cell, _random.choice(_TEXTS)) for n, cell in enumerate(_CELLS)] + [
    (9001, 100, 2, "B"),
    (9002, 103, 3, " K"),
    (9003, 100, 4, "2024-03-31"),
    (9004, 101, 4, "2024-04-30"),
    (9005, 108, 14, "only key"),
    (9006, 109, 15, "x"),
    (9007, 101, 10, "A1 "),
]
PERSONS = [
    (1, 30, "Ane ", "Berg", "Chief ", 1, 7),
    (2, 30, "ANE", "Borg\t", None, 2, 7),
    (3, 30, " ane", "Borge", "", 3, 7),
    (4, 30, "Ane", "Breg", None, None, 7),
    (5, 31, "Ane", "Berg", None, 1, 7),
    (6, 30, "Ane", "Berg", None, 9, None),
    (7, 30, "SÃ¦l", " ", None, 1, 7),
    (8, None, None, None, None, None, None),
]

_HALL_FILTER = (1, "building_name", "like", ["HALL"])
_BAD_TEMPLATES = ["", "1 1", "1&", ")1(", "(1", "()", "1\n", "x1"]
REQUESTS = [
    request("buildings", ""),
    request(
        "buildings",
        "10|1&2",
        _HALL_FILTER,
        (2, "floors", "=", [2.50]),
        (10, "site_id", "in", [3]),
    ),
    request("buildings", "1", (1, "building_name", "like", ["n\\s [old] 1_0% _"])),
    request(
        "buildings",
        "1",
        (1, "completed_at", "between", ["1753-01-01", "1999-01-01", None]),
    ),
    request("buildings", "1", (1, "completed_at", "equal", ["2024-03-31 02:30:00"])),
    request(
        "buildings",
        "1|2",
        (1, "gross_area", "like", ["000.0"]),
        (2, "floors", "like", [""]),
    ),
    request(
        "buildings", "1", (1, "year_built", "between", ["-5", "99999999999999999999"])
    ),
    request("buildings", "1", (1, "building_id", "in", ["+10", "010", 12, "9" * 25])),
    request(
        "buildings",
        "(1|2)&(3|4)",
        (1, "building_id", "=", ["10"]),
        (3, "floors", "=", ["3"]),
        (2, "building_id", "in", ["10", "11", "12"]),
        (4, "municipality", "in", ["øye "]),
    ),
    request(
        "buildings",
        "1&2&3&4",
        (1, "building_id", "in", ["10", "11"]),
        (2, "completed_at", "between", ["1990-01-01", "1999-01-01"]),
        (3, "year_built", "like", ["99"]),
        (4, "building_id", "between", ["1", "20"]),
    ),
    request("buildings", "1|2", (2, "building_id", "=", ["12"]), _HALL_FILTER),
    request("buildings", "1", _HALL_FILTER, (2, "nothing", "near", [])),
    request("sites", "1", (1, "post_town", "equal", ["ÅSBY"])),
    request("sites", "1", (1, "site_name", "equal", ["x' OR '1'='1"])),
    {"topic": "sites", "filters": None, "template": None},
    request("persons", "1", (1, "title", "like", [""])),
    request(
        "persons",
        "1 & 2",
        (1, "person_id", "in", [1, 2, 3, 5]),
        (2, "role_id", "=", [3]),
    ),
    request("asset_fields", " "),
    request(
        "asset_fields",
        "1",
        (1, "value_text", "between", ["1", "9"]),
        pivotfields=["Service state", "Service State", "type_text", "Size ", "None"],
    ),
    request("asset_fields", "1", (1, "type_code", "=", ["dør-2"]), pivotfields=[]),
    request("installations", ""),
    request(
        "installations",
        "1|2",
        (1, "Size", "like", ["0"]),
        (2, "a.b `c` [d]", "like", [""]),
    ),
    request("installations", "1", (1, "site_name", "=", ["ås"])),
    request(
        "installations",
        "1|2",
        (1, "service_state_tekst", "like", ["x"]),
        (2, "loaded_at", "like", ["a"]),
    ),
    request("installations", "1", (1, "typeless_tekst", "like", [""])),
    request("Buildings", ""),
    request(None, ""),
    *(request("buildings", template, _HALL_FILTER) for template in _BAD_TEMPLATES),
    request("buildings", "1", _HALL_FILTER, _HALL_FILTER),
    request("buildings", "1|" + "9" * 30, _HALL_FILTER),
    request("buildings", "1", (1, "Building_name", "like", ["a"])),
    request("buildings", "1", (1, "floors", "LIKE", ["1"])),
    request("buildings", "1", (1, "floors", "in", ["1", None])),
    request("buildings", "1", (1, "floors", "=", ["NaN"])),
    request("buildings", "1", (1, "year_built", "=", [1999.0])),
    request("buildings", "1", (1, "completed_at", "=", ["2023-02-29"])),
    request("buildings", "1", (1, "street", "between", ["a"])),
    request("buildings", 1, _HALL_FILTER),
    request("buildings", "1", ("1", "street", "like", ["a"])),
    request("buildings", "1", (1, 5, "like", ["a"])),
    request("buildings", "1", (1, "street", "like", "a")),
    request("buildings", "1", (1, "street", "like", [["a"]])),
    request("buildings", "1", (1, "street", "like")),
    request("asset_fields", "", pivotfields=[1]),
    {"request_name": "sites", "filters": {}},
    {"request_name": "sites", "filters": [None]},
    "not json",
    [request("sites", "")],
    None,
]


def _wrap_payload(index, payload, **headers):
    """Wrap the payload as an object, a JSON string or a nested envelope, depending on ``index``."""
    variants = [payload, json.dumps(payload), {"RTW": {"PAYLOAD": json.dumps(payload)}}]
    return envelope(variants[index % 3], **headers)


_EDGE_CASE_FILES = {
    "søk + 50% (copy).json": envelope(
        REQUESTS[1], TEMA="old", SENTFROM="a b", TIMESTAMP="x"
    ),
    "_hidden.json": envelope(REQUESTS[12], REFID=5, SENDER=None, SENTFROM="~*ø"),
    "../up:[1].gz": json.dumps(json.loads(envelope(REQUESTS[12])), indent=2).replace(
        "\n", "\r\n"
    ),
    "empty.json": "",
    "cut.json": envelope(REQUESTS[0])[:-1],
    "twice.json": envelope(REQUESTS[0]) * 2,
    "bare.json": '{"RTW": {}}',
}
REQUEST_FILES = [
    *(
        (f"r{n}.json", BASE_TIME, _wrap_payload(n, r, TIMESTAMP=str(BASE_TIME)))
        for n, r in enumerate(REQUESTS)
    ),
    *((name, BASE_TIME, body) for name, body in _EDGE_CASE_FILES.items()),
]


def _at(minutes):
    return (BASE_TIME + timedelta(minutes=minutes)).isoformat(" ", "milliseconds")


def _xml_envelope(**children):
    return "<RTW>" + "".join(f"<{k}>{v}</{k}>" for k, v in children.items()) + "</RTW>"


def _url_encoded_envelope(payload, **headers):
    children = {**headers, "PAYLOAD": json.dumps(payload, ensure_ascii=False)}
    return _xml_envelope(**{name: quote_plus(text) for name, text in children.items()})


_JSON_LINES = [
    *(
        _wrap_payload(n, r, TOPIC="queryrequest")
        for n, r in enumerate(REQUESTS + REQUESTS[7:9])
    ),
    *(
        envelope(
            {"n": n},
            TOPIC=topic,
            TIMESTAMP=_at(_random.choice(range(0, 600, 30))),
            REFID=_random.choice(["unset", "unset", "r1", None]),
            SENDER=_random.choice(["a", "a", "b", "A", None]),
            MOTTAKER=_random.choice(["a", "a", "b", "c", " "]),
        )
        for n, topic in enumerate(["queryrequest", "queryresult"] * 30)
    ),
    *(
        envelope(
            {
                "asset_id": asset_id,
                "service_state": state,
                "size": " 6 kg ",
                "other": 1,
            },
            TEMA="inspection",
            TIMESTAMP=sent_at,
            SENTFROM="van",
            RECEIVER="far",
        )
        for asset_id in [100, "101", "0102", 105, 111, 999, None]
        for state, sent_at in [
            ("B@@@@Service", _at(30)),
            (" @@@@x@@@@y ", _at(30)),
            ("A", _at(0)),
            (None, _at(0.001)),
            ("C", "2024-02-30 10:00:00"),
        ]
    ),
    envelope(
        {"": 1, " ": 2, "none": None, "deep": {"b": [1, {"c": "ø🔥"}], "a": True}},
        TOPIC="",
    ),
    envelope(
        {"text": "two\nlines <&> \r", "list": [1, 1, None], "none": []}, TOPIC="../up"
    ),
    envelope({"grid": [[1]]}, TOPIC="t" * 300),
    envelope({"bell": "\x07"}, TOPIC="a=b: 100%"),
    envelope({"2nd": 1}, TOPIC=7),
    envelope({"område": {}, "a.b-c": False}, TOPIC=None, TEMA="old"),
    envelope('{"a": "1"} trailing', TOPIC="note"),
    envelope("[1]", TOPIC="note"),
    envelope("", TOPIC="inspection"),
    '\t {"other": 1, "RTW": {"TOPIC": "inspe\\u0063tion", "PAYLOAD": " {} "}}\r\n',
    '{"RTW": {}}',
    '{"RTW": "text"}',
    '{"rtw": {"TOPIC": "note"}}',
    '[{"RTW": {"TOPIC": "note"}}]',
    '{"RTW": {"TOPIC": "note"}} {"RTW": {}}',
    '{"RTW": {"TOPIC": "note", "PAYLOAD": {"a": 1}}',
    "{'RTW': {'TOPIC': 'note'}}",
]
_XML_LINES = [
    _xml_envelope(
        TIMESTAMP=_at(60),
        TEMA=" a &amp; b ",
        PAYLOAD="<z>007</z><z> -1.50 </z><e/><t>true</t>",
    ),
    _xml_envelope(
        TOPIC="", TEMA="old", PAYLOAD='x<n k="v">a<m>&#248;</m>b</n><![CDATA[<y>]]>'
    ),
    _xml_envelope(TOPIC="queryrequest", REFID="12", PAYLOAD="plain text"),
    _xml_envelope(SENDER="no topic", TIMESTAMP="2024-03-31 02:15:00"),
    '<?xml version="1.0" encoding="ISO-8859-1"?>\n<RTW>\n <TOPIC>ø</TOPIC>\n</RTW>',
    "<RTW/>",
    "<RTW><TOPIC>note</TOPIC>",
    "<RTW><TOPIC>a & b</TOPIC></RTW>",
    "<rtw><TOPIC>note</TOPIC></rtw>",
    "<RTW></RTW><RTW></RTW>",
]
_ENCODED_LINES = [
    _url_encoded_envelope(
        {"blÃ¥": " Ã¦Ã&#152; Ã˜ ø+ ", " ": 1, "n": [1, 2]},
        TEMA="a b",
        TIMESTAMP=_at(61),
    ),
    _url_encoded_envelope({"mark": "\ufffd"}, TOPIC="note"),
    _url_encoded_envelope([1], TOPIC="note"),
    _url_encoded_envelope({"a": 1}),
    *(
        _xml_envelope(TOPIC="note", PAYLOAD="%7B%7D", EXTRA=escape)
        for escape in ["%", "%G1", "%+1", "%C3", "%41"]
    ),
]
_LINES = [
    *(("json", body) for body in _JSON_LINES),
    *(("xml", body) for body in _XML_LINES),
    *(("xml_url", body) for body in _ENCODED_LINES),
    *(
        (fmt, body)
        for fmt in ("json", "xml", "csv")
        for body in (None, " ok ", "{}", "busy")
    ),
    ("json", " busy\n"),
    ("json", _XML_LINES[0]),
    ("xml", _JSON_LINES[0]),
]
_random.shuffle(_LINES)
MESSAGES = [
    (n, BASE_TIME + timedelta(minutes=n), *line) for n, line in enumerate(_LINES)
]

_LOG_TEXTS = [
    "POST started",
    "POST started",
    "POST started ",
    "HTTP RESPONSE 200 OK",
    "HTTP RESPONSE 2",
    "HTTP RESPONSE 503 Busy",
    "Error: <reset>\nat Ã† & Ã&#133; ø",
    '{"Rtw":1}',
    "",
    None,
]
_LISTENER_TEXTS = [
    envelope(json.dumps({"text": " blÃ¥ Ã˜ ", "n": 2, " ": 1}), TEMA="note"),
    envelope({"none": None, "list": [1]}),
    envelope("no object", TOPIC="note"),
]
LOG = [
    (
        n,
        _random.choice([1, 1, 1, 2, 3]),
        _random.randrange(6),
        _random.choice([1, 1, 4]),
        BASE_TIME
        + timedelta(
            minutes=10 * _random.randrange(12), microseconds=_random.randrange(2)
        ),
        _random.choice(_LOG_TEXTS),
    )
    for n in range(150)
]
LOG += [
    (200 + n, 2, 0, 4, BASE_TIME, text) for n, text in enumerate(_LISTENER_TEXTS * 3)
]
LOG += LOG[::7]


def entry(entry_id, entry_date, hours, **extra_fields):
    return {"id": entry_id, "date": entry_date, "hours": hours, **extra_fields}


def page(page_id, month, fetched_on, *entries, body=None):
    month_start = date.fromisoformat(f"{month}-01")
    fetched_at = datetime.fromisoformat(fetched_on)
    return (
        page_id,
        month_start,
        fetched_at,
        json.dumps({"values": entries}) if body is None else body,
    )


PAGES = [
    page(1, "2023-09", "2023-10-01", entry(1, "2023-09-30", 7.5, project={"id": 5})),
    page(2, "2023-09", "2023-11-01"),
    page(
        3,
        "2024-02",
        "2024-01-14",
        entry(2, "2024-02-29", -1.75),
        entry(2, "2024-02-01", 2),
        entry(3, "2024-03-01", 1),
        entry(4, "2024-02-02", 0, employee={"id": 8}),
    ),
    page(
        4,
        "2024-02",
        "2024-03-01",
        entry(2, "2024-02-01", 2.0, version=2),
        5,
        None,
        [1],
        "text",
        json.dumps(entry(66, "2024-02-01", 1)),
        entry("6", "2024-02-01", 1),
        entry(7.0, "2024-02-01", 1),
        entry(2**63, "2024-02-01", 1),
        entry(8, "2024-02-30", 1),
        entry(9, "2024-02-03", "1"),
        entry(10, 20240203, None),
        entry(
            11, "2024-02-03", 1, project=5, employee={"id": "8"}, activity=[{"id": 1}]
        ),
        entry(
            12,
            "2024-02-03",
            3.99,
            project={"id": 1.5},
            employee={"id": 8},
            activity={"id": 2},
        ),
    ),
    page(5, "2024-02", "2024-03-01", entry(11, "2024-02-04", 4, project={"id": 5})),
    page(6, "2024-02", "2024-03-31 02:30", entry(1, "2024-02-05", 8)),
    page(7, "2024-02", "2024-03-31 02:30", body='{"values": [{"id": 13}'),
    page(8, "2024-03", "2024-04-01", body='{"values": {"id": 1}}'),
    page(9, "2024-03", "2024-04-02", body='{"values": []} trailing'),
    (10, date(2024, 3, 15), datetime(2024, 4, 2), None),
    (
        11,
        date(2024, 1, 20),
        datetime(2024, 2, 1),
        json.dumps({"values": [entry(2, "2024-01-02", 1)]}),
    ),
    page(12, "2024-01", "2024-02-02", entry(2, "2024-01-02", 1, activity={"id": 3})),
]
PAGES += [PAGES[2], PAGES[6]]

TABLES = {
    "site": SITES,
    "building": BUILDINGS,
    "asset": ASSETS,
    "asset_type": ASSET_TYPES,
    "field_def": FIELDS,
    "field_value": VALUES,
    "code_list": CODES,
    "person": PERSONS,
    "hub_message": MESSAGES,
    "request_file": REQUEST_FILES,
    "hub_log": LOG,
    "timesheet_page": PAGES,
}
