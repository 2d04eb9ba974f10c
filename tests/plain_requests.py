"""Requests checked and answered row by row in plain Python, to compare the jobs with."""

import ast
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cache

from tests.plain_messages import JsonNumber, get_header, strip

TABLE_KEYS = [
    "building_name",
    "building_ref",
    "site_name",
    "site_ref",
    "type_code",
    "type_text",
]
SEARCH_KEYS = ["building_name", "site_name", "type_code", "type_text"]
TYPE_PARSERS = {
    "int": (r"[+-]?[0-9]+", int),
    "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", float),
    "timestamp": (r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat),
    "string": (r"(?s).*", lambda text: text.rstrip(" ").lower()),
}


def render(cell):
    if isinstance(cell, datetime):
        return f"{cell:%Y-%m-%d %H:%M:%S}." + (f"{cell:%f}".rstrip("0") or "0")
    if isinstance(cell, float):
        return format(Decimal(repr(cell)), "f")
    return "" if cell is None else strip(str(cell))


def parse_template(template):
    """Python gives ``&`` and ``|`` the same precedence as templates do."""
    if re.search(r"[^0-9 ()&|]", template):
        return None
    try:
        tree = ast.parse(
            re.sub(r"\d+", lambda m: str(int(m[0])), template.strip()), mode="eval"
        )
    except SyntaxError:
        return None
    allowed = ast.Expression | ast.BinOp | ast.BitAnd | ast.BitOr | ast.Constant
    return (
        tree.body if all(isinstance(node, allowed) for node in ast.walk(tree)) else None
    )


def evaluate_template(tree, is_true):
    if isinstance(tree, ast.Constant):
        return is_true(tree.value)
    combine = all if isinstance(tree.op, ast.BitAnd) else any
    return combine(evaluate_template(side, is_true) for side in (tree.left, tree.right))


def _has_valid_structure(request):
    def is_filter(spec):
        return (
            isinstance(spec, dict)
            and type(spec.get("id")) is JsonNumber
            and spec["id"].lstrip("-").isdigit()
            and type(spec.get("field")) is type(spec.get("type")) is str
            and isinstance(spec.get("values"), list)
            and all(value is None or isinstance(value, str) for value in spec["values"])
        )

    def list_of(name, test):
        items = request.get(name)
        return items is None or (isinstance(items, list) and all(map(test, items)))

    return (
        request is not None
        and type(request.get("template")) in (str, type(None))
        and list_of("filters", is_filter)
        and list_of("pivotfields", lambda label: type(label) is str)
    )


def _parse_operands(spec, field_type):
    count = {"in": max(1, len(spec["values"])), "between": 2}.get(spec["type"], 1)
    values = spec["values"][:count]
    if len(values) < count or None in values:
        raise ValueError("too few values")
    if spec["type"] == "like":
        return values
    pattern, read = TYPE_PARSERS[field_type]
    if not all(re.fullmatch(pattern, value) for value in values):
        raise ValueError("does not fit")
    return [read(value) for value in values]


def field_types(table):
    return {
        f.name: next(kind for kind in TYPE_PARSERS if kind in str(f.type))
        for f in table.schema
    }


def get_referenced_filters(request):
    ids = set(map(int, re.findall(r"\d+", request.get("template") or "")))
    return {
        int(s["id"]): s for s in request.get("filters") or [] if int(s["id"]) in ids
    }


@cache
def plain_register(data):
    return ReferenceRegister(data)


class ReferenceRegister:
    def __init__(self, data):
        self.catalogue = data.sql("clean_fields").to_pylist()
        self.values = data.sql("linked_values").to_pylist()
        views = {
            "buildings": data.arrow("building"),
            "sites": data.sql("tenant_site_view"),
            "persons": data.sql("tenant_person_view"),
        }
        self.rows = {name: view.to_pylist() for name, view in views.items()}
        self.rows |= {
            "asset_fields": self.values,
            "installations": self._type_table_rows(),
        }
        self.fields = {name: field_types(view) for name, view in views.items()}
        tags = [
            f["tag"] + suffix
            for f in self.catalogue
            if f["tag"]
            for suffix in ["", "_tekst"][: 1 + f["is_coded"]]
        ]
        self.fields["installations"] = dict.fromkeys(TABLE_KEYS + tags, "string")
        self.fields["asset_fields"] = dict.fromkeys(
            [*SEARCH_KEYS, "label", "value_text"], "string"
        )

    def _type_table_rows(self):
        groups = defaultdict(lambda: defaultdict(list))
        coded = defaultdict(dict)
        for value in self.values:
            cells = groups[tuple(value[key] for key in TABLE_KEYS)]
            if value["value_text"] is not None:
                cells[value["tag"]].append(
                    (value["value_text"], value["code_text"] or "")
                )
        for field in sorted(
            (f for f in self.catalogue if f["tag"]), key=lambda f: f["is_coded"]
        ):
            coded[field["type_code"]][field["tag"]] = field["is_coded"]
        rows = []
        for keys, found in groups.items():
            winners = {tag: max(found[tag], default=("", "")) for tag in coded[keys[4]]}
            cells = [
                (tag, strip(value), strip(text) if coded[keys[4]][tag] else None)
                for tag, (value, text) in winners.items()
            ]
            row = {tag + "_tekst": text for tag, _, text in cells if text is not None}
            row |= {tag: cell for tag, cell, _ in cells} | dict(
                zip(TABLE_KEYS, map(strip, keys))
            )
            rows.append(row | {"": ("INST_" + keys[4], cells)})
        return rows

    def check(self, request):
        """The request's query name and status."""
        if not _has_valid_structure(request):
            return None, "unreadable"
        name = get_header(request, "request_name", "topic")
        return name, self._status(request, name)

    def _status(self, request, name):
        template = request.get("template") or ""
        filters = request.get("filters") or []
        ids = [int(spec["id"]) for spec in filters]
        used = get_referenced_filters(request).values()
        if name not in self.fields:
            return "unknown_query"
        if (filters or template.strip(" ")) and parse_template(template) is None:
            return "bad_template"
        if len(set(ids)) < len(ids):
            return "duplicate_id"
        if set(map(int, re.findall(r"\d+", template))) - set(ids):
            return "undefined_id"
        if any(spec["field"] not in self.fields[name] for spec in used):
            return "unknown_field"
        if any(
            spec["type"] not in ("equal", "=", "in", "between", "like") for spec in used
        ):
            return "unknown_type"
        try:
            for spec in used:
                _parse_operands(spec, self.fields[name][spec["field"]])
        except ValueError:
            return "bad_values"
        return "ok"

    def test_for(self, name, spec):
        """A function that tells whether a row passes the filter."""
        field_type = self.fields[name][spec["field"]]
        operands = _parse_operands(spec, field_type)
        wildcards = (
            {"%": ".*", "_": "."}.get(c, re.escape(c)) for c in str(operands[0]).lower()
        )
        pattern = re.compile("".join(wildcards), re.DOTALL)

        def passes(row):
            cell = row.get(spec["field"])
            if cell is None:
                return False
            cell = cell.rstrip(" ").lower() if field_type == "string" else cell
            if spec["type"] == "like":
                return bool(
                    pattern.search(cell if field_type == "string" else render(cell))
                )
            if spec["type"] == "between":
                return operands[0] <= cell <= operands[1]
            return cell in operands

        return passes

    def matches(self, name, request):
        tests = {
            n: self.test_for(name, spec)
            for n, spec in get_referenced_filters(request).items()
        }
        tree = parse_template(request.get("template") or "")
        return [
            row
            for row in self.rows[name]
            if not tests or evaluate_template(tree, lambda n: tests[n](row))
        ]

    def pivot(self, request):
        """The rendered keys and the cells by label of each row of a pivot result."""
        labels = {field["label"] for field in self.catalogue if strip(field["label"])}
        if request.get("pivotfields") is not None:
            labels &= set(request["pivotfields"])
        groups = defaultdict(lambda: dict.fromkeys(labels, ""))
        for value in self.matches("asset_fields", request):
            cells = groups[tuple(value[key] for key in SEARCH_KEYS)]
            if value["label"] in labels:
                cells[value["label"]] = max(
                    cells[value["label"]], value["value_text"] or ""
                )
        return [
            (
                tuple(map(strip, keys)),
                {label: strip(cell) for label, cell in cells.items()},
            )
            for keys, cells in groups.items()
        ]

    def result_rows(self, name, request):
        return (
            self.pivot(request)
            if name == "asset_fields"
            else self.matches(name, request)
        )
