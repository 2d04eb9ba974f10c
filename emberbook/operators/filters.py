"""Search filters, referenced by id, whose string values are cast to the field's type for comparison."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from emberbook.functions.columns import quoted
from emberbook.functions.dates import DATE_PATTERN, TIME_PATTERN
from emberbook.functions.text import (
    INTEGER_PATTERN,
    normalise_for_search,
    full_match,
    render,
)
from emberbook.operators import templates

# Minimum number of values for each filter type. Only ``in`` uses additional values.
REQUIRED_VALUE_COUNTS = {"equal": 1, "=": 1, "like": 1, "in": 1, "between": 2}


@dataclass(frozen=True)
class Filter:
    """A condition on a single field.

    ``equal`` (or ``=``) uses the first value, ``in`` all values, and ``between`` the first two as
    inclusive bounds. ``like`` matches the first value as a substring, with ``%`` and ``_`` as
    wildcards. Text comparisons ignore case and trailing padding. Null never matches.
    """

    id: int
    field: str
    type: str
    values: Sequence[str]


@dataclass(frozen=True)
class TypeFamily:
    """Validation and casting rules for filter values on a family of column types."""

    name: str
    sql_type: str
    pattern: str | None = None

    def comparable(self, value: Column) -> Column:
        """Normalise or cast a column value or validated filter value for comparison."""
        converted = (
            normalise_for_search(value)
            if self is TEXT
            else value.try_cast(self.sql_type)
        )
        if self is not INTEGER:
            return converted
        # Integer columns have at most 19 digits, so values that overflow can be clamped to 20 digits.
        clamped = concat(regexp_extract(value, "^-?", 0), lit("9" * 20)).cast(
            self.sql_type
        )
        return coalesce(converted, clamped)

    def fits(self, value: Column) -> Column:
        if self is TEXT:
            return value.isNotNull()
        return self.comparable(value).isNotNull() & full_match(value, self.pattern)

    def check(self, value: str) -> None:
        if self is not TEXT and not re.fullmatch(self.pattern, value):
            raise ValueError(f"{value!r} is not a valid {self.name} value")
        if self is TIME:
            datetime.fromisoformat(value)


TEXT = TypeFamily("text", "string")
INTEGER = TypeFamily("integer", "decimal(38,0)", INTEGER_PATTERN)
DECIMAL = TypeFamily("decimal", "double", r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TIME = TypeFamily("time", "timestamp_ntz", f"{DATE_PATTERN}( {TIME_PATTERN})?")
TYPE_FAMILIES = (TEXT, INTEGER, DECIMAL, TIME)


@dataclass(frozen=True)
class Field:
    """The column name and data type of a searchable field."""

    column: str
    data_type: DataType

    @property
    def domain(self) -> TypeFamily:
        if isinstance(self.data_type, IntegralType):
            return INTEGER
        if isinstance(self.data_type, FractionalType):
            return DECIMAL
        if isinstance(self.data_type, DateType | TimestampType | TimestampNTZType):
            return TIME
        return TEXT

    def cell(self) -> Column:
        """Return the column for equality and range predicates.

        Only text is normalised, so predicate pushdown still applies to the other types.
        """
        column = col(quoted(self.column))
        return (
            normalise_for_search(column.cast("string"))
            if self.domain is TEXT
            else column
        )

    def text(self) -> Column:
        """Return the column as lowercase text for ``like`` matching."""
        column = self.cell()
        if self.domain is TEXT:
            return column
        return when(column.isNotNull(), lower(render(column, self.data_type)))


def fields_from_schema(schema: StructType) -> dict[str, Field]:
    return {column.name: Field(column.name, column.dataType) for column in schema}


def matches_like(text: Column, value: Column) -> Column:
    """Check whether lowercase ``text`` contains ``value``, with only ``%`` and ``_`` as wildcards.

    SQL ``LIKE`` backtracks on every ``%``, so one request with a dozen of them could block a
    service for days. Atomic groups prevent this by committing each segment to its first match.
    """
    value = lower(value)
    escaped = regexp_replace(value, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    pattern = regexp_replace(translate(escaped, "_", "."), "%+", ")(?>.*?")
    is_match = rlike(text, concat(lit(r"(?s)\A(?>.*?"), pattern, lit(")")))
    return when(value.rlike("[%_]"), is_match).otherwise(text.contains(value))


def build_filter_predicate(spec: Filter, field: Field) -> Column:
    """Build the predicate for one filter. Its values are only used as literals, never as SQL."""
    if spec.type not in REQUIRED_VALUE_COUNTS:
        raise ValueError(f"Unknown filter type: {spec.type!r}")
    values = (
        spec.values
        if spec.type == "in"
        else spec.values[: REQUIRED_VALUE_COUNTS[spec.type]]
    )
    if len(values) < REQUIRED_VALUE_COUNTS[spec.type] or None in values:
        raise ValueError(f"Filter {spec.id} lacks a value")
    if spec.type == "like":
        return matches_like(field.text(), lit(str(values[0])))

    type_family, operands = field.domain, []
    for value in map(str, values):
        type_family.check(value)
        operands.append(type_family.comparable(lit(value)))
    column = field.cell()
    return (
        column.between(*operands) if spec.type == "between" else column.isin(operands)
    )


def build_search_predicate(
    filters: Sequence[Filter], template: str, fields: Mapping[str, Field]
) -> Column:
    """Build the predicate for a whole search. A blank template with no filters matches all rows."""
    if not filters and not template.strip():
        return lit(True)
    filters_by_id = {spec.id: spec for spec in filters}
    if len(filters_by_id) < len(filters):
        raise ValueError("Two filters share an id")

    predicates = {}
    for filter_id in templates.parse_template_ids(template):
        if filter_id not in filters_by_id:
            raise ValueError(
                f"The template uses filter {filter_id}, which is not listed"
            )
        if filters_by_id[filter_id].field not in fields:
            raise ValueError(f"Unknown field: {filters_by_id[filter_id].field!r}")
        predicates[filter_id] = build_filter_predicate(
            filters_by_id[filter_id], fields[filters_by_id[filter_id].field]
        )
    return templates.compile_template(template, predicates)


def search(df: DataFrame, filters: Sequence[Filter], template: str) -> DataFrame:
    """Return the rows for which the template is true. Raise ``ValueError`` if the search is invalid."""
    return df.where(
        build_search_predicate(filters, template, fields_from_schema(df.schema))
    )
