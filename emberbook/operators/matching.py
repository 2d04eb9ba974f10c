"""Match any number of searches against a table using a single scan and equi-joins.

Searches remain DataFrame rows and are never collected or compiled into a query plan. Each search
selects *leading* filters, at least one of which must match for its template to be true. It is
added to an inverted index under keys that every row matching such a filter also produces:

* ``equal`` and ``in`` are indexed by their values,
* ``like`` by an n-gram of its literal text,
* ``between`` by the aligned blocks of values that its range overlaps.

A row is joined only to searches that share a key with it, and those are then fully evaluated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    rpad,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unix_date,
    when,
    xxhash64,
)

from emberbook.functions.columns import (
    collection_literal,
    let,
    with_column_evaluated_once,
)
from emberbook.operators import templates
from emberbook.operators.filters import (
    DECIMAL,
    TYPE_FAMILIES,
    TEXT,
    TIME,
    TypeFamily,
    Field,
    matches_like,
)
from emberbook.workspace import Materializer, materialize

EQUAL = "equal"
LIKE = "like"
BETWEEN = "between"
ALL_ROWS = "all"
# Maximum length of a ``like`` n-gram key, and how many of its characters prefilter the scan.
STRETCH_LENGTH, SCREENED_LENGTH = 16, 3
# Block sizes are powers of this base, so a range overlaps at most BLOCK_BASE + 1 blocks.
BLOCK_BASE = 16
# Positions are clamped to this bound so that block indices fit in 64 bits.
_POSITION_BOUND = 4e18


@dataclass(frozen=True)
class SearchIndex:
    """Prepared searches, with the referenced ``fields`` and key ``shapes`` for each query.

    A shape combines a field, a filter kind, and an n-gram length or block size. There are at most
    a few dozen per field, regardless of the number of searches.
    """

    searches: DataFrame
    fields: Mapping[str, Mapping[str, Field]]
    shapes: Mapping[str, Sequence[Row]]

    @classmethod
    def of(
        cls,
        searches: DataFrame,
        fields: Mapping[str, Mapping[str, Field]],
        materializer: Materializer = materialize,
    ) -> SearchIndex:
        """Index valid rows of ``query_name``, ``search_id``, ``template`` and ``filters``."""
        searches = searches.select("query_name", "search_id", "template", "filters")
        filters_by_field = searches.select("query_name", inline("filters")).groupBy(
            "query_name", "field"
        )
        used_fields = defaultdict(dict)
        field_stats = defaultdict(dict)
        shapes = defaultdict(list)
        for query, name, cardinality in filters_by_field.agg(
            approx_count_distinct("values")
        ).collect():
            used_fields[query][name] = fields[query][name]
            field_stats[query][name] = {
                "domain": fields[query][name].domain.name,
                "variety": cardinality,
            }

        stats_type = "map<string, map<string, struct<domain: string, variety: bigint>>>"
        query_stats = collection_literal(field_stats, stats_type)[col("query_name")]
        prepared = searches.distinct().withColumn("_traits", query_stats)
        for name, column in _search_index_columns().items():
            prepared = with_column_evaluated_once(prepared, name, column)
        prepared = materializer(prepared.drop("template", "filters", "_traits"))
        entries = prepared.select("query_name", inline("_entries"))
        by_shape = entries.groupBy("query_name", "shape", "field", "kind", "size")
        for shape in by_shape.agg(*_key_bounds()).collect():
            shapes[shape.query_name].append(shape)
        return cls(prepared, used_fields, shapes)

    def match(self, query_name: str, df: DataFrame) -> DataFrame:
        """Return each row once per matching search of the query, with that ``search_id``."""
        fields = self.fields[query_name]
        shapes = sorted(self.shapes[query_name])
        if not shapes:
            return df.withColumn("search_id", lit("")).limit(0)
        searches = self.searches.where(col("query_name") == query_name)
        entries = searches.select("search_id", explode("_entries").alias("_entry"))
        prefilters, keys = zip(
            *(
                _row_prefilter_and_keys(shape, fields.get(shape.field))
                for shape in shapes
            )
        )
        shape_ids = collection_literal(
            [shape.shape for shape in shapes], "array<bigint>"
        )
        candidates = (
            df.where(templates.any_of(prefilters))
            .select("*", posexplode(array(*keys)).alias("_shape", "_key"))
            .withColumn("_shape", shape_ids[col("_shape")])
            .withColumn("_key", explode("_key"))
            .join(entries, expr("_shape = _entry.shape AND _key = _entry.key"))
        )
        if not all(shape.conclusive for shape in shapes):
            details = searches.select("search_id", "_tests", "_terms", "_leading")
            candidates = candidates.join(details, "search_id").where(_is_match(fields))
        return candidates.drop(
            "_shape", "_key", "_entry", "_tests", "_terms", "_leading"
        )


def _row_prefilter_and_keys(shape: Row, field: Field | None) -> tuple[Column, Column]:
    """Return a coarse predicate that Spark can push down, and a row's join keys for one shape."""
    if shape.kind == ALL_ROWS or (shape.kind, shape.size) == (LIKE, 0):
        return lit(True), lit([""])
    if shape.kind == LIKE:
        char_classes = [
            "".join(rf"\x{{{ord(c):x}}}" for c in sorted(chars))
            for chars in shape.letters
        ]
        prefix = "".join(f"[{char_class}]" for char_class in char_classes if char_class)
        pattern = rf"(?s)(?=({prefix}.{{{max(0, shape.size - SCREENED_LENGTH)}}}))"
        ngrams = regexp_extract_all(field.text(), lit(pattern))
        return field.text().rlike(prefix), array_distinct(ngrams)

    cell, domain = field.cell(), field.domain
    low, high = (domain.comparable(lit(bound)) for bound in (shape.low, shape.high))
    value = cell.cast(domain.sql_type)
    if shape.kind == EQUAL:
        return cell.between(low, high), array(_equality_key(value, domain))
    block = _block_index(_range_position(value, domain), lit(shape.size))
    return cell.between(low, high), array(block.cast("string"))


def _is_match(fields: Mapping[str, Field]) -> Column:
    """Check that the template is true and the row was joined on its first matching leading filter.

    A row shares at most one key with each filter, so the second condition deduplicates matches.
    """
    entry = col("_entry")

    def evaluate_filter(compiled_filter: Column, index: Column) -> Column:
        implied_by_key = entry["proves"] & (index == entry["place"])
        return coalesce(
            implied_by_key | _matches_filter(compiled_filter, fields), lit(False)
        )

    def evaluate_search(filter_results: Column) -> Column:
        first_match = get(F.filter("_leading", lambda index: filter_results[index]), 0)
        return (first_match == entry["place"]) & templates.evaluate_terms(
            col("_terms"), lambda i: filter_results[i]
        )

    return entry["conclusive"] | let(
        transform("_tests", evaluate_filter), evaluate_search
    )


def _matches_filter(compiled_filter: Column, fields: Mapping[str, Field]) -> Column:
    """Evaluate a filter stored in a column, mirroring ``filters.build_filter_predicate``."""

    def select_field_value(columns: Mapping[str, Column]) -> Column:
        return coalesce(
            *(
                when(compiled_filter["field"] == name, column)
                for name, column in columns.items()
            )
        )

    def compare(domain: TypeFamily) -> Column:
        cell = select_field_value(
            {name: f.cell() for name, f in fields.items() if f.domain is domain}
        )
        operands = compiled_filter["operands"][domain.name]
        in_list = array_contains(operands, cell.cast(domain.sql_type))
        in_range = cell.between(operands[0], operands[1])
        return when(compiled_filter["kind"] == BETWEEN, in_range).otherwise(in_list)

    text = select_field_value({name: field.text() for name, field in fields.items()})
    result = when(
        compiled_filter["kind"] == LIKE,
        matches_like(text, compiled_filter["operands"][0]["written"]),
    )
    for domain in TYPE_FAMILIES:
        if any(field.domain is domain for field in fields.values()):
            result = result.when(
                compiled_filter["domain"] == domain.name, compare(domain)
            )
    return result


@cache
def _search_index_columns() -> dict[str, Column]:
    """Return the columns to add to each search, in order. They reference filters by array index."""

    def resolve_filter_index(term: Column) -> Column:
        index = array_position(col("filters")["id"], term["id"]) - 1
        return term.withField("id", index.cast("int"))

    def build_filter_entries(index: Column, rank: Column) -> Column:
        is_sufficient = (rank == 0) & templates.evaluate_terms(
            col("_terms"), lambda i: i == index
        )
        return let(is_sufficient, lambda sufficient: _entries(index, sufficient))

    entries = flatten(transform("_leading", build_filter_entries))
    match_all_entry = _entry(
        "", ALL_ROWS, 0, key="", bounds=None, place=-1, proves=True, conclusive=True
    )
    return {
        "_tests": transform("filters", _compile_filter),
        "_terms": transform(
            templates.parse_template_terms(col("template")), resolve_filter_index
        ),
        "_leading": _leading_filter_indices(),
        "_entries": when(F.size("_tests") > 0, entries).otherwise(
            array(match_all_entry)
        ),
    }


def _compile_filter(spec: Column) -> Column:
    """Convert a filter's values to typed operands once, and add a selectivity estimate."""
    field_stats = col("_traits")[spec["field"]]
    kind = when(spec["type"].isin(LIKE, BETWEEN), spec["type"]).otherwise(EQUAL)

    def build_operand(value: Column) -> Column:
        typed_values = (
            when(field_stats["domain"] == domain.name, domain.comparable(value)).alias(
                domain.name
            )
            for domain in TYPE_FAMILIES
        )
        return struct(*typed_values, value.alias("written"))

    def normalise_value(value: Column) -> Column:
        return let(
            build_operand(value),
            lambda operand: _convert_operand(operand, _equality_key),
        )

    # Deduplicate after normalising, so that equal values in different formats are indexed once.
    distinct_values = array_distinct(transform(spec["values"], normalise_value))
    values = when(kind == EQUAL, distinct_values).otherwise(spec["values"])
    # The higher a field's cardinality across searches, the fewer searches share each of its keys.
    has_key = (kind != LIKE) | spec["values"][0].rlike("[^%_]")
    selectivity = struct(
        has_key,
        field_stats["variety"],
        kind == EQUAL,
        field_stats["domain"] != TEXT.name,
    )
    return struct(
        spec["field"].alias("field"),
        kind.alias("kind"),
        field_stats["domain"].alias("domain"),
        transform(values, build_operand).alias("operands"),
        selectivity.alias("selective"),
    )


def _leading_filter_indices() -> Column:
    """Return the indices of the leading filters.

    Greedily assumes filters are true, least selective first, as long as the template stays
    false. The remaining filters are the leading ones.
    """

    def try_assume_true(acc: Column, candidate: Column) -> Column:
        def is_assumed(index: Column) -> Column:
            return (index == candidate["place"]) | array_contains(acc, index)

        satisfies_template = templates.evaluate_terms(col("_terms"), is_assumed)
        return when(satisfies_template, acc).otherwise(
            array_append(acc, candidate["place"])
        )

    candidates = transform(
        "_tests", lambda f, i: struct(f["selective"], i.alias("place"))
    )
    assumed_true = aggregate(
        sort_array(candidates), array().cast("array<int>"), try_assume_true
    )
    return array_except(candidates["place"], assumed_true)


def _entries(filter_index: Column, is_sufficient: Column) -> Column:
    """Build the index entries for a leading filter.

    ``is_sufficient`` means it is the first leading filter and satisfies the template on its own.
    An entry has ``proves`` set if every row with its key matches the filter. If both hold, the
    entry is ``conclusive`` and needs no further evaluation.
    """
    compiled_filter = col("_tests")[filter_index]
    operands = compiled_filter["operands"]
    kind = compiled_filter["kind"]
    like_pattern = lower(operands[0]["written"])

    def build_entry(
        size: Column | int, key: Column, bounds: Column, implies_match: Column
    ) -> Column:
        match_info = {
            "place": filter_index,
            "proves": implies_match,
            "conclusive": implies_match & is_sufficient,
        }
        return _entry(
            compiled_filter["field"], kind, size, key=key, bounds=bounds, **match_info
        )

    def build_equality_entry(operand: Column) -> Column:
        return build_entry(0, operand["written"], array(operand), lit(True))

    def build_ngram_entry(text: Column) -> Column:
        return build_entry(
            length(text), text, operands, (text == like_pattern) & (text != "")
        )

    def build_range_entries(endpoints: Column) -> Column:
        width = greatest(endpoints[1] - endpoints[0], lit(1.0))
        size = floor(log(float(BLOCK_BASE), width)).cast("int")
        block_indices = sequence(
            _block_index(endpoints[0], size), _block_index(array_max(endpoints), size)
        )
        return transform(
            block_indices,
            lambda i: build_entry(size, i.cast("string"), operands, lit(False)),
        )

    literals = split(like_pattern, "[%_]")
    longest_literal = array_max(
        transform(literals, lambda s: struct(length(s), s.alias("text")))
    )
    ngram = right(longest_literal["text"], lit(STRETCH_LENGTH))
    positions = transform(
        operands, lambda operand: _convert_operand(operand, _range_position)
    )
    return (
        when(kind == LIKE, array(let(ngram, build_ngram_entry)))
        .when(kind == BETWEEN, let(positions, build_range_entries))
        .otherwise(transform(operands, build_equality_entry))
    )


def _entry(
    field: Column | str, kind: Column | str, size: Column | int, **more: object
) -> Column:
    shape = {"field": field, "kind": kind, "size": size}
    struct_fields = {"shape": xxhash64(*map(lit, shape.values())), **shape, **more}
    return struct(*(lit(value).alias(name) for name, value in struct_fields.items()))


@cache
def _key_bounds() -> list[Column]:
    """Return aggregates summarising a shape's keys: min and max values, or prefix characters."""
    prefix_chars = (
        when((col("kind") == LIKE) & (col("size") >= n), substring("key", n, 1))
        for n in range(1, SCREENED_LENGTH + 1)
    )
    return [
        F.min(array_min("bounds"))["written"].alias("low"),
        F.max(array_max("bounds"))["written"].alias("high"),
        array(*map(collect_set, prefix_chars)).alias("letters"),
        bool_and("conclusive").alias("conclusive"),
    ]


def _convert_operand(
    operand: Column, convert: Callable[[Column, TypeFamily], Column]
) -> Column:
    """Apply ``convert`` to the operand's only non-null typed value."""
    return coalesce(
        *(convert(operand[domain.name], domain) for domain in TYPE_FAMILIES)
    )


def _equality_key(value: Column, domain: TypeFamily) -> Column:
    """Return a string key shared only by equal values. Adding zero normalises -0.0 to 0.0."""
    return (value + 0.0 if domain is DECIMAL else value).cast("string")


def _range_position(value: Column, domain: TypeFamily) -> Column:
    """Map values to monotonically non-decreasing numbers. Strings use their first six bytes."""
    if domain is TEXT:
        value = conv(rpad(F.hex(left(value, lit(6))), 12, "0"), 16, 10)
    elif domain is TIME:
        value = unix_date(value.cast("date"))
    position = value.cast("double")
    return (
        when(position > _POSITION_BOUND, _POSITION_BOUND)
        .when(position < -_POSITION_BOUND, -_POSITION_BOUND)
        .otherwise(position)
    )


def _block_index(position: Column, size: Column) -> Column:
    return floor(position / F.pow(lit(BLOCK_BASE), size))
