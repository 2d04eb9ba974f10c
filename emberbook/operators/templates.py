"""Boolean templates such as ``1 | (2 & 3)``, which combine numbered filters.

``&`` binds tighter than ``|``. There is no negation, so a filter that is null for a row can
be treated as false.
"""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    btrim,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from emberbook.functions.columns import let
from emberbook.functions.text import full_match

# Spark analyses nested conditions recursively, so a few hundred levels would overflow the stack.
MAX_NESTING_DEPTH = 16

_TERM = r"[ (]*+[0-9]++[ )]*+"
_TERMS = rf"{_TERM}(?:[&|]{_TERM})*+"
_TERM_TYPE = "struct<id: bigint, level: int>"


def is_well_formed(template: Column) -> Column:
    """Check that ids and operators alternate and parentheses are balanced."""
    parens = regexp_extract_all(template, lit("[()]"), 0)
    depth = aggregate(
        parens,
        lit(0),
        lambda acc, paren: when(paren == "(", acc + 1).when(acc > 0, acc - 1),
    )
    return full_match(template, _TERMS) & depth.eqNullSafe(0)


def extract_template_ids(template: Column) -> Column:
    """Extract a template's filter ids as whole integer tokens, so ``10`` does not match id 1."""
    tokens = regexp_extract_all(template, lit("[0-9]+"), 0)
    return transform(tokens, lambda token: token.try_cast("bigint"))


def parse_template_terms(template: Column) -> Column:
    """Parse a template into a flat array of each ``id`` and its preceding operator's ``level``.

    The level is twice the operator's nesting depth, plus one for ``&``, so a lower level means
    lower precedence.
    """

    def count_char(text: Column, character: str) -> Column:
        return length(text) - length(replace(text, lit(character)))

    def make_state(depth: Column, terms: Column) -> Column:
        return struct(depth.alias("depth"), terms.alias("terms"))

    def append_term(acc: Column, token: Column) -> Column:
        level = 2 * acc["depth"] + count_char(token, "&")
        term = struct(btrim(token, lit("&|() ")).try_cast("bigint"), level).cast(
            _TERM_TYPE
        )
        depth = acc["depth"] + count_char(token, "(") - count_char(token, ")")
        return make_state(depth, array_append(acc["terms"], term))

    tokens = regexp_extract_all(template, lit(f"[&|]?+{_TERM}"), 0)
    initial_state = make_state(lit(0), array().cast(f"array<{_TERM_TYPE}>"))
    return aggregate(tokens, initial_state, append_term)["terms"]


def evaluate_terms(terms: Column, predicate: Callable[[Column], Column]) -> Column:
    """Evaluate the output of ``parse_template_terms`` from left to right, at any nesting depth.

    An empty array evaluates to true. The state holds the last evaluated term's value and the
    minimum level skipped since. The next term is evaluated only if its operator's level is at
    most that minimum and the value doesn't short-circuit the operator.
    """

    def make_state(value: Column, min_level: Column) -> Column:
        return struct(value.alias("value"), min_level.alias("lowest"))

    def apply_term(acc: Column, term: Column) -> Column:
        value = acc["value"]
        min_level = acc["lowest"]
        level = term["level"]
        should_evaluate = (level <= min_level) & ((level % 2 == 1) == value)
        skipped_state = make_state(value, least(min_level, level))
        return when(
            should_evaluate, make_state(predicate(term["id"]), max_level)
        ).otherwise(skipped_state)

    max_level = lit(2**31 - 1)
    return aggregate(terms, make_state(size(terms) == 0, max_level), apply_term)[
        "value"
    ]


def parse_template_ids(template: str) -> set[int]:
    """Return the filter ids in a template string. See ``extract_template_ids`` for columns."""
    return set(map(int, re.findall("[0-9]+", template)))


def compile_template(template: str, conditions: Mapping[int, Column]) -> Column:
    """Compile a template into a single boolean column.

    Levels up to ``MAX_NESTING_DEPTH`` become native ``AND`` and ``OR`` expressions, which Catalyst
    can push down. Deeper subexpressions fall back to ``evaluate_terms``.
    """
    depths = [0, *accumulate(1 if c == "(" else -1 for c in template if c in "()")]
    if not re.fullmatch(_TERMS, template) or min(depths) < 0 or depths[-1]:
        raise ValueError(f"Malformed template: {template!r}")

    def compile_term(text: str, depth: int) -> Column:
        if text.isdigit():
            return conditions[int(text)]
        if depth < MAX_NESTING_DEPTH:
            clauses = (
                _split_top_level(clause, "&")
                for clause in _split_top_level(text[1:-1], "|")
            )
            compiled_clauses = (
                [compile_term(operand, depth + 1) for operand in clause]
                for clause in clauses
            )
            return any_of(
                [_reduce_balanced(operator.and_, clause) for clause in compiled_clauses]
            )
        true_ids = array(
            *(
                when(conditions[filter_id], filter_id)
                for filter_id in sorted(parse_template_ids(text))
            )
        )
        terms = parse_template_terms(lit(text))
        return let(
            true_ids,
            lambda ids: evaluate_terms(
                terms, lambda filter_id: array_position(ids, filter_id) > 0
            ),
        )

    return compile_term(f"({template})", 0)


def any_of(conditions: Sequence[Column]) -> Column:
    return _reduce_balanced(operator.or_, conditions)


def _split_top_level(text: str, separator: str) -> list[str]:
    """Split on separators that are not inside parentheses."""
    depths = accumulate((c == "(") - (c == ")") for c in text)
    split_indices = [
        i for i, depth in enumerate(depths) if not depth and text[i] == separator
    ]
    return [
        text[start + 1 : end].strip()
        for start, end in pairwise([-1, *split_indices, len(text)])
    ]


def _reduce_balanced(
    op: Callable[[Column, Column], Column], terms: Sequence[Column]
) -> Column:
    """Reduce terms as a balanced tree, since a long chain would overflow the analyzer's stack."""
    mid = len(terms) // 2
    return (
        op(_reduce_balanced(op, terms[:mid]), _reduce_balanced(op, terms[mid:]))
        if mid
        else terms[0]
    )
