"""Fold arbitrarily nested documents with a single, non-recursive built-in expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    flatten,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

LEAVES_TYPE = "array<struct<leaf_path: string, leaf_kind: string, leaf_text: string>>"


def node(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def step(is_opening: Column, bracket: Column, key: Column, leaves: Column) -> Column:
    """Build a fold step from one bracket and the ``node`` of each leaf directly after it.

    ``is_opening`` distinguishes opening from closing brackets, and is null for leaves before the
    first bracket. Paired steps must share a ``bracket``; the opening step sets the node's ``key``.
    """
    return struct(
        is_opening.alias("opens"),
        bracket.alias("bracket"),
        key.alias("key"),
        leaves.alias("leaves"),
    )


def fold(
    steps: Column, value_type: str, branch_fn: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``steps`` into the top-level nodes, or return null if the brackets are unbalanced.

    At each closing bracket, ``branch_fn(children, bracket)`` computes the value of that subtree.
    """

    def make_state(stack: Column, nodes: Column) -> Column:
        return struct(stack.alias("stack"), nodes.alias("nodes"))

    def apply_step(acc: Column, next_step: Column) -> Column:
        stack = acc["stack"]
        nodes = acc["nodes"]
        bracket = next_step["bracket"]
        frame = struct(bracket, next_step["key"], size(nodes)).cast(frame_type)
        top = try_element_at(stack, lit(-1))
        children = F.slice(nodes, top["start"] + 1, size(nodes))
        parent = array(node(top["key"], branch_fn(children, bracket)))
        appended = concat(nodes, next_step["leaves"])
        reduced = concat(F.slice(nodes, 1, top["start"]), parent, next_step["leaves"])
        return (
            when(next_step["opens"].isNull(), make_state(stack, appended))
            .when(next_step["opens"], make_state(array_append(stack, frame), appended))
            .when(
                top["bracket"] == bracket,
                make_state(F.slice(stack, 1, size(stack) - 1), reduced),
            )
        )

    frame_type = "struct<bracket: string, key: string, start: int>"
    node_type = f"struct<key: string, value: {value_type}>"
    state_type = f"struct<stack: array<{frame_type}>, nodes: array<{node_type}>>"
    initial = struct(array(), array()).cast(state_type)
    return aggregate(
        steps,
        initial,
        apply_step,
        lambda acc: when(size(acc["stack"]) == 0, acc["nodes"]),
    )


def leaf(kind: Column, text: Column) -> Column:
    """Wrap a scalar in a single-leaf array, for folding with ``flatten_leaves``."""
    fields = (
        lit("").alias("leaf_path"),
        kind.alias("leaf_kind"),
        text.alias("leaf_text"),
    )
    return array(struct(*fields))


def flatten_leaves(children: Column) -> Column:
    """Flatten the children's leaves, prefixing each path with the child's key if it has one."""

    def prefix_paths(child: Column) -> Column:
        prefix = coalesce(concat(lit("/"), child["key"]), lit(""))
        return transform(
            child["value"],
            lambda entry: entry.withField(
                "leaf_path", concat(prefix, entry["leaf_path"])
            ),
        )

    return flatten(transform(children, prefix_paths))
