"""Apply URL allowlists and blocklists to pages without joining the corpus to the lists."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from emberbook.functions.columns import collection_literal
from emberbook.llm.bloom_cascade import BloomCascade
from emberbook.llm.frames import unique_column_name, with_struct_fields
from emberbook.workspace import materialize

# Maximum list entries per cascade. At about 3 bytes each, a cascade stays within a few megabytes.
ENTRIES_PER_PASS = 2_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column | str) -> Column:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` that follows.

    The query and fragment are dropped. Both fields are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    entries_per_pass: int = ENTRIES_PER_PASS,
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (``host``, ``path`` with a leading slash, ``verdict``) matches pages on that host or its
    subdomains by path prefix. The longest match takes precedence, with ties broken by the longer
    host. If no rule matches, the page is blocked if its host or a parent domain is a ``host`` in
    ``blocked_hosts``, and allowed otherwise.

    Each page gets one lookup key per entry shape (host label count and path length). A Bloom
    cascade built against all page keys gives an exact membership test, and a second one separates
    allow entries from block entries. Pages are never shuffled, so host skew has no effect. Lists
    longer than ``entries_per_pass`` are hash-partitioned and applied in multiple passes.

    A null or malformed URL has an empty host and is allowed. Entries without a host and rules with
    an invalid path or verdict are ignored. If duplicate rules conflict, ``block`` takes precedence.
    Duplicate rows get identical results, and empty lists allow everything.
    """
    entries_df = materialize(_entries(rules, blocked_hosts))
    shapes = entries_df.groupBy("labels", "path_length").count().collect()
    num_passes = max(
        1, math.ceil(sum(shape["count"] for shape in shapes) / entries_per_pass)
    )

    df = with_struct_fields(pages, parse_host_and_path(url_column))
    lookup_keys = _keys(col("host"), col("path"), shapes)
    universe_df = df.select(explode(lookup_keys["key"]).alias("key"))
    universe_size = pages.count() * len(shapes)
    match_column = unique_column_name(df.columns, "_best")
    previous_best = []
    for pass_index in range(num_passes):
        batch_df = entries_df.where(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        entry_filter = BloomCascade.of(batch_df, universe_df, universe_size)
        allow_filter = BloomCascade.of(
            batch_df.where("NOT blocks"), batch_df, batch_df.count()
        )
        best_match = array_max(
            array(
                _best_matching_entry(lookup_keys, entry_filter, allow_filter),
                *previous_best,
            )
        )
        df = with_struct_fields(
            materialize(df) if pass_index else df,
            struct(best_match.alias(match_column)),
        )
        previous_best = [col(match_column)]

    rule = when(col(match_column)["is_rule"], col(match_column)["key"])
    verdict = when(col(match_column)["blocks"], "block").otherwise("allow")
    return df.withColumns({"rule": rule, "verdict": verdict}).drop(match_column)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Union the rules and blocked hosts and deduplicate by key. Only rule keys contain a slash."""
    is_valid = col("path").startswith("/") & col("verdict").isin("allow", "block")
    entries_df = rules.where(is_valid).selectExpr(
        "host", "path", "verdict = 'block' AS blocks"
    )
    if blocked_hosts is not None:
        entries_df = entries_df.union(blocked_hosts.selectExpr("host", "''", "true"))
    return (
        entries_df.where((col("host") != "") & ~col("host").contains("/"))
        .groupBy(
            concat(_lower_ascii("host"), "path").alias("key"),
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_length"),
        )
        .agg(F.max("blocks").alias("blocks"))
    )


def _keys(host: Column, path: Column, shapes: Sequence[Row]) -> Column:
    """Build lookup keys from host suffixes and path prefixes, as structs that sort by precedence."""

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape[0])
        return struct(
            (shape[1] > 0).alias("is_rule"),
            (length(domain) + shape[1]).alias("length"),
            length(domain).alias("host_length"),
            concat(domain, left(path, shape[1])).alias("key"),
        )

    shapes_array = collection_literal(
        [[shape.labels, shape.path_length] for shape in shapes], "array<array<int>>"
    )
    return transform(
        F.filter(shapes_array, lambda shape: shape[1] <= length(path)), build_key
    )


def _best_matching_entry(
    lookup_keys: Column, entry_filter: BloomCascade, allow_filter: BloomCascade
) -> Column:
    matched_keys = F.filter(lookup_keys, lambda key: entry_filter.contains(key["key"]))
    matches = transform(
        matched_keys,
        lambda key: key.withField("blocks", ~allow_filter.contains(key["key"])),
    )
    return array_max(matches)
