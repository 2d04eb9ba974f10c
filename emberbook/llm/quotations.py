"""Reconstruct chat conversations from email and forum messages by matching quoted text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    md5,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from emberbook.llm.frames import with_struct_fields
from emberbook.operators.grouping import aggregate_by
from emberbook.operators.ordering import SlicedRows
from emberbook.workspace import materialize

QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*+")
# Matches the end of a quote attribution line in English, German, French or Spanish.
ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb\b.{0,80}|a écrit|escribió) ?:\s*$")
SENTENCE_END = re.compile(rb"[.!?\n](?:(?<!\n)\s|\s*\n)")
PUNCTUATION_AS_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"

_HASHES_TYPE = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64())]))
_PARSED_MESSAGE_TYPE = pa.struct(
    [("text", pa.string()), ("wholes", _HASHES_TYPE), ("passages", _HASHES_TYPE)]
)


class Message(NamedTuple):
    """A message's unquoted text and the (quote level, hash) pairs used to link it."""

    text: str
    # Hashes of the full unquoted text and of the full quoted text at the shallowest level.
    wholes: list[tuple[int, int]]
    # Line and sentence hashes, which still match when a quote is trimmed or rewrapped.
    passages: list[tuple[int, int]]


def parse_message(body: str) -> Message:
    """Split a message by quote level: the number of leading ``>`` markers, or 0 for unquoted text.

    Text is Unicode-normalised, case-folded and reduced to its words before hashing.
    """
    lines = list(_iter_lines_with_quote_level(body))[::-1]
    blocks = defaultdict(list)
    for level, block in groupby(lines, itemgetter(0)):
        text = "\n".join(map(itemgetter(1), block))
        blocks[level].append(unicodedata.normalize("NFKC", text).casefold())
    full_hashes, passage_hashes = [], []
    for level in sorted(blocks):
        content = "\n\n".join(blocks[level]).encode()
        full_hashes += _hash_passages(level, [content])
        passage_hashes += _hash_passages(
            level, {*content.split(b"\n"), *SENTENCE_END.split(content)}
        )
    unquoted_hashes = [entry for entry in full_hashes if not entry[0]]
    text = "\n".join(line for level, line in lines if not level).strip()
    return Message(text, full_hashes[: len(unquoted_hashes) + 1], passage_hashes)


def link_quotations(
    messages: DataFrame,
    *,
    scope_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Find each message's parent and its position in a conversation.

    Each quoted passage is joined to the latest earlier message in the same scope (such as a mailing
    list) that contains it as unquoted text. Most replies quote one message in full and are resolved
    by that single hash. The rest are matched on lines and sentences, and candidate parents are
    ranked by shallowest quote level, then passages unique to the candidate, then total matching
    passages, then recency. If the direct parent is missing, its nearest ancestor is used.

    The first reply to a message continues its conversation and each later reply starts a new one,
    so every turn replies to the previous turn. Returns ``scope``, ``role``, ``text`` with quotes
    removed, a zero-based ``position``, and three ids: ``message``, ``parent`` (nullable) and
    ``conversation`` (its first message). Each id is a struct of ``order`` and ``digest``.

    Identical rows are deduplicated. A null scope forms its own scope, null order values sort first,
    and ties are broken by digest. Null text is treated as empty. A message with no matching quotes
    starts a new conversation.
    """
    selected = messages.select(scope_column, order_column, role_column, text_column)
    digest = unhex(md5(to_json(struct("scope", "order", "role", "body"))))
    with_ids = selected.toDF("scope", "order", "role", "body").withColumn(
        "message", struct("order", digest.alias("digest"))
    )
    parsed = materialize(
        with_struct_fields(with_ids, _parse_message_column("body")).drop(
            "order", "body"
        )
    )

    parents = _find_parents(parsed)
    first_replies = parents.groupBy("scope", "parent").agg(
        F.min("message").alias("message")
    )
    turns = parsed.select("message", "scope", "role", "text").dropDuplicates(
        ["message"]
    )
    return (
        turns.join(parents.drop("scope"), "message", "left")
        .join(_compute_chain_positions(first_replies), "message", "left")
        .withColumn("conversation", coalesce("conversation", "message"))
        .fillna({"position": 0})
    )


def render_conversations(linked: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate the output of ``link_quotations`` into chat transcripts, in reply order.

    Conversations longer than ``turns_per_part`` are split across rows to bound row size. Returns
    ``scope``, ``conversation``, a zero-based ``part``, ``replies_to`` (the parent of the part's
    first turn), ``turns`` (``order``, ``role``, ``text``) and the ``chat`` transcript. In ``chat``,
    null roles become ``unknown`` and turn delimiters inside a message are escaped with a space.
    """
    turn = struct("position", "parent", "message.order", "role", "text")
    part = call_function("div", col("position"), lit(turns_per_part))
    grouped = linked.groupBy("scope", "conversation", part.alias("part")).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def drop_link_fields(turn: Column) -> Column:
        return turn.dropFields("position", "parent")

    def format_turn(turn: Column) -> Column:
        content = concat_ws(
            "\n", coalesce(turn["role"], lit(UNKNOWN_ROLE)), turn["text"]
        )
        escaped = replace(content, lit("<|im_"), lit("< |im_"))
        return concat(lit(TURN_START), escaped, lit(f"{TURN_END}\n"))

    return grouped.select(
        "scope",
        "conversation",
        "part",
        col("turns")[0]["parent"].alias("replies_to"),
        transform("turns", drop_link_fields).alias("turns"),
        array_join(transform("turns", format_turn), "").alias("chat"),
    )


def _hash_passages(level: int, texts: Iterable[bytes]) -> list[tuple[int, int]]:
    normalised = {
        b" ".join(text.translate(PUNCTUATION_AS_SPACE).split()) for text in texts
    }
    return [
        (level, xxh3_64_intdigest(passage) - 2**63)
        for passage in sorted(normalised)
        if passage
    ]


def _iter_lines_with_quote_level(body: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content in reverse order, skipping attribution lines."""
    next_level = 0
    for line in reversed(body.replace("\r\n", "\n").split("\n")):
        prefix = QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if level >= next_level or not ATTRIBUTION.search(content):
            yield level, content
        if content.strip():
            next_level = level


def _parse_message_column(body_column: str) -> Column:
    @arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(
            (parse_message(body.as_py() or "") for body in bodies), _PARSED_MESSAGE_TYPE
        )

    return parse(body_column)


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the best-matching ``parent`` for each ``message`` that quotes an earlier one."""

    def explode_hashes(messages: DataFrame, hash_column: str) -> DataFrame:
        exploded = messages.select("message", "scope", inline(hash_column))
        return exploded.select(
            "message", "level", struct("passage", "scope").alias("passage")
        )

    # A message has at most one full-quote hash, so these matches need no ranking.
    full_matches = _resolve_quote_sources(explode_hashes(parsed, "wholes"))
    resolved = materialize(full_matches.select("scope", "message", "parent").distinct())
    unresolved = parsed.where(array_max("wholes.level") > 0).join(
        resolved, "message", "left_anti"
    )
    quotes = materialize(explode_hashes(unresolved, "passages").where("level > 0"))
    if quotes.isEmpty():
        return resolved
    sources = explode_hashes(parsed, "passages").where("level = 0")
    sources = sources.join(aggregate_by(quotes, ["passage"]), "passage", "left_semi")

    match_score = struct(
        -F.min("level"), count_if("sole_writer"), count("*"), col("parent")
    )
    best_matches = (
        _resolve_quote_sources(quotes.unionByName(sources))
        .groupBy("scope", "message", "parent")
        .agg(match_score.alias("evidence"))
        .groupBy("scope", "message")
        .agg(max_by("parent", "evidence").alias("parent"))
    )
    return resolved.union(materialize(best_matches))


def _resolve_quote_sources(passages: DataFrame) -> DataFrame:
    """Return each quote with its latest earlier source message as ``parent``.

    ``sole_writer`` is true if no other message in the scope contains the passage as unquoted text.
    """
    sources = passages.where("level = 0")
    min_max = F.min("message").alias("first"), F.max("message").alias("original")
    source_bounds = aggregate_by(sources, ["passage"], *min_max)
    quotes = (
        passages.where("level > 0")
        .join(source_bounds, "passage")
        .where("first < message")
    )
    quotes = materialize(
        quotes.withColumn("sole_writer", expr("first = original")).drop("first")
    )
    resolved = quotes.where("sole_writer")
    ambiguous = quotes.where("NOT sole_writer").drop("original")
    if not ambiguous.isEmpty():
        resolved = resolved.unionByName(_find_latest_sources(ambiguous, sources))
    return resolved.select("passage.scope", "*").withColumnRenamed("original", "parent")


def _find_latest_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """As-of join each multi-source quote to its latest earlier source, returned as ``original``.

    Sources and quotes are sorted together and given a running count of sources. Joining on that
    count matches each quote to one source, so even common phrases cause no join fan-out.
    """
    quoted_sources = sources.join(
        aggregate_by(quotes, ["passage"]), "passage", "left_semi"
    )
    events = quotes.unionByName(quoted_sources, allowMissingColumns=True)
    events = events.withColumn("writes", (col("level") == 0).cast("int"))
    ordered = SlicedRows.of(events, ["passage"], ["message", "writes"])
    numbered = materialize(ordered.scan(running={"writer_no": col("writes")}).rows)
    source_lookup = numbered.where("writes = 1").selectExpr(
        "passage", "writer_no", "message AS original"
    )
    resolved = numbered.where("writes = 0").join(
        source_lookup, ["passage", "writer_no"]
    )
    return resolved.drop("writes", "writer_no")


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """Find each message's root and position in non-branching ``parent`` chains by pointer jumping.

    After sorting, most chains fall within one batch and are resolved locally. Only boundary nodes,
    where a chain crosses into another batch, need further passes. Each pass doubles the distance
    covered, so a chain spanning a thousand batches takes ten passes.
    """
    sort_keys = "scope", "message"
    pointers = (
        links.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "message", "parent AS conversation", "1L AS position", "false AS arrived"
        )
    )
    compressed = materialize(
        pointers.mapInArrow(_jump_pointers_within_batches, pointers.schema)
    )
    targets = compressed.select(col("conversation").alias("message")).distinct()
    boundary_nodes = materialize(compressed.join(targets, "message", "left_semi"))
    while not boundary_nodes.where("NOT arrived").isEmpty():
        boundary_nodes = materialize(_jump_pointers(boundary_nodes, boundary_nodes))
    return _jump_pointers(compressed, boundary_nodes).drop("arrived")


def _jump_pointers(pointers: DataFrame, target_pointers: DataFrame) -> DataFrame:
    """Advance each pointer along its target's pointer, or mark it ``arrived`` if there is none."""
    next_hop = struct("conversation", "position", "arrived").alias("onward")
    lookup = target_pointers.select(col("message").alias("conversation"), next_hop)
    return pointers.join(lookup, "conversation", "left").selectExpr(
        "message",
        "coalesce(onward.conversation, conversation) AS conversation",
        "position + coalesce(onward.position, 0) AS position",
        "coalesce(onward.arrived, true) AS arrived",
    )


def _jump_pointers_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Advance each single-hop pointer to the furthest ancestor reachable within its batch."""
    for batch in batches:
        messages, parents, _, arrived = batch.columns
        parent_indices = pc.index_in(parents.field("digest"), messages.field("digest"))
        parent_indices = parent_indices.fill_null(-1).to_numpy()
        ancestors = np.where(parent_indices < 0, np.arange(len(batch)), parent_indices)
        distance = (parent_indices >= 0).astype(np.int64)
        while not np.array_equal(ancestors, ancestors[ancestors]):
            distance = distance + distance[ancestors]
            ancestors = ancestors[ancestors]
        columns = [messages, parents.take(ancestors), pa.array(distance + 1), arrived]
        yield pa.record_batch(columns, batch.schema)
