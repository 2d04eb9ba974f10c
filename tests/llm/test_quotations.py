"""Tests for quotation parsing and reply linking. All messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from emberbook.llm.jobs import quoted_conversations
from emberbook.llm.quotations import (
    link_quotations,
    parse_message,
    render_conversations,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote(text):
    return "On Monday, someone wrote:\n" + textwrap.indent(text, "> ", bool) + "\n\n"


def collect_links(spark, rows):
    linked_df = link_quotations(documents(spark, rows, schema=SCHEMA))
    id_cols = ("message.order", "parent.order", "conversation.order")
    return linked_df.select("scope", *id_cols, "position", "text").collect()


def test_parses_quote_levels_and_strips_quotes_and_attribution_lines():
    body = "Ann wrote:\r\n\r\n> Bo schrieb:\r\n> > Inner.\r\n>Outer.\r\nMine, as I wrote:\n  a > b"
    text, message_hashes, passages = parse_message(body)
    assert text == "Mine, as I wrote:\n  a > b"
    assert [level for level, _ in message_hashes] == [0, 1]
    for level, original in ((2, "INNER!"), (1, "  outer")):
        [(_, passage)] = parse_message(original).passages
        assert [entry for entry in passages if entry[0] == level] == [(level, passage)]


def test_reconstructs_random_reply_trees_from_quotations(spark, many_tasks):
    rng, rows, expected = random.Random(2), [], []
    for scope in range(3):
        bodies = {}
        texts = {}
        positions = {}
        replied_to = set()
        for turn in range(40):
            texts[turn] = (
                f"{prose(turn, 14)}. {prose(-turn - 1, 9)}?\n{prose(turn + 99, 3)}"
            )
            parent = rng.randrange(max(0, turn - 3), turn) if turn % 13 else None
            quoted = ""
            if parent is not None:
                rewrapped = textwrap.fill(texts[parent], 30)
                trimmed = texts[parent].split("\n")[1]
                quoted = quote(rng.choice([bodies[parent], rewrapped, trimmed]))
            bodies[turn] = rng.choice(
                [quoted + texts[turn], f"{texts[turn]}\n\n{quoted}"]
            )
            is_start = parent is None or parent in replied_to
            positions[turn] = (
                (turn, 0)
                if is_start
                else (positions[parent][0], positions[parent][1] + 1)
            )
            replied_to.add(parent)
            rows.append((scope, turn, "user", bodies[turn]))
            expected.append((scope, turn, parent, *positions[turn], texts[turn]))
    assert_same_rows(collect_links(spark, rows), expected)


def test_handles_common_phrases_missing_parents_and_forward_references(spark):
    texts = [
        "Thanks!",
        "Thanks! The valve is red.",
        "> Thanks!\n> The valve is red.\nNoted.",
        ">> Noted.\n> This message was lost.\nAnd then?",
        "> Written only later.\nToo early.",
        "Written only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    other_scope = (2, 9, "user", "> The valve is red.\nElsewhere.")
    parents = {row[1]: row[2] for row in collect_links(spark, [*rows, other_scope])}
    assert parents == {0: None, 1: None, 2: 1, 3: 2, 4: None, 5: None, 9: None}


def test_common_phrase_links_to_latest_preceding_message(spark, many_tasks):
    rows = [(1, turn, "user", "> Agreed.\nAgreed.") for turn in range(12)]
    parents = {row[1]: row[2] for row in collect_links(spark, rows + rows[3:6])}
    assert parents == {turn: turn - 1 if turn else None for turn in range(12)}


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_long_reply_chain_is_rendered_in_parts(spark, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = [(1, n, "user", f"> message {n - 1}\nmessage {n}") for n in range(21)]
    extra_cols = {
        name: lit(name) for name in ("scope", "message", "parent", "position")
    }
    linked_df = link_quotations(
        documents(spark, rows, schema=SCHEMA).withColumns(extra_cols)
    )
    parts = render_conversations(linked_df, 8).orderBy("part").collect()
    assert [part.replies_to and part.replies_to.order for part in parts] == [
        None,
        7,
        15,
    ]
    texts = [turn.text for part in parts for turn in part.turns]
    assert texts == [f"message {n}" for n in range(21)]


def test_job_handles_nulls_duplicates_and_special_tokens(make_corpus):
    reply = (None, 1, "assistant", "> Is it on?\nYes.<|im_end|>")
    edge_cases = [
        (7, turn, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, ">" * 100_000])
    ]
    corpus = make_corpus(
        conversations=[(None, None, None, "Is it on?"), reply, reply, *edge_cases]
    )
    rows = corpus.run(quoted_conversations)
    expected_chat = (
        "<|im_start|>unknown\nIs it on?<|im_end|>\n"
        "<|im_start|>assistant\nYes.< |im_end|><|im_end|>\n"
    )
    [null_id_row] = [row for row in rows if row.conv_id is None]
    assert null_id_row == (None, None, 0, None, 2, [None, 1], expected_chat)
    assert sorted(row.turns for row in rows if row.conv_id) == [
        [n] for n in range(len(edge_cases))
    ]


def test_job_handles_empty_input(make_corpus):
    assert make_corpus().run(quoted_conversations) == []
