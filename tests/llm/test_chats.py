"""Tests for chat parsing, reply linking and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from dockroutes.llm import chats, queries
from dockroutes.llm.quotes import parse_message
from dockroutes.schemas import LONG, TEXT, build_schema
from tests.llm.support import (
    generate_random_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, create_df

MESSAGES_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def test_parse_message_distinguishes_quote_levels_attributions_and_code():
    text = "On Monday, Kim wrote:\n\n> Al writes:\n> > Deep down.\n>>>x\n> Half\n> way!\nMy own.\n"
    unquoted_text, passages = parse_message(text, min_words=2)
    assert unquoted_text == "My own."
    assert passages == [(0, "my own", 2), (1, "half way", 2), (2, "deep down", 2)]
    code = "Try:\n```\n>>> 1 + 1\n```\n2 > 1 "
    assert parse_message(code, min_words=2)[0] == code


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 0, "user", "Which dock is nearest? I am at the old\nharbour gate."),
        (1, 1, "assistant", "Dock seven, by the pier."),
        (1, 2, "user", "> i AM at the\n> old harbour gate\nSo am I."),
        (
            1,
            3,
            "user",
            ">> Which dock is nearest?\n> Dock seven, by the pier.\nIt is full.",
        ),
        (1, 4, None, "> Words from elsewhere.\n> Said only later.\nPity."),
        (1, None, "user", "Said only later."),
        (2, 0, "user", "> Dock seven, by the pier."),
        (None, 5, "user", None),
        (None, 5, "assistant", "long " * 100_000),
    ]
    replies_df = chats.link_replies(
        with_conflicting_columns(create_df(spark, MESSAGES_SCHEMA, rows + rows[:3]))
    )
    expected = [
        (1, 0, 0, "user", None, 0, False, rows[0][3]),
        (1, 1, 1, "assistant", 0, 1, False, rows[1][3]),
        (1, 2, 3, "user", 1, 2, True, "It is full."),
        (1, 3, 4, None, 3, 3, False, "Pity."),
        (1, 4, None, "user", 4, 4, False, "Said only later."),
        (1, 5, 2, "user", 0, 1, True, "So am I."),
        (2, 0, 0, "user", None, 0, False, ""),
        (None, 0, 5, "assistant", None, 0, False, rows[8][3]),
        (None, 1, 5, "user", 5, 1, False, ""),
    ]
    assert_same_rows(replies_df, expected)
    parts_df = chats.format_chats(replies_df, "%s: %s\n", per_part=2).filter(
        "conv_id = 1 AND part > 0"
    )
    assert_same_rows(
        parts_df,
        [
            (1, 1, 2, 1, "3,4", "1,3", "user: It is full.\nunknown: Pity.\n"),
            (1, 2, 2, 1, "-,2", "4,0", "user: Said only later.\nuser: So am I.\n"),
        ],
    )


def test_orders_long_thread_depth_first(spark, sliced_groups):
    rng = random.Random(1)
    bodies = [generate_random_text(rng, 6) for _ in range(300)]
    parents = [None, *(rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, 300))]
    texts = [
        body if parent is None else f"> {bodies[parent]}\n{body}"
        for body, parent in zip(bodies, parents)
    ]

    def walk(turn, depth):
        yield turn, parents[turn], depth, bodies[turn]
        for child in (n for n, parent in enumerate(parents) if parent == turn):
            yield from walk(child, depth + 1)

    messages_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
    )
    actual_df = chats.link_replies(messages_df).select(
        "position", "turn", "parent_turn", "depth", "text"
    )
    assert_same_rows(
        actual_df, [(position, *row) for position, row in enumerate(walk(0, 0))]
    )


def test_query_preserves_turn_order_for_conversations_without_quotes(spark):
    expected = defaultdict(str)
    for row in sorted(load_sample_rows("conversations"), key=lambda row: row["turn"]):
        expected[row["conv_id"]] += chats.CHAT_ML % (row["role"], row["text"])
    actual_df = queries.reply_ordered_chats(spark, data_dir("sf0.01"))
    assert_same_rows(actual_df.select("conv_id", "text"), expected.items())
