"""Strip quoted text from message threads and sort each conversation into reply order.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. Quoted passages are hashed and joined to
the first message in the conversation that contains them unquoted. The resulting reply tree is
traversed depth first. No step needs a whole conversation to fit in one task.

Identical rows are deduplicated. Distinct messages with the same turn are all kept, ordered by role
and text hash, and null turns sort last. Rows with a null ``conv_id`` form one conversation, null
text is treated as empty, and a null role is rendered as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm import arrays
from dockroutes.llm.corpus import or_empty
from dockroutes.llm.quotes import parse_message
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

MIN_QUOTED_WORDS = 2
MESSAGES_PER_PART = 256
# ChatML template for one message. The placeholders are role and text, in that order.
CHAT_ML = "<|im_start|>%s\n%s<|im_end|>\n"

PARSED_SCHEMA = """conv_id long, turn long, role string, original long, text string,
    passages array<struct<depth int, wording string, words int>>"""


def _parse_message_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    passage_type = pa.struct(
        {"depth": pa.int32(), "wording": pa.string(), "words": pa.int32()}
    )
    for batch in arrays.split_batches(batches):
        unquoted, passages = zip(
            *(parse_message(text, min_words) for text in batch["text"].to_pylist())
        )
        parsed = batch.drop_columns("text").append_column(
            "text", pa.array(unquoted, pa.string())
        )
        yield parsed.append_column(
            "passages", pa.array(passages, pa.list_(passage_type))
        )


def _parse_and_number_messages(messages: DataFrame, min_words: int) -> DataFrame:
    """Parse and deduplicate messages, assigning a 1-based ``node`` number per ``thread``."""
    text = F.make_valid_utf8(or_empty("text"))
    normalized = messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.xxhash64(text).alias("original"),
        text.alias("text"),
    )
    hashed_passages = F.transform(
        "passages", lambda x: x.withField("wording", F.xxhash64(x.wording))
    )
    parsed = normalized.mapInArrow(
        partial(_parse_message_batches, min_words=min_words), PARSED_SCHEMA
    )
    sort_keys = [F.col("turn").isNull(), "turn", "role", "original"]
    ordered = OrderedGroups.of(
        parsed.withColumn("passages", hashed_passages),
        ["conv_id"],
        sort_keys,
        drop_copies=True,
    )
    # Null struct fields compare equal, so wrapping conv_id in a struct gives a null-safe join key.
    numbered = ordered.with_row_number("node").rows()
    return materialize(numbered).withColumn("thread", F.struct("conv_id"))


def _find_quoted_parents(numbered: DataFrame) -> DataFrame:
    """Return the parent node, as ``quoted``, of each message that quotes an earlier one.

    Candidates are ranked by lowest quote depth, then most quoted words, then most recent message.
    """
    passages = numbered.select("thread", "node", F.inline("passages"))
    first_occurrences = (
        passages.filter(F.col("depth") == 0)
        .groupBy("thread", "wording")
        .agg(F.min("node").alias("quoted"))
    )
    best_match = F.max(F.struct(-F.col("depth"), "words", "quoted"))
    return (
        passages.filter(F.col("depth") > 0)
        .join(prepare_skew_join_lookup(first_occurrences), ["thread", "wording"])
        .filter(F.col("quoted") < F.col("node"))
        .groupBy("thread", "node", "depth", "quoted")
        .agg(F.sum("words").alias("words"))
        .groupBy("thread", "node")
        .agg(best_match["quoted"].alias("quoted"))
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list: step ``n`` enters node ``n``, ``-n`` exits."""
    siblings = OrderedGroups.of(tree, ["thread", "parent"], ["node"]).with_previous(
        "elder", "node"
    )
    children = tree.groupBy("thread", F.col("parent").alias("node"))
    last_children = children.agg(F.max("node").alias("child"))

    def build_step(
        step_id: Column, predecessor: Column, entered: int, depth_delta: int
    ) -> Column:
        fields = {
            "step": step_id,
            "before": predecessor,
            "entered": entered,
            "depth": depth_delta,
        }
        return F.struct(
            *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
        )

    node = F.col("node")
    enter_step = build_step(
        node, F.coalesce(-F.col("elder.node"), F.col("parent")), 1, 1
    )
    exit_step = build_step(-node, F.coalesce(-F.col("child"), node), 0, -1)
    nodes = siblings.rows().join(last_children, ["thread", "node"], "left")
    return nodes.select("thread", F.inline(F.array(enter_step, exit_step)))


def _compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Compute each node's depth-first ``position`` and ``depth``, both 0-based.

    Uses pointer jumping on the Euler tour: each step adds its predecessor's counts and copies its
    pointer. The distance covered doubles per iteration, and no two steps share a predecessor. Steps
    that reach the start leave the active set, so a long thread does not cause short ones to be
    recomputed.
    """
    is_active = F.col("before").isNotNull()
    is_enter_step = F.col("step") > 0
    step_state = F.struct("before", "entered", "depth").alias("far")
    active = materialize(_build_euler_tour(tree))
    pending_nodes = True
    resolved = active.filter(~is_active)
    while pending_nodes:
        active = active.filter(is_active)
        predecessors = resolved.unionByName(active).select(
            "thread", F.col("step").alias("before"), step_state
        )
        updated = active.join(predecessors, ["thread", "before"]).select(
            "thread",
            "step",
            "far.before",
            *(
                (F.col(name) + F.col(f"far.{name}")).alias(name)
                for name in ("entered", "depth")
            ),
        )
        active, metrics = materialize_with_metrics(
            updated, open=F.count_if(is_enter_step & is_active)
        )
        resolved = resolved.unionByName(active.filter(~is_active))
        pending_nodes = metrics["open"]
    return resolved.filter(is_enter_step).select(
        "thread",
        F.col("step").alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("depth") - 1).alias("depth"),
    )


def link_replies(messages: DataFrame, min_words: int = MIN_QUOTED_WORDS) -> DataFrame:
    """Strip quoted text from each message and add its position in the reply tree.

    A message's parent is the message it quotes (``is_linked``), or else the previous message.
    ``position`` is the pre-order index in the tree, with earlier siblings visited first. Quotes
    from external sources are also removed. Lines in a code fence are never treated as quotes.
    """

    def build_replies() -> DataFrame:
        numbered = _parse_and_number_messages(messages, min_words)
        parent = F.coalesce("quoted", F.nullif(F.col("node") - 1, F.lit(0)))
        tree = materialize(
            numbered.select("thread", "node")
            .join(_find_quoted_parents(numbered), ["thread", "node"], "left")
            .withColumns({"parent": parent, "is_linked": F.isnotnull("quoted")})
            .drop("quoted")
        )
        parent_turns = numbered.select("thread", "node", "turn").toDF(
            "thread", "parent", "parent_turn"
        )
        positions = tree.join(parent_turns, ["thread", "parent"], "left").join(
            _compute_depth_first_order(tree.drop("is_linked")), ["thread", "node"]
        )
        return numbered.join(positions, ["thread", "node"]).select(
            "conv_id",
            "position",
            "turn",
            "role",
            "parent_turn",
            "depth",
            "is_linked",
            "text",
        )

    return materialize_with_cleanup(messages.sparkSession, build_replies)


def format_chats(
    replies: DataFrame, template: str = CHAT_ML, per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Render the output of :func:`link_replies` as one ``text`` per ``conv_id`` and ``part``.

    Conversations are split into 0-based parts of at most ``per_part`` messages to limit row size.
    ``turns`` and ``parent_turns`` follow the rendered order, with ``-`` for a null turn.
    """
    if per_part < 1:
        raise ValueError(f"A part must hold at least one message, not {per_part}")
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    message = F.struct("position", "turn", "parent_turn", rendered.alias("text"))
    parts = replies.groupBy(
        "conv_id", F.floor(F.col("position") / per_part).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if("is_linked").alias("n_quote_links"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )

    def concat_field(name: str) -> Column:
        return F.array_join(F.col(f"messages.{name}").cast("array<string>"), ",", "-")

    return parts.select(
        *parts.columns[:-1],
        concat_field("turn").alias("turns"),
        concat_field("parent_turn").alias("parent_turns"),
        F.array_join("messages.text", "").alias("text"),
    )
