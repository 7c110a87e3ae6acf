"""Format email and forum threads as chats: link quotes to their originals, then strip them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from pulsegrid.llm.columns import fingerprint, named_struct, null_to_empty
from pulsegrid.llm.reply_trees import compute_reply_positions
from pulsegrid.operators.ordering import with_running_aggregates, first_per_group
from pulsegrid.operators.skew import salted_join
from pulsegrid.sources.scratch import materialize

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,100}:\s*"
)
_WORD = re.compile(r"\w+")


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Split each line into its quote level (the number of leading ``>``) and its body.

    Lines in a fenced code block are never quotes. An attribution line such as "Sam wrote:" is
    dropped if it introduces a deeper quote.
    """
    lines, in_fence, attribution_idx = [], False, None
    for line in text.split("\n"):
        prefix = "" if in_fence else _QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        body = line[len(prefix) :]
        if body.strip():
            if attribution_idx is not None and level > lines[attribution_idx][0]:
                del lines[attribution_idx:]
            in_fence ^= (
                level == 0
                and body.count("```") % 2 == 1
                and body.lstrip().startswith("```")
            )
            is_attribution = body.rstrip().endswith(":") and _ATTRIBUTION.fullmatch(
                body
            )
            attribution_idx = len(lines) if is_attribution else None
        lines.append((level, body))
    return lines


def extract_passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    """Yield the quote level and case-folded words of each line and each paragraph.

    Paragraphs are included so that re-wrapped quotes still match.
    """
    normalized = (
        (level, " ".join(_WORD.findall(body.casefold()))) for level, body in lines
    )
    for (level, has_words), group in groupby(
        normalized, key=lambda line: (line[0], bool(line[1]))
    ):
        if has_words:
            paragraph = [words for _, words in group]
            yield from ((level, words) for words in {*paragraph, " ".join(paragraph)})


def link_replies(messages: DataFrame, max_in_task: int = 100_000) -> DataFrame:
    """Arrange ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) into reply trees.

    A quoted passage is linked to the first earlier message in its conversation that contains it
    unquoted. A message's parent is the one it quotes at the shallowest level, with ties broken by
    most quoted text and then by recency. If no quote is linked, the parent is the previous message.

    Returns the four input columns, with quotes stripped from ``text``, plus:

    - ``position``: the zero-based, depth-first position within the conversation.
    - ``reply_to``: the position of the parent message, or null for the first message.
    - ``quote_depth``: the maximum quote level; ``n_originals``: the number of messages quoted.

    Messages with a null ``conv_id`` form one conversation. Null turns sort last, and ties are
    broken by role and then by hash. A null text is treated as empty, and long texts are not
    truncated. Rows are deduplicated on the four input columns; other columns are ignored.
    """
    if max_in_task < 1:
        raise ValueError("max_in_task must be positive")
    parsed = materialize(_parse_messages(messages))
    numbered = materialize(_number_messages(parsed.drop("text", "passages")))
    passages = numbered.select("row_no", "conversation", "number").join(
        parsed.select("row_no", "passages"), "row_no"
    )
    join_keys = ["conversation", "number"]
    replies = materialize(
        numbered.join(
            _resolve_quote_parents(materialize(passages)), join_keys, "left"
        ).withColumn("parent", coalesce("parent", col("number") - 1))
    )
    tree = replies.select(*join_keys, "n_messages", "parent")
    positions = materialize(compute_reply_positions(tree, max_in_task))

    def make_key(number_col: str) -> Column:
        return named_struct(conversation=col("conversation"), number=col(number_col))

    parents = positions.select(
        make_key("number").alias("answers"), col("position").alias("reply_to")
    )
    positioned = replies.join(positions, join_keys).withColumn(
        "answers", make_key("parent")
    )
    linked = salted_join(positioned, parents, "answers", "number", "left")
    return linked.join(parsed.select("row_no", "text"), "row_no").select(
        "conversation.conv_id",
        *("turn", "role", "text", "position", "reply_to", "quote_depth"),
        coalesce("n_originals", lit(0)).alias("n_originals"),
    )


def format_chats(linked_messages: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Render the result of ``link_replies`` as ``<|role|>`` transcripts, in reply order.

    Long conversations are split across rows (``conv_id``, ``part``) rather than truncated. Each row
    has ``n_messages``, ``n_linked`` (messages with a linked quote), the messages' ``turns`` and
    ``reply_to``, and the ``text``. A null role is rendered as ``unknown``; a message with no
    unquoted text is included in the metadata but omitted from the transcript.
    """
    part = expr(f"position div {messages_per_part}").alias("part")
    message = struct("position", "turn", "reply_to", "role", "text")
    parts = linked_messages.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        count_if(col("n_originals") > 0).alias("n_linked"),
        sort_array(collect_list(message)).alias("messages"),
    )

    def render_message(msg: Column) -> Column:
        role = coalesce(msg["role"], lit("unknown"))
        return when(
            msg["text"] != "", concat(lit("<|"), role, lit("|>\n"), msg["text"])
        )

    return parts.withColumns(
        {
            "turns": col("messages.turn"),
            "reply_to": col("messages.reply_to"),
            "text": array_join(transform("messages", render_message), "\n"),
        }
    ).drop("messages")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse_message(text: str) -> tuple:
        lines = parse_quote_levels(text)
        unquoted = (
            "\n".join(body for level, body in lines if level == 0)
            .lstrip("\r\n")
            .rstrip()
        )
        passages = [
            (_hash(words), level, len(words))
            for level, words in extract_passages(lines)
        ]
        return unquoted, max(level for level, _ in lines), passages

    passage_ddl = "struct<hash: long, level: int, length: int>"

    @arrow_udf(f"text string, quote_depth int, passages array<{passage_ddl}>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        item_type = pa.struct(
            {"hash": pa.int64(), "level": pa.int32(), "length": pa.int32()}
        )
        fields = {
            "text": pa.string(),
            "quote_depth": pa.int32(),
            "passages": pa.list_(item_type),
        }
        return pa.array(
            [parse_message(text) for text in texts.to_pylist()], pa.struct(fields)
        )

    dedup_key = struct("conv_id", "turn", "role", sha2(null_to_empty(), 256))
    return messages.select(
        struct(col("conv_id").alias("conv_id")).alias("conversation"),
        "turn",
        "role",
        fingerprint(to_json(dedup_key)).alias("identity"),
        parse_batch(make_valid_utf8(null_to_empty())).alias("parsed"),
    ).select(
        *("conversation", "turn", "role", "identity", "parsed.*"),
        monotonically_increasing_id().alias("row_no"),
    )


def _number_messages(headers: DataFrame) -> DataFrame:
    """Deduplicate messages and add a chronological ``number`` and ``n_messages`` per conversation."""
    deduplicated = first_per_group(headers, ["identity"], ["row_no"]).withColumn(
        "one", lit(1)
    )
    order_by = [asc_nulls_last("turn"), "role", "identity"]
    running_counts = with_running_aggregates(
        deduplicated, ["conversation"], order_by, sums=["one"]
    )
    return running_counts.selectExpr(
        *("row_no", "conversation", "turn", "role", "quote_depth"),
        "one_so_far - 1 AS number",
        "one_overall AS n_messages",
    )


def _resolve_quote_parents(messages: DataFrame) -> DataFrame:
    """Return ``parent`` and ``n_originals`` for each message with a linked quote."""
    passages = messages.select("conversation", "number", inline("passages")).withColumn(
        "passage", struct("conversation", "hash")
    )
    originals = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("number").alias("original"))
    )
    quotes = passages.filter("level > 0").select("passage", "number", "level", "length")
    links = (
        salted_join(quotes, originals, "passage", "number")
        .filter("original < number")
        .groupBy(
            col("passage.conversation").alias("conversation"), "number", "original"
        )
        .agg(F.min("level").alias("level"), F.sum("length").alias("length"))
    )
    best_match = F.max(struct(-col("level"), "length", "original"))["original"]
    return links.groupBy("conversation", "number").agg(
        best_match.alias("parent"), count("*").alias("n_originals")
    )
