"""Depth-first ordering of reply trees for conversations of any size."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from pulsegrid.operators.ordering import sequence_number, with_lead
from pulsegrid.sources.scratch import materialize


def compute_reply_positions(
    replies: DataFrame, max_messages_per_task: int
) -> DataFrame:
    """Return each message's preorder ``position``, visiting replies oldest first.

    ``replies`` must contain ``conversation``, its ``n_messages``, a zero-based message ``number``
    and a ``parent`` less than ``number`` (-1 for the root). Conversations larger than
    ``max_messages_per_task`` are ordered with distributed joins, which give the same result.
    """
    is_small = col("n_messages") <= max_messages_per_task
    positions = _rank_by_local_dfs(replies.filter(is_small))
    max_tree_size = replies.agg(F.max("n_messages")).first()[0] or 0
    if max_tree_size > max_messages_per_task:
        positions = positions.unionByName(
            _rank_by_pointer_jumping(
                replies.filter(~is_small), max_tree_size, max_messages_per_task
            )
        )
    return positions


def preorder(parents: Sequence[int]) -> list[int]:
    """Compute preorder positions without recursion. Parents must precede their children."""
    subtree_sizes = [1] * len(parents)
    for child in range(len(parents) - 1, 0, -1):
        subtree_sizes[parents[child]] += subtree_sizes[child]
    positions, next_position = [0], [1]
    for child in range(1, len(parents)):
        positions.append(next_position[parents[child]])
        next_position.append(positions[child] + 1)
        next_position[parents[child]] += subtree_sizes[child]
    return positions


def _rank_by_local_dfs(replies: DataFrame) -> DataFrame:
    @arrow_udf("array<long>")
    def preorder_udf(trees: pa.Array) -> pa.Array:
        return pa.array(map(preorder, trees.to_pylist()), pa.list_(pa.int64()))

    parents = sort_array(collect_list(struct("number", "parent")))["parent"]
    trees = replies.groupBy("conversation").agg(parents.alias("parents"))
    positions = trees.select(
        "conversation", posexplode(preorder_udf("parents")).alias("number", "position")
    )
    return positions.withColumn("number", col("number").cast("long"))


def _rank_by_pointer_jumping(
    replies: DataFrame, max_tree_size: int, max_messages_per_task: int
) -> DataFrame:
    """Rank messages by counting the remaining Euler tour entry steps with pointer jumping."""
    tour = _build_euler_tour(replies, max_messages_per_task).withColumn(
        "entered", 1 - col("step") % 2
    )
    for _ in range((2 * max_tree_size - 1).bit_length()):
        tour = materialize(tour)
        successors = tour.selectExpr(
            "conversation", "step AS next", "next AS beyond", "entered AS more"
        )
        advanced = tour.join(successors, ["conversation", "next"]).selectExpr(
            "conversation",
            "n_messages",
            "step",
            "beyond AS next",
            "entered + more AS entered",
        )
        tour = advanced.unionByName(tour.filter("next IS NULL"))
    return tour.filter("step % 2 = 0").selectExpr(
        "conversation", "step div 2 AS number", "n_messages - entered AS position"
    )


def _build_euler_tour(replies: DataFrame, max_messages_per_task: int) -> DataFrame:
    """Build the Euler tour as a linked list: step 2n enters message n and 2n + 1 exits it."""
    sibling_keys = ["conversation", "parent"]
    bucket = expr(f"number div {max_messages_per_task}")
    ranked_siblings = materialize(
        sequence_number(replies, "seat", sibling_keys, bucket, ["number"])
    )
    first_children = ranked_siblings.filter("seat = 1").selectExpr(
        "conversation", "parent AS number", "number AS child"
    )
    linked_siblings = with_lead(ranked_siblings, sibling_keys, "seat", ["number"])
    return linked_siblings.join(
        first_children, ["conversation", "number"], "left"
    ).selectExpr(
        "conversation",
        "n_messages",
        """stack(
            2,
            2 * number, coalesce(2 * child, 2 * number + 1),
            2 * number + 1, coalesce(2 * next_number, 2 * nullif(parent, -1) + 1)
        ) AS (step, next)""",
    )
