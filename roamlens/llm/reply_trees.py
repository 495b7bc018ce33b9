"""Convert reply trees into training conversations.

Trees are traversed with binary lifting (pointer jumping). Iterative self-joins build jump tables:
level k holds each message's 2^k-th ancestor and the total score of the 2^k messages ending at that
message. These tables are used to score every root-to-leaf path and then to expand the best paths
into their messages, each in log(depth) joins. Rows are fixed-size, carry no text and are
partitioned by message. When many messages share an ancestor, adaptive query execution splits the
skewed join partition.

Message text is then shuffled once, by tree. Large trees are first pruned to the messages on their
selected paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    sort_array,
    struct,
)

from roamlens.llm.chat_template import ChatTemplate
from roamlens.llm.columns import sanitize_text, expand_struct
from roamlens.operators.ranking import top_n_per_group
from roamlens.operators.skew import HotKeys
from roamlens.scratch import materialize, materialize_with_count

# Trees with more messages than this are pruned in parallel before their text is shuffled by tree.
LARGE_TREE_MESSAGES = 20_000

_LAST_TURN = (1 << 63) - 1
_MESSAGE_KEY = ("conv_id", "message_id")


def format_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each tree's top `branches` root-to-leaf paths, one conversation per path.

    `messages` must have `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`; other
    columns are ignored. The result has `conv_id`, `branch` (1-based), `score`, `text` and
    `loss_mask`. Paths are ranked by mean message score. Ties are broken by longest path, then by
    smallest leaf id.

    Null or NaN scores are treated as 0, and null roles or text as empty. Rows with a null `conv_id`
    form their own tree. A message whose parent is null or missing is a root. Messages with a null
    id, messages in a cycle and descendants of a cycle are excluded. Rows with duplicate ids are
    merged into one message with their minimum parent id and maximum score; each row is still
    rendered as a separate turn, ordered by role and text.
    """
    return _render_conversations(
        select_best_paths(messages, branches), messages, template
    )


def format_threads(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render linear threads (`conv_id`, `turn`, `role`, `text`) in the same way as `format_trees`.

    Each turn is treated as a reply to the previous one. Rows with a null `turn` sort last.
    """
    turn_index = coalesce(col("turn").cast("long"), lit(_LAST_TURN))
    messages = turns.select("conv_id", turn_index.alias("message_id"), "role", "text")
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = messages.select("conv_id", "message_id").distinct()
    edges = edges.withColumns({"parent_id": previous_id, "score": lit(0.0)})
    return _render_conversations(select_best_paths(edges), messages, template)


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select each tree's top `branches` paths and return one row per message on each path.

    The result has `branch`, `score`, `position` and `node`, a struct of `conv_id` and `message_id`.
    """
    jump_tables, unrooted = _build_ancestor_jumps(messages)
    parents = jump_tables[0].select(col("above").alias("node")).distinct()
    leaves = jump_tables[0].join(
        parents.union(unrooted.select("node")), "node", "left_anti"
    )

    paths = leaves.selectExpr("node AS leaf", "node", "0L AS length", "0D AS total")
    for level, jumps in reversed(list(enumerate(jump_tables))):
        paths = paths.join(jumps, "node", "left").select(
            "leaf",
            coalesce("above", "node").alias("node"),
            (col("length") + isnotnull("above").cast("long") * (1 << level)).alias(
                "length"
            ),
            (col("total") + coalesce("gain", lit(0.0))).alias("total"),
        )
    paths = paths.selectExpr(
        "leaf", "leaf.conv_id", "length", "total / length AS score"
    )
    order_by = [desc("score"), desc("length"), "leaf"]
    top_paths = top_n_per_group(paths, ["conv_id"], order_by, branches, "branch")

    path_nodes = top_paths.selectExpr(
        "branch", "score", "length - 1 AS position", "leaf AS node"
    )
    for level, jumps in reversed(list(enumerate(jump_tables))):
        ancestor_pos = (col("position") - (1 << level)).alias("position")
        pair = array(
            struct("position", "node"), struct(ancestor_pos, col("above").alias("node"))
        )
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            "branch", "score", inline(pair)
        )
        path_nodes = path_nodes.filter("position >= 0")
    return path_nodes


def _node_key(message_id: Column) -> Column:
    """Build a message's join key as a struct, so it matches even when `conv_id` is null."""
    return struct("conv_id", message_id.alias("message_id"))


def _build_ancestor_jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables for distances 1, 2, 4, ... and the nodes in or below a cycle.

    Each table has `node`, `above` (the ancestor at that distance) and `gain` (the total score from
    the node up to, but excluding, that ancestor).
    """
    parent_key = _node_key(
        col("parent_id").cast(messages.schema["message_id"].dataType)
    )
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    edges = (
        messages.filter(isnotnull("message_id"))
        .groupBy(_node_key(col("message_id")).alias("node"))
        .agg(F.min(parent_key).alias("above"), F.max(score).alias("gain"))
    )
    jumps, row_count = materialize_with_count(edges, "runs")
    jump_tables = []
    while True:
        jump_tables.append(jumps)
        ancestors = jumps.selectExpr("node AS above", "above AS top", "gain AS more")
        next_jumps = jumps.join(ancestors, "above").selectExpr(
            "node", "top AS above", "gain + more AS gain"
        )
        prev_count, (jumps, row_count) = row_count, materialize_with_count(
            next_jumps, "runs"
        )
        # Each doubling drops at least one rooted node while any remain. An unchanged row count
        # means only nodes in or below a cycle are left.
        if row_count in (0, prev_count):
            return jump_tables, jumps


def _render_conversations(
    path_nodes: DataFrame, messages: DataFrame, template: ChatTemplate
) -> DataFrame:
    turn_cols = (sanitize_text("role").alias("role"), sanitize_text().alias("text"))
    bodies = messages.select(*_MESSAGE_KEY, *turn_cols)
    path_positions = path_nodes.select(
        "node.*", struct("branch", "score", "position").alias("place")
    )
    if hot_keys := HotKeys.of(messages, ["conv_id"], LARGE_TREE_MESSAGES):
        path_positions = materialize(path_positions, "places")
        bodies = _prune_large_trees(bodies, path_positions, hot_keys)
    # Use a window to share the groupBy's shuffle; a join would need an extra shuffle by message.
    message_positions = collect_list("place").over(Window.partitionBy(*_MESSAGE_KEY))
    conversations = (
        bodies.unionByName(path_positions, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("places", message_positions)
        .filter(isnull("place"))
        .select("conv_id", "role", "text", inline("places"))
        .groupBy("conv_id", "branch", "score")
        .agg(
            sort_array(collect_list(struct("position", "role", "text"))).alias("turns")
        )
    )
    return expand_struct(conversations, template.render(col("turns"))).drop("turns")


def _prune_large_trees(
    bodies: DataFrame, places: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """For trees in `hot_keys`, drop the messages that are not on a selected path (`places`)."""
    node_key = _node_key(col("message_id")).alias("node")
    flagged = hot_keys.flag(bodies, "is_large").select("*", node_key)
    selected = flagged.filter("is_large").join(
        places.select(node_key), "node", "left_semi"
    )
    return flagged.filter("NOT is_large").unionByName(selected).select(*bodies.columns)
