"""Select conversations from reply trees.

A message table has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are
traversed by pointer jumping with self-joins, so a thread of n messages takes about log2(n) joins
and no tree is ever collected into a single task. Message texts are excluded from those joins.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.documents import text_or_empty
from moodwire.llm.ordering import with_running_total
from moodwire.operators.joins import MIN_HOT_ROWS, skew_aware_join
from moodwire.workspace import materialize


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top `branches` root-to-leaf paths, or of all paths if None.

    The output columns are `tree_id`, `branch` (1-based rank), `branch_score`, `turn` (0-based),
    `role` and `text`. Paths are ranked by mean message score, then longest first, then by leaf id.

    A message whose parent is null or missing from its tree is a root. Messages in or below a cycle
    are dropped, as are those with a null id. Rows that share an id are deduplicated, keeping the
    greatest by score, parent, role and text. A null score is 0, a null role or text is empty, and a
    null tree id is a regular value. Other input columns are ignored; empty input returns no rows.
    """
    return join_message_texts(rank_paths(messages, branches), messages, branches)


def join_message_texts(
    paths_df: DataFrame, messages: DataFrame, branches: int | None = 1
) -> DataFrame:
    """Inner-join the `rank_paths` output to `messages`, returning the `select_best_paths` schema."""
    texts_df = _deduplicate_messages(messages, "role", "text").select(
        "node", "role", "text"
    )
    if branches is not None and branches <= MIN_HOT_ROWS:
        # No join key can be skewed, so a plain join reuses the partitioning from deduplication.
        turns_df = paths_df.join(texts_df, "node")
    else:
        turns_df = skew_aware_join(
            paths_df, materialize(texts_df, "texts"), "node", ["branch"]
        )
    tree_id = F.col("node.tree").alias("tree_id")
    return turns_df.select(tree_id, "branch", "branch_score", "turn", "role", "text")


def rank_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Rank paths as in `select_best_paths`, returning `node` (`tree`, `id`) instead of role and text.

    Only ids and scores are read, so `messages` needs no other columns.
    """
    nodes_df = materialize(_deduplicate_messages(messages), "nodes")
    resolved_df, jump_tables = _compute_ancestors(nodes_df)
    parents_df = nodes_df.select(F.col("above").alias("node")).distinct()
    leaves_df = resolved_df.join(parents_df, "node", "left_anti").select(
        "node",
        (F.col("total") / F.col("depth")).alias("branch_score"),
        (F.col("depth") - 1).alias("turn"),
    )
    rank_window = Window.partitionBy("node.tree").orderBy(
        F.desc("branch_score"), F.desc("turn"), "node.id"
    )
    paths_df = leaves_df.withColumn("branch", F.row_number().over(rank_window))
    if branches is not None:
        # Spark pushes this limit below the shuffle, so huge trees are pruned map-side.
        paths_df = paths_df.filter(F.col("branch") <= branches)
    paths_df = materialize(paths_df, "paths")
    for level in reversed(range(len(jump_tables))):
        ancestors_df = skew_aware_join(
            paths_df, jump_tables[level], "node", ["branch"]
        ).withColumns({"node": F.col("above"), "turn": F.col("turn") - 2**level})
        paths_df = paths_df.union(
            materialize(ancestors_df.select(paths_df.columns), "paths")
        )
    return paths_df


def threads_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert `conv_id`, `turn`, `role` and `text` rows to messages, each replying to the previous.

    No rows are dropped: turns may have gaps, null turns sort last, and rows that share a turn are
    ordered by role and text. All scores are 0.
    """
    turns_df = conversations.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    )
    order_by = ["conv_id", F.col("turn").asc_nulls_last(), "role"]
    numbered_df, _ = with_running_total(
        turns_df, "message_id", F.lit(1), order_by, ties=["text"]
    )
    return to_reply_chains(numbered_df, "role", "text")


def to_reply_chains(numbered_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert rows with a `conv_id` and consecutive `message_id`s to linear reply chains."""
    return numbered_df.select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        (F.col("message_id") - 1).alias("parent_id"),
        *passthrough_cols,
        F.lit(0.0).alias("score"),
    )


def _deduplicate_messages(messages: DataFrame, *string_cols: str) -> DataFrame:
    """Return one row per `node` with its `score`, its parent node as `above`, and `string_cols`."""
    tree = F.col("tree_id").alias("tree")
    content = F.struct(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.struct(tree, F.col("parent_id").alias("id")).alias("above"),
        *(text_or_empty(name).alias(name) for name in string_cols),
    )
    node = F.struct(tree, F.col("message_id").alias("id")).alias("node")
    keyed_df = messages.filter(F.col("message_id").isNotNull()).select(
        node, content.alias("content")
    )
    return (
        keyed_df.groupBy("node")
        .agg(F.max("content").alias("content"))
        .select("node", "content.*")
    )


def _compute_ancestors(nodes_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's `depth` and `total` score from the root, and the ancestor jump tables.

    Jump table k maps each node to its ancestor 2 ** k steps up, in `above`. A pending node holds
    the sums up to but excluding that ancestor. Each iteration adds the ancestor's sums and advances
    to the ancestor's pointer.
    """
    node_ids_df = nodes_df.select(
        F.col("node").alias("above"), F.lit(True).alias("known")
    )
    state_df = skew_aware_join(nodes_df, node_ids_df, "above", ["node"], "left").select(
        "node",
        F.when(F.col("known"), F.col("above")).alias("above"),
        F.lit(1).cast("long").alias("depth"),
        F.col("score").alias("total"),
    )
    resolved_dfs, jump_tables = [], []
    while True:
        state_df = materialize(state_df, "ancestors")
        n_rows, n_pending = state_df.select(F.count("*"), F.count("above")).first()
        resolved_dfs.append(state_df.filter(F.col("above").isNull()))
        resolved_df = reduce(DataFrame.union, resolved_dfs)
        # If no node reached a root in this iteration, the remaining nodes are in or below a cycle.
        if n_pending in (0, n_rows):
            return resolved_df, jump_tables
        pending_df = state_df.filter(F.col("above").isNotNull())
        jump_tables.append(pending_df.select("node", "above"))
        ancestors_df = resolved_df.union(pending_df).toDF(
            "above", "next", "more_depth", "more_total"
        )
        state_df = skew_aware_join(pending_df, ancestors_df, "above", ["node"]).select(
            "node",
            F.col("next").alias("above"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
            (F.col("total") + F.col("more_total")).alias("total"),
        )
