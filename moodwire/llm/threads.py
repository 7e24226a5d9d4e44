"""Format stored conversations as reply trees, shuffling nearly all message text only once.

Paths are computed from message ids alone. A short thread's messages are then aggregated into one
row with its path, where their sorted positions match those ids. Only threads with too many turns
for one row have their messages numbered, joined and formatted across multiple tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.chat_format import (
    TURNS_PER_ROW,
    ChatTemplate,
    apply_template,
    format_paths,
)
from moodwire.llm.documents import text_or_empty
from moodwire.llm.reply_trees import (
    to_reply_chains,
    rank_paths,
    threads_to_trees,
    join_message_texts,
)
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize


def format_threads(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format conversations with a chat template, minimizing shuffles.

    Returns the same rows as `format_paths(select_best_paths(threads_to_trees(conversations)))`.
    See those functions for how nulls, ties, duplicates, extra columns and empty input are handled.
    """
    thread_key = F.struct("conv_id").alias("thread")
    turns = conversations.select(
        thread_key, "conv_id", "turn", "role", text_or_empty().alias("text")
    )
    turn_counts = turns.groupBy("thread").agg(F.count("*").alias("n_turns"))
    long_threads = materialize(
        turn_counts.filter(F.col("n_turns") >= turns_per_row).select("thread"),
        "threads",
    )
    if long_threads.isEmpty():
        return _format_short_threads(
            rank_paths(_build_thread_chains(turns)), turns, template
        )

    def exclude_long_threads(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, long_threads, "thread", ["turn"], "left_anti")

    short_turns = exclude_long_threads(turns)
    long_messages = threads_to_trees(
        skew_aware_join(turns, long_threads, "thread", ["turn"], "left_semi")
    )
    paths = rank_paths(
        _build_thread_chains(short_turns).unionByName(
            long_messages.drop("role", "text")
        )
    )
    short_paths = exclude_long_threads(
        paths.withColumn("thread", F.struct(F.col("node.tree").alias("conv_id")))
    )
    long_formatted = format_paths(
        join_message_texts(paths, long_messages), template, turns_per_row
    )
    return _format_short_threads(short_paths, short_turns, template).unionByName(
        long_formatted
    )


def _build_thread_chains(turns: DataFrame) -> DataFrame:
    """Convert short threads to reply chains with zero-based message ids.

    No tie-breaker is needed: without their text, tied rows are interchangeable.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last())
    return to_reply_chains(
        turns.withColumn(
            "message_id", F.row_number().over(turn_window).cast("long") - 1
        )
    )


def _format_short_threads(
    paths: DataFrame, turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    step = F.struct("turn", "node.id", "branch", "branch_score")
    steps = paths.select(F.col("node.tree").alias("tree_id"), step.alias("step"))
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    messages = turns.select(F.col("conv_id").alias("tree_id"), message.alias("message"))
    steps_and_messages = steps.unionByName(messages, allowMissingColumns=True)
    threads = steps_and_messages.groupBy("tree_id").agg(
        F.sort_array(F.collect_list("step")).alias("path"),
        F.sort_array(F.collect_list("message")).alias("messages"),
    )

    def lookup_message(path_step: Column) -> Column:
        step_message = F.col("messages")[path_step["id"]]
        return step_message.withField(
            "role", F.coalesce(step_message["role"], F.lit(""))
        )

    first_step = F.col("path")[0]
    template_input = threads.select(
        "tree_id",
        first_step["branch"].alias("branch"),
        F.lit(0).cast("long").alias("part"),
        first_step["branch_score"].alias("branch_score"),
        F.transform("path", lookup_message).alias("turns"),
        F.lit(True).alias("whole"),
    )
    return apply_template(template_input, template)
