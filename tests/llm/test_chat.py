"""Tests for reply trees and chat formatting. All messages and chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from moodwire.llm.chat_format import (
    ChatTemplate,
    format_paths,
    compute_conversation_digests,
)
from moodwire.llm.reply_trees import select_best_paths, threads_to_trees
from moodwire.llm.threads import format_threads
from moodwire.sources.tables import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_corpus_table, prose, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id LONG, message_id LONG, parent_id LONG, role STRING, text STRING, score DOUBLE"
TURN_SCHEMA = (
    "tree_id LONG, branch INT, branch_score DOUBLE, turn LONG, role STRING, text STRING"
)


def messages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, MESSAGE_SCHEMA).coalesce(2)
    )


def brute_force_paths(rows: list[tuple]) -> list[tuple]:
    rows_by_id = {row[:2]: row for row in rows}
    paths_by_tree = defaultdict(list)
    for tree_id, leaf_id in rows_by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [rows_by_id[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in rows_by_id:
            path.insert(0, rows_by_id[tree_id, path[0][2]])
        paths_by_tree[tree_id].append(
            (-sum(row[5] for row in path) / len(path), -len(path), leaf_id, path)
        )
    return [
        (tree_id, branch, -negated_score, turn, row[3], row[4])
        for tree_id, paths in paths_by_tree.items()
        for branch, (negated_score, _, _, path) in enumerate(sorted(paths), start=1)
        for turn, row in enumerate(path)
    ]


def brute_force_digests(thread: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in thread if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in thread)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return len(thread), turns_digest, len(loss_text), loss_digest


def test_ranked_paths_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            tree_id,
            n,
            n - rng.randint(1, 3),
            "user",
            f"{tree_id}/{n}",
            float(rng.randrange(3)),
        )
        for tree_id, size in enumerate([1, 2, 9, 24])
        for n in range(size)
    ]
    rows += [
        (9, n, 0 if n else None, "assistant", f"reply {n}", 1.0) for n in range(40)
    ]
    assert_rows_equal(
        select_best_paths(messages(spark, rows), branches=None), brute_force_paths(rows)
    )


def test_selects_best_branch_from_malformed_trees(spark, without_broadcasts):
    rows = [
        (1, 1, None, "user", "question", None),
        (1, 2, 1, "assistant", "poor", 1.0),
        (1, 3, 1, "assistant", "draft", 0.0),
        *[(1, 3, 1, "assistant", "good", 4.0)] * 2,
        (1, None, 3, "user", "without an id", 9.0),
        (None, 5, 77, None, None, 3.0),
        (2, 1, 2, "user", "in a cycle", 1.0),
        (2, 2, 1, "user", "in a cycle", 1.0),
        (2, 3, 2, "user", "under a cycle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
    ]
    expected = [(1, 1, 2.0, 0, "user", "question"), (1, 1, 2.0, 1, "assistant", "good")]
    assert_rows_equal(
        select_best_paths(messages(spark, rows)), [*expected, (None, 1, 3.0, 0, "", "")]
    )


def test_thread_preserves_rows_with_gaps_ties_and_nulls(spark):
    thread = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        *[(1, 7, "tool", "c")] * 2,
        (1, None, "x"),
    ]
    conversations_df = with_conflicting_columns(
        make_corpus_table(spark, "conversations", [*thread[::-1], (2, 3), (None,)])
    )
    turns_df = select_best_paths(threads_to_trees(conversations_df)).select(
        "tree_id", "turn", "text"
    )
    expected = [(1, turn, text) for turn, text in enumerate(["a", "b", "c", "c", ""])]
    assert_rows_equal(turns_df, [*expected, (2, 0, ""), (None, 0, "")])


@pytest.mark.parametrize("turns_per_row", [3, 100])
def test_short_and_long_threads_round_trip_in_order(spark, many_tasks, turns_per_row):
    tied_turns = [(0, None, "z"), (0, "assistant", "a</s>"), (0, "assistant", "b")]
    threads = {
        1: [
            *tied_turns,
            *[(7, "tool", "c")] * 2,
            (None, "assistant", None),
            (None, "user", "\\"),
        ],
        2: tied_turns,
        3: [(5, "assistant", prose(50_000, "long")), (None, None, None)],
        None: [(-1, "user", ""), (4, "assistant", "é😀")],
    }
    rows = [(conv_id, *row) for conv_id, thread in threads.items() for row in thread]
    conversations_df = with_conflicting_columns(
        make_corpus_table(spark, "conversations", rows[::-1])
    )
    formatted_df = format_threads(conversations_df, turns_per_row=turns_per_row)

    def expected_digests(thread: list[tuple]) -> tuple:
        return brute_force_digests(
            [(role or "", text or "") for _, role, text in thread]
        )

    digests_df = compute_conversation_digests(formatted_df).drop(
        "branch", "formatted_chars"
    )
    assert_rows_equal(
        digests_df,
        [(conv_id, *expected_digests(thread)) for conv_id, thread in threads.items()],
    )
    tree_formatted_df = format_paths(
        select_best_paths(threads_to_trees(conversations_df)),
        turns_per_row=turns_per_row,
    )
    assert formatted_df.dtypes == tree_formatted_df.dtypes
    assert sorted(map(str, formatted_df.collect())) == sorted(
        map(str, tree_formatted_df.collect())
    )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [
        (1, 1, 0.0, 0, "user", "😀</s>"),
        (1, 1, 0.0, 1, "assistant", "[INST] a\\b"),
    ]
    (result,) = format_paths(create_small_dataframe(spark, rows, TURN_SCHEMA)).collect()
    assert result.formatted == (
        r"<s>[ROLE]user[/ROLE]😀<\/s></s><s>[ROLE]assistant[/ROLE][\INST] a\\b</s>"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        r"[\INST] a\\b"
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ())],
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.separator,
        template.end,
        *"<s> </ s> [INST] \\ \\\\".split(),
    ]
    fragments += ["\n", "é😀", "$1", "<", "[", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)]
    roles = ["user", "assistant", "assistant", "", template.separator, "\\"]
    threads = [[(rng.choice(roles), text) for text in texts[n::20]] for n in range(20)]
    threads.append([("assistant", prose(100_000, "long"))])
    rows = [
        (n, 1, 0.0, index, *turn)
        for n, t in enumerate(threads)
        for index, turn in enumerate(t)
    ]

    formatted_df = format_paths(
        create_small_dataframe(spark, rows, TURN_SCHEMA), template, turns_per_row=8
    )
    digests_df = compute_conversation_digests(formatted_df, template).drop(
        "branch", "formatted_chars"
    )
    assert_rows_equal(
        digests_df, [(n, *brute_force_digests(t)) for n, t in enumerate(threads)]
    )
