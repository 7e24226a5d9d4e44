"""Apply a chat template to conversations, escaping control strings to prevent turn injection."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.workers import (
    Batches,
    arrow_schema,
    map_batches,
    iter_row_chunks,
    to_record_batch,
)

TURNS_PER_ROW = 1024

_DIGEST_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `start`, role, `separator`, text and `end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or `reserved` string: `</s>` becomes `<\\/s>`. Parsing reverses this.
    """

    start: str = "<s>[ROLE]"
    separator: str = "[/ROLE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[ROLE]", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(rf"\Q{control}\E" for control in self._controls())
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern})(.)", r"$1\\")

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a formatted conversation."""
        start, separator, end = map(re.escape, (self.start, self.separator, self.end))
        for match in re.finditer(f"(?s){start}(.*?){separator}(.*?){end}", formatted):
            yield self.unescape(match[1]), self.unescape(match[2])

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved


def format_paths(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each `select_best_paths` path as a conversation with `formatted` and `loss_spans`.

    Each span holds the `start` and `end` offsets, in code points, of the text of one turn by the
    trained role. To bound row size, conversations with more than `turns_per_row` turns are split
    across rows numbered by `part`. `whole` flags conversations with fewer than `turns_per_row`
    turns, which always fit in one row. Text is never truncated.
    """
    part = F.floor(F.col("turn") / turns_per_row).alias("part")
    parts = turns.groupBy("tree_id", "branch", part).agg(
        F.first("branch_score").alias("branch_score"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
    )
    is_whole = (F.col("part") == 0) & (F.size("turns") < turns_per_row)
    return apply_template(parts.withColumn("whole", is_whole), template)


def apply_template(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace `turns`, an array of non-null roles and texts, with `formatted` and `loss_spans`."""
    start, separator, end = map(
        F.lit, (template.start, template.separator, template.end)
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(start, template.escape(turn["role"]), separator).alias("head"),
            template.escape(turn["text"]).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        body_start = acc["chars"] + F.length(turn["head"])
        body_end = body_start + F.length(turn["body"])
        span = F.struct(body_start.alias("start"), body_end.alias("end"))
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span))
        next_offset = body_end + len(template.end)
        return F.struct(
            next_offset.alias("chars"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    initial_acc = F.struct(
        F.lit(0).cast("long").alias("chars"), empty_spans.alias("spans")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], end)
    )
    output_columns = {
        "formatted": F.array_join(rendered_turns, ""),
        "loss_spans": F.aggregate("turns", initial_acc, accumulate_spans)["spans"],
    }
    df = df.withColumn("turns", F.transform("turns", escape_turn))
    return df.withColumns(output_columns).drop("turns")


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_paths` and compute per-conversation digests for auditing.

    `turns_sha256` covers the role and text of every turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans. Only
    conversations not flagged `whole` are shuffled, so their parts can be streamed in order.
    """
    schema = f"""
        tree_id {formatted.schema["tree_id"].dataType.simpleString()}, branch INT, n_turns BIGINT,
        turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"""
    multipart = (
        formatted.filter("NOT whole")
        .repartition("tree_id", "branch")
        .sortWithinPartitions("tree_id", "branch", "part")
    )
    all_parts = formatted.filter("whole").union(multipart)
    ordered = all_parts.select("tree_id", "branch", "formatted", "loss_spans")
    return map_batches(
        ordered, partial(_digest_batches, template, arrow_schema(schema)), schema
    )


def _digest_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    conversations = groupby(
        chain.from_iterable(iter_row_chunks(batches)), key=lambda row: row[:2]
    )
    digests = (
        (*key, *_digest_conversation(template, parts)) for key, parts in conversations
    )
    while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield to_record_batch(rows, schema)


def _digest_conversation(template: ChatTemplate, parts: Iterator[tuple]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, _, formatted, spans in parts:
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in spans:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
