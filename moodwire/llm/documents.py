"""Column expressions on documents, and carrying decisions about documents back to their rows.

A document is a distinct pair of id and text. So repeated rows share one decision, while rows
with a null or reused id and different texts each get their own.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.execution import broadcast_if_small

DOCUMENT_KEY_SCHEMA = "document STRUCT<id: BIGINT, text_hash: BIGINT>"


def document_key(id_column: str = "doc_id") -> Column:
    """A small stand-in for a document. As a struct it matches in joins even if the id is null."""
    doc_id = F.col(id_column).cast("long")
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def text_or_empty(column: str = "text") -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def select_keyed_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """`document` and a never null `text`, as a string or as its UTF-8 `binary`."""
    return docs.select(
        document_key().alias("document"), text_or_empty().cast(text_type).alias("text")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """`name`, changed as needed to differ from the columns of `df`."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join `docs` to a stored table with a `document` key. If that is small, no text moves."""
    key = get_unique_column_name(docs, "document")
    keyed = broadcast_if_small(decisions.withColumnRenamed("document", key))
    return docs.join(keyed, document_key() == F.col(key), how).drop(key)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    An expression that is named inside a lambda is otherwise computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    words: Column, width: int | Column, function: Callable[[Column, Column], Column]
) -> Column:
    """`function(window, start)` for each run of `width` words; starts count from 1.

    `words` should be bound by `let`. Fewer words than `width` give an empty array.
    """
    windows = F.size(words) - width + 1
    starts = F.when(windows > 0, F.sequence(F.lit(1), windows)).otherwise(F.array())
    return F.transform(
        starts, lambda start: function(F.slice(words, start, width), start)
    )
