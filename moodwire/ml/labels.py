"""Selection of labeled posts, and mappings between polarities, class labels and sentiments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.operators.relational import drop_nulls, select_and_rename

# The polarity and name of classes 0 and 1. The order is fixed: indexing classes by
# frequency would swap their meaning whenever positive posts are the majority.
POLARITIES = (0, 4)
SENTIMENTS = ("negative", "positive")


def select_text_and_target(posts: DataFrame) -> DataFrame:
    """Select the ``text`` and ``target`` training columns, keeping nulls."""
    return select_and_rename(posts, {"text": "text", "polarity": "target"})


def filter_labeled_posts(posts: DataFrame) -> DataFrame:
    """Return ``post_id``, ``text`` and ``target`` for negative and positive posts with text."""
    renamed = select_and_rename(
        posts, {"post_id": "post_id", "text": "text", "polarity": "target"}
    )
    return drop_nulls(renamed, ["text"]).filter(F.col("target").isin(*POLARITIES))


def to_class_label(target: Column) -> Column:
    """Map the positive polarity to 1.0 and the negative polarity to 0.0."""
    return (target == POLARITIES[1]).cast("double")


def to_sentiment_name(is_positive: Column) -> Column:
    """Map a predicted class to its sentiment name."""
    return F.when(is_positive, SENTIMENTS[1]).otherwise(SENTIMENTS[0])


def to_polarity(is_positive: Column) -> Column:
    """Map a predicted class to its polarity."""
    return F.when(is_positive, POLARITIES[1]).otherwise(POLARITIES[0])


def index_labels(posts: DataFrame) -> DataFrame:
    """Return one row per ``target`` with its class index by frequency and alphabetically.

    These match the frequency and alphabetical orderings of MLlib's `StringIndexer`. If they
    differ, a model trained with the default frequency ordering has its classes swapped.
    """
    target_str = F.col("target").cast("string")

    def index_by(*order_cols: Column) -> Column:
        return (F.row_number().over(Window.orderBy(*order_cols)) - 1).cast("double")

    class_counts = posts.groupBy("target").agg(F.count("*").alias("n"))
    return class_counts.withColumns(
        {
            "label": index_by(F.desc("n"), target_str),
            "label_alphabetical": index_by(target_str),
        }
    )
