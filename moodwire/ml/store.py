"""Save and load fitted models as single-row Parquet tables that any Parquet reader can inspect."""

from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.ml.features import NUM_BUCKETS
from moodwire.ml.forest import ForestModel
from moodwire.ml.labels import POLARITIES, SENTIMENTS
from moodwire.ml.logistic import LogisticModel
from moodwire.ml.models import SentimentModel
from moodwire.ml.naive_bayes import NaiveBayesModel
from moodwire.ml.search import SearchResult
from moodwire.sources.tables import store_table

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (ForestModel, LogisticModel, NaiveBayesModel)
}

# Metadata needed to interpret a model's parameters. Saved with the model and validated on load.
_MODEL_METADATA = {
    "num_buckets": NUM_BUCKETS,
    "polarities": list(POLARITIES),
    "sentiments": list(SENTIMENTS),
}


def save_model(
    spark: SparkSession, model: SentimentModel, path: str, replace: bool = False
) -> None:
    """Save `model` with its feature weights and label metadata."""
    store_table(_model_to_dataframe(spark, model), path, replace)


def save_search(
    spark: SparkSession, search_result: SearchResult, path: str, replace: bool = False
) -> None:
    """Save the best model of a search in the `save_model` format, along with the leaderboard."""
    leaderboard = search_result.leaderboard.select(
        F.collect_list(F.struct("*"))
    ).scalar()
    model_df = _model_to_dataframe(spark, search_result.model).withColumn(
        "leaderboard", leaderboard
    )
    store_table(model_df, path, replace)


def load_search(spark: SparkSession, path: str) -> SearchResult:
    """Load a search result written by `save_search`."""
    model_df = spark.read.parquet(path)
    if "leaderboard" not in model_df.columns:
        raise ValueError(f"the model at {path} did not come from a search")
    return SearchResult(
        model_df.select(F.inline("leaderboard")), load_model(spark, path)
    )


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    """Load a model of any type written by `save_model`."""
    (record,) = spark.read.parquet(path).limit(1).toArrow().to_pylist()
    for name, expected in _MODEL_METADATA.items():
        if record.get(name) != expected:
            raise ValueError(
                f"the model at {path} has {name} {record.get(name)}, not {expected}"
            )
    model_cls = _MODEL_CLASSES[record["family"]]
    return model_cls(
        **{field.name: np.array(record[field.name]) for field in fields(model_cls)}
    )


def _model_to_dataframe(spark: SparkSession, model: SentimentModel) -> DataFrame:
    columns = {name: [value] for name, value in _MODEL_METADATA.items()}
    columns["family"] = [type(model).__name__]
    columns |= {
        field.name: _to_singleton_array(getattr(model, field.name))
        for field in fields(model)
    }
    return spark.createDataFrame(pa.table(columns))


def _to_singleton_array(value: np.ndarray | float) -> pa.Array:
    """Wrap `value` in a one-element array, typed explicitly as inference fails on empty arrays."""
    array = np.asarray(value)
    arrow_type = pa.from_numpy_dtype(array.dtype)
    for _ in range(array.ndim):
        arrow_type = pa.list_(arrow_type)
    return pa.array([array.tolist()], arrow_type)
