"""Projections, filters and aggregations used to build the reports."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from moodwire.functions.parsing import parse_count


def select_and_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select the columns in `names`, in order, and rename each to its mapped value."""
    return df.select(*(_quoted_column(old).alias(new) for old, new in names.items()))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep the rows whose `column` matches an SQL ``LIKE`` pattern. Nulls never match."""
    return df.filter(_quoted_column(column).like(pattern))


def cast_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string counts as 32-bit integers. Unparseable values become null."""
    return df.withColumns({name: parse_count(_quoted_column(name)) for name in columns})


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of `columns` are non-null."""
    return reduce(and_, (_quoted_column(name).isNotNull() for name in columns))


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null in any of `columns` (all columns by default)."""
    return df.filter(is_complete(columns or df.columns))


def build_completeness_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that count total rows, nulls per column and rows without nulls."""
    return [
        F.count("*").alias("rows_before"),
        *(
            F.count_if(_quoted_column(name).isNull()).alias(f"null_{name}")
            for name in columns
        ),
        F.count_if(is_complete(columns)).alias("rows_after"),
    ]


def row_count(df: DataFrame) -> DataFrame:
    """Count nulls per column and rows before and after `drop_nulls`, as one row in one pass."""
    return df.agg(*build_completeness_aggregates(df.columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and null count, in one pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(_quoted_column(name).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def flatten_struct(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named ``<parent><separator><child>``.

    Arrays and maps are left unchanged.
    """

    def iter_leaf_columns(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaf_columns(
                column[field.name], f"{name}{separator}{field.name}", field.dataType
            )

    flat_df = df.select(
        *(
            leaf
            for f in df.schema
            for leaf in iter_leaf_columns(_quoted_column(f.name), f.name, f.dataType)
        )
    )
    if len(set(flat_df.columns)) < len(flat_df.columns):
        raise ValueError(
            f"separator {separator!r} gives two columns one name: {flat_df.columns}"
        )
    return flat_df


def split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` batches by hash of `key`. Each row is in exactly one batch."""
    return [
        df.filter(assign_batch(key, num_batches) == batch_index)
        for batch_index in range(num_batches)
    ]


def assign_batch(key: str, num_batches: int) -> Column:
    """Return the 0-based batch index that `split_into_batches` assigns to a row."""
    return F.pmod(F.xxhash64(_quoted_column(key)), F.lit(num_batches))


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since flattened names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")
