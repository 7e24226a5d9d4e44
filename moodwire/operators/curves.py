"""ROC and precision-recall metrics, computed from ``label`` and continuous ``score`` columns.

Only rows with label 0 or 1 and a finite score are included. A curve is a cumulative sum over all
of a model's scores, which a plain window would compute in a single task. To avoid that, rows are
aggregated by score and range-partitioned at quantiles into slices of similar size. Each slice is
aggregated independently, and only the per-slice totals are combined.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodwire.execution import broadcast_if_small, get_shuffle_partitions
from moodwire.workspace import checkpointed

CURVE_BINS = 1000
# Mean AUCs that are equal when rounded to this many decimals are treated as tied.
TIE_DECIMALS = 9

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 30


def score_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` (null if a class is absent)."""
    slice_keys = [*group_cols, "slice"]
    slice_totals = _aggregate_rank_sums(
        _count_labels_by_slice(predictions, group_cols), slice_keys, "score"
    )
    return _with_auc(
        _aggregate_rank_sums(
            slice_totals, group_cols, "slice", wins_inside=F.col("wins")
        )
    )


def binned_score_auc(
    predictions: DataFrame, group_cols: Sequence[str], num_bins: int = CURVE_BINS
) -> DataFrame:
    """Approximate `score_auc` with about `num_bins` bins per group to avoid shuffling scores.

    Half of the bins hold a single quantile value of the group's scores, and the others cover the
    intervals between them. Dense ranges and tied scores therefore get their own bins. A bin with
    differing scores holds at most 3 / `num_bins` of the rows, which also bounds the AUC error.
    """
    # Use a struct as the join key so that null group values also match.
    valid_df = _filter_valid_predictions(predictions, group_cols).withColumn(
        "group", F.struct(*group_cols)
    )
    num_edges = num_bins // 2
    percentiles_sql = ", ".join(f"{i / num_edges}D" for i in range(1, num_edges + 1))
    quantiles = F.percentile_approx(
        "score", F.expr(f"array({percentiles_sql})"), 2 * num_bins
    ).alias("edges")
    # Each task emits one sketch per group, so coalescing leaves fewer sketches to merge.
    quantiles_df = (
        valid_df.coalesce(get_shuffle_partitions(valid_df))
        .groupBy("group")
        .agg(quantiles)
    )
    # Checkpoint because recomputed approximate quantiles could differ between downstream tasks.
    edges_df = checkpointed(quantiles_df)
    binned_df = _with_bin(
        valid_df.join(broadcast_if_small(edges_df), "group"), num_edges
    )
    return _with_auc(
        _aggregate_rank_sums(
            _count_labels(binned_df, [*group_cols, "bin"]), group_cols, "bin"
        )
    )


def roc_pr_curve(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one curve point per distinct score (``threshold``), numbered in descending order."""
    slice_keys = [*group_cols, "slice"]
    counts = _count_labels_by_slice(predictions, group_cols).withColumn(
        "points", F.lit(1)
    )
    count_cols = ("points", "positives", "negatives")

    group_window = Window.partitionBy(*group_cols)
    slice_totals = counts.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = slice_totals.select(
        F.struct(*slice_keys).alias("slice_key"),
        *(
            _sum_preceding(
                c, _build_cumulative_window(group_cols, F.desc("slice"))
            ).alias(f"{c}_above")
            for c in count_cols
        ),
        F.sum("positives").over(group_window).alias("all_positives"),
        F.sum("negatives").over(group_window).alias("all_negatives"),
    )

    def cumulative_sum(name: str) -> Column:
        return F.col(f"{name}_above") + F.sum(name).over(
            _build_cumulative_window(["slice_key"], F.desc("score"))
        )

    keyed_counts = counts.withColumn("slice_key", F.struct(*slice_keys))
    # The join shuffles by slice, which is the partitioning the window needs anyway.
    points = keyed_counts.join(offsets.hint("shuffle_hash"), "slice_key").withColumns(
        {
            "position": cumulative_sum("points"),
            "tp": cumulative_sum("positives"),
            "fp": cumulative_sum("negatives"),
        }
    )
    return points.select(
        *group_cols,
        "position",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "all_positives").alias("recall"),
        F.try_divide("fp", "all_negatives").alias("false_positive_rate"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def compute_mean_fold_auc(predictions: DataFrame) -> DataFrame:
    """Compute each candidate's mean ROC AUC (``avg_auc``) over the ``folds`` with both classes."""
    return (
        score_auc(predictions, ["candidate", "fold"])
        .filter(F.col("auc").isNotNull())
        .groupBy("candidate")
        .agg(F.count("*").cast("int").alias("folds"), F.avg("auc").alias("avg_auc"))
    )


def rank_models(candidates: DataFrame) -> DataFrame:
    """Rank candidate models by ``avg_auc``, adding ``position``, ``is_best`` and ``is_worst``.

    Expects one row per candidate. Ties for both best and worst go to the lower candidate number.
    """
    rounded_auc = F.round("avg_auc", TIE_DECIMALS)
    rank_desc = F.row_number().over(
        Window.orderBy(rounded_auc.desc_nulls_last(), "candidate")
    )
    rank_asc = F.row_number().over(
        Window.orderBy(rounded_auc.asc_nulls_last(), "candidate")
    )
    return candidates.withColumns(
        {"position": rank_desc, "is_best": rank_desc == 1, "is_worst": rank_asc == 1}
    )


def _filter_valid_predictions(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    is_finite = (F.col("score") > -math.inf) & (F.col("score") < math.inf)
    return predictions.filter(F.col("label").isin(0, 1) & is_finite).select(
        *group_cols, "label", "score"
    )


def _count_labels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _count_labels_by_slice(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count labels per distinct score and assign each score to a quantile range (``slice``)."""
    valid_df = _filter_valid_predictions(predictions, group_cols)
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(valid_df)
    # Split points affect only load balancing, not the result, so a fixed-size sample is enough.
    sample_size = _SAMPLES_PER_SLICE * num_slices
    sample_df = valid_df.sample(
        sample_size / max(sample_size, predictions.count()), seed=0
    )
    quantiles = sample_df.approxQuantile(
        "score", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    counts = _count_labels(valid_df, [*group_cols, "score"])
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="slice"
    ).transform(counts)
    return bucketed_df.withColumn("slice", F.col("slice").cast("int"))


def _with_bin(df: DataFrame, num_edges: int) -> DataFrame:
    """Add ``bin`` by binary search in the sorted ``edges``: odd on an edge, even between edges."""
    score = F.col("score")
    edges_below = F.col("edges_below")
    search_df = df.withColumn("edges_below", F.lit(0))
    for power in reversed(range(num_edges.bit_length())):
        probe = edges_below + 2**power
        next_edges_below = F.when(F.get("edges", probe - 1) < score, probe).otherwise(
            edges_below
        )
        search_df = search_df.withColumn("edges_below", next_edges_below)
    is_on_edge = F.get("edges", edges_below).eqNullSafe(score)
    return search_df.withColumn("bin", 2 * edges_below + is_on_edge.cast("int"))


def _aggregate_rank_sums(
    label_counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    wins_inside: Column | None = None,
) -> DataFrame:
    """Aggregate ordered score buckets into label totals and the Mann-Whitney U (``wins``).

    ``wins`` counts the positive-negative pairs in which the positive row has the higher score.
    `wins_inside` is that count within one bucket; by default those pairs are ties and count half.
    Pairs are counted as doubles because there can be more than 2**63.
    """
    positives = F.col("positives").cast("double")
    if wins_inside is None:
        wins_inside = positives * F.col("negatives") / 2
    wins = wins_inside + positives * _sum_preceding(
        "negatives", _build_cumulative_window(keys, F.asc(order_col))
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    return label_counts.withColumn("wins", wins).groupBy(*keys).agg(*totals)


def _with_auc(totals: DataFrame) -> DataFrame:
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    filled_df = totals.fillna({"positives": 0, "negatives": 0})
    return filled_df.withColumn("auc", F.try_divide("wins", num_pairs)).drop("wins")


def _build_cumulative_window(keys: Sequence[str], order_by: Column) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_preceding(name: str, cumulative_window: WindowSpec) -> Column:
    return F.sum(name).over(cumulative_window) - F.col(name)
