"""Exact rank statistics for groups that are too large to sort in a single task.

Rows are first aggregated by distinct score, so ties cannot cause skew. Approximate quantiles then split the scores into
buckets of about one partition each. Each bucket is sorted independently and offset by the totals of the lower buckets,
so the result is exact regardless of the bucket boundaries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.arrays import constant
from chartloom.functions.logits import array_sum
from chartloom.runtime.execution import get_shuffle_partitions

# These bound the error in each class's distribution to 1 / 400 + 1 / 1000, and the AUC error to twice that.
_SKETCH_QUANTILES = 200
_SKETCH_ACCURACY = 1000

# At this row count, the scores for one label take 64 MB.
MAX_PACKED_ROWS = 2**23


def _with_score_bucket(
    df: DataFrame, score_col: str, reference_df: DataFrame
) -> DataFrame:
    """Add ``range``, a bucket index that increases with the score. Scans ``reference_df`` to find the boundaries."""
    n_buckets = get_shuffle_partitions(df)
    quantile_levels = constant(
        [i / n_buckets for i in range(n_buckets)], "array<double>"
    )
    quantiles = (
        reference_df.select(
            F.percentile_approx(score_col, quantile_levels, 4 * n_buckets)
        ).first()[0]
        or []
    )
    edges = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *(float(edge) for edge in quantiles if not math.isnan(edge)),
        }
    )
    bucketed_df = Bucketizer(
        splits=edges, inputCol=score_col, outputCol="range", handleInvalid="keep"
    ).transform(df)
    return bucketed_df.withColumn("range", F.col("range").cast("int"))


def _sum_below(count_col: str, partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(count_col).over(window))


def roc_auc(cells: DataFrame, by: Sequence[str], **counts: Column) -> DataFrame:
    """Compute exact ROC AUC per group from the ``positive`` and ``score`` columns, counting tied pairs as half.

    Returns ``n_positive``, ``n_negative`` and ``roc_auc``, which is null if either count is 0. Each keyword argument
    adds a count of the rows matching its condition, without an extra pass.
    """
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    counts = {
        "n_positive": F.col("positive"),
        "n_negative": ~F.col("positive"),
        **counts,
    }
    score_counts = cells.groupBy(*by, "score").agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()]
    )
    score_counts = score_counts.withColumn("wins", 0.5 * n_positive * n_negative)
    totals = [F.sum(name).alias(name) for name in [*counts, "wins"]]

    def merge_partial_counts(
        df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        u_statistic = F.col("wins") + n_positive.cast("double") * _sum_below(
            "n_negative", group_cols, order_col
        )
        return df.withColumn("wins", u_statistic).groupBy(*group_cols).agg(*totals)

    # Use a hash as the first window key so that most sort comparisons are resolved on one column.
    bucketed_df = _with_score_bucket(score_counts, "score", cells).withColumn(
        "range_key", F.xxhash64(*by, "range")
    )
    group_totals = merge_partial_counts(
        merge_partial_counts(bucketed_df, ["range_key", *by, "range"], "score"),
        by,
        "range",
    )
    return group_totals.select(
        *by,
        *counts,
        F.try_divide("wins", n_positive.cast("double") * n_negative).alias("roc_auc"),
    )


def packed_label_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the same result as ``roc_auc`` per group and ``label_idx``, plus ``tp`` and ``fp`` for scores above 0.

    Every row must have the same number of finite ``logits``, with distinct indices into them in ``true_places``. Each
    batch's scores for a label are packed into a single row before the shuffle. One task then sorts all scores for a
    group and label, so groups must not exceed ``MAX_PACKED_ROWS`` rows.
    """
    by = list(by)

    def pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(by)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(by, use_threads=False).aggregate(
                [("row", "list")]
            )
            for row_indices in groups["row_list"]:
                group = batch.take(row_indices.values)
                scores = (
                    group["logits"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(group), -1)
                    .T.copy()
                )
                is_positive = np.zeros(scores.shape, bool)
                true_indices = group["true_places"]
                is_positive[
                    true_indices.flatten().to_numpy(),
                    true_indices.value_parent_indices().to_numpy(),
                ] = True
                columns = {name: pa.repeat(group[name][0], len(scores)) for name in by}
                columns["label_idx"] = np.arange(len(scores), dtype=np.int32)
                for name, masks in {
                    "positives": is_positive,
                    "negatives": ~is_positive,
                }.items():
                    # Sort the scores so that repeated values compress well.
                    sorted_scores = [
                        np.sort(values[mask]).tobytes()
                        for values, mask in zip(scores, masks)
                    ]
                    columns[name] = pa.array(sorted_scores, pa.binary())
                yield pa.record_batch(columns)

    def compute_label_stats(table: pa.Table) -> pa.Table:
        buffers = (
            b"".join(table[name].to_pylist()) for name in ("positives", "negatives")
        )
        positives, negatives = (np.sort(np.frombuffer(buffer)) for buffer in buffers)
        u_statistic = (
            sum(
                negatives.searchsorted(positives, side).sum()
                for side in ("left", "right")
            )
            / 2
        )
        counts = {"n_positive": len(positives), "n_negative": len(negatives)}
        counts |= {
            "tp": (positives > 0).sum(),
            "fp": (negatives > 0).sum(),
            "wins": u_statistic,
        }
        group_key = {name: table[name][:1] for name in (*by, "label_idx")}
        return pa.table(
            group_key | {name: np.array([count]) for name, count in counts.items()}
        )

    def build_schema(columns_ddl: str) -> StructType:
        return StructType(
            [
                *df.select(*by).schema,
                *StructType.fromDDL(f"label_idx int, {columns_ddl}"),
            ]
        )

    packed_df = df.select(*by, "logits", "true_places").mapInArrow(
        pack_scores, build_schema("positives binary, negatives binary")
    )
    stats_schema = build_schema(
        "n_positive bigint, n_negative bigint, tp bigint, fp bigint, wins double"
    )
    label_stats = packed_df.groupBy(*by, "label_idx").applyInArrow(
        compute_label_stats, stats_schema
    )
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return label_stats.withColumn("roc_auc", F.try_divide("wins", n_pairs)).drop("wins")


def approximate_roc_auc(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.007 using one quantile sketch per class. Only the sketches are shuffled."""
    midpoints = constant(
        [(i + 0.5) / _SKETCH_QUANTILES for i in range(_SKETCH_QUANTILES)],
        "array<double>",
    )
    is_positive = F.col("positive")
    score = F.col("score")
    sketches = cells.groupBy(*by).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
        F.percentile_approx(
            F.when(is_positive, score), midpoints, _SKETCH_ACCURACY
        ).alias("positives"),
        F.percentile_approx(
            F.when(~is_positive, score), midpoints, _SKETCH_ACCURACY
        ).alias("negatives"),
    )

    def sum_positive_ranks(tie_break: int) -> Column:
        """Sum the zero-based ranks of the positives among all quantiles, placing them first (-1) or last (1) in ties."""

        def tag_quantiles(quantiles_col: str, tag: int) -> Column:
            return F.transform(
                quantiles_col,
                lambda value: F.struct(value.alias("value"), F.lit(tag).alias("tag")),
            )

        sorted_quantiles = F.sort_array(
            F.concat(
                tag_quantiles("positives", tie_break), tag_quantiles("negatives", 0)
            )
        )
        return array_sum(
            F.transform(
                sorted_quantiles, lambda quantile, rank: F.abs(quantile.tag) * rank
            )
        )

    u_statistic = (
        sum_positive_ranks(-1) + sum_positive_ranks(1)
    ) / 2 - _SKETCH_QUANTILES * (_SKETCH_QUANTILES - 1) / 2
    return sketches.select(
        *by,
        "n_positive",
        "n_negative",
        (u_statistic / _SKETCH_QUANTILES**2).alias("roc_auc"),
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], score_col: str, counts: Sequence[str]
) -> DataFrame:
    """For each count column ``x``, add ``x_below`` (its sum over lower scores in the group) and ``x_total``.

    ``df`` must have one row per group and score. It is scanned three times, so it should be materialized first.
    """
    bucketed_df = _with_score_bucket(df, score_col, df)
    bucket_keys = [*by, "range"]
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *[_sum_below(name, by, "range").alias(f"{name}_below") for name in counts],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in counts
        ],
    )
    running_totals = {
        f"{name}_below": F.col(f"{name}_below")
        + _sum_below(name, bucket_keys, score_col)
        for name in counts
    }
    return (
        bucketed_df.join(offsets, bucket_keys).withColumns(running_totals).drop("range")
    )
