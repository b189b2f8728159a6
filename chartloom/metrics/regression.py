"""Evaluation metrics for regression models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.logits import are_valid_logits, is_finite
from chartloom.metrics.ranking import with_running_totals
from chartloom.operators.skew import find_hot_keys, salted_join
from chartloom.runtime.workspace import stage

_VALUE_COLUMNS = ("truth", "prediction")


@dataclass(frozen=True)
class RegressionPredictions:
    """Model outputs with a ``true_value`` and a single logit as the prediction. Rows are ignored unless both are finite."""

    outputs: DataFrame
    by: Sequence[str]

    def rows(self) -> DataFrame:
        """Return the valid rows with ``truth`` and ``prediction`` columns added."""
        valid_df = self.outputs.filter(
            is_finite(F.col("true_value")) & are_valid_logits(F.col("logits"), 1)
        )
        return valid_df.withColumns(
            {"truth": F.col("true_value"), "prediction": F.get("logits", 0)}
        )

    def errors(self) -> DataFrame:
        """Compute ``n``, ``mse`` and ``r2`` per evaluation group. ``r2`` is null if the target is constant."""
        return self.rows().groupBy(*self.by).agg(*_error_aggregates())

    def scores(self) -> DataFrame:
        """Compute the ``errors`` metrics plus the Pearson and Spearman correlations and their mean.

        The correlations are null if either the target or the prediction is constant.
        """
        grouped = self._with_ranks().groupBy(*self.by)
        scores_df = grouped.agg(
            *_error_aggregates(),
            _correlation("truth", "prediction").alias("pearson"),
            _correlation("truth_rank", "prediction_rank").alias("spearman"),
        )
        return scores_df.withColumn(
            "corr_mean", (F.col("pearson") + F.col("spearman")) / 2
        )

    def _with_ranks(self) -> DataFrame:
        """Add the target and prediction ranks within each evaluation group. Ties get their average rank."""
        df = self.rows().select(
            *self.by,
            *_VALUE_COLUMNS,
            F.xxhash64(*self.outputs.columns).alias("row_hash"),
        )
        counts_df = (
            df.unpivot(list(self.by), list(_VALUE_COLUMNS), "side", "value")
            .groupBy(*self.by, "side", "value")
            .count()
        )
        totals_df = with_running_totals(
            stage(counts_df, "values"), [*self.by, "side"], "value", ["count"]
        )
        rank = F.col("count_below") + (F.col("count") + 1) / 2
        ranks_df = stage(
            totals_df.select(*self.by, "side", "value", rank.alias("rank")), "ranks"
        )
        for column in _VALUE_COLUMNS:
            column_ranks_df = (
                ranks_df.filter(F.col("side") == column)
                .drop("side")
                .toDF(*self.by, column, f"{column}_rank")
            )
            df = salted_join(
                df,
                column_ranks_df,
                *self.by,
                column,
                by="row_hash",
                hot=find_hot_keys(self.rows(), *self.by, column),
            )
        return df


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def _error_aggregates() -> list[Column]:
    error = F.col("prediction") - F.col("truth")
    mse = F.avg(error * error)
    r2 = F.when(_has_variance("truth"), 1 - F.try_divide(mse, F.var_pop("truth")))
    return [F.count("*").alias("n"), mse.alias("mse"), r2.alias("r2")]


def _correlation(x_column: str, y_column: str) -> Column:
    correlation = F.try_divide(
        F.covar_pop(x_column, y_column), F.stddev_pop(x_column) * F.stddev_pop(y_column)
    )
    return F.when(_has_variance(x_column) & _has_variance(y_column), correlation)
