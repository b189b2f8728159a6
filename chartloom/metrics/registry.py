"""Registry of built-in and user-defined metrics, looked up by name."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.metrics.counts import f1
from chartloom.metrics.predictions import (
    MultiLabelPredictions,
    ClassificationPredictions,
)
from chartloom.metrics.regression import RegressionPredictions
from chartloom.operators.relational import union_all

STANDARD_METRICS = "classification_metrics"

MetricInput = ClassificationPredictions | RegressionPredictions

# Returns an aggregate over the columns of ``rows()``: ``truth``, ``prediction`` and, for a classifier, ``probs``.
Metric = Callable[[MetricInput], Column]

# Returns one row per evaluation, with a column for each metric.
MetricSuite = Callable[[MetricInput], DataFrame]


def accuracy(predictions: ClassificationPredictions) -> Column:
    """Return the fraction of correctly predicted rows, or of (row, label) pairs for multi-label predictions."""
    truth = F.col("truth")
    prediction = F.col("prediction")
    if not isinstance(predictions, MultiLabelPredictions):
        return F.avg((truth == prediction).cast("double"))
    n_true = F.size(F.array_intersect(truth, predictions.label_names()))
    n_errors = (
        n_true + F.size(prediction) - 2 * F.size(F.array_intersect(truth, prediction))
    )
    return 1 - F.avg(n_errors) / len(predictions.labels)


def accuracy_and_f1(predictions: ClassificationPredictions) -> Column:
    """Return the mean of accuracy and the F1 score for class 1."""
    is_positive = F.col("truth") == 1
    is_predicted = F.col("prediction") == 1
    class_f1 = f1(
        F.count_if(is_predicted & is_positive),
        F.count_if(is_predicted & ~is_positive),
        F.count_if(~is_predicted & is_positive),
    )
    return (accuracy(predictions) + class_f1) / 2


class MetricRegistry:
    """Metrics that tasks can request by name. New registries are initialized with the built-in metrics."""

    def __init__(self):
        self._metrics: dict[str, Metric] = {"acc": accuracy, "acc_f1": accuracy_and_f1}
        self._suites: dict[str, tuple[MetricSuite, Sequence[str] | None]] = {}
        scores = methodcaller("scores")
        errors = methodcaller("errors")
        for name in ("roc_auc", "roc_auc_weighted", "f1_macro", "f1_micro", "mcc"):
            self.register_suite(name, scores, [name])
        for name in ("mse", "r2"):
            self.register_suite(name, errors, [name])
        self.register_suite("pear_spear", scores, ["pearson", "spearman", "corr_mean"])
        self.register_suite("loss", methodcaller("loss"), ["loss"])
        for name in (
            STANDARD_METRICS,
            "binary_classification_metrics",
            "multiclass_classification_metrics",
        ):
            self.register_suite(name, scores)
        self.register_suite(
            "three_digit_metrics", methodcaller("subset_scores", ["three_digit"])
        )
        self.register_suite(
            "risk_factor_metrics", methodcaller("subset_scores", ["risk_factor"])
        )

    def register(self, name: str, metric: Metric) -> None:
        """Register a metric defined by one aggregate expression. All such metrics are computed in a single pass."""
        self._suites.pop(name, None)
        self._metrics[name] = metric

    def register_suite(
        self, name: str, suite: MetricSuite, columns: Sequence[str] | None = None
    ) -> None:
        """Register a suite's ``columns`` (default: all numeric ones) under ``name``. Shared suites are computed once."""
        self._metrics.pop(name, None)
        self._suites[name] = (suite, columns)

    def require(self, names: Sequence[str]) -> None:
        """Raise ``KeyError`` if any name is not registered."""
        registered = {*self._metrics, *self._suites}
        unknown = [name for name in names if name not in registered]
        if unknown:
            raise KeyError(
                f"Unknown metric {', '.join(unknown)}; choose from {', '.join(sorted(registered))}"
            )

    def compute(self, predictions: MetricInput, names: Sequence[str]) -> DataFrame:
        """Compute metrics in long format: one row per evaluation and ``metric``, with its ``metric_value``."""
        return union_all(
            [
                _unpivot_metrics(table, list(predictions.by))
                for table in self.tables(predictions, names)
            ]
        )

    def tables(self, predictions: MetricInput, names: Sequence[str]) -> list[DataFrame]:
        """Compute metrics in wide format, using as few DataFrames as possible, each with one row per evaluation."""
        self.require(names)
        by = list(predictions.by)
        tables = []
        selections_by_suite = defaultdict(list)
        aggregates = {
            name: self._metrics[name](predictions).alias(name)
            for name in names
            if name in self._metrics
        }
        if aggregates:
            tables.append(predictions.rows().groupBy(*by).agg(*aggregates.values()))
        for suite, columns in (
            self._suites[name] for name in names if name in self._suites
        ):
            selections_by_suite[suite].append(columns)
        for suite, selections in selections_by_suite.items():
            table = suite(predictions)
            numeric_cols = [
                name
                for name, dtype in table.dtypes
                if name not in by and dtype != "string"
            ]
            tables.append(
                table.select(
                    *by,
                    *dict.fromkeys(
                        name for cols in selections for name in cols or numeric_cols
                    ),
                )
            )
        return tables


def _unpivot_metrics(df: DataFrame, by: list[str]) -> DataFrame:
    long_df = df.unpivot(by, None, "metric", "metric_value")
    return long_df.withColumn("metric_value", F.col("metric_value").cast("double"))
