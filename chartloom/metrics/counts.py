"""Metrics derived from per-label true positive, false positive and false negative counts (``tp``, ``fp``, ``fn``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant


def share(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall."""
    return share(2 * tp, 2 * tp + fp + fn)


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 expressions keyed by metric name."""
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": f1(tp, fp, fn),
    }


def label_f1() -> Column:
    """Compute per-label F1 from the ``tp``, ``fp`` and ``fn`` columns."""
    return f1(F.col("tp"), F.col("fp"), F.col("fn"))


def micro_f1() -> Column:
    """Compute micro-averaged F1 by summing the counts across labels."""
    return f1(F.sum("tp"), F.sum("fp"), F.sum("fn"))


def matthews_correlation() -> Column:
    """Compute MCC as an aggregate over mutually exclusive classes. Use doubles, as the squares overflow integers."""
    n_true = (F.col("tp") + F.col("fn")).cast("double")
    n_predicted = (F.col("tp") + F.col("fp")).cast("double")
    n = F.sum(n_true)
    covariance = F.sum("tp") * n - F.sum(n_true * n_predicted)
    variance_product = (n * n - F.sum(n_predicted * n_predicted)) * (
        n * n - F.sum(n_true * n_true)
    )
    return share(covariance, F.sqrt(variance_product))


def label_report(
    counts: DataFrame, by: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return support, precision, recall and F1 per ``label_idx``, followed by micro, macro and weighted averages."""

    def build_row(
        row_number: Column, label: Column, support: Column, metrics: dict[str, Column]
    ) -> Column:
        columns = {"row_no": row_number, "label": label, "support": support, **metrics}
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    label_idx = F.col("label_idx")
    support = F.col("tp") + F.col("fn")
    per_label = precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    averages = {
        "micro avg": precision_recall_f1(F.sum("tp"), F.sum("fp"), F.sum("fn")),
        "macro avg": {name: F.avg(value) for name, value in per_label.items()},
        "weighted avg": {
            name: share(F.sum(value * support), F.sum(support))
            for name, value in per_label.items()
        },
    }
    label_rows = F.collect_list(
        build_row(
            label_idx,
            constant(list(labels), "array<string>")[label_idx],
            support,
            per_label,
        )
    )
    average_rows = [
        build_row(F.lit(row_number), F.lit(name), F.sum(support), metrics)
        for row_number, (name, metrics) in enumerate(
            averages.items(), start=len(labels)
        )
    ]
    reports = counts.groupBy(*by).agg(
        F.concat(label_rows, F.array(*average_rows)).alias("rows")
    )
    return reports.select(*by, F.inline("rows"))
