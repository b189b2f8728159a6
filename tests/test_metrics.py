"""Tests comparing metrics with hand-calculated values and brute-force implementations."""

import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartloom.metrics.predictions import MultiLabelPredictions, SingleLabelPredictions
from chartloom.metrics.ranking import approximate_roc_auc, roc_auc, with_running_totals
from chartloom.metrics.registry import MetricRegistry
from chartloom.metrics.regression import RegressionPredictions
from chartloom.plans import evaluation
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_json_rows,
    pairwise_auc,
    collect_dicts,
)


def outputs(spark, rows: list[tuple[str, list[float]]]):
    return spark.createDataFrame(
        [("val", *row) for row in rows],
        "split string, truth string, logits array<double>",
    )


@pytest.fixture
def binary(spark) -> SingleLabelPredictions:
    rows = [
        (truth, [math.log(1 - p), math.log(p)])
        for truth, p in zip("00111", [0.1, 0.6, 0.6, 0.8, 0.3])
    ]
    return SingleLabelPredictions(outputs(spark, rows), ["0", "1"], ["split"])


@pytest.fixture
def multilabel(spark) -> MultiLabelPredictions:
    probs_by_truth = {
        "401": (0.9, 0.2, 0.1),
        "401,250": (0.4, 0.7, 0.1),
        "": (0.3, 0.8, 0.6),
    }
    rows = [
        (truth, [math.log(p / (1 - p)) for p in probs])
        for truth, probs in probs_by_truth.items()
    ]
    return MultiLabelPredictions(
        outputs(spark, rows), ["401", "250", "V458"], ["split"]
    )


@pytest.fixture(scope="module")
def awkward_scores() -> pd.DataFrame:
    """Return score groups covering ties, near-equal values, bucket boundaries and the full range of doubles."""
    rng = np.random.default_rng(0)
    is_positive = rng.random(1500) < 0.3
    signal = rng.normal(is_positive, 1.0)
    extremes = [
        -math.inf,
        -1e308,
        -1e295,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1e-310,
        1e295,
        1e308,
        math.inf,
    ]
    groups = {
        "plain": signal,
        "tied": np.round(signal),
        "constant": np.zeros_like(signal),
        "crowded": 5 + signal * 1e-13,
        "band edges": 1
        + np.round(signal * 2) * 2.0**-13
        + rng.integers(-2, 3, 1500) * 2.0**-33,
        "wide": np.sign(signal) * 10.0 ** rng.uniform(-320, 308, 1500),
        "extreme": rng.choice(extremes, 1500),
    }
    return pd.concat(
        pd.DataFrame({"kind": kind, "score": groups[kind], "positive": is_positive})
        for kind in groups
    )


def values(df, *columns: str) -> list[float]:
    return list(df.select(*columns).first())


def test_binary_scores(binary):
    scores = values(
        binary.scores(), "acc", "roc_auc", "f1_0", "f1_1", "f1_macro", "mcc"
    )
    assert scores == pytest.approx([3 / 5, 3 / 4, 1 / 2, 2 / 3, 7 / 12, 1 / 6])


def test_multiclass_scores(spark):
    rows = zip(
        "aabc", [(0.6, 0.3, 0.1), (0.3, 0.5, 0.2), (0.4, 0.45, 0.15), (0.1, 0.2, 0.7)]
    )
    predictions = SingleLabelPredictions(
        outputs(spark, [(t, [*map(math.log, probs)]) for t, probs in rows]),
        "abc",
        ["split"],
    )
    scores = values(
        predictions.scores(), "acc", "roc_auc", "roc_auc_weighted", "f1_macro", "mcc"
    )
    assert scores == pytest.approx([3 / 4, 5 / 6, 13 / 16, 7 / 9, 7 / 10])


def test_multilabel_scores(multilabel):
    scores = values(
        multilabel.scores(),
        "acc",
        "roc_auc",
        "n_skipped",
        "roc_auc_weighted",
        "f1_macro",
        "f1_micro",
    )
    assert scores == pytest.approx([2 / 3, 3 / 4, 1, 5 / 6, 4 / 9, 4 / 7])


@pytest.mark.parametrize(
    "auc, tolerance", [(roc_auc, 1e-12), (approximate_roc_auc, 0.007)]
)
def test_auc_matches_pairwise_reference(spark, awkward_scores, auc, tolerance):
    actual = dict(
        auc(spark.createDataFrame(awkward_scores), ["kind"])
        .select("kind", "roc_auc")
        .collect()
    )
    expected = {
        kind: pairwise_auc(group.positive, group.score)
        for kind, group in awkward_scores.groupby("kind")
    }
    assert actual == pytest.approx(expected, abs=tolerance)


def test_running_totals_match_sorted_cumulative_sum(spark, awkward_scores):
    counts_df = spark.createDataFrame(awkward_scores).groupBy("kind", "score").count()
    totals_pdf = with_running_totals(counts_df, ["kind"], "score", ["count"]).toPandas()
    assert len(totals_pdf) == counts_df.count()
    for _, group in totals_pdf.sort_values("score").groupby("kind"):
        assert list(group.count_below + group["count"]) == list(
            accumulate(group["count"])
        )
        assert set(group.count_total) == {1500}


def test_approx_label_auc_is_within_tolerance_of_exact(spark, any_tables):
    exact_rows = sorted(evaluation.label_auc(spark, any_tables).collect())
    approx_rows = sorted(evaluation.approx_label_auc(spark, any_tables).collect())
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert [row.roc_auc for row in approx_rows] == pytest.approx(
        [row.roc_auc for row in exact_rows], abs=0.007
    )


def named(
    registry: MetricRegistry, predictions, *metric_names: str
) -> dict[str, float]:
    return dict(
        registry.compute(predictions, metric_names)
        .select("metric", "metric_value")
        .collect()
    )


def test_registry_computes_custom_and_builtin_metrics(binary):
    registry = MetricRegistry()
    registry.register(
        "confidence", lambda predictions: F.avg(F.col("probs")[F.col("prediction")])
    )
    actual = named(registry, binary, "confidence", "acc_f1", "mcc", "roc_auc")
    assert actual == pytest.approx(
        {
            "confidence": 0.72,
            "acc_f1": (3 / 5 + 2 / 3) / 2,
            "mcc": 1 / 6,
            "roc_auc": 0.75,
        }
    )


def test_registry_computes_multilabel_and_regression_metrics(spark, multilabel):
    assert named(MetricRegistry(), multilabel, "acc") == pytest.approx({"acc": 2 / 3})
    assert named(MetricRegistry(), multilabel, "risk_factor_metrics")["n_labels"] == 2
    rows = [("val", 1.0, [1.0]), ("val", 2.0, [2.0]), ("val", 3.0, [6.0])]
    schema = "split string, true_value double, logits array<double>"
    predictions = RegressionPredictions(spark.createDataFrame(rows, schema), ["split"])
    actual = named(MetricRegistry(), predictions, "mse", "r2", "pear_spear")
    assert [actual[name] for name in ("mse", "r2", "spearman")] == pytest.approx(
        [3, 1 - 3 / (2 / 3), 1]
    )


def test_unknown_metric_raises_key_error(spark, odd_tables):
    with pytest.raises(KeyError, match="Unknown metric top_k"):
        evaluation.custom_metric(spark, odd_tables, metrics=["acc", "top_k"])


def test_prediction_files_have_one_line_per_row(spark, odd_tables, tmp_path):
    for _ in range(2):
        n_rows = evaluation.write_predictions(spark, odd_tables, str(tmp_path)).count()
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in tmp_path.glob("predictions/**/part-*")
        )
        == n_rows
    )
    (path,) = tmp_path.glob("predictions/task=stay/run_name=a/step=1/split=test/part-*")
    example_id, *probs = path.read_text().split(" ")
    assert example_id.isdigit()
    assert [float(p) for p in probs] == pytest.approx(
        np.exp([0, 1, 2, 0]) / np.exp([0, 1, 2, 0]).sum()
    )


def test_evaluation_writes_metrics_and_invalid_row_counts(spark, odd_tables, tmp_path):
    scores_df = evaluation.evaluate_binary(spark, odd_tables, str(tmp_path))
    output_dir = tmp_path / "mortality_evaluation"
    assert_same_rows(read_json_rows(output_dir / "metrics"), collect_dicts(scores_df))
    (report_row,) = read_csv_rows(output_dir / "reports" / "unusable_rows")
    assert report_row == {
        "run_name": "a",
        "step": "1",
        "split": "val",
        "n_unusable": "8",
    }
