"""Tests for packed multi-label ranking, which avoids one row per (example, label) pair. Logits are synthetic."""

import math

import numpy as np

from chartloom.metrics.predictions import (
    MultiLabelPredictions,
    create_multilabel_predictions,
)
from chartloom.metrics.ranking import MAX_PACKED_ROWS
from tests.support import assert_same_rows, collect_dicts

LABELS = ["a", "b", "never", "a", "always"]


def outputs(spark):
    rng = np.random.default_rng(0)
    targets = rng.choice(
        ["always", "a,always,a", "b,always,unknown", "always,b,a"], 300
    ).tolist()
    valid_rows = [
        (n % 2, target, (rng.integers(-4, 5, 5) / -2).tolist())
        for n, target in enumerate(targets)
    ]
    invalid_rows = [
        (0, None, [0.0] * 5),
        (0, "a", [math.nan] * 5),
        (1, "a", [1.0]),
        (2, "a", None),
    ]
    return spark.createDataFrame(
        valid_rows + invalid_rows, "model_no int, truth string, logits array<double>"
    )


def test_packed_scores_match_exploded_scores(spark):
    args = outputs(spark), LABELS, ["model_no"]
    assert_same_rows(
        collect_dicts(create_multilabel_predictions(*args, 304).scores()),
        collect_dicts(MultiLabelPredictions(*args).scores()),
    )
    assert (
        type(create_multilabel_predictions(*args, MAX_PACKED_ROWS + 1))
        is MultiLabelPredictions
    )
