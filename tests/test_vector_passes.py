"""Tests for training passes over word vectors against reference formulas, using synthetic data."""

import numpy as np
import pytest
from chartloom.models.embedding import _DenseFeatureBatch


@pytest.mark.parametrize("error", [3, 2**45 + 1])
def test_gradients_are_exact_beyond_float_integer_precision(error):
    gradient_sums = np.zeros(1, np.int64)
    _DenseFeatureBatch(np.array([[1001.0], [2.0]])).add_gradient(
        np.array([[error], [-1]]), gradient_sums
    )
    assert gradient_sums.tolist() == [1001 * error - 2]
