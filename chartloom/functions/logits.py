"""Convert model logits to probabilities, predictions and losses without overflowing on large values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import let


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def are_valid_logits(logits: Column, n_classes: int) -> Column:
    """Check that there are exactly ``n_classes`` logits, all non-null and finite. Never returns null."""
    # array_contains returns null instead of false if the array contains a null, so this rejects nulls too.
    no_missing = ~F.array_contains(logits, math.nan)
    no_infinities = ~F.array_contains(logits, math.inf) & ~F.array_contains(
        logits, -math.inf
    )
    return F.coalesce(
        (F.size(logits) == n_classes) & no_missing & no_infinities, F.lit(False)
    )


def top_class(logits: Column) -> Column:
    """Return the 0-based argmax, breaking ties by lowest index."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _shifted_exponentials(logits: Column) -> Column:
    return let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities over mutually exclusive classes."""

    def normalize(weights: Column) -> Column:
        return let(
            array_sum(weights),
            lambda total: F.transform(weights, lambda weight: weight / total),
        )

    return let(_shifted_exponentials(logits), normalize)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to the probability of a single independent label."""
    return 1 / (1 + F.exp(-logit))


def softmax_loss(logits: Column, target: Column) -> Column:
    """Return the cross-entropy loss: the negative log of the softmax probability of class ``target``."""
    return (
        F.array_max(logits)
        - logits[target]
        + F.log(array_sum(_shifted_exponentials(logits)))
    )


def sigmoid_loss(logit: Column, is_positive: Column) -> Column:
    """Return the binary cross-entropy loss: the negative log probability of the observed label."""
    return F.greatest(
        F.when(is_positive, -logit).otherwise(logit), F.lit(0.0)
    ) + F.log1p(F.exp(-F.abs(logit)))
