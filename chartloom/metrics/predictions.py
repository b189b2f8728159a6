"""Evaluation of classifier outputs.

An evaluation is a distinct combination of the ``by`` columns, such as run, step and split. Results have one row per
evaluation, or per evaluation and label. All evaluations are computed together in a single pass over the data.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.codes import RISK_FACTOR_CODES, label_indices
from chartloom.functions.logits import (
    are_valid_logits,
    sigmoid,
    sigmoid_loss,
    softmax,
    softmax_loss,
    top_class,
)
from chartloom.metrics.counts import (
    label_f1,
    label_report,
    matthews_correlation,
    precision_recall_f1,
    micro_f1,
)
from chartloom.metrics.ranking import (
    MAX_PACKED_ROWS,
    approximate_roc_auc,
    packed_label_auc,
    roc_auc,
)

LABEL_SUBSETS: Mapping[str, Callable[[str], object]] = {
    "three_digit": re.compile("[VE]?[0-9]{3}").fullmatch,
    "risk_factor": lambda label: label in RISK_FACTOR_CODES.values(),
}

# Round class probabilities to this many decimals before ranking, so floating-point error in exp() cannot break ties.
_RANKED_DECIMALS = 9


@dataclass(frozen=True)
class ClassificationPredictions(ABC):
    """Classifier outputs with a ``truth`` string and one ``logits`` entry per label. Invalid rows are ignored."""

    outputs: DataFrame
    labels: Sequence[str]
    by: Sequence[str]

    @abstractmethod
    def truth(self) -> Column:
        """Return the parsed ground truth, or null if it is invalid."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction from the logits, in the same format as the parsed ground truth."""

    @abstractmethod
    def probabilities(self) -> Column:
        """Return the probability of each label."""

    @abstractmethod
    def label_counts(self) -> DataFrame:
        """Count ``tp``, ``fp`` and ``fn`` for each ``label_idx``."""

    @abstractmethod
    def scores(self) -> DataFrame:
        """Compute the standard metrics: row count, accuracy, exact AUC and F1."""

    @abstractmethod
    def loss(self) -> DataFrame:
        """Compute the unweighted and class-balanced mean cross-entropy."""

    def has_logits(self) -> Column:
        """Check whether a row has one finite logit per label."""
        return are_valid_logits(F.col("logits"), len(self.labels))

    def rows(self) -> DataFrame:
        """Return the valid rows with ``truth`` parsed and ``prediction`` and ``probs`` columns added."""
        valid_df = self.outputs.filter(self.truth().isNotNull() & self.has_logits())
        parsed_cols = {
            "truth": self.truth(),
            "prediction": self.prediction(),
            "probs": self.probabilities(),
        }
        return valid_df.withColumns(parsed_cols)

    def unusable_counts(self) -> DataFrame:
        """Count invalid rows as ``n_unusable`` for each evaluation that has any."""
        invalid_df = self.outputs.filter(self.truth().isNull() | ~self.has_logits())
        return invalid_df.groupBy(*self.by).agg(F.count("*").alias("n_unusable"))

    def report(self) -> DataFrame:
        """Build a classification report with per-label precision, recall, F1 and support, plus averages."""
        return label_report(self.label_counts(), self.by, self.labels)

    def written_probabilities(self) -> Column:
        """Return the probabilities to write to a prediction file."""
        return self.probabilities()

    def label_names(self) -> Column:
        """Return the labels as an array column."""
        return constant(list(self.labels), "array<string>")

    def _ranked(self, df: DataFrame, *keys: str) -> DataFrame:
        """Compute AUC and label counts from the ``score`` column and the ``positive`` and ``predicted`` flags."""
        is_positive = F.col("positive")
        is_predicted = F.col("predicted")
        auc_df = roc_auc(
            df,
            [*self.by, *keys],
            tp=is_predicted & is_positive,
            fp=is_predicted & ~is_positive,
        )
        return auc_df.withColumn("fn", F.col("n_positive") - F.col("tp"))


class SingleLabelPredictions(ClassificationPredictions):
    """Predictions over mutually exclusive classes. The ground truth is a single label, parsed to its index."""

    def truth(self) -> Column:
        return (
            F.nullifzero(F.array_position(self.label_names(), F.col("truth"))).cast(
                "int"
            )
            - 1
        )

    def prediction(self) -> Column:
        return top_class(F.col("logits"))

    def probabilities(self) -> Column:
        return softmax(F.col("logits"))

    def written_probabilities(self) -> Column:
        return (
            F.slice(self.probabilities(), 2, 1)
            if len(self.labels) == 2
            else self.probabilities()
        )

    def confusion(self) -> DataFrame:
        """Count rows as ``n`` for each observed ``truth`` and ``prediction`` pair. Supports streaming DataFrames."""
        return (
            self.rows()
            .groupBy(*self.by, "truth", "prediction")
            .agg(F.count("*").alias("n"))
        )

    def label_counts(self) -> DataFrame:
        per_class = self.confusion().withColumn(
            "label_idx", F.explode(F.sequence(F.lit(0), F.lit(len(self.labels) - 1)))
        )
        is_positive = F.col("truth") == F.col("label_idx")
        is_predicted = F.col("prediction") == F.col("label_idx")
        conditions = {
            "tp": is_predicted & is_positive,
            "fp": is_predicted & ~is_positive,
            "fn": ~is_predicted & is_positive,
        }
        return per_class.groupBy(*self.by, "label_idx").agg(
            *[
                F.sum(F.col("n") * condition.cast("long")).alias(name)
                for name, condition in conditions.items()
            ]
        )

    def scores(self) -> DataFrame:
        """Compute metrics with one-vs-one AUC (Hand and Till, 2001). Binary tasks also get ``f1_0`` and ``f1_1``."""
        is_binary = len(self.labels) == 2
        pair_weight = F.when(
            F.isnotnull("roc_auc"), F.col("n_positive") + F.col("n_negative")
        )
        per_class = (
            self._binary_contests() if is_binary else self._contests()
        ).groupBy(*self.by, "label_idx")
        per_class = per_class.agg(
            F.max("tp").alias("tp"),
            F.sum("fp").alias("fp"),
            F.max("fn").alias("fn"),
            F.sum("roc_auc").alias("auc_sum"),
            F.count("roc_auc").alias("auc_count"),
            F.sum(F.col("roc_auc") * pair_weight).alias("weighted_auc_sum"),
            F.sum(pair_weight).alias("auc_weight"),
        )
        class_f1 = [
            F.max(F.when(F.col("label_idx") == i, label_f1())).alias(f"f1_{i}")
            for i in (0, 1)
            if is_binary
        ]
        return per_class.groupBy(*self.by).agg(
            F.sum(F.col("tp") + F.col("fn")).alias("n"),
            micro_f1().alias("acc"),
            F.try_divide(F.sum("auc_sum"), F.sum("auc_count")).alias("roc_auc"),
            F.try_divide(F.sum("weighted_auc_sum"), F.sum("auc_weight")).alias(
                "roc_auc_weighted"
            ),
            F.avg(
                F.when(F.col("tp") + F.col("fp") + F.col("fn") > 0, label_f1())
            ).alias("f1_macro"),
            micro_f1().alias("f1_micro"),
            *class_f1,
            matthews_correlation().alias("mcc"),
        )

    def loss(self) -> DataFrame:
        per_class = self.rows().groupBy(*self.by, "truth")
        row_loss = softmax_loss(F.col("logits"), F.col("truth"))
        per_class = per_class.agg(F.count("*").alias("n"), F.sum(row_loss).alias("sum"))
        n, n_classes = F.sum("n"), len(self.labels)
        weighted_sum = (
            (n + n_classes) / n_classes * F.sum(F.col("sum") / (F.col("n") + 1))
        )
        return per_class.groupBy(*self.by).agg(
            n.alias("n"),
            (F.sum("sum") / n).alias("loss"),
            (weighted_sum / n).alias("weighted_loss"),
        )

    def _contests(self) -> DataFrame:
        """Compute one-vs-one AUC and counts per ``label_idx`` and ``rival``, scoring by the former's probability."""
        truth = F.col("truth")
        other = F.col("other")
        label_idx = F.col("label_idx")
        class_indices = F.explode(F.sequence(F.lit(0), F.lit(len(self.labels) - 1)))
        ordered_pairs = F.stack(F.lit(2), truth, other, other, truth).alias(
            "label_idx", "rival"
        )
        pairs_df = (
            self.rows()
            .withColumn("other", class_indices)
            .filter(other != truth)
            .select("*", ordered_pairs)
        )
        scored_df = pairs_df.withColumns(
            {
                "score": F.rint(F.col("probs")[label_idx] * 10.0**_RANKED_DECIMALS),
                "positive": truth == label_idx,
                "predicted": F.col("prediction") == label_idx,
            }
        )
        return self._ranked(scored_df, "label_idx", "rival")

    def _binary_contests(self) -> DataFrame:
        """Compute AUC and counts for class 1 and mirror them for class 0. Rank by logits, as probabilities saturate."""
        margin = F.col("logits")[1] - F.col("logits")[0]
        scored_df = self.rows().withColumns(
            {"score": margin, "positive": F.col("truth") == 1, "predicted": margin > 0}
        )
        tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
        class_counts = F.stack(
            F.lit(2), F.lit(0), F.col("n_negative") - fp, fn, fp, F.lit(1), tp, fp, fn
        )
        return self._ranked(scored_df).select(
            *self.by,
            "n_positive",
            "n_negative",
            "roc_auc",
            class_counts.alias("label_idx", "tp", "fp", "fn"),
        )


class MultiLabelPredictions(ClassificationPredictions):
    """Multi-label predictions. The ground truth is comma-separated, and labels with a logit above 0 are predicted."""

    def truth(self) -> Column:
        return F.split("truth", ",")

    def prediction(self) -> Column:
        return F.filter(self.label_names(), lambda _, i: F.col("logits")[i] > 0)

    def probabilities(self) -> Column:
        return F.transform("logits", sigmoid)

    def cells(self, indices: Sequence[int] | None = None) -> DataFrame:
        """Explode each valid row into one row per ``label_idx``, optionally filtered to the given label indices."""
        df = self.rows().withColumn(
            "true_places", label_indices(F.col("truth"), self.labels)
        )
        exploded_df = df.select(
            *self.by, "true_places", F.posexplode("logits").alias("label_idx", "score")
        )
        if indices is not None:
            exploded_df = exploded_df.filter(self._is_among(indices))
        is_positive = F.array_contains("true_places", F.col("label_idx"))
        return exploded_df.withColumns(
            {"positive": is_positive, "predicted": F.col("score") > 0}
        ).drop("true_places")

    def label(self) -> Column:
        """Return the label name for ``label_idx``."""
        return self.label_names()[F.col("label_idx")].alias("label")

    def label_counts(self) -> DataFrame:
        is_positive = F.col("positive")
        is_predicted = F.col("predicted")
        conditions = {
            "tp": is_predicted & is_positive,
            "fp": is_predicted & ~is_positive,
            "fn": ~is_predicted & is_positive,
        }
        per_label = self.cells().groupBy(*self.by, "label_idx")
        return per_label.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )

    def label_auc(self, exact: bool = True) -> DataFrame:
        """Compute per-label AUC, which is null for labels with no positive or no negative examples."""
        auc_df = (roc_auc if exact else approximate_roc_auc)(
            self.cells(), [*self.by, "label_idx"]
        )
        return auc_df.select(
            *self.by, "label_idx", self.label(), "n_positive", "n_negative", "roc_auc"
        )

    def label_scores(self, threshold: float = 0.0) -> DataFrame:
        """Compute per-label counts, precision, recall, F1 and exact AUC. Logits above ``threshold`` predict a label."""
        auc_df = self._ranked(
            self.cells().withColumn("predicted", F.col("score") > threshold),
            "label_idx",
        )
        metric_cols = [
            value.alias(name)
            for name, value in precision_recall_f1(
                F.col("tp"), F.col("fp"), F.col("fn")
            ).items()
        ]
        return auc_df.select(
            *self.by, self.label(), "n_positive", "n_negative", *metric_cols, "roc_auc"
        )

    def scores(self) -> DataFrame:
        """Compute metrics with element-wise accuracy. AUC averages omit null-AUC labels, counted in ``n_skipped``."""
        return self._summarised(self._ranked(self.cells(), "label_idx"))

    def subset_scores(self, subsets: Sequence[str] = tuple(LABEL_SUBSETS)) -> DataFrame:
        """Compute ``scores`` for each of the given ``LABEL_SUBSETS``. Labels in several subsets are ranked once."""
        subset_indices = {
            name: [
                i for i, label in enumerate(self.labels) if LABEL_SUBSETS[name](label)
            ]
            for name in subsets
        }
        auc_df = self._ranked(
            self.cells([i for indices in subset_indices.values() for i in indices]),
            "label_idx",
        )
        memberships = F.array(
            *[
                F.when(self._is_among(indices), name)
                for name, indices in subset_indices.items()
            ]
        )
        return self._summarised(
            auc_df.withColumn("subset", F.explode(F.array_compact(memberships))),
            "subset",
        )

    def loss(self) -> DataFrame:
        """Compute cross-entropy summed over labels and averaged over rows. ``weighted_loss`` is always null."""
        n = F.count_if(F.col("label_idx") == 0)
        mean_loss = F.sum(sigmoid_loss(F.col("score"), F.col("positive"))) / n
        evaluations = self.cells().groupBy(*self.by)
        return evaluations.agg(
            n.alias("n"),
            mean_loss.alias("loss"),
            F.lit(None).cast("double").alias("weighted_loss"),
        )

    def _is_among(self, indices: Sequence[int]) -> Column:
        selected = set(indices)
        return constant(
            [i in selected for i in range(len(self.labels))], "array<boolean>"
        )[F.col("label_idx")]

    def _summarised(self, auc_df: DataFrame, *keys: str) -> DataFrame:
        n_rows = F.col("n_positive") + F.col("n_negative")
        auc = F.col("roc_auc")
        weight = F.when(auc.isNotNull(), F.col("n_positive"))
        return auc_df.groupBy(*self.by, *keys).agg(
            F.max(n_rows).alias("n"),
            F.count("*").cast("int").alias("n_labels"),
            F.count_if(auc.isNull()).cast("int").alias("n_skipped"),
            (F.sum(n_rows - F.col("fp") - F.col("fn")) / F.sum(n_rows)).alias("acc"),
            F.avg(auc).alias("roc_auc"),
            (F.sum(auc * weight) / F.sum(weight)).alias("roc_auc_weighted"),
            F.avg(label_f1()).alias("f1_macro"),
            micro_f1().alias("f1_micro"),
        )


class PackedMultiLabelPredictions(MultiLabelPredictions):
    """Computes the same ``scores`` without exploding the logits, for evaluations of up to ``MAX_PACKED_ROWS`` rows."""

    def scores(self) -> DataFrame:
        df = self.rows().withColumn(
            "true_places", label_indices(F.col("truth"), self.labels)
        )
        return self._summarised(
            packed_label_auc(df, self.by).withColumn(
                "fn", F.col("n_positive") - F.col("tp")
            )
        )


def create_multilabel_predictions(
    outputs: DataFrame, labels: Sequence[str], by: Sequence[str], max_rows: int
) -> MultiLabelPredictions:
    """Create multi-label predictions using the implementation suited to evaluations of at most ``max_rows`` rows."""
    return (
        PackedMultiLabelPredictions
        if by and max_rows <= MAX_PACKED_ROWS
        else MultiLabelPredictions
    )(outputs, labels, by)
