"""Per-task access to logged model outputs. An evaluation is identified by its run, training step and split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.metrics.predictions import MultiLabelPredictions, SingleLabelPredictions
from chartloom.metrics.regression import RegressionPredictions
from chartloom.operators.outcomes import MORTALITY_LABELS, STAY_LABELS

EVALUATION_KEY = ("run_name", "step", "split")


class OutputLog:
    """Per-task views of a ``model_outputs`` table or stream."""

    def __init__(self, outputs: DataFrame):
        self._outputs = outputs

    def mortality(self) -> SingleLabelPredictions:
        """Return mortality predictions, with two logits: survival and death."""
        return SingleLabelPredictions(
            self._task("mortality"), MORTALITY_LABELS, EVALUATION_KEY
        )

    def stay(self) -> SingleLabelPredictions:
        """Return length-of-stay predictions, with one logit for each of the four classes."""
        return SingleLabelPredictions(self._task("stay"), STAY_LABELS, EVALUATION_KEY)

    def diagnosis(self, labels: Sequence[str]) -> MultiLabelPredictions:
        """Return diagnosis predictions, with one logit for each of the given labels."""
        return MultiLabelPredictions(self._task("diagnosis"), labels, EVALUATION_KEY)

    def stay_days(self) -> RegressionPredictions:
        """Return regression predictions for the length of stay in days."""
        return RegressionPredictions(self._task("stay_days"), EVALUATION_KEY)

    def single_label_tasks(self) -> dict[str, SingleLabelPredictions]:
        """Return predictions for the single-label tasks, keyed by task name."""
        return {"mortality": self.mortality(), "stay": self.stay()}

    def _task(self, name: str) -> DataFrame:
        return self._outputs.filter(F.col("task") == name).drop("task")
