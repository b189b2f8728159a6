"""Label and vocabulary definitions for the six outcome prediction tasks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.codes import (
    DIAGNOSIS,
    PROCEDURE,
    split_labels,
    without_leading_zeros,
)
from chartloom.operators import labels, outcomes
from chartloom.operators.notes import admission_texts
from chartloom.operators.relational import literal_table
from chartloom.runtime.workspace import stage, stage_bucketed
from chartloom.sources.hospital import Hospital


class LabelledDataset(NamedTuple):
    """Labelled rows and the task's vocabulary, which maps each ``label`` to its ``label_idx``."""

    rows: DataFrame
    vocabulary: DataFrame


@dataclass(frozen=True)
class OutcomeTask(ABC):
    """Base class for tasks that predict an outcome from admission text."""

    name: str
    label_column: str

    multilabel: ClassVar[bool] = True

    @abstractmethod
    def label(self, hospital: Hospital, texts: DataFrame) -> LabelledDataset:
        """Add ``label_column`` to the texts that have a label."""

    def options(self) -> dict:
        """Return the settings that affect the task's labels."""
        return {}

    def dataset(
        self,
        hospital: Hospital,
        texts: DataFrame | None = None,
        split_source: DataFrame | None = None,
    ) -> LabelledDataset:
        """Build the labelled dataset, split by patient. ``texts`` defaults to the hospital's admission notes."""
        if texts is None:
            texts = admission_texts(hospital.notes(), hospital.admissions())
        df, vocabulary = self.label(hospital, texts)
        df = hospital.split(
            df.select("hadm_id", "subject_id", "text", self.label_column), split_source
        )
        return LabelledDataset(df.withColumnRenamed("hadm_id", "id"), vocabulary)

    def row_labels(self) -> Column:
        """Return each row's labels as an array column."""
        return split_labels(F.col(self.label_column).cast("string"))


@dataclass(frozen=True)
class AdmissionTask(OutcomeTask):
    """Single-label task whose class is derived from the admission record."""

    classes: Sequence[str]
    labeller: Callable[[DataFrame, DataFrame], DataFrame]

    multilabel: ClassVar[bool] = False

    def label(self, hospital: Hospital, texts: DataFrame) -> LabelledDataset:
        vocabulary = literal_table(
            hospital.spark, list(enumerate(self.classes)), "label_idx int, label string"
        )
        return LabelledDataset(self.labeller(texts, hospital.admissions()), vocabulary)


@dataclass(frozen=True)
class ShortCodeTask(OutcomeTask):
    """Multi-label task over three-digit code groups. The vocabulary also covers admissions without text."""

    system: str
    strip_leading_zeros: bool = False

    def label(self, hospital: Hospital, texts: DataFrame) -> LabelledDataset:
        codes = hospital.codes(self.system)
        if self.strip_leading_zeros:
            codes = codes.withColumn(
                "icd9_code", without_leading_zeros(F.col("icd9_code"))
            )
        df = texts.join(labels.collect_short_code_sets(codes), "hadm_id")
        return LabelledDataset(
            _with_joined_labels(df, self.label_column),
            labels.build_short_code_vocabulary(codes),
        )

    def options(self) -> dict:
        return {"strip_leading_zeros": self.strip_leading_zeros}


@dataclass(frozen=True)
class HierarchyTask(OutcomeTask):
    """Multi-label task over an admission's code groups, four-digit codes and code title words.

    The vocabulary only covers admissions with text. Both the rows and the vocabulary read the texts, so they are
    staged with their labels unless ``stored_texts`` indicates that they are already materialized.
    """

    system: str
    stop_words: Sequence[str]
    stored_texts: bool = False

    @classmethod
    def of(
        cls, system: str, stop_words: Sequence[str], stored_texts: bool = False
    ) -> "HierarchyTask":
        """Create the task for the given code system."""
        return cls(f"{system}_hierarchy", "labels", system, stop_words, stored_texts)

    def label(self, hospital: Hospital, texts: DataFrame) -> LabelledDataset:
        label_sets = labels.collect_hierarchy_sets(
            hospital.codes(self.system), hospital.titles(self.system), self.stop_words
        )
        if self.stored_texts:
            df = texts.join(
                stage_bucketed(label_sets, self.name, "hadm_id").hint("merge"),
                "hadm_id",
            )
        else:
            df = stage(texts.join(label_sets, "hadm_id"), self.name)
        return LabelledDataset(
            _with_joined_labels(df, self.label_column),
            labels.build_sorted_vocabulary(df),
        )

    def options(self) -> dict:
        return {"stop_words": list(self.stop_words)}


def _with_joined_labels(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, F.array_join("labels", ","))


MORTALITY = AdmissionTask(
    "mortality",
    "hospital_expire_flag",
    outcomes.MORTALITY_LABELS,
    outcomes.label_mortality,
)
LENGTH_OF_STAY = AdmissionTask(
    "length_of_stay", "los_label", outcomes.STAY_LABELS, outcomes.label_stay
)
DIAGNOSES = ShortCodeTask("diagnosis", "short_codes", DIAGNOSIS)
PROCEDURES = ShortCodeTask("procedure", "short_codes", PROCEDURE)
