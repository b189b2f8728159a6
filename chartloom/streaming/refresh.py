"""Incremental refresh of the stored length-of-stay dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.notes import extract_admission_sections
from chartloom.plans.tasks import LENGTH_OF_STAY
from chartloom.runtime.workspace import output_folder
from chartloom.sources.hospital import Hospital
from chartloom.streaming.summaries import SummaryView

_DATASET_SCHEMA = (
    "id bigint, subject_id bigint, text string, los_label int, split string"
)


def open_stay_dataset(hospital: Hospital, dataset_dir: str) -> SummaryView:
    """Open the dataset in ``dataset_dir``. Any notes can be merged in, and its ``table`` is readable at any version."""
    return SummaryView(
        hospital.spark,
        dataset_dir,
        _DATASET_SCHEMA,
        "id",
        lambda summaries_df: LENGTH_OF_STAY.dataset(
            hospital, extract_admission_sections(summaries_df), summaries_df
        ).rows,
    )


def refresh_stay_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    late_after_days: int = 7
) -> DataFrame:
    """Merge late-arriving notes into the stored dataset and return each row with its change type.

    If the dataset does not exist yet, it is first built from the notes that arrived on time.
    """
    hospital = Hospital(spark, input_dir)
    dataset = open_stay_dataset(
        hospital, output_folder(spark, output_dir, "length_of_stay_current")
    )
    is_late = F.coalesce(
        F.datediff(F.to_date("storetime"), "chartdate") > late_after_days, F.lit(False)
    )
    if dataset.table.last_version() < 0:
        dataset.merge(hospital.notes().filter(~is_late), hospital.admissions())
    base_version = dataset.table.last_version()
    dataset.merge(hospital.notes().filter(is_late), hospital.admissions())
    return _describe_changes(
        dataset.table.read(base_version), dataset.table.net_changes(base_version)
    )


def _describe_changes(old_df: DataFrame, changes: DataFrame) -> DataFrame:
    values = F.struct(*old_df.drop("id").columns)
    new_df = changes.select("id", values.alias("new"), "deleted")
    joined_df = old_df.select("id", values.alias("old")).join(new_df, "id", "full")
    existed = F.isnotnull("old")
    is_deleted = F.col("deleted")
    change_type = (
        F.when(~existed, "inserted")
        .when(is_deleted, "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    output_values = F.when(~is_deleted, F.col("new")).otherwise(F.col("old"))
    diff_df = joined_df.filter(existed | ~is_deleted).select(
        "id", change_type.alias("change_type"), output_values.alias("values")
    )
    return diff_df.select("id", "change_type", "values.*")
