"""Incremental consolidation of discharge summaries, recomputing only the admissions affected by late-arriving notes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.notes import (
    cohort_summaries,
    discharge_summaries,
    deduplicate_notes,
    merge_admission_notes,
    note_order,
    text_hash,
)
from chartloom.runtime import files
from chartloom.streaming.keyed_table import KeyedTable

SUMMARY_SCHEMA = (
    "hadm_id bigint, row_id bigint, subject_id bigint, chartdate date, text string"
)

_NOTE_SCHEMA = f"{SUMMARY_SCHEMA}, description string, digest binary"
_NOTE_KEY = ("hadm_id", "row_id")
_DIGEST_INDEX_SCHEMA = (
    "digest_hash bigint, digest binary, hadm_id bigint, row_id bigint, chartdate date"
)


class SummaryView:
    """A materialized view whose ``table`` has one row per admission, built by ``derive`` from consolidated summaries.

    The latest note for each distinct text is stored alongside it, indexed by admission, with a narrow secondary index
    on digest. An incoming note supersedes an earlier duplicate, which may belong to another admission, so both
    admissions are recomputed. The result matches a full batch consolidation regardless of arrival order or replays.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str = SUMMARY_SCHEMA,
        key: str = "hadm_id",
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = KeyedTable(spark, files.join(base_dir, "table"), schema, [key])
        self._latest_copies = KeyedTable(
            spark, files.join(base_dir, "latest_copies"), _NOTE_SCHEMA, _NOTE_KEY
        )
        self._holders = KeyedTable(
            spark,
            files.join(base_dir, "holders"),
            _DIGEST_INDEX_SCHEMA,
            ["digest_hash", "digest"],
        )
        self._key, self._derive = key, derive

    def merge(
        self, notes_df: DataFrame, admissions_df: DataFrame, version: int | None = None
    ) -> None:
        """Merge a batch of notes as ``version``, which defaults to the next. Also completes an interrupted merge."""
        notes_table = self._latest_copies
        version = notes_table.last_version() + 1 if version is None else version
        if version > notes_table.last_version():
            unindexed_df = notes_table.net_changes(self._holders.last_version()).filter(
                ~F.col("deleted")
            )
            self._holders.commit(
                notes_table.last_version(),
                unindexed_df.withColumn("digest_hash", F.xxhash64("digest")),
            )
            notes_table.commit(
                version, self._changed_copies(notes_df, admissions_df, version)
            )
        affected_ids_df = notes_table.net_changes(self.table.last_version()).select(
            "hadm_id"
        )
        summaries_df = merge_admission_notes(
            notes_table.look_up(version, affected_ids_df)
        )
        self.table.replace(
            version,
            affected_ids_df.distinct().toDF(self._key),
            self._derive(summaries_df),
        )

    def _changed_copies(
        self, notes_df: DataFrame, admissions_df: DataFrame, version: int
    ) -> DataFrame:
        """Return upserts for notes that are now the latest for their text, and tombstones for those they supersede."""
        incoming_df = deduplicate_notes(cohort_summaries(notes_df, admissions_df)).drop(
            "n_copies"
        )
        index_df = self._holders.look_up(
            version - 1, discharge_summaries(notes_df).select(F.xxhash64(text_hash()))
        )
        existing_df = index_df.select(
            "digest",
            F.struct("hadm_id", "row_id", note_order().alias("order")).alias("holder"),
        )
        joined_df = incoming_df.withColumn("digest", text_hash()).join(
            existing_df, "digest", "left"
        )
        upserts_df = joined_df.filter(
            F.isnull("holder") | (note_order() > F.col("holder.order"))
        )

        is_deleted = F.col("deleted")
        delete_flags = F.when(F.isnull("holder"), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        return upserts_df.withColumn("deleted", F.explode(delete_flags)).withColumns(
            {
                "row_id": F.when(is_deleted, F.col("holder.row_id")).otherwise(
                    F.col("row_id")
                ),
                "hadm_id": F.when(is_deleted, F.col("holder.hadm_id")).otherwise(
                    F.col("hadm_id")
                ),
                "text": F.when(~is_deleted, F.col("text")),
            }
        )
