"""Readers for a hospital's notes, admissions, codes, code titles and patient roster, from Parquet or CSV exports."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.codes import DIAGNOSIS, PROCEDURE
from chartloom.operators.notes import SUMMARY_CATEGORY
from chartloom.operators.relational import union_sources
from chartloom.operators.splits import SPLITS, split_admissions
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.sources.csv_files import CsvColumn, read_csv
from chartloom.sources.tables import SCHEMAS, has_table, input_fingerprint, read_table

# CSV export file names for each table. An export may also be a folder of part files or have a compression suffix.
NOTES_EXPORT = "NOTEEVENTS.csv"
ADMISSIONS_EXPORT = "ADMISSIONS.csv"
CODE_EXPORTS = {DIAGNOSIS: "DIAGNOSES_ICD.csv", PROCEDURE: "PROCEDURES_ICD.csv"}
TITLE_EXPORTS = {DIAGNOSIS: "D_ICD_DIAGNOSES.csv", PROCEDURE: "D_ICD_PROCEDURES.csv"}
ROSTER_EXPORTS = {split: f"{{*,roster/*}}_{split}.csv" for split in SPLITS}

# Columns that an export may omit because no dataset requires them.
_OPTIONAL_COLUMNS = {
    "note_events": {"storetime"},
    "admissions": {"row_id"},
    "admission_codes": {"seq_num"},
    "code_titles": {"row_id", "short_title"},
    "patient_roster": set(),
}


@dataclass(frozen=True)
class Hospital:
    """Reader for the hospital tables in a folder. Each is read from Parquet, falling back to its CSV export."""

    spark: SparkSession
    folder: str
    exports_only: bool = False
    _exports: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def has_notes(self) -> bool:
        """Return whether the folder contains notes, as either a table or a CSV export."""
        has_export = files.glob_exists(
            self.spark, files.join(self.folder, f"{NOTES_EXPORT}*")
        )
        return has_export or self._is_stored("note_events")

    def notes(self) -> DataFrame:
        """Read all clinical notes."""
        return self._read("note_events", NOTES_EXPORT)

    def admissions(self) -> DataFrame:
        """Read the admissions, one row per hospital stay."""
        return self._read("admissions", ADMISSIONS_EXPORT)

    def codes(self, *systems: str) -> DataFrame:
        """Read the billing codes for the given code systems (all systems by default)."""
        return self._read_parts("admission_codes", "code_system", CODE_EXPORTS, systems)

    def titles(self, *systems: str) -> DataFrame:
        """Read the code title lookup table for the given code systems (all systems by default)."""
        return self._read_parts("code_titles", "code_system", TITLE_EXPORTS, systems)

    def roster(self) -> DataFrame:
        """Read the patient-to-split assignments."""
        return self._read_parts("patient_roster", "split", ROSTER_EXPORTS, ())

    def split(
        self, texts_df: DataFrame, note_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the patient's ``split`` to each admission's text. Pass ``note_keys_df`` for texts from other notes."""
        if note_keys_df is None:
            note_keys_df = self.notes().filter(F.col("category") == SUMMARY_CATEGORY)
        return split_admissions(texts_df, self.roster(), note_keys_df)

    def tables(self) -> dict[str, DataFrame]:
        """Read all five tables concurrently and return them keyed by name."""
        readers = {
            "note_events": self.notes,
            "admissions": self.admissions,
            "admission_codes": self.codes,
            "code_titles": self.titles,
            "patient_roster": self.roster,
        }
        return dict(zip(readers, run_concurrently(self.spark, *readers.values())))

    @cached_property
    def fingerprint(self) -> str:
        """The input fingerprint, computed on first access and then cached."""
        return input_fingerprint(self.spark, self.folder)

    def _is_stored(self, table: str) -> bool:
        return not self.exports_only and has_table(self.spark, self.folder, table)

    def _read(self, table: str, export: str) -> DataFrame:
        if self._is_stored(table):
            return read_table(self.spark, self.folder, table)
        return self._read_export(table, export)

    def _read_parts(
        self,
        table: str,
        partition_column: str,
        exports: dict[str, str],
        partition_values: Sequence[str],
    ) -> DataFrame:
        """Read a table that is exported as one file per value of ``partition_column``."""
        if self._is_stored(table):
            df = read_table(self.spark, self.folder, table)
            return (
                df.filter(F.col(partition_column).isin(*partition_values))
                if partition_values
                else df
            )
        readers = [
            partial(self._read_export, table, exports[value], partition_column)
            for value in partition_values or exports
        ]
        partition_dfs = dict(
            zip(partition_values or exports, run_concurrently(self.spark, *readers))
        )
        return union_sources(partition_dfs, partition_column).select(
            *StructType.fromDDL(SCHEMAS[table]).names
        )

    def _read_export(
        self, table: str, export: str, exclude_column: str | None = None
    ) -> DataFrame:
        columns = [
            CsvColumn(
                f.name.upper(),
                f.name,
                f.dataType.simpleString(),
                f.name not in _OPTIONAL_COLUMNS[table],
            )
            for f in StructType.fromDDL(SCHEMAS[table])
            if f.name != exclude_column
        ]
        # Finding record boundaries requires a full scan, so memoize the DataFrame for each export.
        if export not in self._exports:
            self._exports[export] = read_csv(
                self.spark, files.join(self.folder, f"{export}*"), columns
            )
        return self._exports[export].drop("file_path", "file_order")
