"""Tests for dataset job output files and rerun behavior."""

import pytest

from chartloom.models.config import TaskConfig
from chartloom.plans import datasets, notes
from chartloom.sources.hospital import Hospital
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_part_texts,
    collect_dicts,
    spark_settings,
    write_files,
)


def test_csv_output_matches_dataset_and_quotes_all_fields(spark, tables, tmp_path):
    dataset_rows = collect_dicts(
        datasets.mortality_dataset_full_text(spark, tables, str(tmp_path))
    )
    for split in ("train", "val", "test"):
        partition_dir = tmp_path / "mortality_full_text" / "csv" / f"split={split}"
        assert all(
            text.startswith('"id","text","hospital_expire_flag"\n"')
            for text in read_part_texts(partition_dir)
        )
        expected = [
            {name: str(row[name]) for name in ("id", "text", "hospital_expire_flag")}
            for row in dataset_rows
            if row["split"] == split
        ]
        assert_same_rows(read_csv_rows(partition_dir), expected)


def test_rerun_overwrites_output_with_row_order_determined_by_seed(
    spark, tables, tmp_path
):
    def write_and_read_ids(seed: int) -> list[int]:
        datasets.length_of_stay_dataset(spark, tables, str(tmp_path), seed=seed)
        return [
            int(row["id"])
            for row in read_csv_rows(
                tmp_path / "length_of_stay_admission" / "csv" / "split=train"
            )
        ]

    initial_ids = write_and_read_ids(123)
    with spark_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert write_and_read_ids(123) == initial_ids
    reseeded_ids = write_and_read_ids(1)
    assert initial_ids != reseeded_ids != sorted(initial_ids) == sorted(reseeded_ids)


def test_patients_in_multiple_splits_are_reported_and_excluded(
    spark, odd_tables, tmp_path, caplog
):
    dataset_df = datasets.mortality_dataset(spark, odd_tables, str(tmp_path))
    report = read_csv_rows(
        tmp_path / "mortality_admission" / "reports" / "roster_conflicts"
    )
    assert [(row["subject_id"], row["splits"]) for row in report] == [
        ("13", "test,train")
    ]
    assert "roster conflicts" in caplog.text
    assert dataset_df.filter("subject_id = 13").isEmpty()


def test_saved_task_round_trips_with_label_ids(spark, tables, tmp_path):
    dataset_rows = collect_dicts(
        datasets.diagnosis_dataset(spark, tables, str(tmp_path))
    )
    task_dir = tmp_path / "diagnosis_admission"
    label_vocab = (task_dir / "labels.txt").read_text().split(" ")
    expected = [
        {
            "id": row["id"],
            "split": row["split"],
            "text": row["text"],
            "labels": row["short_codes"].split(","),
        }
        for row in dataset_rows
    ]
    expected = [
        {**row, "label_ids": [label_vocab.index(label) for label in row["labels"]]}
        for row in expected
    ]
    expected = [{**row, "row_name": str(row["id"])} for row in expected]
    assert_same_rows(
        collect_dicts(
            TaskConfig.of_dataset(spark, str(task_dir), "short_codes").dataset(spark)
        ),
        expected,
    )


def test_restart_skips_completed_datasets_and_rebuilds_partial_output(
    spark, odd_tables, tmp_path, monkeypatch
):
    def build(**options) -> list[dict]:
        return collect_dicts(
            datasets.build_all_datasets(spark, odd_tables, str(tmp_path), **options)
        )

    def list_part_files(name: str) -> set:
        return set((tmp_path / f"{name}_admission").glob("**/part-*"))

    def fail_for_procedures(df, path, *args) -> None:
        if "procedure_admission" in path:
            raise OSError("stopped")
        write_task_files(df, path, *args)

    summary = build()
    write_task_files = datasets.write_task_files
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(datasets, "write_task_files", fail_for_procedures)
        datasets.procedure_dataset(spark, odd_tables, str(tmp_path))
    completed_files = list_part_files("mortality")
    partial_files = list_part_files("procedure")

    assert_same_rows(build(), summary)
    assert list_part_files("mortality") == completed_files
    assert list_part_files("procedure").isdisjoint(partial_files)
    assert len(list(tmp_path.glob("*/labels.txt"))) == 4

    build(seed=1)
    assert list_part_files("mortality").isdisjoint(completed_files)


def test_swapping_two_patients_between_rosters_changes_the_fingerprint(spark, tmp_path):
    def fingerprint_rosters(train_id: int, val_id: int) -> str:
        rosters = {
            f"roster/r_{split}.csv/part": f"SUBJECT_ID\n{n}"
            for split, n in (("train", train_id), ("val", val_id))
        }
        return Hospital(spark, write_files(tmp_path, rosters)).fingerprint

    assert (
        fingerprint_rosters(11, 22)
        == Hospital(spark, str(tmp_path)).fingerprint
        != fingerprint_rosters(22, 11)
    )
