"""Tests that streaming output matches batch output regardless of batching, duplicate delivery and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest

from chartloom.metrics.logged import OutputLog
from chartloom.models.experiment import load_classifier, with_predictions
from chartloom.plans import training
from chartloom.plans.datasets_sql import LENGTH_OF_STAY_DATASET
from chartloom.plans.examples_sql import FIXED_SIZE_CHUNKS
from chartloom.plans.labels_sql import SHORT_CODE_LABELS
from chartloom.plans.notes import admission_notes
from chartloom.plans.notes_sql import CONSOLIDATED_NOTES
from chartloom.runtime import files
from chartloom.sources.hospital import Hospital
from chartloom.sources.tables import read_table
from chartloom.streaming import jobs, keyed_table
from chartloom.streaming.keyed_table import KeyedTable
from chartloom.streaming.refresh import refresh_stay_dataset, open_stay_dataset
from tests.support import (
    assert_matches_sql,
    spark_settings,
    read_table_rows,
    write_rows,
)


class FileFeeder:
    """Randomly split a table's rows into three parts that can be delivered as separate stream input files."""

    def __init__(self, tables: str, table_name: str, input_dir: Path):
        self._table = table_name
        self._rows = read_table_rows(tables, table_name)
        self._folder = input_dir
        random.Random(0).shuffle(self._rows)
        self.arrivals = jobs.FileStreamSource(str(input_dir), files_per_batch=1)

    def deliver(self, *parts: int) -> jobs.FileStreamSource:
        for part in parts:
            path = self._folder / f"{len(list(self._folder.glob('*')))}.parquet"
            write_rows(path, self._table, self._rows[part::3])
        return self.arrivals


@pytest.fixture(params=["before", "after"])
def stop_at_commit(request, stop_before_commit):
    """Return a job runner that injects a failure just before or just after the output table's next commit."""
    return partial(stop_before_commit, commit_first=request.param == "after")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a job runner that injects a failure between writing and committing the output table's next change."""

    def run_with_failure(job, commit_first: bool = False) -> None:
        def failing_write_json(spark, path: str, versions) -> None:
            if commit_first or "/table/" not in path:
                original_write_json(spark, path, versions)
            if "/table/" in path:
                raise OSError("stopped")

        original_write_json = files.write_json
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(files, "write_json", failing_write_json)
            job()

    return run_with_failure


def test_keyed_table_commits_are_idempotent_and_reads_use_snapshots(spark, tmp_path):
    schema = "k int, v string"
    table = KeyedTable(
        spark, str(tmp_path / "a table"), schema, ["k"], snapshot_interval=3
    )
    assert table.read().isEmpty()
    change_batches = [
        [(1, "a", False), (2, "b", False)],
        [(1, None, True), (3, "c", False)],
        [(2, "B", False)],
        [(1, "A", False)],
    ]
    for version, rows in [*enumerate(change_batches), (1, [(9, "replayed", False)])]:
        table.commit(version, spark.createDataFrame(rows, f"{schema}, deleted boolean"))

    assert dict(table.read(1).collect()) == {2: "b", 3: "c"}
    assert dict(table.read().collect()) == {1: "A", 2: "B", 3: "c"}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot-0000000002",
        "changes-0000000003",
    }
    assert dict(
        table.look_up(1, spark.createDataFrame([(1,), (3,)], "k int")).collect()
    ) == {3: "c"}


def test_small_lookup_scans_small_fraction_of_keyed_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v bigint", ["k"])
    with spark_settings(
        spark,
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"},
    ):
        table.commit(
            0, spark.range(40_000).selectExpr("id * 7919 % 40000 AS k", "id AS v")
        )
        matched_df = table.look_up(
            0, spark.createDataFrame([(5,), (6,), (39_000,)], "k bigint")
        )
        assert sorted(row.k for row in matched_df.collect()) == [5, 6, 39_000]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(table.read().inputFiles()) == 40 and len(matched_df.inputFiles()) == 2
    assert scan.metrics().apply("numOutputRows").value() < 3000

    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", 10)
    assert table.look_up(0, spark.range(0, 50_000, 100)).count() == 400
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.look_up(
            0, spark.range(-500, 500).union(spark.range(39_500, 39_900))
        )
        assert len(matched_df.collect()) == 900
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3000


@pytest.mark.parametrize("max_broadcast_rows", [10, 1000])
def test_sparse_key_lookup_prunes_unrelated_files(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    table = KeyedTable(
        spark, str(tmp_path / "a table"), "k bigint, v bigint", ["k"], rows_per_file=100
    )
    table.commit(0, spark.range(20_000).selectExpr("id AS k", "-id AS v"))
    matched_df = table.look_up(0, spark.range(7, 20_000, 400))
    assert dict(matched_df.collect()) == {key: -key for key in range(7, 20_000, 400)}
    assert len(table.read().inputFiles()) >= 200 and len(matched_df.inputFiles()) == 50
    assert (
        not table.look_up(0, spark.range(-99, 0)).inputFiles()
        and table.look_up(0, spark.range(0)).isEmpty()
    )


@pytest.mark.parametrize("max_broadcast_rows", [3, 1000])
def test_lookups_match_reference_dict_after_upserts_and_deletes(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng, schema, expected_state = random.Random(1), "k bigint, part int, v int", {}
    leading_keys = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        None,
        *(rng.randrange(-(2**62), 2**62) for _ in range(12)),
    ]
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["k", "part"],
        snapshot_interval=3,
        rows_per_file=3,
    )
    for version in range(4):
        keys = rng.sample([(k, part) for k in leading_keys for part in range(4)], 25)
        rows = [(*key, version, rng.random() < 0.3) for key in keys]
        table.commit(version, spark.createDataFrame(rows, f"{schema}, deleted boolean"))
        expected_state |= {
            (k, part): None if deleted else value for k, part, value, deleted in rows
        }
        lookup_keys = {leading_keys[version], *rng.sample(leading_keys, 6)}
        matched_df = table.look_up(
            version, spark.createDataFrame([(k,) for k in lookup_keys], "k bigint")
        )
        expected = [
            (*key, value)
            for key, value in expected_state.items()
            if key[0] in lookup_keys - {None} and value is not None
        ]
        assert sorted(map(tuple, matched_df.collect())) == sorted(expected)


def test_keyed_table_resolves_versions_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "matching")
    table = KeyedTable(spark, str(tmp_path), "k bigint", ["k"], snapshot_interval=8)
    for version in (0, 1, 5, 9, 10):
        table.commit(version, spark.range(version, version + 1).toDF("k"))
    assert (
        sorted(row.k for row in table.read(7).collect()) == [0, 1, 5]
        and table.read().count() == 5
    )
    assert table.last_version() == 10 and sorted(
        row.k for row in table.net_changes(1).collect()
    ) == [5, 9, 10]


def test_legacy_table_format_raises_instead_of_reading_as_empty(spark, tmp_path):
    files.touch(spark, str(tmp_path / "changes-0000000000" / "_COMMITTED"))
    with pytest.raises(ValueError, match="older format"):
        KeyedTable(spark, str(tmp_path), "k bigint", ["k"]).read()


def test_summaries_match_batch_after_failure_and_duplicate_delivery(
    spark, any_tables, tmp_path, stop_at_commit
):
    feeder = FileFeeder(any_tables, "note_events", tmp_path / "in")

    def run_job(*parts: int):
        return jobs.keep_summaries_current(
            spark, feeder.deliver(*parts), str(tmp_path), admissions_dir=any_tables
        )

    rows_before = sorted(run_job(0).collect())
    stop_at_commit(lambda: run_job(1))
    rows_after = sorted(
        jobs.SummaryView(spark, str(tmp_path / "summaries")).table.read().collect()
    )
    assert (rows_after != rows_before) == stop_at_commit.keywords["commit_first"]
    assert_matches_sql(run_job(2, 0), any_tables, CONSOLIDATED_NOTES)


def test_label_sets_match_batch_after_failure_and_duplicate_delivery(
    spark, any_tables, tmp_path, stop_at_commit
):
    feeder = FileFeeder(any_tables, "admission_codes", tmp_path / "in")
    jobs.maintain_label_sets(spark, feeder.deliver(0), str(tmp_path))
    stop_at_commit(
        lambda: jobs.maintain_label_sets(spark, feeder.deliver(1), str(tmp_path))
    )
    label_sets_df = jobs.maintain_label_sets(spark, feeder.deliver(2, 0), str(tmp_path))
    assert_matches_sql(label_sets_df, any_tables, SHORT_CODE_LABELS)


def test_confusion_counts_are_not_double_counted_after_restart(
    spark, odd_tables, tmp_path, stop_at_commit
):
    feeder = FileFeeder(odd_tables, "model_outputs", tmp_path / "in")
    jobs.maintain_confusion_counts(spark, feeder.deliver(0), str(tmp_path))
    stop_at_commit(
        lambda: jobs.maintain_confusion_counts(spark, feeder.deliver(1), str(tmp_path))
    )
    counts_df = jobs.maintain_confusion_counts(spark, feeder.deliver(2), str(tmp_path))
    tasks = OutputLog(
        read_table(spark, odd_tables, "model_outputs")
    ).single_label_tasks()
    expected = [
        (name, *row)
        for name, task in tasks.items()
        for row in task.confusion().collect()
    ]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


def test_chunks_are_appended_once_and_incomplete_records_reported(
    spark, odd_tables, tmp_path
):
    feeder = FileFeeder(odd_tables, "corpus_files", tmp_path / "in")
    jobs.append_corpus_chunks(spark, feeder.deliver(0), str(tmp_path))
    chunks_df = jobs.append_corpus_chunks(spark, feeder.deliver(1, 2), str(tmp_path))
    columns = "file_name, record_no, side, chunk_no, split, len(ids)::INT AS n_tokens, chunk_text"
    assert_matches_sql(
        chunks_df, odd_tables, f"SELECT {columns} FROM ({FIXED_SIZE_CHUNKS})"
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "corpus_chunks" / "reports" / "incomplete_records" / "table")
        ).count()
        == 3
    )


def test_streamed_reports_are_scored_with_saved_model(spark, odd_tables, tmp_path):
    feeder = FileFeeder(odd_tables, "note_events", tmp_path / "in")
    model_dir = training.ensure_stay_model(spark, odd_tables)
    jobs.append_note_scores(
        spark, feeder.deliver(0, 1), str(tmp_path), model_dir=model_dir
    )
    scores = jobs.append_note_scores(
        spark, feeder.deliver(2), str(tmp_path), model_dir=model_dir
    ).collect()
    assert sorted(row.row_id for row in scores) == [
        1,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
        14,
        16,
        17,
        18,
        19,
        23,
        24,
    ]

    batch_predictions_df = with_predictions(
        load_classifier(spark, model_dir), admission_notes(spark, odd_tables)
    )
    probs = {row.row_id: row.probs for row in scores}
    assert (
        probs[7] == probs[8] == batch_predictions_df.filter("hadm_id = 6").first().probs
    )


def test_refresh_is_atomic_and_idempotent(
    spark, odd_tables, tmp_path, stop_before_commit
):
    def refresh() -> dict[int, str]:
        return dict(
            refresh_stay_dataset(spark, odd_tables, str(tmp_path))
            .select("id", "change_type")
            .collect()
        )

    hospital = Hospital(spark, odd_tables)
    dataset = open_stay_dataset(hospital, str(tmp_path / "length_of_stay_current"))
    dataset.merge(hospital.notes().filter("storetime IS NULL"), hospital.admissions())
    rows_before = sorted(dataset.table.read().collect())
    stop_before_commit(refresh)
    assert sorted(dataset.table.read().collect()) == rows_before

    changes = {
        key: change_type
        for key, change_type in refresh().items()
        if change_type != "unchanged"
    }
    assert changes == {5: "deleted", 6: "inserted"}
    assert set(refresh().values()) == {"unchanged"}
    assert_matches_sql(dataset.table.read(), odd_tables, LENGTH_OF_STAY_DATASET)
