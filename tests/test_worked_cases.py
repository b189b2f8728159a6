"""Tests for jobs on small synthetic inputs with hand-computed results."""

import math
from datetime import datetime

import pytest
from chartloom.plans import datasets, evaluation, examples, notes
from tests.support import rule_rows, write_tables


@pytest.fixture(scope="module")
def hospital(tmp_path_factory) -> str:
    """Seven stays: two survived in training, a death, a newborn, no usable section, no split, and only an addendum."""

    def make_admission(
        hadm_id: int, days: int = 1, died: int = 0, admission_type: str = "URGENT"
    ) -> dict:
        timestamps = {
            "admittime": datetime(2150, 1, 1),
            "dischtime": datetime(2150, 1, 1 + days),
        }
        ids = dict.fromkeys(("hadm_id", "row_id", "subject_id"), hadm_id)
        return {
            **ids,
            **timestamps,
            "admission_type": admission_type,
            "hospital_expire_flag": died,
        }

    def make_note(
        hadm_id: int,
        text: str | None,
        description: str = "Report",
        category: str = "Discharge summary",
    ) -> dict:
        return {
            "hadm_id": hadm_id,
            "subject_id": hadm_id,
            "text": text,
            "description": description,
            "category": category,
        }

    def make_report(hadm_id: int) -> dict:
        return make_note(hadm_id, f"Chief Complaint: ache {hadm_id}\n\nPlan: rest")

    note_rows = [
        make_report(1),
        make_report(1),
        make_report(2),
        make_report(3),
        make_report(4),
        make_note(5, "No sections"),
        make_report(6),
    ]
    note_rows += [
        make_note(7, "More", "Addendum"),
        make_note(1, None),
        make_note(1, "Slept well", category="Nursing"),
        make_report(99),
    ]
    codes = [(1, "4019"), (1, "4011"), (1, "25000"), (2, "4019"), (6, "V4581")]
    return write_tables(
        tmp_path_factory.mktemp("hospital"),
        admissions=[
            make_admission(1),
            make_admission(2, days=9),
            make_admission(3, died=1),
            make_admission(4, admission_type="NEWBORN"),
            make_admission(5),
            make_admission(6),
            make_admission(7),
        ],
        note_events=[{"row_id": row_id, **row} for row_id, row in enumerate(note_rows)],
        patient_roster=[{"subject_id": i, "split": "train"} for i in range(1, 8)]
        + [{"subject_id": 6, "split": "val"}],
        admission_codes=[
            {
                "row_id": row_id,
                "code_system": "diagnosis",
                "subject_id": hadm_id,
                "hadm_id": hadm_id,
                "icd9_code": code,
            }
            for row_id, (hadm_id, code) in enumerate(codes)
        ],
        code_titles=[{"row_id": 1, "code_system": "diagnosis", "icd9_code": "4019"}],
    )


def write_output_log(tables_dir, task: str, rows: list[tuple]) -> str:
    """Write a model output log from ``(run_name, step, split, truth, logits)`` rows and return its directory."""
    columns = ("run_name", "step", "split", "truth", "logits")
    outputs = [
        {"output_id": i, "example_id": i, "task": task, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return write_tables(
        tables_dir,
        model_outputs=outputs,
        rule_lists=rule_rows(diagnosis_labels=["401"]),
    )


def test_cohort_funnel(spark, hospital):
    assert dict(
        datasets.cohort_funnel(spark, hospital).select("stage", "n_rows").collect()
    ) == {
        "all_notes": 11,
        "eligible": 9,
        "has_text": 8,
        "summaries": 7,
        "deduplicated": 6,
        "consolidated": 5,
        "admission_text": 4,
        "mortality": 3,
        "length_of_stay": 2,
    }


def test_validation_counts_failed_rows_per_check(spark, hospital):
    failure_counts = {
        row.check_name: row.rows_failed
        for row in notes.validate_hospital_tables(spark, hospital).collect()
    }
    assert {name: count for name, count in failure_counts.items() if count} == {
        "note_unknown_admission": 1,
        "note_no_text": 1,
        "code_unlisted": 3,
        "roster_conflict": 2,
    }


def test_class_weights(spark, hospital):
    weights = {
        (row.task, row.label): row.weight
        for row in datasets.class_weights(spark, hospital).collect()
    }
    expected_by_task = {
        "mortality": {"0": 5 / 6, "1": 5 / 4},
        "stay": {"0": 6 / 8, "1": 6 / 4, "2": 6 / 8, "3": 6 / 4},
        "diagnosis": {"401": 6 / 9, "250": 6 / 6, "V458": 6 / 3},
    }
    expected = {
        (task, label): weight
        for task, labels in expected_by_task.items()
        for label, weight in labels.items()
    }
    assert weights == pytest.approx(expected)


def test_sampled_examples_cover_all_four_pairings_of_two_records(spark, tmp_path):
    content = "cough\n[SEP]\nsyrup\n\ncut\n[SEP]\nstitches"
    tables_dir = write_tables(
        tmp_path,
        corpus_files=[{"file_name": "f", "split": "train", "content": content}],
    )
    samples = examples.sample_examples(spark, tables_dir).collect()
    assert sorted(row.draw_no for row in samples) == list(range(30))
    assert {(row.text_a, row.text_b, row.label) for row in samples} == {
        ("cough", "syrup", 0),
        ("cough", "stitches", 1),
        ("cut", "stitches", 0),
        ("cut", "syrup", 1),
    }


def test_classification_report_and_mean_loss(spark, tmp_path):
    labeled_probs = zip("00111", [0.1, 0.6, 0.6, 0.8, 0.3])
    tables_dir = write_output_log(
        tmp_path,
        "mortality",
        [("a", 1, "val", t, [math.log(1 - p), math.log(p)]) for t, p in labeled_probs],
    )
    report = (
        evaluation.classification_report(spark, tables_dir).orderBy("row_no").collect()
    )
    assert [row.label for row in report] == [
        "0",
        "1",
        "micro avg",
        "macro avg",
        "weighted avg",
    ]
    assert [row.support for row in report] == [2, 3, 5, 5, 5]
    for metric in ("precision", "recall", "f1"):
        assert [row[metric] for row in report] == pytest.approx(
            [1 / 2, 2 / 3, 3 / 5, 7 / 12, 3 / 5]
        )

    (loss_row,) = evaluation.mean_loss(spark, tables_dir).collect()
    negative_class_loss = -math.log(0.9 * 0.4)
    positive_class_loss = -math.log(0.6 * 0.8 * 0.3)
    assert loss_row.loss == pytest.approx(
        (negative_class_loss + positive_class_loss) / 5
    )
    assert loss_row.weighted_loss == pytest.approx(
        (negative_class_loss * 7 / 6 + positive_class_loss * 7 / 8) / 5
    )


def test_threshold_is_tuned_on_val_and_evaluated_on_test(spark, tmp_path):
    scores = {
        "val": [("401", 3.0), ("", 2.0), ("401", 1.0), ("", 0.0)],
        "test": [("401", 1.0), ("401", 0.5), ("", 4.0), ("", 2.0)],
    }
    rows = [
        ("a", 1, split, truth, [logit])
        for split, pairs in scores.items()
        for truth, logit in pairs
    ]
    (row,) = evaluation.tune_label_thresholds(
        spark, write_output_log(tmp_path, "diagnosis", rows)
    ).collect()
    assert (row.threshold, row.val_f1, row.test_f1) == pytest.approx(
        (1.0, 4 / 5, 2 / 5)
    )


@pytest.mark.parametrize(
    "choice", [{"luck": "max"}, {"loss": "least"}, {"classification_metrics": "max"}]
)
def test_rank_runs_rejects_invalid_metric_or_mode(spark, tmp_path, choice):
    with pytest.raises((KeyError, ValueError), match="Unknown|several"):
        evaluation.rank_runs_by_metric(
            spark,
            write_output_log(tmp_path, "mortality", []),
            modes={"mortality": choice},
        )
