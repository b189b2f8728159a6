"""Tests for scoring synthetic notes from tables, CSV exports and streams with saved multi-label models."""

import gzip
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.models.experiment import fit_and_save, load_classifier, with_predictions
from chartloom.models.multilabel import NaiveBayesSettings
from chartloom.models.terms import with_terms
from chartloom.plans import prediction, training
from chartloom.plans.notes import admission_notes
from chartloom.streaming.jobs import FileStreamSource, append_predictions
from tests.support import executed_plans, read_json_rows, plan_text, write_files
from tests.test_models import LABEL_KEYWORDS, dataset, texts

NOTES = {
    "fever,\r\nand a wound": "flu,cut",
    "sneezes": "cold",
    "nothing known": "",
    None: "",
}


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("model"))
    targets = ["flu,cut", "flu", "cold", "", "cut,cold"] * 40
    fit_and_save(
        dataset(spark, targets), list(LABEL_KEYWORDS), NaiveBayesSettings(), output_dir
    )
    return output_dir


@pytest.fixture(scope="module")
def expected(spark, model_dir) -> list[tuple]:
    """Return the expected probabilities and labels for each note, computing logits directly from the model weights."""
    model = load_classifier(spark, model_dir)
    weights = model.weights.collect()
    logits = np.tile(model.bias, (len(NOTES), 1))
    for note_logits, (terms,) in zip(
        logits, with_terms(texts(spark, *NOTES)).collect()
    ):
        for term, label_idx, weight in weights:
            note_logits[label_idx] += weight * (term in terms)
    return [
        (pytest.approx(list(1 / (1 + np.exp(-note_logits)))), labels)
        for note_logits, labels in zip(logits, NOTES.values())
    ]


def test_rowwise_scoring_handles_small_batches_without_shuffle(
    spark, model_dir, expected, monkeypatch
):
    monkeypatch.setattr("chartloom.models.term_weights._USES_AT_ONCE", 7)
    scored_df = with_predictions(
        load_classifier(spark, model_dir), texts(spark, *list(NOTES) * 5)
    )
    assert list(
        map(tuple, scored_df.collect())
    ) == expected * 5 and "Exchange" not in plan_text(scored_df)


def test_notes_are_read_from_csv_with_mixed_line_endings(
    spark, model_dir, expected, tmp_path
):
    lines = [
        f'n{n},"{note or ""}"{line_ending}'
        for n, (note, line_ending) in enumerate(zip(NOTES, ["\n", "\r", "\r\n", ""]))
    ]
    path = write_files(tmp_path / "in", {"notes.csv": "".join(["id,text\r\n", *lines])})
    predictions_df = prediction.predict_labels(
        spark, path, str(tmp_path), model_dir=model_dir
    )
    written_rows = sorted(
        tuple(row.values()) for row in read_json_rows(tmp_path / "predictions")
    )
    assert (
        sorted(predictions_df.collect())
        == written_rows
        == [(f"n{n}", *row) for n, row in enumerate(expected)]
    )


@pytest.mark.parametrize("max_weights", [1000, 0], ids=["in the row", "by a join"])
def test_streaming_appends_expected_predictions_exactly_once(
    spark, model_dir, expected, tmp_path, monkeypatch, max_weights
):
    monkeypatch.setattr(
        "chartloom.models.term_weights.MAX_WEIGHTS_IN_TASK", max_weights
    )
    notes = pa.table({"hadm_id": range(len(NOTES)), "text": list(NOTES)})
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for start in (0, 2):
        pq.write_table(notes[start : start + 2], input_dir / f"{start}.parquet")
        predictions_df = append_predictions(
            spark, FileStreamSource(str(input_dir)), str(tmp_path), model_dir=model_dir
        )
    assert sorted(map(tuple, predictions_df.collect())) == [
        (n, *row) for n, row in enumerate(expected)
    ]


def test_scoring_job_accepts_multilabel_model(spark, model_dir, expected, odd_tables):
    scored_rows = training.score_with_saved_model(
        spark, odd_tables, model_dir=model_dir
    ).collect()
    assert sorted(scored_rows) == sorted(
        prediction.predict_labels(spark, odd_tables, model_dir=model_dir).collect()
    )
    assert expected[-1] in [(row.probs, row.predicted) for row in scored_rows]


def test_predicts_diagnosis_and_procedure_codes_for_all_edge_case_admissions(
    spark, odd_tables
):
    predictions = prediction.predict_admission_codes(spark, odd_tables).collect()
    admission_ids = [
        row.hadm_id for row in admission_notes(spark, odd_tables).collect()
    ]
    assert sorted(row[:2] for row in predictions) == sorted(
        product(admission_ids, ["diagnosis", "procedure"])
    )
    assert all(0 <= prob <= 1 for row in predictions for prob in row.probs)


def test_legacy_model_format_is_rejected(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "model.json": '{"kind": "MultiLabelClassifier", "labels": [], "tables": ["weights"]}'
        },
    )
    with pytest.raises(ValueError, match="older format"):
        load_classifier(spark, str(tmp_path))


def test_notes_are_consolidated_once_for_both_models_and_output_is_gzipped(
    spark, odd_tables, tmp_path
):
    with executed_plans(spark) as plans:
        predictions = prediction.predict_admission_codes(
            spark, odd_tables, str(tmp_path)
        ).collect()
    assert (
        sum("note_events.parquet" in plan and "max_by" in plan for plan in plans) == 1
    )
    written_rows = [
        (row["hadm_id"], code_system, row["probs"], row["predicted"])
        for code_system in ("diagnosis", "procedure")
        for path in (tmp_path / f"{code_system}_predictions").glob("part-*")
        for row in map(json.loads, gzip.decompress(path.read_bytes()).splitlines())
    ]
    assert written_rows and sorted(written_rows) == sorted(predictions)
