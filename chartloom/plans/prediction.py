"""Batch inference jobs for labelled or unlabelled notes. See ``streaming.jobs`` for the streaming equivalents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.codes import DIAGNOSIS, PROCEDURE
from chartloom.models.experiment import load_classifier, with_term_predictions
from chartloom.models.terms import with_terms
from chartloom.operators.notes import admission_texts
from chartloom.operators.relational import union_sources
from chartloom.plans.notes import admission_notes
from chartloom.plans.training import ensure_diagnosis_model, ensure_procedure_model
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import output_folder, stage
from chartloom.sources.hospital import Hospital
from chartloom.sources.results import write_results
from chartloom.sources.task_files import read_note_files


def predict_labels(
    spark: SparkSession,
    notes_path: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    name: str = "predictions",
    delimiter: str = ",",
    quote: str = '"',
    compressed: bool = False,
) -> DataFrame:
    """Score notes with a saved model, without training, and write one JSON line per note under ``name``.

    The input is either admission notes from hospital tables or exports, keyed by ``hadm_id``, or the ``text`` column
    of CSV files, keyed by ``id``. Each output row has ``probs`` in the model's label order. Multi-label models add
    ``predicted``, the labels with probability above 0.5; other models add ``prediction``, the index of the most
    probable class. Set ``compressed`` to gzip the output.
    """
    if Hospital(spark, notes_path).has_notes():
        notes = admission_notes(spark, notes_path).select("hadm_id", "text")
    else:
        notes = read_note_files(spark, notes_path, delimiter, quote)
    return _predict(
        with_terms(notes), model_dir, output_folder(spark, output_dir, name), compressed
    )


def predict_admission_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    diagnosis_model_dir: str | None = None,
    procedure_model_dir: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Predict diagnosis and procedure groups for every admission note, including those without codes or a split.

    Each model defaults to the one saved by its training job, and is trained first if that does not exist. Notes are
    preprocessed once and reused for training and scoring. Results are written to ``diagnosis_predictions`` and
    ``procedure_predictions``. Uncompressed JSON Lines output is many times larger than the notes, so it is gzipped
    unless ``compressed`` is False.
    """
    hospital = Hospital(spark, input_dir)
    texts = stage(admission_texts(hospital.notes(), hospital.admissions()), "texts")
    notes, *model_dirs = run_concurrently(
        spark,
        partial(stage, with_terms(texts.select("hadm_id", "text")), "notes"),
        lambda: diagnosis_model_dir
        or ensure_diagnosis_model(spark, input_dir, output_dir, texts),
        lambda: procedure_model_dir
        or ensure_procedure_model(spark, input_dir, output_dir, texts),
    )
    predict = partial(_predict, notes, compressed=compressed, are_stored=True)
    actions = {
        system: partial(
            predict,
            model_dir,
            output_folder(spark, output_dir, f"{system}_predictions"),
        )
        for system, model_dir in zip((DIAGNOSIS, PROCEDURE), model_dirs)
    }
    predictions = union_sources(
        dict(zip(actions, run_concurrently(spark, *actions.values()))), "code_system"
    )
    return predictions.select("hadm_id", "code_system", "probs", "predicted")


def _predict(
    notes: DataFrame,
    model_dir: str,
    folder: str,
    compressed: bool,
    are_stored: bool = False,
) -> DataFrame:
    model = load_classifier(notes.sparkSession, model_dir)
    predictions = with_term_predictions(model, notes)
    saved_predictions = write_results(predictions, folder, compressed)
    # Recomputing row-level scores is faster than parsing them back from the written output.
    return predictions if model.scores_in_row and are_stored else saved_predictions
