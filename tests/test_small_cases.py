"""Tests for data preparation and evaluation jobs on small synthetic tables with hand-computed results."""

from datetime import date

import pytest

from chartloom.plans import datasets, evaluation, examples, labels, notes, records
from tests.support import rule_rows, write_tables

REPORT = "Chief Complaint: Ache\n\nAllergies: none\n\nAllergy: nuts,\neggs\n\nHospital Course: calm"


def make_numbered_rows(
    id_column: str, columns: str, *rows: tuple, **common_fields
) -> list[dict]:
    return [
        {id_column: index, **dict(zip(columns.split(), row)), **common_fields}
        for index, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory) -> str:
    """Write test tables where admission 1 has a discharge report and admission 2 has only ICD-9 codes."""
    spans = [
        ("1. Clinical Features", 0, 5),
        ("Differential diagnosis", 6, 99),
        ("Case!", None, 2),
        (None, 2, -1),
    ]
    annotations = [
        dict(zip(("section_heading", "span_begin", "span_length"), span))
        for span in spans
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        note_events=make_numbered_rows(
            "row_id",
            "category chartdate text",
            ("Discharge summary", date(2150, 1, 9), REPORT),
            *[
                ("Nursing", chart_date, "Slept")
                for chart_date in (None, date(2150, 1, 2))
            ],
            *[("Nursing", date(2150, 1, 1), text) for text in ("", "", "Slept ", None)],
            subject_id=1,
            hadm_id=1,
            description="Report",
        ),
        admissions=make_numbered_rows(
            "row_id", "hadm_id subject_id hospital_expire_flag", (1, 1, 1), (2, 2, 0)
        ),
        patient_roster=[{"subject_id": 1, "split": "val"}],
        admission_codes=make_numbered_rows(
            "row_id",
            "code_system hadm_id subject_id icd9_code",
            ("diagnosis", 1, 1, "4019"),
            ("diagnosis", 2, 2, "25"),
            ("procedure", 1, 1, "0331"),
            ("procedure", 1, 1, "V1234"),
        ),
        code_titles=make_numbered_rows(
            "row_id",
            "code_system icd9_code long_title",
            ("procedure", "0331", "Tap of the spine, X-ray"),
            ("procedure", "4019", "Biopsy"),
        ),
        annotated_files=[
            {
                "file_name": "1-1.txt",
                "set_name": "s",
                "content": "a b 0 4 Plan\r\n\rx y 1 z No\na\tb 07 9 C/C:  Now",
            }
        ],
        section_sentences=make_numbered_rows(
            "line_id",
            "layout file_ref header sentence",
            ("predicted", "r", "plan", "Rest. "),
            ("predicted", "r", "Plan", "Unlisted."),
            ("predicted", "r", "signs", ""),
            ("gold_csv", "r", "plan", "Other file."),
            *[("predicted", "r", "plan", sentence) for sentence in ("", None, "Eat.")],
        ),
        articles=[
            {
                "doc_id": 1,
                "source": "case_report",
                "text": "F𝛽ver, flu",
                "annotations": annotations,
            }
        ],
        corpus_files=[
            {"file_name": name, "source": "wards", "split": "train", "content": content}
            for name, content in {
                "a": "Ache:𝛽 x_y\n[SEP]\nÉ\n\n\n \nhalf\r\n[SEP]",
                "b": "",
            }.items()
        ],
        model_outputs=make_numbered_rows(
            "output_id",
            "task truth logits",
            *[
                ("stay", truth, [2.0 * (i == pred) for i in range(4)])
                for truth, pred in zip("00124", [0, 1, 1, 2, 3])
            ],
            ("diagnosis", "401,250,x", [1.0, -1.0, -1.0]),
            ("diagnosis", "401", [-1.0, -2.0, 1.0]),
            ("diagnosis", "", [-1.0, -3.0, -1.0]),
            ("diagnosis", "401", [1.0]),
            run_name="run",
            step=500,
            split="val",
            example_id=0,
        ),
        rule_lists=rule_rows(
            diagnosis_labels=["401", "250", "4019"],
            stop_words=["of", "the"],
            predicted_admission=["signs"],
            predicted_discharge=["plan", "plan"],
            case_report_admission=["case"],
            tokens=["[PAD]", "[CLS]", "[SEP]", "[UNK]", ":", "ache", "é", "CHIEF", ":"],
        ),
    )


@pytest.fixture
def result(spark, small_tables):
    """Return a helper that runs a job and collects its rows as sorted tuples, optionally selecting columns."""
    return lambda job, *columns: sorted(
        map(tuple, job(spark, small_tables).select(*columns or "*").collect())
    )


def test_deduplication_prefers_null_date_then_highest_row_id(result):
    expected = [(0, REPORT, 1), (1, "Slept", 2), (4, "", 2), (5, "Slept ", 1)]
    assert result(notes.dedup_note_texts, "row_id", "text", "n_copies") == expected


def test_first_heading_alias_takes_precedence_and_trailing_section_is_empty(result):
    bodies = [
        body for _, body in result(notes.extract_note_sections, "section_no", "body")
    ]
    assert bodies == ["Ache", "", "", "", "nuts, eggs", *[""] * 9]


def test_procedure_labels_keep_leading_zeros_and_drop_punctuation_and_stop_words(
    result,
):
    expected = "033,0331,V12,V123,spine,tap,xray"
    assert result(datasets.procedure_hierarchy_dataset, "id", "labels", "split") == [
        (1, expected, "val")
    ]
    assert result(labels.hierarchy_vocab) == [
        ("diagnosis", "401", 0, 1),
        ("diagnosis", "4019", 1, 1),
        *(
            ("procedure", label, index, 1)
            for index, label in enumerate(expected.split(","))
        ),
    ]


def test_multi_hot_labels_follow_vocabulary_order_and_count_unknown_labels(result):
    assert result(labels.multi_hot_labels) == [(1, [1, 0, 1], 0), (2, [0, 0, 0], 1)]


def test_heading_span_line_numbers_handle_mixed_line_endings(result):
    assert result(records.read_heading_spans) == [
        ("1-1", 0, "s", 0, 4, "plan"),
        ("1-1", 3, "s", 7, 9, "c/c: now"),
    ]


def test_sentences_under_configured_header_are_concatenated_without_separator(result):
    assert result(records.sentences_to_sections) == [("r", "plan", "Rest. Eat.", 3)]


def test_tokenize_words_splits_on_punctuation_with_code_point_offsets(result):
    word_starts = [True, False, False, True, False, False]
    assert result(examples.tokenize_words) == [
        (
            "a",
            0,
            "admission",
            ["ache", ":", "𝛽", "x", "_", "y"],
            [5, 4, 3, 3, 3, 3],
            [0, 4, 5, 7, 8, 9],
            word_starts,
        ),
        ("a", 0, "discharge", ["é"], [6], [0], [True]),
    ]


def test_admission_note_encoding_preserves_case(result):
    # 26 tokens: the eight section titles contribute 16 words and 8 colons, and the two bodies one word each.
    ((label, n_tokens, input_ids, segment_ids, mask),) = (
        row[2:] for row in result(examples.encode_admission_notes)
    )
    assert (label, n_tokens, input_ids[:5], input_ids[26:]) == (
        1,
        26,
        [1, 7, 3, 4, 3],
        [4, 2] + [0] * 484,
    )
    assert (segment_ids, mask) == ([0] * 512, [1] * 28 + [0] * 484)


def test_multiclass_scores(result):
    (row,) = result(evaluation.evaluate_multiclass)
    assert row[3:] == pytest.approx((4, 3 / 4, 7 / 8, 55 / 64, 7 / 9, 3 / 4, 7 / 10))


def test_multilabel_scores(result):
    (row,) = result(evaluation.evaluate_multilabel)
    assert row[3:] == pytest.approx((3, 3, 1, 6 / 9, 7 / 8, 5 / 6, 2 / 9, 2 / 5))
