"""Small edge-case test tables. All notes, codes and malformed files are synthetic."""

import math
from datetime import date, datetime, timedelta

from tests.support import rule_rows

ADMITTED = datetime(2150, 3, 7, 12)
DAY = date(2150, 3, 10)


def summary(complaint: str, extra_sections: str = "") -> str:
    """A discharge summary with both an admission section and a discharge section."""
    return f"Chief Complaint:\n{complaint}\n\n{extra_sections}Hospital Course:\nwent well\n\nSigned: x"


def note(row_id: int, hadm_id: int | None, text: str | None, **fields) -> dict:
    """Build a note row, defaulting to a discharge report with ``subject_id`` equal to ``hadm_id``."""
    defaults = {
        "subject_id": hadm_id,
        "chartdate": DAY,
        "category": "Discharge summary",
        "description": "Report",
    }
    return {"row_id": row_id, "hadm_id": hadm_id, "text": text, **defaults, **fields}


def admission(
    hadm_id: int, stay: timedelta | None = timedelta(days=2), **fields
) -> dict:
    """Build an admission row, defaulting to an emergency stay that the patient survived."""
    timestamps = {
        "admittime": ADMITTED,
        "dischtime": None if stay is None else ADMITTED + stay,
    }
    defaults = {
        "subject_id": hadm_id,
        "admission_type": "EMERGENCY",
        "hospital_expire_flag": 0,
    }
    return {"hadm_id": hadm_id, "row_id": hadm_id, **timestamps, **defaults, **fields}


_LATE_ARRIVAL = {"storetime": datetime(2150, 6, 1)}

NOTES = [
    note(
        1,
        1,
        summary(
            "cough",
            "Allergy:\n\n\nAllergies: nuts\n\n1. eggs: mild\n\nPhysical Examination: ok\n\n",
        ),
    ),
    note(2, 1, "added later\n", description="Addendum", chartdate=None),
    note(
        3,
        1,
        "\u2003 first of all",
        description=None,
        chartdate=DAY - timedelta(days=1),
        **_LATE_ARRIVAL,
    ),
    note(
        4,
        2,
        summary("the patient patient dieddied; Patient died")
        + "\ndeceased\ndeceased\n\x1c",
    ),
    note(5, 3, summary("taken by a newborn")),
    note(6, 4, summary("taken by a newborn"), chartdate=DAY + timedelta(days=1)),
    note(7, 5, summary("filed twice")),
    note(8, 6, summary("filed twice"), **_LATE_ARRIVAL),
    note(9, 7, summary("only an addendum"), description="Addendum"),
    note(10, 8, summary("named patient")),
    note(11, 8, summary("unnamed patient"), subject_id=None),
    note(
        12,
        9,
        'PAST MEDICAL HISTORY:\n\nPlan: "rest", a\\nb 𝛽\u00a0\n\n#: x\n\n(a): y\n\nEnd: z',
    ),
    note(13, 10, summary("crlf").replace("\n", "\r\n")),
    note(14, 11, summary("ſocial", "ſocial history: no\n\nsocial history:#\n\n#:\n\n")),
    note(15, 12, "", description="Report"),
    note(16, 13, summary("listed twice")),
    note(17, 14, summary("wrong patient"), subject_id=1),
    note(18, None, summary("no admission")),
    note(19, 99, summary("unknown admission")),
    note(20, 1, None),
    note(21, 1, summary("variant"), category="discharge summary"),
    note(
        22,
        15,
        summary("no times", "Discharge Medication: a\n\nDischarge Medications:"),
        category=None,
    ),
    note(23, 15, summary("no times", "Discharge Diagnoses: flu\n\n")),
    note(24, 16, summary("no flag")),
]

ADMISSIONS = [
    admission(1, timedelta(days=3, minutes=72)),
    admission(2, hospital_expire_flag=1),
    admission(3, timedelta(days=3, minutes=73), admission_type=None),
    admission(4, admission_type="NEWBORN"),
    admission(5, timedelta(days=7, minutes=72)),
    admission(
        6, timedelta(days=14, minutes=72, microseconds=1), admission_type="Newborn"
    ),
    *[admission(hadm_id, timedelta(hours=-1)) for hadm_id in range(7, 15)],
    admission(15, None),
    admission(16, hospital_expire_flag=None),
]

ROSTER = [
    {"subject_id": subject_id, "split": split}
    for split, subject_ids in {
        "train": [1, 1, 2, 3, 5, 10, 12, 13],
        "val": [6, 9, 15],
        "test": [11, 13, 16, 77],
    }.items()
    for subject_id in subject_ids
]

_CODES = [
    ("diagnosis", 1, "4280"),
    ("diagnosis", 1, "25000"),
    ("diagnosis", 1, "42832"),
    ("diagnosis", 2, "V4581"),
    ("diagnosis", 2, "e8790"),
    ("diagnosis", 2, " 42"),
    ("diagnosis", 3, ""),
    ("diagnosis", 3, None),
    ("diagnosis", None, "9999"),
    ("diagnosis", 99, "0389"),
    ("diagnosis", 6, "0389"),
    ("diagnosis", 11, "4280"),
    ("procedure", 1, "0331"),
    ("procedure", 1, "V4581"),
    ("procedure", 9, "4280"),
    ("drug", 1, "1234"),
]
CODES = [
    {
        "row_id": row_id,
        "code_system": system,
        "subject_id": 1,
        "hadm_id": hadm_id,
        "icd9_code": code,
    }
    for row_id, (system, hadm_id, code) in reversed(list(enumerate(_CODES)))
]

_TITLES = [
    ("diagnosis", "4280", "Non-healing wound of the leg, leg"),
    ("diagnosis", "4280", "Étude\u00a0a\\b 428 --"),
    ("diagnosis", "25000", None),
    ("diagnosis", "V4581", "Of the"),
    ("procedure", "0331", "Spinal tap"),
]
TITLES = [
    {"row_id": row_id, "code_system": system, "icd9_code": code, "long_title": title}
    for row_id, (system, code, title) in enumerate(_TITLES)
]

_TAGS = '<T><CAD time="before DCT"><OBESE time="after DCT"/></CAD><!-- c --><CAD time="after DCT"/><DIABETES/></T>'
_MESSY_SPANS = "t h 22 26 Plan\r\n\rt h 0 2 C/C:\nt h x 1 bad\nshort 1 2\nt\u00a0h 36 40 MEDS\nt h 900 905 Past  End"
_RECORD_FILES = [
    (
        "1-1.xml",
        "a",
        f"<r><N><![CDATA[CC: 𝛽 pain --- 130/80\r\nPlan: rest &]]>&amp;\rMeds: x</N>{_TAGS}</r>",
    ),
    ("1-1.txt", "a", _MESSY_SPANS),
    ("1-2.xml", "a", "<r><N>CC: cut off"),
    ("1-2.txt", "a", "t h 0 2 CC"),
    ("2-1.xml", "a", '<r><N/><T><OBESE time="before dct"/></T></r>'),
    ("2-1.txt", "b", "t h 0 2 CC"),
    ("3.xml", "a", "<r><N>CC: one<!-- c --> two Plan: go</N></r>"),
    (
        "3.txt",
        "a",
        "t h 0 2 Twin\nt h 0 2 complaint\nt h 12 16 plan\nt h 1234567890 1 long\nt h ١ 1 digit\n",
    ),
    ("notes.md", "a", "neither kind"),
]
RECORD_FILES = [
    dict(zip(("file_name", "set_name", "content"), row)) for row in _RECORD_FILES
]

_SENTENCES = [
    ("predicted", "pred_1-1", "plan", "Rest |\tnow. "),
    ("predicted", "pred_2-1", "complaint", "no discharge side"),
    ("predicted", "pred_1-1", "meds", " "),
    ("predicted", "pred_1-1", "complaint", "ÉA"),
    ("predicted", "pred_1-1", "complaint", ""),
    ("predicted", "pred_1-1", "complaint", '"b",\r\nc'),
    ("predicted", "pred_1-1", "Complaint", "wrong case"),
    ("predicted", "pred_3", "plan", ""),
    ("predicted", "x", "complaint", "a"),
    ("predicted", "x", "plan", "b"),
    ("predicted", None, None, None),
    ("gold_csv", "1-1.xml", "complaint", "first"),
    ("gold_csv", "1-1.xml", "complaint", None),
    ("gold_csv", "1-2.xml", "complaint", "ill-formed note"),
    ("gold_csv", "1-1.xml", "complaint", "second "),
    ("gold_tsv", "a/b/1-1.txt", "complaint", None),
    ("gold_tsv", "a/9-9.txt", "complaint", "missing\tnote"),
    ("gold_tsv", None, None, None),
    ("gold_tsv", "a/", "", "#"),
]
SENTENCES = [
    dict(zip(("line_id", "layout", "file_ref", "header", "sentence"), (line_id, *row)))
    for line_id, row in reversed(list(enumerate(_SENTENCES)))
]

_TRANSCRIPTION_SECTIONS = [
    None,
    [],
    [
        None,
        ("WHY", None),
        (None, "x"),
        ("WHY", "a\nb\r"),
        ("BOTH", "\u00a0"),
        ("why", "no"),
        ("DONE", "c\n"),
    ],
    [("WHY", "one side")],
    [("DONE", ""), ("WHY", "")],
]
TRANSCRIPTIONS = [
    {"doc_id": doc_id, "sections": sections}
    for doc_id, sections in enumerate(_TRANSCRIPTION_SECTIONS)
]


def _span(
    label: str | None, heading: str | None, begin: int | None, length: int | None
) -> dict:
    label_fields = {
        "section_label": label,
        "aspect": label,
        "section_heading": heading,
        "focus": heading,
    }
    return {**label_fields, "span_begin": begin, "span_length": length}


_CASE_SPANS = [
    _span(None, "1. The  Case", 0, 2),
    _span(None, " THE CASE ", -2, 5),
    _span(None, "Differential Diagnosis", 4, 2**31 - 1),
    _span(None, "Diagnosis and treatment", 3, -1),
    _span(None, "2. Follow-up", None, 3),
    _span(None, None, 50, 3),
    None,
]
_REPEATED_NAMES = [
    _span("signs", "A", 0, 1),
    _span("signs", None, 1, 1),
    _span("signs", "A", 2, 1),
]
_ARTICLES = [
    ("case_report", "𝛽 [1]\nfever\r ", _CASE_SPANS),
    ("case_report", None, [_span(None, "the case", 0, 3)]),
    (
        "case_report",
        "keywords only",
        [_span(None, "features", 0, 3), _span(None, "therapy", 3, 3)],
    ),
    ("case_report", "no spans", None),
    (
        "encyclopedia",
        "xyz a\r\nb\u00a0",
        [*_REPEATED_NAMES, _span("care", "", 3, 9), _span("origin", "", 4, 1), None],
    ),
    (
        "encyclopedia",
        "xyz",
        [_span("signs", "", 0, 3), _span("signs", None, 0, 0), _span(None, "A", 0, 3)],
    ),
    ("encyclopedia", "empty", []),
    (
        "question_answer",
        "so. What is\nit? A rash.Rest. Why? adad  ",
        [_span("signs", "", 0, 23), _span("care", "", 23, 20)],
    ),
    ("question_answer", "Why? ad", [_span("signs", "", 0, 4), _span("care", "", 0, 7)]),
    ("question_answer", None, None),
    ("blog", "another source", [_span("signs", "", 0, 3)]),
]
ARTICLES = [
    {"doc_id": doc_id, "source": source, "text": text, "annotations": spans}
    for doc_id, (source, text, spans) in enumerate(_ARTICLES)
]

_LONG_SIDE = " ".join(f"Word{i % 7}," for i in range(300))
_CORPUS = {
    "a/empty_train.txt": "",
    "a/blank_train.txt": " \r\n\n\u00a0",
    "a/messy_train.txt": (
        "\n \n Fevers\r\n  (𝛽\u2003x_y) \r[SEP] \n[SEP]\nunknown [SEP] É\n[sep]\r\n\t\r\n"
        "no divider\n\n[SEP]\nno admission\n\nno discharge\n[SEP]\n[SEP]\r\r"
        f"fever{'s' * 95} fever{'s' * 96} feversx\n[SEP]\nlast"
    ),
    "b/long_train.txt": "{0}\n[SEP]\n{0}\n\n{0}\n[SEP]\nfever\n\nx\n[SEP]\n{0}\n\n".format(
        _LONG_SIDE
    ),
    "b/alone_val.txt": f"{_LONG_SIDE[:500]}\n[SEP]\nfever\n",
}
CORPUS_FILES = [
    {
        "file_name": name,
        "source": name[0],
        "split": name.removesuffix(".txt").rpartition("_")[2],
        "content": content,
    }
    for name, content in _CORPUS.items()
]

_OUTPUTS = [
    *[
        ("mortality", "a", 1, "val", label, [0, logit])
        for label, logit in zip("00111", [-2, 0.5, 0.5, 900, -900])
    ],
    ("mortality", "a", 1, "val", "1", [0.0, -0.0]),
    ("mortality", "a", 1, "val", "0", [-0.0, 0.0]),
    ("mortality", "a", 1, "val", "2", [0.0, 1.0]),
    ("mortality", "a", 1, "val", None, [0.0, 1.0]),
    *[
        ("mortality", "a", 1, "val", "1", invalid_logits)
        for invalid_logits in (
            None,
            [],
            [1.0],
            [None, 1.0],
            [math.nan, 0],
            [0, -math.inf],
        )
    ],
    ("mortality", "one class", 1, "val", "0", [1.0, 0.0]),
    *[
        ("mortality", "flat", step, "val", label, [0.0, 0.0])
        for step in range(12)
        for label in "01"
    ],
    *[("mortality", "flat", 12, "val", label, [0.0, float(label)]) for label in "01"],
    ("stay", "a", 1, "val", "0", [900.0, -900.0, 0.0, 900.0]),
    ("stay", "a", 1, "val", "1", [0.5, 0.5, 0.5, 0.5]),
    ("stay", "a", 1, "val", "0", [1.5, 1.5, 1.5, 1.5]),
    ("stay", "a", 1, "val", "3", [0.0, 1.0, 2.0, 0.0]),
    ("stay", "a", 1, "test", "2", [0.0, 1.0, 2.0, 0.0]),
    ("diagnosis", "a", 1, "val", "401,401,999", [2.0, -1.0, 0.0, 900.0, 1.0]),
    ("diagnosis", "a", 1, "val", "401,V458", [-1.0, 1.0, 0.0, -900.0, 1.0]),
    ("diagnosis", "a", 1, "val", "", [-1.0, 1.0, 0.5, 0.0, 1.0]),
    ("diagnosis", "a", 1, "val", None, [1.0, 1.0, 1.0, 1.0, 1.0]),
    ("diagnosis", "a", 1, "test", "V45,401", [-1.0, 3.0, 1.0, 1.0, 0.5]),
    ("diagnosis", "no test", 1, "val", "leg", [1.0, 1.0, 1.0, 1.0, 1.0]),
]
_ESTIMATES = [
    *[
        ("a", y_true, [y_pred])
        for y_true, y_pred in [
            (1.0, 2.0),
            (2.0, 2.0),
            (2.0, 5.0),
            (9.0, -0.0),
            (0.0, 0.0),
        ]
    ],
    *[
        ("a", y_true, logits)
        for y_true, logits in [
            (None, [1.0]),
            (math.nan, [1.0]),
            (1.0, [1.0, 2.0]),
            (1.0, [None]),
        ]
    ],
    *[("same truth", 0.1, [y_pred]) for y_pred in (1.0, 2.0, 3.0)],
    *[("same estimate", y_true, [0.1]) for y_true in (1.0, 2.0, 3.0)],
]
_OUTPUT_COLUMNS = ("task", "run_name", "step", "split", "truth", "logits", "true_value")
OUTPUTS = [
    {"output_id": i, "example_id": i, **dict(zip(_OUTPUT_COLUMNS, row))}
    for i, row in enumerate(
        _OUTPUTS
        + [
            ("stay_days", run, 1, "val", None, logits, y_true)
            for run, y_true, logits in _ESTIMATES
        ]
    )
]

_SYNONYMS = [
    ("c c", "plan"),
    ("c c", "complaint"),
    ("complaint", "c c"),
    ("complaint", None),
    ("twin", "c c"),
]
RULES = [
    *rule_rows(
        annotated_admission=["complaint", "meds", "meds"],
        annotated_discharge=["plan", "meds"],
        annotated_markers=["COMPLAINT: "],
        predicted_admission=["meds", "complaint", "meds"],
        predicted_discharge=["plan"],
        predicted_markers=["COMPLAINT: "],
        gold_admission=["complaint"],
        transcription_admission=["WHY", "BOTH", "UNUSED "],
        transcription_discharge=["DONE", "BOTH"],
        case_report_admission=["the case"],
        encyclopedia_admission=["origin", "signs", "origin"],
        encyclopedia_discharge=["care"],
        question_answer_admission=["signs"],
        question_answer_discharge=["care"],
        boilerplate=["da", "ad"],
        stop_words=["of", "the"],
        diagnosis_labels=["401", "V458", "V45", "leg", "401"],
        tokens=[
            "[PAD]",
            "[CLS]",
            "[SEP]",
            "[UNK]",
            "fever",
            "##s",
            "fever",
            ",",
            "word",
            "##1",
            "é",
            "𝛽",
            "CHIEF",
        ],
    ),
    *[
        {"list_name": "heading_synonyms", "pos": pos, "entry": entry, "maps_to": target}
        for pos, (entry, target) in enumerate(_SYNONYMS)
    ],
]

TABLES = {
    "note_events": NOTES,
    "admissions": ADMISSIONS,
    "admission_codes": CODES,
    "code_titles": TITLES,
    "patient_roster": ROSTER,
    "annotated_files": RECORD_FILES,
    "section_sentences": SENTENCES,
    "transcriptions": TRANSCRIPTIONS,
    "articles": ARTICLES,
    "corpus_files": CORPUS_FILES,
    "model_outputs": OUTPUTS,
    "rule_lists": RULES,
}
