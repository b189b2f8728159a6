"""DuckDB reference queries for the note jobs."""

from chartloom.plans.common_sql import BLANK_LINE, draw, strip


def _section_body(*headings: str) -> str:
    def extract_body(heading: str) -> str:
        heading_pattern = "".join(f"[{char}{char.upper()}]" for char in heading)
        return rf"nullif(regexp_extract(text, '(?s){heading_pattern}:(.+?)\n\n[^()\\|0-9.\n]+?:', 1), '')"

    return strip(
        f"replace(coalesce({', '.join(map(extract_body, headings))}, ''), chr(10), ' ')"
    )


UNAMBIGUOUS_ROSTER = """
SELECT subject_id, min(split) AS split FROM patient_roster GROUP BY subject_id HAVING count(DISTINCT split) = 1"""

ELIGIBLE_NOTES = """
SELECT * FROM note_events
WHERE hadm_id IN (SELECT hadm_id FROM admissions WHERE admission_type IS DISTINCT FROM 'NEWBORN')"""

LATEST_SUMMARIES = f"""
SELECT * FROM ({ELIGIBLE_NOTES}) WHERE category = 'Discharge summary' AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY text ORDER BY chartdate DESC NULLS FIRST, row_id DESC) = 1"""

CONSOLIDATED_NOTES = f"""
WITH notes AS ({LATEST_SUMMARIES}),
reports AS (
    SELECT hadm_id, row_id, subject_id, chartdate FROM notes WHERE description = 'Report'
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY chartdate DESC NULLS FIRST, row_id DESC) = 1),
merged AS (
    SELECT hadm_id, string_agg(text, {BLANK_LINE} ORDER BY chartdate NULLS LAST, row_id) AS joined
    FROM notes GROUP BY hadm_id)
SELECT reports.*, {strip("joined")} AS text FROM reports JOIN merged USING (hadm_id) WHERE subject_id IS NOT NULL"""

ADMISSION_NOTES = f"""
SELECT hadm_id, subject_id, concat_ws({BLANK_LINE},
    'CHIEF COMPLAINT: ' || complaint,
    'PRESENT ILLNESS: ' || illness,
    'MEDICAL HISTORY: ' || history,
    'MEDICATION ON ADMISSION: ' || {_section_body("medications on admission")},
    'ALLERGIES: ' || {_section_body("allergies")},
    'PHYSICAL EXAM: ' || {_section_body("physical exam")},
    'FAMILY HISTORY: ' || {_section_body("family history")},
    'SOCIAL HISTORY: ' || {_section_body("social history")}) AS text
FROM (
    SELECT *, {_section_body("chief complaint")} AS complaint, {_section_body("present illness")} AS illness,
        {_section_body("medical history")} AS history
    FROM ({CONSOLIDATED_NOTES}))
WHERE complaint <> '' OR illness <> '' OR history <> ''"""

_HEADINGS = (
    ("chief complaint",),
    ("present illness",),
    ("medical history",),
    ("medications on admission",),
    ("allergy", "allergies"),
    ("physical exam", "physical examination"),
    ("family history",),
    ("social history",),
    ("procedure",),
    ("pertinent results",),
    ("hospital course",),
    ("discharge medications", "discharge medication"),
    ("discharge diagnosis", "discharge diagnoses"),
    ("discharge condition",),
)

NOTE_SECTIONS = f"""
SELECT hadm_id, unnest(range({len(_HEADINGS)}))::INT AS section_no,
    unnest({[headings[0] for headings in _HEADINGS]}) AS section,
    unnest([{", ".join(_section_body(*headings) for headings in _HEADINGS)}]) AS body
FROM ({CONSOLIDATED_NOTES})"""

DEDUPLICATED_NOTES = """
SELECT row_id, subject_id, hadm_id, chartdate, category, text, count(*) OVER (PARTITION BY text) AS n_copies
FROM note_events WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY text ORDER BY chartdate DESC NULLS FIRST, row_id DESC) = 1"""

NOTE_SPLITS = f"SELECT row_id, subject_id, hadm_id, split FROM note_events JOIN ({UNAMBIGUOUS_ROSTER}) USING (subject_id)"

PATIENT_SPLIT = f"""
WITH patients AS (
    SELECT subject_id, row_number() OVER (ORDER BY {draw(123, "group", "subject_id")}, subject_id) AS place,
        (count(*) OVER ())::DOUBLE AS n
    FROM (SELECT DISTINCT subject_id FROM admissions))
SELECT hadm_id, subject_id,
    CASE WHEN place <= floor(0.7 * n) THEN 'train' WHEN place <= floor(0.8 * n) THEN 'val' ELSE 'test' END AS split
FROM admissions JOIN patients USING (subject_id)"""

_CHECKS = {
    "note_no_admission": ("note_events", "hadm_id IS NULL"),
    "note_unknown_admission": (
        "note_events",
        "hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions)",
    ),
    "note_no_patient": ("note_events", "subject_id IS NULL"),
    "note_wrong_patient": (
        "note_events",
        "EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = t.hadm_id AND a.subject_id <> t.subject_id)",
    ),
    "note_no_text": ("note_events", "text IS NULL"),
    "stay_no_time": ("admissions", "admittime IS NULL OR dischtime IS NULL"),
    "stay_negative": ("admissions", "dischtime < admittime"),
    "stay_no_flag": ("admissions", "hospital_expire_flag IS NULL"),
    "code_missing": ("admission_codes", "coalesce(icd9_code, '') = ''"),
    "code_no_admission": (
        "admission_codes",
        "NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = t.hadm_id)",
    ),
    "code_unlisted": (
        "admission_codes",
        "icd9_code <> '' AND NOT EXISTS"
        " (SELECT 1 FROM code_titles d WHERE d.code_system = t.code_system AND d.icd9_code = t.icd9_code)",
    ),
    "roster_conflict": (
        "patient_roster",
        f"subject_id NOT IN (SELECT subject_id FROM ({UNAMBIGUOUS_ROSTER}))",
    ),
}

QUALITY_CHECK_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,"
    f" (SELECT count(*) FROM {table} t WHERE {failure_condition}) AS rows_failed"
    for check_name, (table, failure_condition) in _CHECKS.items()
)
