"""DuckDB reference queries for the labelled datasets and their summaries."""

from chartloom.plans.labels_sql import (
    HIERARCHY_LABELS,
    SHORT_CODE_LABELS,
    SHORT_CODE_VOCABULARY,
    STAY_CLASSES,
)
from chartloom.plans.notes_sql import (
    ADMISSION_NOTES,
    CONSOLIDATED_NOTES,
    ELIGIBLE_NOTES,
    LATEST_SUMMARIES,
    UNAMBIGUOUS_ROSTER,
)

_SCRUBBED_TEXT = """
replace(
    replace(replace(text, 'patient died', ''), 'patient deceased', ''), chr(10) || 'deceased' || chr(10), chr(10))"""
_MORTALITY_FLAGS = "SELECT hadm_id, hospital_expire_flag FROM admissions WHERE hospital_expire_flag IS NOT NULL"


def _dataset(
    labels_query: str,
    label_column: str,
    texts_query: str = ADMISSION_NOTES,
    text: str = "text",
) -> str:
    return f"""
SELECT hadm_id AS id, subject_id, {text} AS text, {label_column}, split
FROM ({texts_query}) JOIN ({labels_query}) USING (hadm_id) JOIN ({UNAMBIGUOUS_ROSTER}) USING (subject_id)"""


def _filter_by_code_system(query: str, code_system: str) -> str:
    return f"SELECT * FROM ({query}) WHERE code_system = '{code_system}'"


_JOINED_LABELS = "array_to_string(labels, ',') AS labels"

MORTALITY_DATASET = _dataset(
    _MORTALITY_FLAGS, "hospital_expire_flag", text=_SCRUBBED_TEXT
)
MORTALITY_DATASET_FULL_TEXT = _dataset(
    _MORTALITY_FLAGS, "hospital_expire_flag", CONSOLIDATED_NOTES, _SCRUBBED_TEXT
)
LENGTH_OF_STAY_DATASET = _dataset(STAY_CLASSES, "los_label")
DIAGNOSIS_DATASET = _dataset(
    _filter_by_code_system(SHORT_CODE_LABELS, "diagnosis"), "short_codes"
)
PROCEDURE_DATASET = _dataset(
    _filter_by_code_system(SHORT_CODE_LABELS, "procedure"), "short_codes"
)
DIAGNOSIS_HIERARCHY_DATASET = _dataset(
    _filter_by_code_system(HIERARCHY_LABELS, "diagnosis"), _JOINED_LABELS
)
PROCEDURE_HIERARCHY_DATASET = _dataset(
    _filter_by_code_system(HIERARCHY_LABELS, "procedure"), _JOINED_LABELS
)

_DATASETS = {
    "mortality_dataset": (MORTALITY_DATASET, "hospital_expire_flag"),
    "length_of_stay_dataset": (LENGTH_OF_STAY_DATASET, "los_label"),
    "diagnosis_dataset": (DIAGNOSIS_DATASET, "short_codes"),
    "procedure_dataset": (PROCEDURE_DATASET, "short_codes"),
    "diagnosis_hierarchy_dataset": (DIAGNOSIS_HIERARCHY_DATASET, "labels"),
    "procedure_hierarchy_dataset": (PROCEDURE_HIERARCHY_DATASET, "labels"),
}

DATASET_SUMMARIES = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS dataset, split, count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients,
    sum(length(text))::BIGINT AS n_chars, sum(len(items))::BIGINT AS n_label_uses,
    len(list_distinct(flatten(list(items)))) AS n_distinct_labels
FROM (SELECT *, string_split({label_column}::VARCHAR, ',') AS items FROM ({query})) GROUP BY split"""
    for name, (query, label_column) in _DATASETS.items()
)


def _label_counts(task: str, dataset_name: str, vocabulary_query: str) -> str:
    query, label_column = _DATASETS[dataset_name]
    train_labels = f"SELECT unnest(string_split({label_column}::VARCHAR, ',')) AS used FROM ({query}) WHERE split = 'train'"
    return f"""
SELECT '{task}' AS task, label, count(used) AS n_train FROM ({vocabulary_query}) LEFT JOIN ({train_labels}) ON label = used
GROUP BY label"""


CLASS_WEIGHTS = f"""
SELECT *, (sum(n_train) OVER labels + count(*) OVER labels) / (count(*) OVER labels * (n_train + 1)) AS weight
FROM (
    {_label_counts("mortality", "mortality_dataset", "SELECT range::VARCHAR AS label FROM range(2)")}
    UNION ALL {_label_counts("stay", "length_of_stay_dataset", "SELECT range::VARCHAR AS label FROM range(4)")}
    UNION ALL {_label_counts("diagnosis", "diagnosis_dataset", _filter_by_code_system(SHORT_CODE_VOCABULARY, "diagnosis"))}
    UNION ALL {_label_counts("procedure", "procedure_dataset", _filter_by_code_system(SHORT_CODE_VOCABULARY, "procedure"))})
WINDOW labels AS (PARTITION BY task)"""

_FUNNEL_QUERIES = {
    "all_notes": "SELECT * FROM note_events",
    "eligible": ELIGIBLE_NOTES,
    "has_text": f"{ELIGIBLE_NOTES} AND text IS NOT NULL",
    "summaries": f"{ELIGIBLE_NOTES} AND text IS NOT NULL AND category = 'Discharge summary'",
    "deduplicated": LATEST_SUMMARIES,
    "consolidated": CONSOLIDATED_NOTES,
    "admission_text": ADMISSION_NOTES,
    "mortality": f"SELECT id AS hadm_id, subject_id FROM ({MORTALITY_DATASET})",
    "length_of_stay": f"SELECT id AS hadm_id, subject_id FROM ({LENGTH_OF_STAY_DATASET})",
}

COHORT_FUNNEL = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions,"
    f" count(DISTINCT subject_id) AS n_patients FROM ({query})"
    for stage, query in _FUNNEL_QUERIES.items()
)
