"""DuckDB reference queries for the label jobs."""

from chartloom.plans.common_sql import WHITESPACE_CHARS, rule_entries
from chartloom.plans.notes_sql import ADMISSION_NOTES

STAY_CLASSES = """
SELECT hadm_id, stay_days,
    CASE WHEN stay_days <= 3 THEN 0 WHEN stay_days <= 7 THEN 1 WHEN stay_days <= 14 THEN 2 ELSE 3 END AS los_label
FROM (
    SELECT hadm_id, round_even(epoch(dischtime - admittime) / 8640, 0) / 10 AS stay_days
    FROM admissions WHERE hospital_expire_flag = 0 AND admittime IS NOT NULL AND dischtime IS NOT NULL)"""

_CODES = """
SELECT *, left(icd9_code, 3 + letter) AS short_code, left(icd9_code, 4 + letter) AS long_code
FROM (
    SELECT *, (code_system = 'diagnosis' AND left(icd9_code, 1) IN ('V', 'E'))::INT AS letter
    FROM admission_codes WHERE code_system IN ('diagnosis', 'procedure') AND icd9_code <> '')"""

SHORT_CODE_LABELS = f"""
SELECT code_system, hadm_id, string_agg(short_code, ',' ORDER BY first_row) AS short_codes, count(*)::INT AS n_labels
FROM (SELECT code_system, hadm_id, short_code, min(row_id) AS first_row FROM ({_CODES}) GROUP BY ALL)
WHERE hadm_id IS NOT NULL GROUP BY ALL"""

SHORT_CODE_VOCABULARY = f"""
SELECT code_system, short_code AS label,
    (row_number() OVER (PARTITION BY code_system ORDER BY min(row_id)) - 1)::INT AS label_idx,
    count(DISTINCT hadm_id) AS n_admissions
FROM ({_CODES}) GROUP BY code_system, short_code"""

_HIERARCHY_OCCURRENCES = rf"""
WITH codes AS (SELECT * FROM ({_CODES}) WHERE hadm_id IS NOT NULL),
words AS (
    SELECT code_system, icd9_code, unnest(regexp_extract_all(
        lower(regexp_replace(long_title, '[!-/:-@\[\]-`{{-~]', '', 'g')), '[^{WHITESPACE_CHARS}]+')) AS word
    FROM code_titles)
SELECT code_system, hadm_id, short_code AS label FROM codes
UNION SELECT code_system, hadm_id, long_code FROM codes
UNION SELECT code_system, hadm_id, word FROM codes JOIN words USING (code_system, icd9_code)
    WHERE word NOT IN {rule_entries("stop_words")}"""

HIERARCHY_LABELS = f"""
SELECT code_system, hadm_id, list(label ORDER BY label) AS labels FROM ({_HIERARCHY_OCCURRENCES}) GROUP BY ALL"""

HIERARCHY_VOCABULARY = f"""
SELECT code_system, label, (row_number() OVER (PARTITION BY code_system ORDER BY label) - 1)::INT AS label_idx,
    count(*) AS n_admissions
FROM ({_HIERARCHY_OCCURRENCES}) WHERE hadm_id IN (SELECT hadm_id FROM ({ADMISSION_NOTES})) GROUP BY code_system, label"""

MULTI_HOT_LABELS = f"""
SELECT hadm_id, list_transform(listed, lambda entry: list_contains(labels, entry)::INT) AS label_vector,
    len(list_filter(labels, lambda label: NOT list_contains(listed, label)))::INT AS n_unlisted
FROM (
    SELECT *, (SELECT list(entry ORDER BY pos) FROM rule_lists WHERE list_name = 'diagnosis_labels') AS listed
    FROM ({HIERARCHY_LABELS}) WHERE code_system = 'diagnosis')"""
