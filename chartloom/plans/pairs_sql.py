"""DuckDB SQL equivalents of the pair-corpus jobs."""

from chartloom.plans.common_sql import (
    BLANK_LINE,
    WHITESPACE_CHARS,
    collapse_whitespace,
    rule_entries,
    rule_entry_positions,
    shuffle_position,
    strip,
    with_holdout,
)
from chartloom.plans.notes_sql import (
    CONSOLIDATED_NOTES,
    NOTE_SECTIONS,
    UNAMBIGUOUS_ROSTER,
)
from chartloom.plans.records_sql import PREDICTED_SECTIONS

_TITLES = """[
    'CHIEF COMPLAINT', 'PRESENT ILLNESS', 'MEDICAL HISTORY', 'MEDICATION ON ADMISSION', 'ALLERGIES', 'PHYSICAL EXAM',
    'FAMILY HISTORY', 'SOCIAL HISTORY', 'MAJOR SURGICAL / INVASIVE PROCEDURE', 'PERTINENT RESULTS', 'HOSPITAL COURSE',
    'DISCHARGE MEDICATIONS', 'DISCHARGE DIAGNOSES', 'DISCHARGE CONDITION']"""

HOSPITAL_NOTE_PAIRS = f"""
WITH sides AS (
    SELECT hadm_id,
        string_agg(block, {BLANK_LINE} ORDER BY section_no) FILTER (section_no < 8) AS text_admission,
        string_agg(block, {BLANK_LINE} ORDER BY section_no) FILTER (section_no >= 8) AS text_discharge
    FROM (SELECT *, {_TITLES}[section_no + 1] || ': ' || body AS block FROM ({NOTE_SECTIONS}))
    GROUP BY hadm_id
    HAVING bool_or(section_no <= 2 AND body <> '') AND bool_or(section_no IN (10, 12) AND body <> ''))
SELECT hadm_id AS id, subject_id, text_admission, text_discharge, split
FROM sides JOIN ({CONSOLIDATED_NOTES}) USING (hadm_id) JOIN ({UNAMBIGUOUS_ROSTER}) USING (subject_id)"""

HOSPITAL_PAIR_CORPUS = with_holdout(
    f"""
SELECT id, replace(text_admission, chr(10), ' ') AS text_admission,
    replace(text_discharge, chr(10), ' ') AS text_discharge
FROM ({HOSPITAL_NOTE_PAIRS}) WHERE split = 'train'""",
    "id",
    0.005,
)

_PREDICTED_BLOCK = collapse_whitespace(
    "regexp_replace(upper(header) || ': ' || lower(text), '[-{}+|*_]', ' ', 'g')"
)


def _predicted_side(side: str) -> str:
    return f"""
SELECT file_ref, string_agg({_PREDICTED_BLOCK}, {BLANK_LINE} ORDER BY pos) AS {side}_text
FROM ({PREDICTED_SECTIONS}) JOIN {rule_entry_positions(f"predicted_{side}")} ON header = entry GROUP BY file_ref"""


PREDICTED_SECTION_PAIRS = with_holdout(
    f"""
SELECT file_ref AS row_id, substr(file_ref, 6) AS subject_id, admission_text, discharge_text
FROM ({_predicted_side("admission")}) JOIN ({_predicted_side("discharge")}) USING (file_ref)
WHERE EXISTS (SELECT 1 FROM {rule_entries("predicted_markers")} WHERE contains(admission_text, entry))""",
    "row_id",
    0.15,
)


def _document_pairs(pairs_query: str) -> str:
    has_text = f"regexp_matches(text_admission, '[^{WHITESPACE_CHARS}]') AND regexp_matches(text_discharge, '[^{WHITESPACE_CHARS}]')"
    return with_holdout(
        f"SELECT *, {has_text} AS kept FROM ({pairs_query})", "doc_id", 0.15
    )


def _concat_side_sections(side: str) -> str:
    return f"coalesce(string_agg(body, ' ' ORDER BY section_no) FILTER (side = '{side}'), '')"


TRANSCRIPTION_PAIRS = _document_pairs(f"""
SELECT doc_id,
    {strip(f"replace({_concat_side_sections('admission')}, chr(10), '')")} AS text_admission,
    {strip(f"replace({_concat_side_sections('discharge')}, chr(10), '')")} AS text_discharge
FROM transcriptions LEFT JOIN (
    SELECT doc_id, section_no, item.heading || ': ' || item.content AS body,
        CASE WHEN item.heading IN {rule_entries("transcription_admission")} THEN 'admission'
            WHEN item.heading IN {rule_entries("transcription_discharge")} THEN 'discharge' END AS side
    FROM (SELECT doc_id, generate_subscripts(sections, 1) AS section_no, unnest(sections) AS item FROM transcriptions)
) USING (doc_id)
GROUP BY doc_id""")

_SPANS = """
SELECT doc_id, source, section_no, span.*,
    CASE WHEN span.span_length > 0 AND span.span_begin::BIGINT + span.span_length > 0 AND text IS NOT NULL
        THEN text[greatest(span.span_begin, 0)::BIGINT + 1 : span.span_begin::BIGINT + span.span_length]
        ELSE '' END AS body
FROM (SELECT *, (generate_subscripts(annotations, 1) - 1)::INT AS section_no, unnest(annotations) AS span FROM articles)
"""

CASE_REPORT_SECTIONS = rf"""
SELECT doc_id, section_no, heading,
    CASE WHEN heading IN {rule_entries("case_report_admission")} OR heading LIKE '%features%'
            OR (heading LIKE '%diagnosis%' AND heading NOT LIKE '%differential%') THEN 'admission'
        WHEN heading IN {rule_entries("case_report_discharge")} OR regexp_matches(
            heading, 'treatment|findings|complications|procedure|management|followup|therapy|differential')
            THEN 'discharge' END AS side,
    body
FROM (
    SELECT *, trim(regexp_replace(lower(coalesce(section_heading, '')), '[^\pL ]', '', 'g'), ' ') AS heading
    FROM ({_SPANS}) WHERE source = 'case_report')"""

CASE_REPORT_PAIRS = _document_pairs(
    f"""
SELECT doc_id, replace({strip(_concat_side_sections("admission"))}, '[', '') AS text_admission,
    replace({strip(_concat_side_sections("discharge"))}, '[', '') AS text_discharge
FROM ({CASE_REPORT_SECTIONS}) GROUP BY doc_id HAVING bool_or(heading IN {rule_entries("case_report_admission")})"""
)

ARTICLE_LABEL_TEXTS = f"""
WITH named AS (
    SELECT *, if(source = 'encyclopedia', section_label, aspect) AS label,
        coalesce(if(source = 'encyclopedia', section_heading, focus), '') AS title
    FROM ({_SPANS}) WHERE source IN ('encyclopedia', 'question_answer')),
latest AS (
    SELECT doc_id, source, label, title, min(section_no) AS place, arg_max(body, section_no) AS body
    FROM named WHERE label IS NOT NULL GROUP BY doc_id, source, label, title)
SELECT doc_id, label, source, string_agg(body, '' ORDER BY place) AS text FROM latest GROUP BY ALL HAVING text <> ''"""


def _sides_by_label(source: str) -> str:
    def build_side_query(side: str) -> str:
        return f"""
SELECT doc_id, string_agg(text, ' ' ORDER BY pos) AS {side}
FROM ({ARTICLE_LABEL_TEXTS}) JOIN {rule_entry_positions(f"{source}_{side}")} ON label = entry GROUP BY doc_id"""

    return f"""
SELECT doc_id, coalesce(admission, '') AS admission, coalesce(discharge, '') AS discharge
FROM articles LEFT JOIN ({build_side_query("admission")}) USING (doc_id) LEFT JOIN ({build_side_query("discharge")}) USING (doc_id)
WHERE source = '{source}'"""


def _to_single_line(text_expr: str) -> str:
    return collapse_whitespace(f"replace({text_expr}, chr(13), '')")


ENCYCLOPEDIA_PAIRS = _document_pairs(f"""
SELECT doc_id, {_to_single_line("admission")} AS text_admission, {_to_single_line("discharge")} AS text_discharge
FROM ({_sides_by_label("encyclopedia")})""")


def _answer(side: str) -> str:
    answer_expr = _to_single_line(
        rf"regexp_replace({side}, '^[^A-Z]*[A-Z][^.!?]*\?', '')"
    )
    return f"list_reduce(list_prepend({answer_expr}, passages), lambda text, passage: replace(text, passage, ''))"


QUESTION_ANSWER_PAIRS = _document_pairs(f"""
SELECT doc_id, {_answer("admission")} AS text_admission, {_answer("discharge")} AS text_discharge
FROM (
    SELECT *, (SELECT list(entry ORDER BY pos) FROM rule_lists WHERE list_name = 'boilerplate') AS passages
    FROM ({_sides_by_label("question_answer")}))""")

PRETRAINING_CORPUS = f"""
WITH pairs(source, doc_key, admission, discharge, split) AS (
    SELECT 'hospital', id::VARCHAR, text_admission, text_discharge, split FROM ({HOSPITAL_PAIR_CORPUS})
    UNION ALL SELECT 'predicted', * EXCLUDE (subject_id) FROM ({PREDICTED_SECTION_PAIRS})
    UNION ALL SELECT 'transcription', * EXCLUDE (kept) FROM ({TRANSCRIPTION_PAIRS}) WHERE kept
    UNION ALL SELECT 'case_report', * EXCLUDE (kept) FROM ({CASE_REPORT_PAIRS}) WHERE kept
    UNION ALL SELECT 'encyclopedia', * EXCLUDE (kept) FROM ({ENCYCLOPEDIA_PAIRS}) WHERE kept
    UNION ALL SELECT 'question_answer', * EXCLUDE (kept) FROM ({QUESTION_ANSWER_PAIRS}) WHERE kept)
SELECT source, doc_key, translate(admission, chr(10) || chr(13), '  ') AS text_admission,
    translate(discharge, chr(10) || chr(13), '  ') AS text_discharge, split,
    {shuffle_position(123, "source", "doc_key")} AS shuffle_pos
FROM pairs"""

_LINES = r"""
SELECT file_name, source, split, generate_subscripts(parts, 1) AS line_no, len(parts) AS n_parts, unnest(parts) AS raw
FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM corpus_files)"""

_RECORDS = f"""
WITH lines AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY file_name ORDER BY line_no) AS gaps
    FROM (SELECT *, {strip("raw")} AS line FROM ({_LINES}))),
filled AS (
    SELECT *, (dense_rank() OVER (PARTITION BY file_name ORDER BY gaps) - 1)::INT AS record_no,
        min(line_no) FILTER (line = '[SEP]') OVER (PARTITION BY file_name, gaps) AS divider
    FROM lines WHERE line <> '')
SELECT file_name, record_no, source, split,
    string_agg(line, ' ' ORDER BY line_no) FILTER (line_no < divider) AS text_admission,
    string_agg(line, ' ' ORDER BY line_no) FILTER (line_no > divider AND line <> '[SEP]') AS text_discharge
FROM filled GROUP BY ALL"""

_IS_COMPLETE = "text_admission IS NOT NULL AND text_discharge IS NOT NULL"

CORPUS_RECORDS = f"SELECT * FROM ({_RECORDS}) WHERE {_IS_COMPLETE}"

COMBINED_CORPUS = f"SELECT *, {shuffle_position(123, 'file_name', 'record_no')} AS shuffle_pos FROM ({CORPUS_RECORDS})"

CORPUS_FILE_CHECKS = f"""
WITH lines AS (
    SELECT file_name, count(*) FILTER (line_no < n_parts OR raw <> '') AS n_lines,
        count(*) FILTER (line_no < n_parts AND raw = '') AS n_empty_lines
    FROM ({_LINES}) GROUP BY file_name),
records AS (
    SELECT file_name, count(record_no) AS n_records, count(*) FILTER ({_IS_COMPLETE}) AS n_complete
    FROM corpus_files LEFT JOIN ({_RECORDS}) USING (file_name) GROUP BY file_name)
SELECT file_name, n_lines, n_empty_lines, n_lines - 2 * n_empty_lines AS estimated_examples, n_records, n_complete,
    n_complete >= 2 AS is_usable
FROM lines JOIN records USING (file_name)"""
