"""DuckDB SQL equivalents of the clinic-record jobs that do not require XML parsing."""

from chartloom.plans.common_sql import WHITESPACE_CHARS, rule_entries

HEADING_SPANS = rf"""
WITH lines AS (
    SELECT file_name, set_name, generate_subscripts(parts, 1) - 1 AS line_no,
        regexp_extract_all(unnest(parts), '[^{WHITESPACE_CHARS}]+') AS fields
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM annotated_files)
    WHERE ends_with(file_name, '.txt'))
SELECT left(file_name, -4) AS record_id, line_no::INT AS line_no, set_name, fields[3]::INT AS span_start,
    fields[4]::INT AS span_end, lower(array_to_string(fields[5:], ' ')) AS heading
FROM lines
WHERE len(fields) >= 5 AND regexp_full_match(fields[3], '[0-9]{{1,9}}') AND regexp_full_match(fields[4], '[0-9]{{1,9}}')
"""

PREDICTED_SECTIONS = f"""
SELECT file_ref, header, string_agg(sentence, '' ORDER BY line_id) AS text, count(*) AS n_sentences
FROM section_sentences
WHERE layout = 'predicted' AND file_ref IS NOT NULL AND sentence IS NOT NULL
    AND (header IN {rule_entries("predicted_admission")} OR header IN {rule_entries("predicted_discharge")})
GROUP BY file_ref, header HAVING text <> ''"""
