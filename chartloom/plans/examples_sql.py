"""DuckDB reference queries for the tokenization, chunking and training example jobs."""

from chartloom.plans.common_sql import (
    WHITESPACE_CHARS,
    draw,
    rule_entry_positions,
    shuffle_position,
)
from chartloom.plans.datasets_sql import MORTALITY_DATASET
from chartloom.plans.pairs_sql import CORPUS_RECORDS

_RECORD_KEY = "file_name, record_no"
_SIDE_KEY = f"{_RECORD_KEY}, side"

_SIDES = f"""
SELECT {_RECORD_KEY}, split, unnest(['admission', 'discharge']) AS side, unnest([text_admission, text_discharge]) AS text
FROM ({CORPUS_RECORDS})"""


def _token_rows(texts_sql: str, key: str, token_expr: str) -> str:
    """Build a query that tokenizes each text into one row per token, dropping whitespace."""
    return f"""
WITH pieces AS (
    SELECT {key}, generate_subscripts(parts, 1) AS piece_no, unnest(parts) AS piece
    FROM (
        SELECT *, regexp_extract_all(text, '[{WHITESPACE_CHARS}]+|[[:punct:]]|[^[:punct:]{WHITESPACE_CHARS}]+') AS parts FROM ({texts_sql}))),
placed AS (
    SELECT *, regexp_matches(piece, '[{WHITESPACE_CHARS}]') AS is_space,
        (sum(length(piece)) OVER in_text - length(piece))::INT AS start,
        coalesce(regexp_matches(lag(piece) OVER in_text, '[{WHITESPACE_CHARS}]'), true) AS opens_word
    FROM pieces WINDOW in_text AS (PARTITION BY {key} ORDER BY piece_no))
SELECT {key}, {token_expr} AS token, coalesce(pos, 3) AS token_id, start, start + length(piece) AS stop, opens_word,
    row_number() OVER (PARTITION BY {key} ORDER BY start) - 1 AS token_no,
    count(*) OVER (PARTITION BY {key}) AS n_tokens
FROM placed LEFT JOIN {rule_entry_positions("tokens")} ON {token_expr} = entry WHERE NOT is_space"""


_WORDS = _token_rows(_SIDES, _SIDE_KEY, "lower(piece)")


def _token_arrays(tokens_sql: str) -> str:
    return f"""
SELECT {_SIDE_KEY}, list(token ORDER BY start) AS tokens, list(token_id ORDER BY start) AS token_ids,
    list(start::INT ORDER BY start) AS offsets, list(opens_word ORDER BY start) AS start_of_word
FROM ({tokens_sql}) GROUP BY ALL"""


WORD_TOKENS = _token_arrays(_WORDS)

SUBWORD_TOKENS = _token_arrays(f"""
WITH RECURSIVE words AS ({_WORDS}),
starts AS (
    SELECT word, unnest(range(length(word))) AS skipped
    FROM (SELECT DISTINCT token AS word FROM words WHERE length(token) <= 100)),
longest AS (
    SELECT word, skipped, max(size) AS size, arg_max(entry, size) AS piece, arg_max(pos, size) AS piece_id
    FROM (SELECT *, unnest(range(1, length(word) - skipped + 1)) AS size FROM starts)
    JOIN {rule_entry_positions("tokens")} ON entry = if(skipped = 0, '', '##') || substr(word, skipped + 1, size)
    GROUP BY word, skipped),
walk AS (
    SELECT * FROM longest WHERE skipped = 0
    UNION ALL
    SELECT longest.* FROM walk JOIN longest ON longest.word = walk.word AND longest.skipped = walk.skipped + walk.size),
whole AS (SELECT * FROM walk QUALIFY sum(size) OVER (PARTITION BY word) = length(word))
SELECT {_SIDE_KEY}, coalesce(piece, '[UNK]') AS token, coalesce(piece_id, 3) AS token_id,
    start + coalesce(skipped, 0) AS start, opens_word AND coalesce(skipped, 0) = 0 AS opens_word
FROM words LEFT JOIN whole ON word = words.token""")


def _chunks(size_expr: str) -> str:
    return f"""
WITH sized AS (
    SELECT *, {size_expr} AS chunk_size, (n_tokens + chunk_size - 1) // chunk_size AS k,
        n_tokens // k AS q, n_tokens % k AS r
    FROM ({_WORDS})),
grouped AS (
    SELECT {_SIDE_KEY}, chunk_size,
        if(token_no < r * (q + 1), token_no // (q + 1), (token_no - r) // q)::INT AS chunk_no,
        list(token_id ORDER BY start) AS ids, min(start) AS first_char, max(stop) AS last_char
    FROM sized GROUP BY ALL)
SELECT {_SIDE_KEY}, chunk_no, split, chunk_size, ids, text[first_char + 1 : last_char] AS chunk_text
FROM grouped JOIN ({_SIDES}) USING ({_SIDE_KEY})"""


_RANDOM_SIZE_CHUNKS = _chunks(f"(30 + {draw(11, 'chunk_size', _SIDE_KEY)} % 21)::INT")
FIXED_SIZE_CHUNKS = _chunks("50")

SIDE_CHUNKS = f"""
SELECT {_SIDE_KEY}, sum(len(ids))::INT AS n_tokens, chunk_size, list(len(ids)::INT ORDER BY chunk_no) AS chunk_lengths,
    list(ids ORDER BY chunk_no) AS chunk_ids, list(chunk_text ORDER BY chunk_no) AS chunk_texts
FROM ({_RANDOM_SIZE_CHUNKS}) GROUP BY ALL"""


def _input_vectors(ids_expr: str, first_segment_length: str) -> str:
    return f"""
list_resize({ids_expr}, 512, 0) AS input_ids,
list_transform(range(512), lambda i: (i >= {first_segment_length} + 2 AND i < len({ids_expr}))::INT) AS segment_ids,
list_transform(range(512), lambda i: (i < len({ids_expr}))::INT) AS padding_mask"""


_PAIR_VECTORS = _input_vectors("[1] || a || [2] || b || [2]", "len(a)")

ENCODED_PAIRS = f"""
WITH whole AS (
    SELECT {_RECORD_KEY}, any_value(token_ids) FILTER (side = 'admission') AS all_a,
        any_value(token_ids) FILTER (side = 'discharge') AS all_b
    FROM ({WORD_TOKENS}) GROUP BY ALL),
cut AS (
    SELECT *, all_a[: greatest(255, 509 - len(all_b))] AS a, all_b[: greatest(254, 509 - len(all_a))] AS b FROM whole)
SELECT {_RECORD_KEY}, split, {_PAIR_VECTORS}, 0 AS label, greatest(len(all_a) + len(all_b) - 509, 0)::INT AS n_dropped
FROM cut JOIN corpus_files USING (file_name)"""

ENCODED_ADMISSION_NOTES = f"""
WITH dataset AS ({MORTALITY_DATASET}),
ids AS (SELECT id, list(token_id ORDER BY start) AS a FROM ({_token_rows("FROM dataset", "id", "piece")}) GROUP BY id)
SELECT id, split, hospital_expire_flag AS label, len(a)::INT AS n_tokens, {_input_vectors("[1] || a[:510] || [2]", "510")}
FROM dataset JOIN ids USING (id)"""

SEQUENCE_LENGTHS = f"""
SELECT dataset, split, count(*) AS n_examples, max(n)::INT AS max_length, avg(n) AS mean_length,
    avg((n = 512)::INT) AS clipped_share
FROM (
    SELECT 'pairs' AS dataset, split, list_sum(padding_mask) AS n FROM ({ENCODED_PAIRS})
    UNION ALL SELECT 'mortality', split, list_sum(padding_mask) FROM ({ENCODED_ADMISSION_NOTES}))
GROUP BY ALL"""


def _chunk_ctes(chunks_sql: str) -> str:
    return f"""
chunks AS ({chunks_sql}),
firsts AS (SELECT {_RECORD_KEY}, chunk_no AS admission_chunk, ids AS a, chunk_text AS text_a
    FROM chunks WHERE side = 'admission'),
seconds AS (SELECT {_RECORD_KEY}, chunk_no AS discharge_chunk, ids AS b, chunk_text AS text_b
    FROM chunks WHERE side = 'discharge'),
records AS (
    SELECT *, {shuffle_position(11, _RECORD_KEY)} AS place, count(*) OVER (PARTITION BY split) AS n_records
    FROM (SELECT {_RECORD_KEY}, split, count(*) FILTER (side = 'discharge') AS n_seconds FROM chunks GROUP BY ALL))"""


def _with_negative_sample(source_sql: str, *key_cols: str) -> str:
    """Build a query that adds a negative sample to each row as ``other_file``, ``other_record`` and ``other_chunk``.

    ``source_sql`` must include the columns of the ``records`` CTE.
    """
    row_key = [f"own.{column}" for column in ("file_name", "record_no", *key_cols)]
    return f"""
SELECT own.*, other.file_name AS other_file, other.record_no AS other_record,
    ({draw(11, "partner_chunk", *row_key)} % other.n_seconds)::INT AS other_chunk
FROM ({source_sql}) own LEFT JOIN records other ON other.split = own.split
    AND other.place = (own.place + 1 + {draw(11, "partner", *row_key)} % nullif(own.n_records - 1, 0)) % own.n_records
"""


def _examples(chunks_sql: str) -> str:
    return f"""
WITH {_chunk_ctes(chunks_sql)},
shuffled AS (
    SELECT {_RECORD_KEY}, discharge_chunk, row_number() OVER (
        PARTITION BY {_RECORD_KEY} ORDER BY {draw(11, "match", _RECORD_KEY, "discharge_chunk")}) - 1 AS admission_chunk
    FROM seconds),
planned AS (
    SELECT {_RECORD_KEY}, firsts.admission_chunk, 0 AS label, file_name AS partner_file, record_no AS partner_record,
        coalesce(discharge_chunk, {draw(11, "rematch", _RECORD_KEY, "admission_chunk")} % n_seconds)::INT AS discharge_chunk
    FROM firsts JOIN records USING ({_RECORD_KEY}) LEFT JOIN shuffled USING ({_RECORD_KEY}, admission_chunk)
    UNION ALL
    SELECT {_RECORD_KEY}, admission_chunk, 1, other_file, other_record, other_chunk
    FROM ({_with_negative_sample(f"FROM firsts JOIN records USING ({_RECORD_KEY})", "admission_chunk")}) WHERE n_records > 1)
SELECT *, (row_number() OVER (
    PARTITION BY {_RECORD_KEY} ORDER BY {draw(11, "example", _RECORD_KEY, "admission_chunk", "label")}) - 1)::INT AS example_no
FROM planned JOIN records USING ({_RECORD_KEY}) JOIN firsts USING ({_RECORD_KEY}, admission_chunk)
JOIN seconds AS partners(partner_file, partner_record) USING (partner_file, partner_record, discharge_chunk)"""


TRAINING_EXAMPLES = f"""
SELECT {_RECORD_KEY}, admission_chunk, label, split, example_no, partner_file, partner_record, discharge_chunk,
    {_PAIR_VECTORS}
FROM ({_examples(_RANDOM_SIZE_CHUNKS)})"""

SAMPLED_EXAMPLES = f"""
WITH examples AS (
    SELECT *, dense_rank() OVER (ORDER BY split, place) - 1 AS overall_place,
        count(*) OVER (PARTITION BY {_RECORD_KEY}) AS n_examples
    FROM ({_examples(FIXED_SIZE_CHUNKS)})),
draws AS (
    SELECT range::INT AS draw_no,
        {draw(11, "sample_record", "range")} % (SELECT max(overall_place) + 1 FROM examples) AS overall_place
    FROM range(30))
SELECT draw_no, {_RECORD_KEY}, admission_chunk, label, partner_file, partner_record, discharge_chunk, text_a, text_b
FROM draws JOIN examples USING (overall_place) WHERE example_no = {draw(11, "sample_example", "draw_no")} % n_examples
"""

_CHUNK_PAIR_JOIN = (
    f"FROM firsts JOIN seconds USING ({_RECORD_KEY}) JOIN records USING ({_RECORD_KEY})"
)

ALL_CHUNK_PAIRS = f"""
WITH {_chunk_ctes(FIXED_SIZE_CHUNKS)}
SELECT {_RECORD_KEY}, admission_chunk, discharge_chunk, split, text_a, text_b, other_file AS negative_file,
    other_record AS negative_record, other_chunk AS negative_chunk, negative_text
FROM ({_with_negative_sample(_CHUNK_PAIR_JOIN, "admission_chunk", "discharge_chunk")})
LEFT JOIN seconds AS negatives(other_file, other_record, other_chunk, negative_ids, negative_text)
    USING (other_file, other_record, other_chunk)"""
