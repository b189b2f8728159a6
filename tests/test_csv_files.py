"""Tests for reading CSV exports. All notes are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chartloom.plans import datasets, notes
from chartloom.sources.csv_files import CsvColumn, CsvFiles, CsvGrammar, read_csv
from chartloom.sources.hospital import CODE_EXPORTS, TITLE_EXPORTS, Hospital
from tests.support import (
    assert_same_rows,
    plan_text,
    collect_dicts,
    spark_settings,
    patch_split_sizes,
    read_table_rows,
    write_files,
)

COLUMNS = [CsvColumn("ID", "id", "bigint"), CsvColumn("TEXT", "text")]


def as_csv(rows: list[dict], line_end: str = "\n") -> str:
    content = io.StringIO()
    writer = csv.writer(content, lineterminator=line_end)
    writer.writerows(
        [[name.upper() for name in rows[0]], *[row.values() for row in rows]]
    )
    return content.getvalue()


@pytest.fixture
def exports(odd_tables, tmp_path) -> str:
    def export_csv(
        table: str, column: str | None = None, value: str | None = None
    ) -> str:
        return as_csv(
            [
                row
                for row in read_table_rows(odd_tables, table)
                if row.pop(column, None) == value
            ]
        )

    return write_files(
        tmp_path / "exports",
        {
            "NOTEEVENTS.csv": export_csv("note_events"),
            "ADMISSIONS.csv": export_csv("admissions"),
            **{
                name: export_csv("admission_codes", "code_system", system)
                for system, name in CODE_EXPORTS.items()
            },
            **{
                name: export_csv("code_titles", "code_system", system)
                for system, name in TITLE_EXPORTS.items()
            },
            **{
                f"patients_{split}.csv": export_csv("patient_roster", "split", split)
                for split in ("train", "val", "test")
            },
            "stop_words.txt": "of\nthe\n",
        },
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_arbitrary_text_round_trips_exactly(
    spark, tmp_path, monkeypatch, line_end, split_bytes
):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "word",
        "𝛽",
        "x" * 150,
    ]
    rows = [
        {"text": "".join(rng.choices(tokens, k=rng.randrange(9))), "id": i}
        for i in range(400)
    ]
    swapped = [{"id": row["id"], "text": row["text"]} for row in rows]
    input_dir = write_files(
        tmp_path,
        {
            "a [1].csv": as_csv(rows, line_end),
            "b.csv": as_csv(swapped, line_end) + line_end,
        },
    )

    patch_split_sizes(monkeypatch, split_bytes)
    actual = (
        read_csv(spark, input_dir, COLUMNS)
        .orderBy("file_path", "file_order")
        .select("id", "text")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (row["id"], row["text"] or None) for row in rows
    ] * 2


@pytest.mark.parametrize("split_bytes", ["200", "128m"])
@pytest.mark.parametrize(
    "name, pack", [("notes.csv", bytes), ("notes.csv.gz", gzip.compress)]
)
def test_unescaped_quote_does_not_drop_rows(
    spark, tmp_path, monkeypatch, split_bytes, name, pack
):
    special_cases = {
        10: ('wound 5" long', 'wound 5" long'),
        20: ('"two\r\nlines"', "two\r\nlines"),
    }
    rows = [
        (row_id, *special_cases.get(row_id, ("plain", "plain")))
        for row_id in range(100)
    ]
    content = "ID,TEXT\r\n" + "".join(
        f"{row_id},{field}\r\n" for row_id, field, _ in rows
    )
    (tmp_path / name).write_bytes(pack(content.encode()))
    patch_split_sizes(monkeypatch, split_bytes)
    df = read_csv(spark, str(tmp_path), COLUMNS).select("file_order", "id", "text")
    assert sorted(df.collect()) == [(row_id, row_id, text) for row_id, _, text in rows]
    assert not re.search(r"\bExchange", plan_text(df))


def reference_csv_rows(content: str, **dialect) -> list[list[str]]:
    return [
        row for row in csv.reader(io.StringIO(content, newline=""), **dialect) if row
    ]


def test_record_boundaries_match_python_csv_on_fuzzed_input():
    rng, grammar = random.Random(0), CsvGrammar()
    for _ in range(5000):
        content = "\n" + "".join(rng.choices('""",,\n\ra ', k=rng.randrange(25)))
        starts, _ = grammar.record_starts(content.encode(), 0, 0)
        records = [content[start:end] for start, end in pairwise([*starts, None])]
        assert [reference_csv_rows(record) for record in records] == [
            [row] for row in reference_csv_rows(content)
        ]
        split_offset = content.rindex("\n")
        in_quotes, n_before = grammar.summary(content[:split_offset].encode(), 0)
        assert (
            split_offset
            + grammar.record_starts(content[split_offset:].encode(), in_quotes, 0)[0]
        ).tolist() == list(starts[n_before:])


@pytest.mark.parametrize(
    "split_bytes, chunk_bytes, delimiter, quote",
    [("700", 2**20, ",", '"'), ("3000", 40, "¦", "'"), ("128m", 1, "\t", "^")],
)
def test_fuzzed_quotes_and_line_endings_match_python_csv(
    spark, tmp_path, monkeypatch, split_bytes, chunk_bytes, delimiter, quote
):
    # Generate synthetic rows that are deliberately malformed with stray quotes.
    rng = random.Random(1)
    dialect = {"delimiter": delimiter, "quotechar": quote}
    tokens = [
        quote,
        quote,
        2 * quote,
        delimiter,
        "\n",
        "\r",
        "\r\n",
        "é",
        " ",
        "word " * 5,
    ]
    candidates = (
        "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(6000)
    )
    parsed = {
        line: reference_csv_rows(f"{line}\nnext", **dialect) for line in candidates
    }
    lines = [
        line
        for line, (first, *rest) in parsed.items()
        if len(first) == 2 and rest == [["next"]]
    ]
    lines.insert(
        len(lines) // 2,
        f"{quote}{'no quote for several splits\n' * 200}{quote}{delimiter}",
    )
    content = "".join(
        line + rng.choice(["\n", "\r", "\r\n", "\n\n"])
        for line in [f"A{delimiter}B", *lines]
    )
    patch_split_sizes(monkeypatch, split_bytes, chunk_bytes)
    csv_files = CsvFiles(
        spark, write_files(tmp_path, {"rows.csv": content}), delimiter, quote
    )
    df = csv_files.read([CsvColumn("A", "a"), CsvColumn("B", "b")]).select(
        "file_order", "a", "b"
    )
    expected = [
        (order, a or None, b or None)
        for order, (a, b) in enumerate(reference_csv_rows(content, **dialect)[1:])
    ]
    assert len(expected) > 300 and sorted(df.collect()) == expected


@pytest.mark.parametrize(
    "mixes",
    [
        [("\r\n", "\n", "\n"), ("\r\n", "\r\n", "\n"), ("\n", "\r\n", "\r\n")],
        [("\r",) * 3],
    ],
)
def test_reads_mixed_line_endings(spark, tmp_path, mixes):
    contents = {
        f"{i}.csv": f"ID,TEXT{header_eol}"
        + "".join(
            f"{row_id},note{first_eol if row_id < 50 else second_eol}"
            for row_id in range(100)
        )
        for i, (header_eol, first_eol, second_eol) in enumerate(mixes)
    }
    df = read_csv(spark, write_files(tmp_path, contents), COLUMNS).select("id", "text")
    assert sorted(df.collect()) == sorted(
        [(row_id, "note") for row_id in range(100)] * len(mixes)
    )


def test_single_file_is_split_across_partitions(spark, tmp_path):
    rows = [{"id": i, "text": f'line "{i}"\n' * 20} for i in range(6000)]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        df = read_csv(
            spark, write_files(tmp_path, {"notes.csv": as_csv(rows)}), COLUMNS
        )
        rows_per_partition = dict(df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(rows_per_partition.values()) == 6000
        and max(rows_per_partition.values()) < 1000
    )


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ("1,a\n2\n3,c\n", "has 1 fields in row 2 but 2 in its header"),
        ("1,a\n2,b,c\n", "has 3 fields in row 2"),
        ('1,"open\n2,b\n', "ends inside quotes"),
    ],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, rows, complaint):
    with pytest.raises(Exception, match=f"damaged.csv {complaint}"):
        read_csv(
            spark, write_files(tmp_path, {"damaged.csv": f"ID,TEXT\n{rows}"}), COLUMNS
        ).count()


def test_reads_long_header_with_quoted_newline(spark, tmp_path):
    row = {
        "a" * 50_000: 1,
        "two\nlines": 2,
        "b" * 50_000: 3,
        "text": "last but one",
        "id": 7,
    }
    df = read_csv(
        spark, write_files(tmp_path, {"wide.csv": as_csv([row], "\r\n")}), COLUMNS
    )
    assert [tuple(row) for row in df.select("id", "text").collect()] == [
        (7, "last but one")
    ]


def test_reads_gzip_with_irregular_headers_and_integral_floats(spark, tmp_path):
    (tmp_path / "notes.csv.gz").write_bytes(
        gzip.compress('\ufeff"id",,a.`b,a.`b,Text\n12.0,x,y,z,a\n'.encode())
    )
    assert tuple(
        read_csv(spark, str(tmp_path), COLUMNS).select("id", "text").first()
    ) == (12, "a")


def test_rejects_file_missing_required_column(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "ID,TEXT\n1,a\n", "b.csv": "ID,BODY\n2,b\n"}
    )
    with pytest.raises(ValueError, match="b.csv lacks the columns TEXT"):
        read_csv(spark, input_dir, COLUMNS)


def test_type_mismatch_fails_job(spark, tmp_path):
    df = read_csv(
        spark, write_files(tmp_path, {"a.csv": "ID,TEXT\nseven,a\n"}), COLUMNS
    )
    with pytest.raises(Exception, match="Not a bigint in column ID: seven"):
        df.collect()


def test_ingestion_is_idempotent_and_preserves_types(
    spark, exports, odd_tables, tmp_path
):
    for _ in range(2):
        notes.ingest_hospital_csv(spark, exports, str(tmp_path))
    hospital = Hospital(spark, str(tmp_path / "hospital"))
    assert hospital.admissions().first().admittime == datetime(2150, 3, 7, 12)
    for table, df in hospital.tables().items():
        exported = [
            row
            for row in read_table_rows(odd_tables, table)
            if row.get("code_system") != "drug"
        ]
        expected = [
            {name: None if value == "" else value for name, value in row.items()}
            for row in exported
        ]
        assert_same_rows(collect_dicts(df), expected)


def test_dataset_from_csv_matches_dataset_from_parquet(spark, exports, odd_tables):
    csv_df, parquet_df = (
        datasets.diagnosis_hierarchy_dataset(spark, path)
        for path in (exports, odd_tables)
    )
    assert parquet_df.count() > 0
    assert_same_rows(collect_dicts(csv_df), collect_dicts(parquet_df))
