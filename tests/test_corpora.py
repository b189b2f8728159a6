"""Tests for reading documents and corpus files, and for corpora written by the pair jobs. All data is synthetic."""

import gzip
import json
import random

import pytest
from chartloom.sources import lines as text_scans
from chartloom.sources.pair_corpus import open_corpus
from tests.support import read_part_texts, spark_settings, write_files, write_tables

SIGNS_AND_CARE_RULES = {
    f"{source}_{side}": [label]
    for source in ("encyclopedia", "question_answer")
    for side, label in {"admission": "signs", "discharge": "care"}.items()
}


def format_corpus(rows) -> str:
    return "".join(
        f"{row.text_admission}\n[SEP]\n{row.text_discharge}\n\n" for row in rows
    )


def read_corpus_text(directory, split: str) -> str:
    return "".join(read_part_texts(directory / "corpus" / f"split={split}"))


def test_block_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(0)
    lines = ["", "", " ", "[SEP]", "[SEP]", "fever", " rash ", "long line " * 20]
    file_specs = [
        ("a", "train", "\n", 300),
        ("b", "val", "\r\n", 200),
        ("c", "val", "", 0),
    ]
    contents = {
        f"wards/{name}_{split}.txt": "".join(
            rng.choice(lines) + line_end for _ in range(n_lines)
        )
        for name, split, line_end, n_lines in file_specs
    }
    table_rows = [
        {"file_name": name, "source": "wards", "split": split, "content": text}
        for (name, text), (_, split, _, _) in zip(contents.items(), file_specs)
    ]

    def collect_results(path: str) -> list:
        corpus = open_corpus(spark, path)
        dfs = corpus.all_records(), corpus.check_files()
        return [
            sorted((row[0].rpartition("/")[2], *row[1:]) for row in df.collect())
            for df in dfs
        ]

    expected = collect_results(
        write_tables(tmp_path / "tables", corpus_files=table_rows)
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        assert collect_results(write_files(tmp_path / "files", contents)) == expected


def numbered_records(start: int, count: int = 5) -> str:
    return "".join(
        f"came with {i}\n[SEP]\nleft with {i}\n\n" for i in range(start, start + count)
    )


def test_compressed_corpus_file_is_split_into_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_scans, "MAX_BLOCK_LINES", 7)
    (tmp_path / "train.txt.gz").write_bytes(
        gzip.compress(numbered_records(0, 30).encode())
    )
    block_sizes = (
        text_scans.with_line_positions(spark.read.text(str(tmp_path)))
        .groupBy("block")
        .count()
    )
    assert max(row["count"] for row in block_sizes.collect()) == 7
    assert format_corpus(
        sorted(open_corpus(spark, str(tmp_path)).records().collect())
    ) == numbered_records(0, 30)
