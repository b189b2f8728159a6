"""Tests for input file listing and fingerprinting, which run in Spark rather than per file in Python."""

import os

import pytest

from chartloom.runtime import manifest
from tests.support import write_files


def names(files_df) -> list[str]:
    return sorted(row.file_path.rpartition("/")[2] for row in files_df.collect())


def test_each_data_file_is_listed_once(spark, tmp_path):
    contents = {
        "a.csv": "1",
        "x=1/deep/b c.csv": "22",
        "_SUCCESS": "3",
        ".hidden": "4",
        "_temporary/d": "5",
        "é": "",
    }
    paths = [
        write_files(tmp_path, contents),
        str(tmp_path / "*.csv"),
        str(tmp_path / "nothing*"),
    ]
    assert names(manifest.list_files(spark, paths)) == ["a.csv", "b%20c.csv"]
    assert names(manifest.list_empty_files(spark, paths)) == ["é"]
    assert names(manifest.list_files(spark, paths[-1])) == []


def test_fingerprint_depends_on_file_name_size_and_mtime(spark, tmp_path):
    def write_and_fingerprint(name: str, content: str, mtime: int) -> str:
        write_files(tmp_path, {name: content})
        os.utime(tmp_path / name, (mtime, mtime))
        return manifest.fingerprint(spark, str(tmp_path))

    changes = [
        ("a", "1", 10),
        ("a", "12", 10),
        ("a", "1", 11),
        ("a", "1", 10),
        ("b", "1", 10),
    ]
    fingerprints = [write_and_fingerprint(*change) for change in changes]
    assert fingerprints[0] == fingerprints[3] and len(set(fingerprints)) == 4
