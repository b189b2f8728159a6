"""Helpers for building small test tables and comparing results."""

import csv
import io
import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.runtime.workspace import stage
from chartloom.sources import splitting
from chartloom.sources.tables import SCHEMAS


def data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_table_rows(directory: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries without using Spark."""
    return pq.read_table(Path(directory, f"{table_name}.parquet")).to_pylist()


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to Parquet using its declared schema. Columns missing from a row are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    """Write UTF-8 text files without newline translation."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_part_texts(directory: Path) -> list[str]:
    """Read the text of each part file in a directory, ordered by file name."""
    return [path.read_bytes().decode() for path in sorted(directory.glob("part-*"))]


def read_csv_rows(directory: Path) -> list[dict]:
    """Read rows from a directory's CSV part files in the order they were written."""
    return [
        row
        for text in read_part_texts(directory)
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_json_rows(directory: Path) -> list[dict]:
    """Read rows from a directory's JSON Lines part files."""
    return [
        json.loads(line)
        for text in read_part_texts(directory)
        for line in text.splitlines()
    ]


def rule_rows(**rule_lists: Iterable[str]) -> list[dict]:
    """Build rows for the ``rule_lists`` table."""
    return [
        {"list_name": name, "pos": pos, "entry": entry}
        for name, entries in rule_lists.items()
        for pos, entry in enumerate(entries)
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the DataFrame, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession):
    """Capture the physical plans of queries run inside the ``with`` block, including staging writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (query.executionId() for query in get_recent_executions()[-1:]), default=-1
    )
    yield plans
    plans += [
        query.physicalPlanDescription()
        for query in get_recent_executions()
        if query.executionId() > last_execution_id
    ]


def pairwise_auc(is_positive: Iterable[bool], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    is_positive = np.array(list(is_positive), bool)
    scores = np.array(list(scores))
    positives = scores[is_positive][:, None]
    negatives = scores[~is_positive]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def run_sql(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, directory: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(directory, sql)
    assert [(f.name, _normalise_type(f.type)) for f in actual.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _approx_equal(got, wanted), f"got {got}\nexpected {wanted}"


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def patch_split_sizes(
    monkeypatch, split_bytes: str, chunk_bytes: int = splitting.CHUNK_BYTES
) -> None:
    """Override split and chunk sizes for CSV and JSON reads without affecting reads of derived tables."""

    def stage_with_split_size(df: DataFrame, name: str, **options) -> DataFrame:
        settings = (
            {"spark.sql.files.maxPartitionBytes": split_bytes}
            if name == "chunks"
            else {}
        )
        with spark_settings(df.sparkSession, settings):
            return stage(df, name, **options)

    monkeypatch.setattr(splitting, "stage", stage_with_split_size)
    monkeypatch.setattr(splitting, "CHUNK_BYTES", chunk_bytes)


def _normalise_type(dtype: pa.DataType):
    if pa.types.is_list(dtype):
        return [_normalise_type(dtype.value_type)]
    return (
        {field.name: _normalise_type(field.type) for field in dtype}
        if pa.types.is_struct(dtype)
        else str(dtype)
    )


def _sort_key(row: Mapping) -> str:
    def is_non_float(value) -> bool:
        return not isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    return repr([row[name] for name in sorted(row) if is_non_float(row[name])])


def _approx_equal(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, Mapping) and isinstance(wanted, Mapping):
        return got.keys() == wanted.keys() and all(
            _approx_equal(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    return False
