"""Test that written shards contain every row exactly once, in manifest order."""

import pyarrow.parquet as pq
import pytest

from chartloom.llm import queries
from chartloom.llm.shard_files import read_shard, write_shards
from chartloom.llm.sharding import ShardingConfig
from chartloom.runtime import files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    collect_sorted_tuples,
)
from tests.support import read_table_rows


def test_all_documents_are_readable_via_manifest_without_spark(spark, tables, tmp_path):
    manifest = queries.write_document_shards(
        spark, tables, str(tmp_path), ShardingConfig(3, block_rows=70)
    )
    output_dir = tmp_path / "shards" / "run-1"
    shards = [[], [], []]
    for entry in manifest.orderBy("first_slot").collect():
        rows = pq.ParquetFile(output_dir / entry.file).read().to_pylist()
        assert (entry.first_slot, entry.n_rows) == (len(shards[entry.shard]), len(rows))
        assert (entry.folder, entry.n_bytes) == (
            str(output_dir),
            (output_dir / entry.file).stat().st_size,
        )
        shards[entry.shard] += rows
    assert all(
        [row.pop("slot") for row in rows] == list(range(len(rows))) for rows in shards
    )
    assert sort_null_safe(
        row.values() for rows in shards for row in rows
    ) == sort_null_safe(row.values() for row in read_table_rows(tables, "documents"))
    resumed_df = read_shard(spark, str(output_dir), 1, first_slot=100).orderBy("slot")
    assert [row.doc_id for row in resumed_df.collect()] == [
        row["doc_id"] for row in shards[1][100:]
    ]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []],
    ids=["odd", "fewer than shards", "none"],
)
def test_edge_case_rows_round_trip(spark, tmp_path, rows):
    df = documents(spark, rows)
    output_dir = str(tmp_path / "some shards")
    assert sum(
        entry.n_rows
        for entry in write_shards(df, output_dir, ShardingConfig(2)).collect()
    ) == len(rows)
    combined_df = read_shard(spark, output_dir, 0).union(
        read_shard(spark, output_dir, 1)
    )
    assert collect_sorted_tuples(
        combined_df.drop("shard", "slot")
    ) == collect_sorted_tuples(df.drop("shard"))
    with pytest.raises(ValueError, match="shards 0 to 1"):
        read_shard(spark, output_dir, 2)


def test_incomplete_run_is_unreadable_and_next_run_uses_new_directory(
    spark, tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "write_json")
        queries.write_document_shards(spark, tables, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No finished shards"):
        read_shard(spark, str(tmp_path / "shards" / "run-1"), 0)
    output_dir = (
        queries.write_document_shards(spark, tables, str(tmp_path)).first().folder
    )
    assert (
        output_dir.endswith("run-2") and not read_shard(spark, output_dir, 0).isEmpty()
    )
