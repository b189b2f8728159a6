"""Test line deduplication against sequential and SQL reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from chartloom.llm import queries, queries_sql
from chartloom.llm.line_dedup import remove_repeated_lines
from chartloom.runtime.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    collect_sorted_tuples,
)
from tests.support import assert_matches_sql, spark_settings

NO_BROADCAST_OR_AQE = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def reference_line_dedup(texts: list[str], window_size: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank) - window_size + 1):
            window = tuple(
                lines[index].strip() for index in non_blank[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(non_blank[start], non_blank[start + window_size - 1] + 1)
                )
            seen.add(window)
        results.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
    return results


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_random_lines_with_frequent_passage(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", " a\r", *"bcdefghijk"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(14))) + "\nx\ny\nz" * (n % 3 == 0)
        for n in range(600)
    ]
    result = remove_repeated_lines(documents(spark, enumerate(texts)), size)
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_null_safe(
        enumerate(reference_line_dedup(texts, size))
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "own\na\nb\n\nc\nd\nown too\nb\nc\nd"),
        (3, "a\nb\nown"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text", "removed_lines"
    ) == [
        (1, "a\nb\nc\nd", []),
        (2, "own\nown too", [(1, 5), (7, 9)]),
        (3, "a\nb\nown", []),
    ]


def test_handles_edge_case_rows(spark):
    unchanged_rows = [*EDGE_CASE_ROWS, (None, "p\nq\nr"), (None, "p\nq\nr")]
    df = documents(
        spark,
        [*unchanged_rows, (5, "p\nq\nr"), (2**62 + 1, f"{EDGE_CASE_ROWS[-1][1]}\nend")],
    )
    result = remove_repeated_lines(df.withColumn("removed_lines", df["key"]))
    assert result.columns == [*df.columns, "removed_lines"]
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_null_safe(
        [*unchanged_rows, (5, ""), (2**62 + 1, "end")]
    )
    assert set(collect_sorted_tuples(result, "key", "spans")) == {("extra", "extra")}
    assert remove_repeated_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "filter_words, n_shuffled",
    [(2**21, range(99, 400)), (1, [3000])],
    ids=["filter", "too many"],
)
def test_unchanged_texts_skip_shuffle_within_filter_capacity(
    spark, monkeypatch, filter_words, n_shuffled
):
    monkeypatch.setattr("chartloom.llm.rows.MAX_FILTER_WORDS", filter_words)
    texts = [f"own {n}" + "\nx\ny\nz" * (n % 30 == 0) for n in range(3000)]
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        result = remove_repeated_lines(
            stage(documents(spark, enumerate(texts)), "documents")
        )
        rows = result.select(
            "doc_id", "text", F.spark_partition_id().alias("task")
        ).collect()
    assert sort_null_safe(row[:2] for row in rows) == sort_null_safe(
        enumerate(reference_line_dedup(texts, 3))
    )
    assert (
        sum(
            row.task < int(spark.conf.get("spark.sql.shuffle.partitions"))
            for row in rows
        )
        in n_shuffled
    )


@pytest.mark.parametrize(
    "text, left", [("x\ny\nz\nown", "own"), (None, None)], ids=["cut", "untouched"]
)
def test_duplicate_rows_are_distributed_across_partitions(
    spark, monkeypatch, text, left
):
    monkeypatch.setattr("chartloom.llm.rows.MAX_FILTER_WORDS", 0)
    duplicates_df = spark.range(0, 3000, 1, 16).select(
        F.lit(1).alias("doc_id"), F.lit(text).cast("string").alias("text")
    )
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        result = remove_repeated_lines(
            duplicates_df.union(spark.range(1).select("id", F.lit("x\ny\nz")))
        )
        partition_counts = (
            result.groupBy("text", F.spark_partition_id()).count().collect()
        )
    sizes = [row["count"] for row in partition_counts if row.text == left]
    assert sum(sizes) == 3000 and max(sizes) < 1500


def test_matches_sql_on_sample_table(spark, tables):
    assert_matches_sql(
        queries.deduplicated_lines(spark, tables),
        tables,
        queries_sql.DEDUPLICATED_LINES,
    )
