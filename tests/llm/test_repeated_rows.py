"""Test that joining results back spreads a hot row (a third of the table) across partitions and preserves its result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartloom.llm.decontamination import drop_contaminated, flag_contaminated
from chartloom.llm.license_texts import TEMPLATES
from chartloom.llm.licenses import scan_licenses
from chartloom.llm.rows import find_hot_row_keys
from chartloom.operators.relational import literal_table
from tests.llm.corpus import generate_prose
from tests.support import spark_settings

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
N_COPIES, ITEM = 600, generate_prose(1, 20)


def make_docs_with_duplicates(spark, text: str):
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text_col = (
        F.when(doc_id == 0, text)
        .when(doc_id == 1, ITEM)
        .otherwise(doc_id.cast("string"))
    )
    return spark.range(0, 3 * N_COPIES, 1, 16).select(
        doc_id.alias("doc_id"), text_col.alias("text")
    )


def collect_distributed_duplicates(df) -> list:
    duplicates = [
        row
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if row.doc_id == 0
    ]
    assert (
        len(duplicates) == N_COPIES
        and max(Counter(row.task for row in duplicates).values()) < 0.6 * N_COPIES
    )
    return duplicates


@pytest.fixture
def benchmark(spark):
    return literal_table(spark, [(7, ITEM)], "item_id bigint, text string")


def test_flag_contaminated_distributes_duplicates(spark, benchmark):
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        duplicates = collect_distributed_duplicates(
            flag_contaminated(make_docs_with_duplicates(spark, ITEM), benchmark)
        )
    assert {(row.contaminated, row.n_items, row.item_id) for row in duplicates} == {
        (True, 1, 7)
    }


def test_drop_contaminated_distributes_duplicates_above_broadcast_limit(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr("chartloom.operators.skew.MAX_BROADCAST_ROWS", 0)
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        clean_df = drop_contaminated(
            make_docs_with_duplicates(spark, generate_prose(2)), benchmark
        )
        assert (
            collect_distributed_duplicates(clean_df)
            and clean_df.count() == 3 * N_COPIES - 1
        )


def test_scan_licenses_distributes_duplicates(spark):
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        duplicates = collect_distributed_duplicates(
            scan_licenses(
                make_docs_with_duplicates(spark, TEMPLATES[0].text), phrases={}
            )
        )
    assert all(TEMPLATES[0].label in row.labels for row in duplicates)


def test_hot_key_detection_skips_text_column_when_ids_are_unique(spark):
    unreadable_df = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.raise_error("read").alias("text")
    )
    assert find_hot_row_keys(unreadable_df) == {}
