"""Tests for building multiple datasets from a single materialized text table."""

from chartloom.plans import datasets, datasets_sql
from tests.support import assert_matches_sql, executed_plans, spark_settings
from tests.test_scaling import NO_BROADCAST_OR_AQE, parse_exchanges


def test_label_and_split_joins_do_not_shuffle_text(spark, odd_tables, monkeypatch):
    monkeypatch.setattr("chartloom.operators.splits.MAX_BROADCAST_ROWS", 0)
    with spark_settings(spark, NO_BROADCAST_OR_AQE), executed_plans(spark) as plans:
        summary_df = datasets.build_all_datasets(spark, odd_tables)
    assert_matches_sql(summary_df, odd_tables, datasets_sql.DATASET_SUMMARIES)
    join_plans = [plan for plan in plans if "/table," in plan and "Join" in plan]
    assert len(join_plans) == 6 and not any(
        "text#" in columns for columns, _ in parse_exchanges(join_plans)
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("chartloom_")
    ]
