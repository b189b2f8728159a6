"""Tests for query plan scalability and for staging intermediate data in cluster-accessible storage."""

import re
import tempfile
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartloom.metrics.ranking import roc_auc
from chartloom.operators.skew import salted_join
from chartloom.operators.splits import holdout_split, split_by_roster
from chartloom.plans import datasets, datasets_sql, evaluation, examples, notes, records
from chartloom.runtime import files
from chartloom.runtime.execution import collect_bounded, repartition_for_parallelism
from chartloom.runtime.workspace import IterationStager, application_folder, stage
from tests.support import assert_matches_sql, executed_plans, plan_text, spark_settings

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def parse_exchanges(plans: list[str]) -> list[tuple[str, str]]:
    """Return the input columns and partitioning of each shuffle exchange in the plans."""
    return re.findall(r"\) Exchange\nInput.*?: (.*)\nArguments: (.*)", "".join(plans))


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", plan_text(df)))


def test_admission_notes_uses_single_scan_filter_pushdown_and_single_regex_pass(
    spark, tables
):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        notes_df = notes.admission_notes(spark, tables)
        plan = plan_text(notes_df)
    assert plan.count("note_events.parquet") == 1 and "storetime" not in plan
    assert "EqualTo(category,Discharge summary)" in plan
    assert plan.count("regexp_replace") == 1 and "Python" not in plan
    assert "partial_max_by" in plan and count_shuffles(notes_df) == 2


def test_skewed_patient_is_spread_across_partitions_when_roster_exceeds_broadcast_limit(
    spark, monkeypatch
):
    subject_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("subject_id")
    )
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        subject_id, F.md5(F.col("id").cast("string")).alias("text")
    )
    roster_df = spark.range(90_000).select(
        F.col("id").alias("subject_id"), F.lit("train").alias("split")
    )
    monkeypatch.setattr("chartloom.operators.skew.MAX_BROADCAST_ROWS", 0)
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        partition_sizes = dict(
            split_by_roster(skewed_df, roster_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(partition_sizes.values()) == 90_000
        and max(partition_sizes.values()) < 20_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions_without_aqe(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS k", "-id AS v")
    with spark_settings(spark, NO_BROADCAST_OR_AQE):
        rows = (
            salted_join(skewed_df, lookup_df, "k", by="id", how=how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "k", how).collect())
    )
    assert max(Counter(row.task for row in rows).values()) < 6000


def test_text_is_not_shuffled_by_patient_when_roster_exceeds_broadcast_limit(
    spark, any_tables, monkeypatch
):
    monkeypatch.setattr("chartloom.operators.splits.MAX_BROADCAST_ROWS", 0)
    with spark_settings(spark, NO_BROADCAST_OR_AQE), executed_plans(spark) as plans:
        dataset_df = datasets.length_of_stay_dataset(spark, any_tables)
    assert_matches_sql(dataset_df, any_tables, datasets_sql.LENGTH_OF_STAY_DATASET)
    shuffled_columns = [
        columns
        for columns, partitioning in parse_exchanges(plans)
        if "subject_id" in partitioning
    ]
    assert shuffled_columns and not any(
        "text" in columns for columns in shuffled_columns
    )


def test_cohort_funnel_collects_only_text_and_deduplicates_once(spark, tables):
    with spark_settings(
        spark, {**NO_BROADCAST_OR_AQE, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = plan_text(datasets.cohort_funnel(spark, tables))
    assert (
        plan.count("partial_collect_list") == 1
        and plan.count("note_events.parquet") == 2
    )


def test_cohort_funnel_does_not_shuffle_ids_per_stage(spark, tables):
    with spark_settings(spark, NO_BROADCAST_OR_AQE), executed_plans(spark) as plans:
        datasets.cohort_funnel(spark, tables).collect()
    shuffled_columns = [
        columns
        for columns, partitioning in parse_exchanges(plans)
        if "stage" in partitioning
    ]
    assert shuffled_columns and not re.search(
        "hadm_id|subject_id|key#", "".join(shuffled_columns)
    )


def test_matching_pairs_add_no_shuffle_and_row_number_runs_once(spark, tables):
    with spark_settings(spark, NO_BROADCAST_OR_AQE), executed_plans(spark) as plans:
        examples.pair_training_examples(spark, tables)
    assert len(parse_exchanges([plan for plan in plans if "input_ids" in plan])) == 6
    assert sum("row_number" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "job",
    [
        datasets.diagnosis_hierarchy_dataset,
        records.annotated_note_pairs,
        examples.all_chunk_pairs,
        evaluation.evaluate_regression,
        evaluation.tune_label_thresholds,
    ],
)
def test_staged_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, odd_tables, job
):
    with spark_settings(spark, NO_BROADCAST_OR_AQE), executed_plans(spark) as plans:
        job(spark, odd_tables).collect()
    assert len(plans) > 1 and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_holdout_split_does_not_shuffle(spark):
    assert count_shuffles(holdout_split(spark.range(1000), "id", 0.15)) == 0


def test_auc_shuffles_once_per_level_and_preaggregates_ties(spark):
    scores_df = spark.range(100).selectExpr(
        "id % 2 AS run", "sin(id) AS score", "id < 9 AS positive"
    )
    auc_df = roc_auc(scores_df, ["run"])
    assert count_shuffles(auc_df) == 3
    assert "SinglePartition" not in plan_text(auc_df)


@pytest.mark.parametrize(
    "job",
    [evaluation.label_auc, evaluation.evaluate_label_subsets, evaluation.custom_metric],
)
def test_all_evaluations_share_one_scan(spark, tables, job):
    assert plan_text(job(spark, tables)).count("FileScan") == 1


def test_input_with_few_partitions_is_repartitioned_by_size(spark):
    assert "RoundRobinPartitioning(256)" in plan_text(
        repartition_for_parallelism(spark.range(0, 2**30, 1, 1))
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="at most 3 labels"):
        collect_bounded(spark.range(4), 3, "labels")


def test_stage_writes_to_shared_directory(spark):
    staged_df = stage(spark.range(5), "numbers")
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert staged_df.count() == 5
    assert all(
        shared_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_iteration_stager_retains_only_latest_successful_iteration(spark):
    def list_staging_dirs() -> list[str]:
        return files.matching(
            spark, files.join(application_folder(spark), "doubling-*")
        )

    stager, df, unrelated_df = (
        IterationStager("doubling"),
        spark.range(3),
        stage(spark.range(5), "doubling"),
    )
    for _ in range(3):
        df = stager.stage(df.selectExpr("2 * id AS id"))
    assert len(list_staging_dirs()) == 2 and unrelated_df.count() == 5
    with pytest.raises(Exception, match="broken off"):
        stager.stage(df.select(F.raise_error("broken off").cast("bigint").alias("id")))
    assert sorted(row.id for row in df.collect()) == [0, 8, 16]


def test_application_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        application_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
