"""Data quality checks and profiling for the hospital tables, to run before building a dataset."""

from collections.abc import Mapping
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import SPACE
from chartloom.operators.notes import (
    SUMMARY_CATEGORY,
    cohort_summaries,
    eligible_admissions,
    has_admission_text,
    deduplicate_notes,
    merge_admission_notes,
)
from chartloom.operators.outcomes import survivor_stays
from chartloom.operators.relational import union_all
from chartloom.operators.splits import drop_roster_conflicts
from chartloom.runtime.execution import partition_by

FUNNEL_STAGES = (
    "all_notes",
    "eligible",
    "has_text",
    "summaries",
    "deduplicated",
    "consolidated",
    "admission_text",
    "mortality",
    "length_of_stay",
)

# These give a standard error of 0.6% for distinct counts and a rank error of 0.05% for percentiles.
_SKETCH_BITS = 15
_PERCENTILE_ACCURACY = 2000


def run_quality_checks(
    notes_df: DataFrame,
    admissions_df: DataFrame,
    codes_df: DataFrame,
    titles_df: DataFrame,
    roster_df: DataFrame,
) -> DataFrame:
    """Run twelve checks, each reporting how many rows it checked and how many a dataset job would drop or mislabel.

    Rows are pre-aggregated by key before each join, so hot admissions or codes do not cause skew.
    """
    stays_df = admissions_df.select(
        "hadm_id",
        F.col("subject_id").alias("admitted_patient"),
        F.lit(True).alias("admitted"),
    )
    known_codes_df = titles_df.select(
        "code_system", "icd9_code", F.lit(True).alias("listed")
    ).distinct()
    note_counts_df = notes_df.groupBy(
        "hadm_id", "subject_id", F.isnull("text").alias("no_text")
    ).count()
    code_counts_df = codes_df.groupBy("code_system", "icd9_code").count()
    patients_df = roster_df.groupBy("subject_id").agg(
        F.count("*").alias("count"),
        (F.min("split") != F.max("split")).alias("in_several_splits"),
    )
    has_code = F.coalesce(F.col("icd9_code") != "", F.lit(False))
    result_dfs = [
        _count_failures(
            note_counts_df.join(stays_df, "hadm_id", "left"),
            note_no_admission=F.isnull("hadm_id"),
            note_unknown_admission=F.isnotnull("hadm_id") & F.isnull("admitted"),
            note_no_patient=F.isnull("subject_id"),
            note_wrong_patient=F.col("subject_id") != F.col("admitted_patient"),
            note_no_text=F.col("no_text"),
        ),
        _count_failures(
            admissions_df.withColumn("count", F.lit(1)),
            stay_no_time=F.isnull("admittime") | F.isnull("dischtime"),
            stay_negative=F.col("dischtime") < F.col("admittime"),
            stay_no_flag=F.isnull("hospital_expire_flag"),
        ),
        _count_failures(
            code_counts_df.join(known_codes_df, ["code_system", "icd9_code"], "left"),
            code_missing=~has_code,
            code_unlisted=has_code & F.isnull("listed"),
        ),
        _count_failures(
            codes_df.groupBy("hadm_id").count().join(stays_df, "hadm_id", "left"),
            code_no_admission=F.isnull("admitted"),
        ),
        _count_failures(patients_df, roster_conflict=F.col("in_several_splits")),
    ]
    return union_all(result_dfs)


def _count_failures(counts_df: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per check, computed in a single pass over pre-aggregated rows weighted by ``count``."""
    totals_df = counts_df.agg(
        F.zeroifnull(F.sum("count")).alias("rows_checked"),
        *[
            F.zeroifnull(F.sum(F.when(failed, F.col("count")))).alias(name)
            for name, failed in checks.items()
        ],
    )
    results_df = totals_df.unpivot(
        "rows_checked", list(checks), "check_name", "rows_failed"
    )
    return results_df.select("check_name", "rows_checked", "rows_failed")


def compute_funnel(
    notes_df: DataFrame, admissions_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Compute exact counts of the rows, admissions and patients remaining after each of the ``FUNNEL_STAGES``.

    Stages are tracked in a bitmask, so each admission or patient needs one row rather than one per stage.
    """
    masks_df = _note_stages(notes_df, admissions_df).unionByName(
        _summary_stages(notes_df, admissions_df, roster_df)
    )
    keys = {"n_rows": "reached", "n_admissions": "hadm_id", "n_patients": "subject_id"}
    keyed_df = masks_df.select(
        F.posexplode(F.array(*keys.values())).alias("measure", "key"),
        "reached",
        "count",
    )
    per_key = keyed_df.filter(F.isnotnull("key")).groupBy("measure", "key")
    key_count = F.when(F.col("measure") == 0, F.sum("count")).otherwise(1)
    per_key = per_key.agg(
        F.bit_or("reached").alias("reached"), key_count.alias("amount")
    )
    counts_df = per_key.groupBy("measure", "reached").agg(
        F.sum("amount").alias("amount")
    )
    stages = F.lit(list(FUNNEL_STAGES))
    stage_df = counts_df.select("*", F.posexplode(stages).alias("bit", "stage")).filter(
        F.getbit("reached", "bit") == 1
    )
    totals = [
        F.sum(F.when(F.col("measure") == i, F.col("amount"))) for i in range(len(keys))
    ]
    # Add a placeholder row per stage so that empty stages are reported with zero counts.
    return (
        stage_df.unionByName(
            notes_df.sparkSession.tvf.explode(stages).toDF("stage"),
            allowMissingColumns=True,
        )
        .groupBy("stage")
        .agg(*[F.zeroifnull(total).alias(name) for name, total in zip(keys, totals)])
    )


def _note_stages(notes_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    grouped = notes_df.groupBy(
        "hadm_id",
        "subject_id",
        F.isnotnull("text").alias("has_text"),
        (F.col("category") == SUMMARY_CATEGORY).alias("is_summary"),
    )
    cohort_df = eligible_admissions(admissions_df).select(
        "hadm_id", F.lit(True).alias("eligible")
    )
    conditions = {
        "all_notes": F.lit(True),
        "eligible": F.col("eligible"),
        "has_text": F.col("has_text"),
        "summaries": F.col("is_summary"),
    }
    return _with_stage_bitmask(
        partition_by(grouped.count(), "hadm_id").join(cohort_df, "hadm_id", "left"),
        conditions,
    )


def _summary_stages(
    notes_df: DataFrame, admissions_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    deduped_df = deduplicate_notes(cohort_summaries(notes_df, admissions_df))
    counts_df = deduped_df.groupBy("hadm_id", "subject_id").count()
    flagged_df = merge_admission_notes(deduped_df).select(
        "hadm_id", "subject_id", has_admission_text().alias("usable")
    )
    flagged_df = (
        flagged_df.join(
            admissions_df.select("hadm_id", "hospital_expire_flag"), "hadm_id"
        )
        .join(survivor_stays(admissions_df), "hadm_id", "left")
        .join(drop_roster_conflicts(roster_df), "subject_id", "left")
    )
    conditions = {
        "consolidated": F.lit(True),
        "admission_text": F.col("usable"),
        "mortality": F.isnotnull("hospital_expire_flag") & F.isnotnull("split"),
        "length_of_stay": F.isnotnull("los_label"),
    }
    dedup_stage_df = _with_stage_bitmask(counts_df, {"deduplicated": F.lit(True)})
    return dedup_stage_df.unionByName(
        _with_stage_bitmask(flagged_df.withColumn("count", F.lit(1)), conditions)
    )


def _with_stage_bitmask(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Compute the ``reached`` bitmask, setting a stage's bit if its condition and all preceding ones are true."""
    cumulative = zip(conditions, accumulate(conditions.values(), and_))
    bitmask = sum(
        F.when(passed, 1 << FUNNEL_STAGES.index(stage)).otherwise(0)
        for stage, passed in cumulative
    )
    return df.select(bitmask.alias("reached"), "hadm_id", "subject_id", "count")


def profile_notes(notes_df: DataFrame) -> DataFrame:
    """Profile each category in one pass: note count, approximate distinct patients and texts, and word count stats."""
    metrics_df = notes_df.filter(F.isnotnull("text")).select(
        F.coalesce("category", F.lit("(none)")).alias("category"),
        "subject_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_count("text", F.lit(f"[^{SPACE}]+")).alias("n_words"),
    )
    percentiles = F.percentile_approx("n_words", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return metrics_df.groupBy("category").agg(
        F.count("*").alias("n_notes"),
        F.max("n_words").alias("max_words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", _SKETCH_BITS)).alias(
            "approx_patients"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("text_hash", _SKETCH_BITS)).alias(
            "approx_texts"
        ),
        *[
            percentiles[i].alias(name)
            for i, name in enumerate(["words_p50", "words_p90", "words_p99"])
        ],
    )
