"""Assign rows to the train, validation and test splits."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.draws import DATASET_SEED
from chartloom.operators.relational import build_lookup_table
from chartloom.operators.shuffling import RandomOrder
from chartloom.operators.skew import MAX_BROADCAST_ROWS, look_up, salted_join
from chartloom.runtime.workspace import stage

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Return the patients listed in multiple splits, with their ``splits`` and roster row count."""
    patients = roster.groupBy("subject_id").agg(
        F.collect_set("split").alias("splits"), F.count("*").alias("n_rows")
    )
    return patients.filter(F.size("splits") > 1).withColumn(
        "splits", F.array_join(F.sort_array("splits"), ",")
    )


def drop_roster_conflicts(roster: DataFrame) -> DataFrame:
    """Return one row for each patient listed in exactly one split."""
    patients = build_lookup_table(
        roster,
        ["subject_id"],
        F.min("split").alias("split"),
        F.max("split").alias("last_split"),
    )
    return patients.filter(F.col("split") == F.col("last_split")).drop("last_split")


def split_by_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the patient's ``split`` to each row. Patients not in exactly one split are dropped to prevent leakage."""
    assigned = look_up(
        df,
        drop_roster_conflicts(roster),
        "subject_id",
        by=F.xxhash64(*df.columns),
        how="inner",
    )
    return assigned.select(*df.columns, "split")


def split_admissions(
    texts: DataFrame, roster: DataFrame, admission_keys: DataFrame
) -> DataFrame:
    """Assign splits like ``split_by_roster``, without reshuffling texts already partitioned by ``hadm_id``.

    A roster too large to broadcast is joined to just the key columns of ``admission_keys``, which must contain each
    text's (``hadm_id``, ``subject_id``) pair. That join is salted to handle patients with very many admissions.
    """
    if roster.count() <= MAX_BROADCAST_ROWS:
        return texts.join(
            F.broadcast(drop_roster_conflicts(roster)), "subject_id"
        ).select(*texts.columns, "split")
    keys = stage(
        admission_keys.select("hadm_id", "subject_id").dropna().distinct(),
        "admission_keys",
    )
    split_map = F.map_from_entries(
        F.collect_list(F.struct("subject_id", "split"))
    ).alias("splits")
    splits = (
        salted_join(keys, drop_roster_conflicts(roster), "subject_id", by="hadm_id")
        .groupBy("hadm_id")
        .agg(split_map)
    )
    split = F.col("splits")[F.col("subject_id")].alias("split")
    return (
        texts.join(splits, "hadm_id")
        .select(*texts.columns, split)
        .filter(F.isnotnull("split"))
    )


def holdout_split(
    df: DataFrame, key: str, val_fraction: float, seed: int = DATASET_SEED
) -> DataFrame:
    """Assign exactly ``ceil(val_fraction * n)`` randomly chosen rows to val and the rest to train.

    ``key`` must be unique. That column is scanned eagerly, so ``df`` should be materialised.
    """
    order = RandomOrder(df, key, seed, "holdout")
    return df.withColumn(
        "split",
        F.when(order.among_first(math.ceil(val_fraction * order.size)), VAL).otherwise(
            TRAIN
        ),
    )


def group_split(
    df: DataFrame,
    group_col: str,
    seed: int = DATASET_SEED,
    cutoffs: tuple[float, float] = (0.7, 0.8),
) -> DataFrame:
    """Randomly assign whole groups, such as patients, to train, val and test with exact group counts."""
    order = RandomOrder(df.select(group_col).distinct(), group_col, seed, "group")
    in_train, in_train_or_val = (
        order.among_first(math.floor(cutoff * order.size)) for cutoff in cutoffs
    )
    return df.withColumn(
        "split", F.when(in_train, TRAIN).when(in_train_or_val, VAL).otherwise(TEST)
    )
