"""Equi-joins that handle skewed join keys without relying on adaptive query execution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.relational import literal_table
from chartloom.runtime.execution import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
_SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 100


def find_hot_keys(df: DataFrame, *key: str, weight: Column | int = 1) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets. Each row counts as ``weight`` rows.

    A hot key holds over a quarter of an average task's rows, so there are at most four per shuffle partition.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    row_count = F.sum(F.lit(weight))
    bucket_size = max(
        _MIN_SALT_BUCKET_ROWS, (df.select(row_count).first()[0] or 0) / n_buckets
    )
    bucket_counts = df.groupBy(F.xxhash64(*key)).agg(
        F.ceil(row_count / bucket_size).alias("parts")
    )
    return dict(bucket_counts.filter(F.col("parts") > 1).collect())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *key: str,
    by: Column | str,
    how: str = "inner",
    hot: Mapping | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread their rows across tasks.

    The salt is derived from ``by``, which should vary within a key. Join key types must match on both sides.
    Only the hot-key rows of ``lookup_df`` are replicated. Unless ``hot`` is given, ``df`` is scanned eagerly to
    find the hot keys.
    """
    hot = find_hot_keys(df, *key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(key), how)
    hot_keys = F.broadcast(
        literal_table(
            df.sparkSession, list(hot.items()), "hot_hash bigint, hot_parts int"
        )
    )
    n_buckets = F.coalesce("hot_parts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            hot_keys, F.xxhash64(*key) == F.col("hot_hash"), "left"
        ).select(*side.columns, salt.alias("salt"))

    salted_df = add_salt(df, F.pmod(F.hash(by), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*key, "salt"], how).drop("salt")


def look_up(
    df: DataFrame, lookup_df: DataFrame, *key: str, by: Column | str, how: str = "left"
) -> DataFrame:
    """Join a materialised lookup table with narrow rows.

    A small table is broadcast to avoid shuffling ``df``. A larger one falls back to a salted join.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, *key, by=by, how=how)
