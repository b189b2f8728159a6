"""Relational helpers, including aggregations that are robust to key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.arrays import constant


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Column | str, *aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``aggs`` computed over that key's rows.

    Partial aggregation emits one row per key from each task, so hot keys do not skew the shuffle.
    """
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*df.columns), order_by).alias("latest"), *aggs
    )
    return latest_df.select("latest.*", *latest_df.columns[len(keys) + 1 :])


def build_lookup_table(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with skewed keys.

    Spark broadcasts this side if it is small at runtime. Otherwise AQE splits the other side's skewed partitions, but
    only if both sides come directly from an exchange. Returning the keys as aggregates preserves that exchange.
    """
    group_cols = [F.col(name).alias(f"grouped_{name}") for name in keys]
    grouped_df = df.groupBy(*group_cols).agg(
        *[F.first(name).alias(name) for name in keys], *aggs
    )
    return grouped_df.drop(*[f"grouped_{name}" for name in keys])


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame as a query plan literal, avoiding the Python workers ``createDataFrame`` would start."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.tvf.inline(constant(records, f"array<{row_type.simpleString()}>"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_sources(
    dfs: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        [df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()]
    )


def flag_best(df: DataFrame, key_col: str, score_col: str) -> DataFrame:
    """Add ``is_best``, true for the row with the highest score. Nulls sort last and the lowest key breaks ties."""
    best_df = df.orderBy(F.desc_nulls_last(score_col), key_col).select(key_col).limit(1)
    return df.withColumn("is_best", F.col(key_col) == best_df.scalar())
