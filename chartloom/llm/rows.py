"""Shared helpers for keying documents, passing their other columns through and applying Python UDFs to their text."""

from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartloom.operators.skew import find_hot_keys, look_up, salted_join

MAX_FILTER_WORDS = 2**21
# Keys per 64-bit Bloom filter word: the sizing target, and the limit at which false positives outweigh the benefit.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32


def row_key(id_column: str = "doc_id") -> Column:
    """Build a null-safe join key from the id and a text hash. It sorts by id, and only duplicate rows share a key."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("digest"))


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each document's ``key`` and full ``row``, nested in a struct to avoid column name collisions."""
    return documents.select(row_key().alias("key"), F.struct("*").alias("row"))


def find_hot_row_keys(documents: DataFrame) -> dict[int, int]:
    """Run ``find_hot_keys`` on the row keys. The text column is only read if some ``doc_id`` is itself hot."""
    hot_ids = find_hot_keys(documents.select("doc_id"), "doc_id")
    return (
        find_hot_keys(documents.select(row_key().alias("key")), "key")
        if hot_ids
        else {}
    )


def salted_join_by_key(
    df: DataFrame, lookup: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting ``hot_keys`` by partition id."""
    return salted_join(
        df, lookup, "key", by=F.spark_partition_id(), how="left", hot=hot_keys
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Semi-join ``with_row_key(documents)`` to a materialized table of keys, or anti-join if ``listed`` is false."""
    return look_up(
        with_row_key(documents),
        keys,
        "key",
        by=F.spark_partition_id(),
        how="left_semi" if listed else "left_anti",
    )


def join_sparse_results(
    df: DataFrame, results: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Left-join a materialized table with one row per ``key``, avoiding a shuffle for most unmatched rows.

    Only rows that pass a broadcast single-hash Bloom filter of at most ``MAX_FILTER_WORDS`` words are joined. If there
    are too many keys for the filter, all rows are joined. ``hot_keys`` are salted to spread their rows across tasks.
    """
    n_keys = results.count()
    if n_keys >= _MAX_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return salted_join_by_key(df, results, hot_keys)
    bit_index = F.pmod(
        F.hash("key"), F.lit(64 * min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bloom_filter = results.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    might_match = F.zeroifnull("filter_bits").bitwiseAND(mask) != 0
    candidates, unmatched = (
        probed.where(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )
    return salted_join_by_key(candidates, results, hot_keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def per_text(
    func: Callable[[bytes], Any], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text in an Arrow UDF. Null text is treated as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(data.as_py()) for data in texts], arrow_type)

    return apply_to_batch(null_to_empty(text).cast("binary"))


def cache_per_worker(spark: SparkSession, helper: Any) -> Callable[[], Any]:
    """Broadcast a fixed-size helper and return a getter for the worker's copy, so its caches persist across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(helper)})

    def get_worker_instance() -> Any:
        if "helper" not in broadcast.value:
            broadcast.value["helper"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["helper"]

    return get_worker_instance
