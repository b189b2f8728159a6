"""Read and write shuffled shard files that a training job can consume sequentially and resume from any slot.

The output directory contains ``rows``, partitioned by shard with one file per slot range, and a ``manifest`` of those
files. A JSON metadata file is written last and acts as the completion marker.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.llm.sharding import ShardingConfig, shuffle_into_shards
from chartloom.runtime import files

_ROWS = "rows"
_MANIFEST = "manifest"
_DESCRIPTION_FILE = "shards.json"


def write_shards(
    df: DataFrame,
    path: str,
    sharding: ShardingConfig = ShardingConfig(),
    *,
    stored: bool = False,
) -> DataFrame:
    """Shard the rows and write them to a new directory. Edge cases are handled as in ``shuffle_into_shards``.

    Returns the manifest: each ``file`` (relative to ``path``) with its ``shard``, ``first_slot``, ``n_rows`` and
    ``n_bytes``. Rows within a file are sorted by slot. Empty shards produce no files.
    """
    spark = df.sparkSession
    rows_path = files.join(path, _ROWS)
    manifest_path = files.join(path, _MANIFEST)
    shuffled = shuffle_into_shards(df, sharding, stored=stored)
    shuffled.write.partitionBy("shard").parquet(rows_path)

    file = F.concat(
        F.lit(f"{_ROWS}/shard="), "shard", F.lit("/"), "_metadata.file_name"
    ).alias("file")
    written = (
        spark.read.schema("slot bigint, shard int")
        .parquet(rows_path)
        .select("*", file, "_metadata.file_size")
    )
    manifest = written.groupBy("file", "shard").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_rows"),
        F.max("file_size").alias("n_bytes"),
    )
    manifest.write.parquet(manifest_path)
    metadata = {**asdict(sharding), "schema": shuffled.schema.jsonValue()}
    files.write_json(spark, files.join(path, _DESCRIPTION_FILE), metadata)
    return spark.read.schema(manifest.schema).parquet(manifest_path)


def read_shard(
    spark: SparkSession, path: str, shard: int, first_slot: int = 0
) -> DataFrame:
    """Read one shard starting at ``first_slot``. The scan prunes other shards and skips earlier row groups."""
    metadata = files.read_json(spark, files.join(path, _DESCRIPTION_FILE))
    if metadata is None:
        raise FileNotFoundError(f"No finished shards in {path}")
    if shard not in range(metadata["n_shards"]):
        raise ValueError(f"{path} holds the shards 0 to {metadata['n_shards'] - 1}")
    df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        files.join(path, _ROWS)
    )
    return df.filter((F.col("shard") == shard) & (F.col("slot") >= first_slot))
