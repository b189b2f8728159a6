"""File listings as DataFrames, so that filtering, counting and hashing run on the executors.

Spark does the listing, and distributes it when there are many folders. The number of Py4J calls is independent of the
number of files.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.runtime import files

_FILES_PER_TASK = 10_000


def scan_files(
    spark: SparkSession,
    paths: files.Paths,
    file_format: str,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Recursively read each file under ``paths`` once, skipping markers, hidden files and paths that match nothing.

    Filtering on ``_metadata.file_path`` or ``file_name`` prunes files before they are opened.
    """
    existing_paths = [
        path for path in files.as_path_list(paths) if files.glob_exists(spark, path)
    ]
    return spark.read.load(
        existing_paths, file_format, schema, recursiveFileLookup=True, **options
    )


def list_files(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Return ``file_path`` (as reported by scans), ``length`` and ``modificationTime`` for each non-empty file."""
    scan_df = scan_files(spark, paths, "binaryFile")
    files_df = scan_df.select("_metadata.file_path", "length", "modificationTime")
    return files_df.coalesce(math.ceil((count_files(scan_df) or 1) / _FILES_PER_TASK))


def list_empty_files(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Return the ``file_path`` of each empty file. Scans skip these files, so they are taken from Spark's listing."""
    jvm = spark.sparkContext._jvm
    input_files = _input_files(scan_files(spark, paths, "binaryFile"))
    object_array = spark.sparkContext._gateway.new_array(jvm.Object, len(input_files))
    jvm.System.arraycopy(input_files, 0, object_array, 0, len(input_files))
    path_list = jvm.java.util.Arrays.asList(object_array)
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    all_files_df = DataFrame(
        spark._jsparkSession.createDataset(path_list, string_encoder).toDF(), spark
    )
    normalized_path = F.regexp_replace("value", "^([^/]+:)///", "$1/").alias(
        "file_path"
    )
    return all_files_df.select(normalized_path).subtract(
        list_files(spark, paths).select("file_path")
    )


def first_file_path(df: DataFrame) -> str | None:
    """Return the path of one of the DataFrame's input files, or None if there are none."""
    return next(map(unquote, _input_files(df)), None)


def count_files(df: DataFrame) -> int:
    """Count the DataFrame's input files."""
    return len(_input_files(df))


def fingerprint(spark: SparkSession, paths: files.Paths) -> str:
    """Return a hash of the path, size and modification time of every non-empty file."""
    digest = list_files(spark, paths).select(F.bit_xor(F.xxhash64("*"))).collect()[0][0]
    return f"{(digest or 0) % 2**64:016x}"


def _input_files(df: DataFrame):
    """Return the input paths as a JVM array. ``DataFrame.inputFiles`` would fetch them one by one over Py4J."""
    return df._jdf.inputFiles()
