"""Scratch storage shared by all executors, for materializing results that a job reads more than once."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime import files
from chartloom.runtime.execution import partition_by, get_shuffle_partitions


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file:{tempfile.gettempdir()}"


def application_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = files.join(
        _scratch_root(spark), f"chartloom-{spark.sparkContext.applicationId}"
    )
    files.make_temporary_folder(spark, folder)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the application folder."""
    return files.join(application_folder(spark), f"{name}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for ``name`` under ``output_dir``, or a scratch path if ``output_dir`` is not set."""
    return files.join(output_dir, name) if output_dir else scratch_folder(spark, name)


def stable_output_folder(
    spark: SparkSession, output_dir: str | None, name: str, fingerprint: str
) -> str:
    """Like ``output_folder``, but key the scratch path by input fingerprint so that later jobs can reuse a model."""
    return files.join(
        output_dir or files.join(application_folder(spark), f"models-{fingerprint}"),
        name,
    )


def store(
    rows: DataFrame, path: str, *partition_by: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, overwriting existing data, and return a DataFrame that reads it back.

    Spark reads batches of thousands of rows, but never more than one row group at a time. For very large rows, set
    ``rows_per_group`` to limit memory usage.
    """
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path, mode="overwrite")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def stage(rows: DataFrame, name: str, rows_per_group: int | None = None) -> DataFrame:
    """Materialize ``rows`` in scratch storage and truncate the lineage.

    Unlike a cache, a staged table survives executor loss, and downstream steps read only the columns they need.
    """
    return store(
        rows, scratch_folder(rows.sparkSession, name), rows_per_group=rows_per_group
    )


def stage_bucketed(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stage``, but bucket by ``key`` so that downstream joins on it do not shuffle these rows."""
    spark = rows.sparkSession
    table_name = f"chartloom_{name}_{uuid.uuid4().hex}"
    writer = partition_by(rows, key).write.bucketBy(get_shuffle_partitions(rows), key)
    writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, name))
    staged_df = spark.table(table_name)
    # Bucketing requires a catalog table. It is safe to drop: the plan retains the bucket spec and the files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


class IterationStager:
    """Stages the results of an iterative computation, keeping at most two iterations in scratch storage at a time."""

    def __init__(self, name: str):
        self._name, self._latest = name, None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the next iteration, then delete the previous one, whose DataFrame can no longer be read."""
        folder = files.UniqueFolder(
            rows.sparkSession, application_folder(rows.sparkSession), self._name
        )
        staged_df = store(rows, folder.path)
        previous_folder, self._latest = self._latest, folder
        if previous_folder:
            previous_folder.remove()
        return staged_df
