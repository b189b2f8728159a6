"""Streaming jobs that watch a folder for new Parquet files.

Each job maintains a ``table`` and a ``checkpoint`` in its own folder under ``output_dir``, and returns the table after
processing all available files. A rerun resumes from the checkpoint. Late data is always accepted, so there are no
watermarks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartloom.functions.codes import CODE_SYSTEMS
from chartloom.functions.text import strip
from chartloom.metrics.logged import OutputLog
from chartloom.models.experiment import load_classifier, with_predictions
from chartloom.operators import labels
from chartloom.operators.chunks import MAX_CHUNK_SIZE, ChunkSizes, explode_chunks
from chartloom.operators.notes import (
    REPORT_DESCRIPTION,
    extract_admission_sections,
    discharge_summaries,
)
from chartloom.operators.relational import union_sources
from chartloom.runtime import files
from chartloom.runtime.workspace import output_folder, store
from chartloom.sources.hospital import Hospital
from chartloom.sources.pair_corpus import (
    CorpusTable,
    filter_complete_records,
    incomplete_records,
)
from chartloom.sources.tables import SCHEMAS
from chartloom.streaming.keyed_table import KeyedTable
from chartloom.streaming.summaries import SummaryView


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source and its trigger settings. With a ``poll_interval`` like "1 minute", jobs never return."""

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the folder as a stream, using the declared schema of ``table``."""
        return self.read_columns(spark, SCHEMAS[table])

    def read_columns(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a stream, using the given schema."""
        reader = spark.readStream.schema(schema)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(self.folder)

    def run(self, folder: str, writer: DataStreamWriter) -> None:
        """Run a streaming query with its checkpoint in ``folder``."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", files.join(folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        folder: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        self.run(
            folder, stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def append(self, folder: str, stream: DataFrame) -> DataFrame:
        """Append the stream to the table in ``folder`` with exactly-once semantics, and return the table."""
        path = files.join(folder, "table")
        self.run(folder, stream.writeStream.format("parquet").option("path", path))
        return stream.sparkSession.read.schema(stream.schema).parquet(path)

    def append_batches(
        self,
        folder: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like ``append``, but apply a batch-only ``transform``. A replayed batch overwrites its own partition."""
        spark = stream.sparkSession
        path = files.join(folder, "table")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            store(transform(batch_df), files.join(path, f"batch={batch_id}"))

        files.touch(spark, files.join(path, "_STARTED"))
        self.for_each_batch(folder, stream, write_batch)
        return (
            spark.read.schema(
                transform(spark.createDataFrame([], stream.schema)).schema
            )
            .parquet(path)
            .drop("batch")
        )


def keep_summaries_current(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str | None = None,
    *,
    admissions_dir: str,
) -> DataFrame:
    """Maintain one consolidated summary per admission as reports, addenda and duplicates arrive."""
    folder = output_folder(spark, output_dir, "summaries")
    view = SummaryView(spark, folder)

    def upsert_batch(notes: DataFrame, batch_id: int) -> None:
        view.merge(notes, Hospital(spark, admissions_dir).admissions(), batch_id)

    arrivals.for_each_batch(folder, arrivals.read(spark, "note_events"), upsert_batch)
    return view.table.read()


def maintain_label_sets(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain each admission's three-digit code groups, in file order, as billing codes arrive."""
    folder = output_folder(spark, output_dir, "label_sets")
    key = ("hadm_id", "code_system")
    schema = "code_system string, hadm_id bigint, uses array<struct<row_id: bigint, label: string>>"
    table = KeyedTable(spark, files.join(folder, "table"), schema, key)

    def upsert_batch(occurrences: DataFrame, batch_id: int) -> None:
        existing = table.look_up(batch_id - 1, occurrences.select("hadm_id")).select(
            *key, F.inline("uses")
        )
        table.commit(
            batch_id,
            labels.collect_first_occurrences(existing.unionByName(occurrences)),
        )

    codes = arrivals.read(spark, "admission_codes").filter(
        F.col("code_system").isin(*CODE_SYSTEMS)
    )
    arrivals.for_each_batch(folder, labels.short_code_occurrences(codes), upsert_batch)
    return labels.format_short_codes(
        table.read().withColumn("labels", F.col("uses.label"))
    )


def maintain_confusion_counts(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain confusion counts for each mortality and length-of-stay evaluation as training runs log outputs."""
    folder = output_folder(spark, output_dir, "confusion_counts")
    key = ["step", "task", "run_name", "split", "true_class", "predicted"]
    schema = "task string, run_name string, step int, split string, true_class int, predicted int, n bigint"
    table = KeyedTable(spark, files.join(folder, "table"), schema, key)

    def upsert_batch(outputs: DataFrame, batch_id: int) -> None:
        by_task = {
            name: task.confusion()
            for name, task in OutputLog(outputs).single_label_tasks().items()
        }
        counts = union_sources(by_task, "task").withColumnsRenamed(
            {"truth": "true_class", "prediction": "predicted"}
        )
        existing = table.look_up(
            batch_id - 1, outputs.select("step")
        ).withColumnRenamed("n", "before")
        table.commit(
            batch_id,
            counts.join(existing, key, "left").withColumn(
                "n", F.col("n") + F.zeroifnull("before")
            ),
        )

    arrivals.for_each_batch(folder, arrivals.read(spark, "model_outputs"), upsert_batch)
    return table.read()


def append_corpus_chunks(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str | None = None,
    *,
    chunk_size: int = MAX_CHUNK_SIZE,
) -> DataFrame:
    """Parse and chunk corpus files as they arrive, and report incomplete records in the same pass.

    Each micro-batch is written to its own partition, which is overwritten if the batch is replayed.
    """
    folder = output_folder(spark, output_dir, "corpus_chunks")
    sizes = ChunkSizes.fixed(chunk_size)
    table_dir = files.join(folder, "table")
    report_dir = files.join(folder, "reports", "incomplete_records", "table")

    def chunk_records(records: DataFrame) -> DataFrame:
        return explode_chunks(filter_complete_records(records), sizes)

    def write_batch(corpus_files: DataFrame, batch_id: int) -> None:
        records = CorpusTable(corpus_files).all_records().persist()
        try:
            for df, path in (
                (chunk_records(records), table_dir),
                (incomplete_records(records), report_dir),
            ):
                df.write.parquet(
                    files.join(path, f"batch={batch_id}"), mode="overwrite"
                )
        finally:
            records.unpersist()

    stream = arrivals.read(spark, "corpus_files")
    files.touch(spark, files.join(table_dir, "_STARTED"))
    arrivals.for_each_batch(folder, stream, write_batch)
    return (
        spark.read.schema(chunk_records(CorpusTable(stream).all_records()).schema)
        .parquet(table_dir)
        .drop("batch")
    )


def append_note_scores(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Score the admission sections of each incoming discharge report independently, using any saved model."""
    reports = discharge_summaries(arrivals.read(spark, "note_events")).filter(
        F.col("description") == REPORT_DESCRIPTION
    )
    texts = extract_admission_sections(
        reports.select("row_id", "hadm_id", strip("text").alias("text"))
    )
    return _append_predictions(
        arrivals, output_folder(spark, output_dir, "note_scores"), texts, model_dir
    )


def append_predictions(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str | None = None,
    *,
    model_dir: str,
    name: str = "predictions",
    key: str = "hadm_id bigint",
) -> DataFrame:
    """Score each incoming ``text``, keeping its ``key`` columns. The streaming equivalent of ``predict_labels``."""
    texts = arrivals.read_columns(spark, f"{key}, text string")
    return _append_predictions(
        arrivals, output_folder(spark, output_dir, name), texts, model_dir
    )


def _append_predictions(
    arrivals: FileStreamSource, folder: str, texts: DataFrame, model_dir: str
) -> DataFrame:
    model = load_classifier(texts.sparkSession, model_dir)
    if model.scores_in_row:
        return arrivals.append(folder, with_predictions(model, texts))
    return arrivals.append_batches(folder, texts, partial(with_predictions, model))
