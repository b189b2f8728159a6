"""Build packed training sequences from raw documents: quality rules, line dedup, near-dedup, decontamination, packing.

Each stage consumes the previous stage's output, which is materialized as Parquet to avoid recomputation. All stages
but the last preserve their input columns. Edge cases such as null texts and duplicate ids are handled as documented
by each stage's operator, and empty input produces empty output.

Stages that send text to Python workers cap the session's Arrow batch size in bytes, unless a limit is already set.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.decontamination import drop_contaminated
from chartloom.llm.encoder import Encoder
from chartloom.llm.line_dedup import remove_repeated_lines
from chartloom.llm.packing import pack_documents
from chartloom.llm.quality_rules import MIN_WORDS, filter_by_quality
from chartloom.llm.simhash import drop_near_duplicates
from chartloom.llm.tables import read_table
from chartloom.runtime.workspace import output_folder, store

# A document that loses this fraction of its characters to line dedup is a near duplicate of earlier ones.
DUPLICATE_FRACTION = 0.8
BATCH_BYTES = 4 * 2**20


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch size, as each task holds several off-heap copies in the JVM and Python. Results are unaffected."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including null and empty ones. Rows are evaluated independently."""
    _limit_batch_size(spark)
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents with too little text remaining.

    The remainder of a near duplicate no longer resembles its original, so the next stage would miss it. It is dropped
    here if it lost at least ``DUPLICATE_FRACTION`` of its text or is too short for the quality rules. Documents with no
    lines removed are always kept, including null and empty ones. Duplicate rows count as one document.
    """
    other_cols = F.struct("*").dropFields("text").alias("rest")
    n_chars = F.length("text")
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", other_cols, n_chars.alias("uncut_chars"))
    )
    is_unchanged = F.size("removed_lines") == 0
    columns = {
        name: F.col("text") if name == "text" else F.col("rest")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = n_chars.cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    filtered_df = deduped_df.filter(
        is_unchanged
        | (has_min_words & (n_chars > (1 - DUPLICATE_FRACTION) * F.col("uncut_chars")))
    )
    return filtered_df.select([column.alias(name) for name, column in columns.items()])


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each near-duplicate cluster. Blank texts form one cluster."""
    _limit_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``. Null and empty documents are kept."""
    _limit_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into training sequences. A null text yields only the end token."""
    _limit_batch_size(spark)
    # Executors also host the other stages' workers, leaving no memory for idle caches.
    encoder = replace(Encoder.default(spark), keep_warm=False)
    return pack_documents(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output_dir`` by stage name."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = store(
            apply_stage(spark, docs, sf_dir), output_folder(spark, output_dir, name)
        )
    return docs
