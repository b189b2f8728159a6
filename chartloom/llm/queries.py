"""Queries that run each operator on a full table in a corpus directory and summarize the result as flat columns."""

import hashlib
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import quality_rules, secrets, warc
from chartloom.llm.alignment import align_tokenizers, get_best_token_mapping
from chartloom.llm.decontamination import flag_contaminated
from chartloom.llm.encoder import Encoder
from chartloom.llm.html_extraction import extract_main_text, fit_content_model
from chartloom.llm.licenses import scan_licenses
from chartloom.llm.line_dedup import remove_repeated_lines
from chartloom.llm.packing import pack_documents
from chartloom.llm.quality_classifier import score_quality
from chartloom.llm.rows import null_to_empty
from chartloom.llm.shard_files import write_shards
from chartloom.llm.sharding import ShardingConfig, shuffle_into_shards
from chartloom.llm.simhash import find_near_duplicate_groups
from chartloom.llm.spelling import (
    SpellingConfig,
    group_spellings,
    extract_word_occurrences,
)
from chartloom.llm.tables import read_table
from chartloom.llm.token_groups import TokenizerPair
from chartloom.llm.tree_model import TreeModel
from chartloom.runtime import files
from chartloom.runtime.workspace import output_folder

GOOD_SCORE = 0.7


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of each document. A quarter of the ids are ``held_out`` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, input_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = score_quality(read_table(spark, input_dir, "documents"), labels)
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, input_dir, "documents"), Encoder.default(spark, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its worst leak."""
    return flag_contaminated(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's licenses. ``base_labels`` has exact phrase matches; ``labels`` adds template matches."""
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def extract_pages(
    spark: SparkSession,
    input_dir: str,
    *,
    model_file: str,
    labelled_path: str | None = None,
) -> DataFrame:
    """Extract each page's main text using the model in ``model_file``.

    If ``labelled_path`` is given, first train and save the model on that Parquet table of ``html`` and ``main_text``.
    """
    if labelled_path:
        fit_content_model(spark.read.parquet(labelled_path)).save(spark, model_file)
    return main_texts(
        read_table(spark, input_dir, "pages"), TreeModel.load(spark, model_file)
    )


def main_texts(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(pages, model)
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, ``base_failed`` (fails the length or repetition rule) and ``kept``."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = quality_rules.apply_quality_rules(
        read_table(spark, input_dir, "documents"), counts=counts
    )
    is_too_short = F.col("n_words") < quality_rules.MIN_WORDS
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > quality_rules.MAX_REPEAT_PERCENT * F.col("n_words")
    return verdicts.select(
        "doc_id", *counts, (is_too_short | is_repetitive).alias("base_failed"), "kept"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each capture.

    Archives are never overwritten. Each run writes to a new ``archives/run-<number>`` directory, so an interrupted job
    is safe to rerun.
    """
    run_dir = _next_run_folder(spark, output_dir, "archives")
    warc.write_archives(read_table(spark, input_dir, "pages"), run_dir)
    return warc.assemble_captures(
        warc.read_records(spark, run_dir, keep_payloads=False)
    ).select(
        F.col("metadata")["page-id"].cast("bigint").alias("page_id"),
        F.col("payload.bytes").alias("payload_bytes"),
        F.col("payload.digest").alias("payload_digest"),
        "record_type",
        F.col("original.metadata")["page-id"].cast("bigint").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind != secrets.NOVEL_KIND)),
        256,
    )
    return secrets.scan_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secrets.PATTERNS),
        base_digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the number of removed lines."""
    deduplicated = remove_repeated_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed_lines",
        F.lit(0),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return deduplicated.select(
        "doc_id", "text", n_removed.cast("bigint").alias("n_removed_lines")
    )


def spelling_variants(
    spark: SparkSession, input_dir: str, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each frequent word in the documents to the more common spelling that it is a variant of."""
    documents = read_table(spark, input_dir, "documents")
    return group_spellings(
        extract_word_occurrences(documents, min_length=spelling.min_length), spelling
    )


def shard_slots(
    spark: SparkSession, input_dir: str, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each document's slot in shards balanced by row count, with its size and checksum after the shuffle."""
    shuffled = shuffle_into_shards(
        read_table(spark, input_dir, "documents"), sharding, stored=True
    )
    return shuffled.select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("bigint") + 1).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_document_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Write all documents as shuffled shards to a new ``folder``, ``shards/run-<n>``, and return the file manifest."""
    run_dir = _next_run_folder(spark, output_dir, "shards")
    manifest = write_shards(
        read_table(spark, input_dir, "documents"), run_dir, sharding, stored=True
    )
    return manifest.select(F.lit(run_dir).alias("folder"), "*")


def token_mapping(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each group-ending token id of tokenizer B to the id of tokenizer A that most often ends the same group."""
    tokenizers = TokenizerPair.default(spark, tokenizer_dir)
    aligned = align_tokenizers(
        read_table(spark, input_dir, "documents"),
        tokenizers,
        condense=lambda groups: "",
    )
    return get_best_token_mapping(aligned.pairs)


def token_alignments(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's tokenizer alignment counts and a digest of its groups. Each group has exactly one link."""

    def hash_groups(groups: bytes) -> str:
        return hashlib.sha256(groups).hexdigest() if groups else ""

    tokenizers = TokenizerPair.default(spark, tokenizer_dir)
    aligned = align_tokenizers(
        read_table(spark, input_dir, "documents"), tokenizers, condense=hash_groups
    ).documents
    n_links = F.col("n_groups").alias("n_links")
    groups_digest = F.col("groups").alias("groups_sha256")
    return aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        n_links,
        "n_best",
        "count_sum",
        groups_digest,
    )


def _next_run_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    parent_dir = output_folder(spark, output_dir, name)
    run_dirs = (
        files.join(parent_dir, f"run-{number}") for number in itertools.count(1)
    )
    return next(run_dir for run_dir in run_dirs if not files.exists(spark, run_dir))
