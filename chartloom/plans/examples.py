"""Jobs that tokenize, chunk and encode pair corpora and datasets into training examples.

``input_path`` is a folder of typed tables, or corpus files and folders. ``vocabulary`` is a file with one token per
line and defaults to the input folder's ``tokens`` rule list. ``subwords`` switches from word-level to WordPiece
tokenization.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.codes import label_indices, multi_hot_encode
from chartloom.functions.draws import TRAINING_SEED
from chartloom.functions.tokens import count_tokens
from chartloom.models.config import TaskConfig
from chartloom.operators import chunks, examples
from chartloom.operators.chunks import (
    MAX_CHUNK_SIZE,
    MIN_CHUNK_SIZE,
    RECORD_KEY,
    ChunkSizes,
)
from chartloom.operators.encoding import INPUT_VECTOR_COLUMNS, Encoding
from chartloom.operators.examples import EXAMPLE_KEY, MATCH, PARTNER_KEY
from chartloom.operators.relational import literal_table, union_sources
from chartloom.operators.tokenization import UNKNOWN_TOKEN, Tokenizer
from chartloom.plans.tasks import MORTALITY
from chartloom.runtime.execution import run_concurrently, repartition_for_parallelism
from chartloom.runtime.files import Paths
from chartloom.runtime.workspace import output_folder, stage
from chartloom.sources.encoded import load_encoded, save_encoded
from chartloom.sources.hospital import Hospital
from chartloom.sources.pair_corpus import (
    MIN_RECORDS,
    filter_complete_records,
    incomplete_records,
    open_corpus,
)
from chartloom.sources.reports import write_report
from chartloom.sources.rules import read_token_ids
from chartloom.sources.tables import has_table


def load_tokenizer(
    spark: SparkSession, input_path: Paths, vocabulary: str | None, **options: bool
) -> Tokenizer:
    """Build a tokenizer from a vocabulary file, or from the input folder's token list if none is given."""
    token_ids = read_token_ids(spark, input_path, vocabulary)
    return Tokenizer(
        token_ids,
        unknown_id=token_ids.get(UNKNOWN_TOKEN, Tokenizer.unknown_id),
        **options,
    )


def tokenize_words(
    spark: SparkSession, input_path: Paths, *, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize both sides of each record into lowercase words with IDs, offsets and word-start flags."""
    return _tokenize(spark, input_path, load_tokenizer(spark, input_path, vocabulary))


def tokenize_subwords(
    spark: SparkSession, input_path: Paths, *, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize both sides of each record into WordPiece subwords with IDs, offsets and word-start flags."""
    return _tokenize(
        spark, input_path, load_tokenizer(spark, input_path, vocabulary, subwords=True)
    )


def chunk_pair_sides(
    spark: SparkSession,
    input_path: Paths,
    *,
    vocabulary: str | None = None,
    subwords: bool = False,
    min_chunk_size: int = MIN_CHUNK_SIZE,
    max_chunk_size: int = MAX_CHUNK_SIZE,
    max_discharge_chunk_size: int | None = None,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Split both sides of each record into evenly sized chunks, sampling a maximum chunk size per side."""
    tokenizer = load_tokenizer(spark, input_path, vocabulary, subwords=subwords)
    sizes = ChunkSizes(min_chunk_size, max_chunk_size, max_discharge_chunk_size, seed)
    return chunks.describe_chunks(
        open_corpus(spark, input_path).records(), tokenizer, sizes
    )


def encode_text_pairs(
    spark: SparkSession,
    input_path: Paths,
    *,
    vocabulary: str | None = None,
    subwords: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Encode each record's admission and discharge texts as one fixed-length matching pair, without chunking."""
    tokenizer = load_tokenizer(spark, input_path, vocabulary, subwords=subwords)
    encoding = encoding.for_vocabulary(tokenizer.token_ids)
    records = open_corpus(spark, input_path).records()
    ids_df = records.withColumns(
        {
            "first": tokenizer.ids("text_admission"),
            "second": tokenizer.ids("text_discharge"),
        }
    )
    encoded = encoding.pad(encoding.join(ids_df, "first", "second"))
    return encoded.select(
        *RECORD_KEY,
        "split",
        *INPUT_VECTOR_COLUMNS,
        F.lit(MATCH).alias("label"),
        "n_dropped",
    )


def pair_training_examples(
    spark: SparkSession,
    input_path: Paths,
    output_dir: str | None = None,
    *,
    vocabulary: str | None = None,
    subwords: bool = False,
    min_chunk_size: int = MIN_CHUNK_SIZE,
    max_chunk_size: int = MAX_CHUNK_SIZE,
    max_discharge_chunk_size: int | None = None,
    encoding: Encoding = Encoding(),
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Encode a match (label 0) and a mismatch (label 1) for each admission chunk in a corpus.

    The examples are saved under ``pair_examples/`` for ``load_encoded``, with reports of incomplete records and of
    splits that are too small for negative sampling.
    """
    folder = output_folder(spark, output_dir, "pair_examples")
    tokenizer = load_tokenizer(spark, input_path, vocabulary, subwords=subwords)
    sizes = ChunkSizes(min_chunk_size, max_chunk_size, max_discharge_chunk_size, seed)
    encoding = encoding.for_vocabulary(tokenizer.token_ids)
    records = stage(
        chunks.with_chunks(
            open_corpus(spark, input_path).all_records(), tokenizer.ids, sizes
        ),
        "chunks",
    )
    complete_records = filter_complete_records(records)
    pairs = examples.chunk_examples(complete_records, seed)
    pairs = pairs.select(
        *EXAMPLE_KEY,
        "split",
        "example_no",
        *PARTNER_KEY,
        "discharge_chunk",
        "text_a",
        "text_b",
    )
    split_sizes = records.groupBy("split").agg(
        F.count_if("complete").alias("n_records")
    )
    run_concurrently(
        spark,
        partial(
            save_encoded,
            encoding.join(pairs, "text_a", "text_b").drop("n_dropped"),
            folder,
            encoding,
        ),
        partial(
            write_report, incomplete_records(records), folder, "incomplete_records"
        ),
        partial(
            write_report,
            split_sizes.filter(F.col("n_records") < MIN_RECORDS),
            folder,
            "splits_without_mismatches",
        ),
    )
    return load_encoded(spark, folder)


def all_chunk_pairs(
    spark: SparkSession,
    input_path: Paths,
    *,
    chunk_size: int = MAX_CHUNK_SIZE,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Pair every admission chunk with every discharge chunk of its record, and sample a negative for each pair."""
    records = open_corpus(spark, input_path).records()
    chunked = stage(
        chunks.with_text_chunks(records, ChunkSizes.fixed(chunk_size)), "chunks"
    )
    return examples.every_chunk_pair(chunked, seed)


def sample_examples(
    spark: SparkSession,
    input_path: Paths,
    *,
    n_draws: int = 30,
    chunk_size: int = MAX_CHUNK_SIZE,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Sample plain-text training examples for manual review. Only the sampled records are chunked."""
    records = open_corpus(spark, input_path).records()
    sizes = ChunkSizes.fixed(chunk_size)
    sample = examples.plan_sample(
        stage(chunks.chunk_counts(records, sizes), "counts"), n_draws, seed
    )
    plan_rows = sample.collect()
    plan = literal_table(spark, plan_rows, sample.schema.simpleString())
    file_filter = F.col("file_name").isin(
        *{name for row in plan_rows for name in (row.file_name, row.partner_file)}
    )
    keys_df = plan.select(*RECORD_KEY).union(plan.select(*PARTNER_KEY))
    chunked = chunks.with_text_chunks(
        records.filter(file_filter).join(keys_df, list(RECORD_KEY), "left_semi"), sizes
    )
    return examples.attach_chunks(plan, chunked).select(
        "draw_no", *EXAMPLE_KEY, *PARTNER_KEY, "discharge_chunk", "text_a", "text_b"
    )


def encode_admission_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary: str | None = None,
    subwords: bool = False,
    lower_case: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Encode the mortality dataset as classifier input, saved under ``mortality_encoded/`` for ``load_encoded``."""
    folder = output_folder(spark, output_dir, "mortality_encoded")
    tokenizer = load_tokenizer(
        spark, input_dir, vocabulary, subwords=subwords, lower_case=lower_case
    )
    encoding = encoding.for_vocabulary(tokenizer.token_ids)
    save_encoded(
        mortality_input_ids(Hospital(spark, input_dir), tokenizer, encoding),
        folder,
        encoding,
    )
    return load_encoded(spark, folder)


def encode_task(
    spark: SparkSession,
    config: TaskConfig | str,
    output_dir: str | None = None,
    *,
    vocabulary: str,
    lower_case: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Encode a configured task's files with WordPiece and save them under ``<name>_encoded/`` for ``load_encoded``.

    ``label_ids`` holds the index of the row's label in the label list, or a multi-hot vector for a multi-label task.
    ``vocabulary`` may also be a folder containing the ``tokens`` rule list.
    """
    config = TaskConfig.resolve(spark, config)
    is_folder = has_table(spark, vocabulary, "rule_lists")
    options = {"subwords": True, "lower_case": lower_case}
    tokenizer = load_tokenizer(
        spark, vocabulary, None if is_folder else vocabulary, **options
    )
    encoding = encoding.for_vocabulary(tokenizer.token_ids)
    labels = config.label_list(spark)
    df = repartition_for_parallelism(config.dataset(spark)).withColumn(
        "ids", tokenizer.ids("text")
    )
    if config.multilabel:
        df = df.withColumn(
            "label_ids",
            multi_hot_encode(label_indices(F.col("labels"), labels), len(labels)),
        )
    df = df.select(
        "split", "id", "row_name", F.size("ids").alias("n_tokens"), "label_ids", "ids"
    )
    folder = output_folder(spark, output_dir, f"{config.name}_encoded")
    save_encoded(encoding.join(df, "ids").drop("n_dropped"), folder, encoding)
    return load_encoded(spark, folder)


def mortality_input_ids(
    hospital: Hospital, tokenizer: Tokenizer, encoding: Encoding
) -> DataFrame:
    """Return the mortality dataset with unpadded ``input_ids`` and ``n_tokens``, the token count before truncation."""
    label = F.col(MORTALITY.label_column).alias("label")
    ids_df = MORTALITY.dataset(hospital).rows.select(
        "id", "split", label, tokenizer.ids("text").alias("ids")
    )
    return encoding.join(ids_df.withColumn("n_tokens", F.size("ids")), "ids").drop(
        "n_dropped"
    )


def sequence_length_stats(
    spark: SparkSession,
    input_dir: str,
    *,
    vocabulary: str | None = None,
    subwords: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Report sequence lengths of pairs and admission notes, and the fraction at the limit, without encoding them."""

    def sequence_length(*text_cols: str, lower_case: bool) -> Column:
        if not subwords:
            return encoding.unpadded_length(*map(count_tokens, text_cols))
        tokenizer = load_tokenizer(
            spark, input_dir, vocabulary, subwords=True, lower_case=lower_case
        )
        return encoding.unpadded_length(
            *[F.size(tokenizer.ids(text_col)) for text_col in text_cols]
        )

    pair_length = sequence_length("text_admission", "text_discharge", lower_case=True)
    note_length = sequence_length("text", lower_case=False)
    lengths_by_dataset = {
        "pairs": open_corpus(spark, input_dir)
        .records()
        .select("split", pair_length.alias("length")),
        "mortality": MORTALITY.dataset(Hospital(spark, input_dir)).rows.select(
            "split", note_length.alias("length")
        ),
    }
    return encoding.length_statistics(
        union_sources(lengths_by_dataset, "dataset"), ["dataset", "split"]
    )


def _tokenize(
    spark: SparkSession, input_path: Paths, tokenizer: Tokenizer
) -> DataFrame:
    sides = chunks.unpivot_sides(open_corpus(spark, input_path).records())
    return sides.withColumn("tokenized", tokenizer.tokenize("text")).select(
        *RECORD_KEY, "side", "tokenized.*"
    )
