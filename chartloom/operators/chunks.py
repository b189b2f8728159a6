"""Chunking for the admission and discharge sides of corpus records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.draws import TRAINING_SEED, seeded_randint
from chartloom.functions.tokens import (
    count_chunks,
    count_tokens,
    split_balanced_text_chunks,
    split_balanced_chunks,
    original_text,
    tokens_with_whitespace,
)
from chartloom.operators.routing import DISCHARGE, SIDES
from chartloom.operators.tokenization import Tokenizer

RECORD_KEY = ("file_name", "record_no")
MIN_CHUNK_SIZE, MAX_CHUNK_SIZE = 30, 50


@dataclass(frozen=True)
class ChunkSizes:
    """Inclusive bounds for the chunk size limit, which is sampled once per side of each record.

    ``largest_discharge`` overrides the upper bound for the discharge side.
    """

    smallest: int = MIN_CHUNK_SIZE
    largest: int = MAX_CHUNK_SIZE
    largest_discharge: int | None = None
    seed: int = TRAINING_SEED

    def __post_init__(self):
        if (
            not 0
            < self.smallest
            <= min(self.largest, self.largest_discharge or self.largest)
        ):
            raise ValueError(
                "Chunk sizes must be positive, and the smallest at most the largest"
            )

    @classmethod
    def fixed(cls, size: int = MAX_CHUNK_SIZE) -> "ChunkSizes":
        """Create bounds that give every side the same size limit."""
        return cls(size, size)

    def limit(self, side: Column) -> Column:
        """Return the chunk size limit for one side of the current record."""
        if self.smallest == self.largest and self.largest_discharge is None:
            return F.lit(self.largest)
        max_size = F.when(
            side == DISCHARGE, self.largest_discharge or self.largest
        ).otherwise(self.largest)
        random_offset = seeded_randint(
            max_size - self.smallest + 1, self.seed, "chunk_size", *RECORD_KEY, side
        )
        return (self.smallest + random_offset).cast("int")


def unpivot_sides(df: DataFrame) -> DataFrame:
    """Unpivot each record into two rows with ``side`` and ``text`` columns."""
    side_structs = [
        F.struct(F.lit(side).alias("side"), F.col(f"text_{side}").alias("text"))
        for side in SIDES
    ]
    return df.select("*", F.inline(F.array(*side_structs))).drop(
        *[f"text_{side}" for side in SIDES]
    )


def describe_chunks(
    df: DataFrame, tokenizer: Tokenizer, sizes: ChunkSizes
) -> DataFrame:
    """Return one row per record and side, with its size limit and the lengths, token ids and texts of its chunks."""
    size = F.col("chunk_size")
    sides_df = unpivot_sides(df).withColumns(
        {"ids": tokenizer.ids("text"), "chunk_size": sizes.limit(F.col("side"))}
    )
    return sides_df.withColumn(
        "chunk_ids", split_balanced_chunks(F.col("ids"), size)
    ).select(
        *RECORD_KEY,
        "side",
        F.size("ids").alias("n_tokens"),
        size,
        F.transform("chunk_ids", lambda chunk: F.size(chunk)).alias("chunk_lengths"),
        "chunk_ids",
        F.transform(
            split_balanced_chunks(tokenizer.surfaces("text"), size), original_text
        ).alias("chunk_texts"),
    )


def explode_chunks(df: DataFrame, sizes: ChunkSizes) -> DataFrame:
    """Return one row per chunk of word tokens, with its original text."""
    chunks = split_balanced_chunks(
        tokens_with_whitespace("text"), sizes.limit(F.col("side"))
    )
    chunks_df = unpivot_sides(df).select(
        *RECORD_KEY, "side", F.posexplode(chunks).alias("chunk_no", "chunk"), "split"
    )
    return chunks_df.withColumns(
        {"n_tokens": F.size("chunk"), "chunk_text": original_text(F.col("chunk"))}
    ).drop("chunk")


def with_chunks(
    df: DataFrame, tokenize: Callable[[Column], Column], sizes: ChunkSizes
) -> DataFrame:
    """Replace each text with chunks of its ``tokenize`` output, such as token ids, and add the chunk counts."""
    return _with_chunk_arrays(
        df, lambda text, side: split_balanced_chunks(tokenize(text), sizes.limit(side))
    )


def with_text_chunks(df: DataFrame, sizes: ChunkSizes) -> DataFrame:
    """Chunk each text like ``with_chunks``, but represent each chunk as its original text."""
    return _with_chunk_arrays(
        df, lambda text, side: split_balanced_text_chunks(text, sizes.limit(side))
    )


def chunk_counts(df: DataFrame, sizes: ChunkSizes) -> DataFrame:
    """Compute the word chunk counts ``n_admission`` and ``n_discharge`` without materializing the chunks."""
    counts = [
        count_chunks(count_tokens(f"text_{side}"), sizes.limit(F.lit(side))).alias(
            f"n_{side}"
        )
        for side in SIDES
    ]
    return df.select(*RECORD_KEY, "split", *counts)


def _with_chunk_arrays(
    df: DataFrame, chunk_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    chunks_df = df.withColumns(
        {side: chunk_fn(F.col(f"text_{side}"), F.lit(side)) for side in SIDES}
    )
    return chunks_df.withColumns({f"n_{side}": F.size(side) for side in SIDES}).drop(
        *[f"text_{side}" for side in SIDES]
    )
