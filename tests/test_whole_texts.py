"""Tests that chunking raw text matches chunking Spark-tokenized text, using random inputs."""

import random
import string

import pytest
from pyspark.sql import functions as F

from chartloom.functions.text import WHITESPACE
from chartloom.functions.tokens import (
    split_balanced_chunks,
    original_text,
    tokens_with_whitespace,
)
from chartloom.operators.chunks import ChunkSizes, with_text_chunks
from tests.support import plan_text


def edge_case_texts(spark):
    rng = random.Random(0)
    alphabet = (
        "abAB" * 20
        + " " * 20
        + WHITESPACE
        + string.punctuation
        + "é“、😀\u200b\u180e\0"
    )
    texts = [
        None,
        "",
        " \n",
        *("".join(rng.choices(alphabet, k=length)) for length in range(300)),
    ]
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.mark.parametrize("size", [1, 7, 50])
def test_text_chunks_match_reference_without_materializing_tokens(spark, size):
    records_df = edge_case_texts(spark).withColumns(
        {"text_admission": F.col("text"), "text_discharge": F.lit("")}
    )
    chunked_df = with_text_chunks(records_df, ChunkSizes.fixed(size))
    expected_col = F.transform(
        split_balanced_chunks(tokens_with_whitespace("text"), F.lit(size)),
        original_text,
    )
    assert all(
        actual == expected
        for actual, expected in chunked_df.select("admission", expected_col).collect()
    )
    assert "regexp_extract_all" not in plan_text(chunked_df)
