"""Tests that token IDs computed from raw text match a vocabulary lookup of Spark-tokenized words."""

import pytest

from chartloom.functions.tokens import word_tokens
from chartloom.operators.tokenization import Tokenizer
from tests.support import plan_text
from tests.test_whole_texts import edge_case_texts


@pytest.mark.parametrize("subwords", [False, True])
def test_token_ids_match_reference_without_materializing_words(spark, subwords):
    vocabulary = ["a", "b", "A", "ab", "##a", "##b", "##B", "##é", ",", "]", "\\", "😀"]
    tokenizer = Tokenizer(
        {token: 4 + i for i, token in enumerate(vocabulary)}, not subwords, subwords
    )
    tokenized_df = edge_case_texts(spark).withColumn("ids", tokenizer.ids("text"))
    for ids, words in tokenized_df.select("ids", word_tokens("text")).collect():
        assert ids == [
            token["id"] for word in words or [] for token in tokenizer.cut(word)
        ]
    assert "regexp_extract_all" not in plan_text(tokenized_df)
