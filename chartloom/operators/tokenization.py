"""Compute token ids, offsets and word pieces from a model's vocabulary.

The vocabulary lookup runs in Python because map lookups in Spark expressions are linear scans. Each distinct word in
an Arrow batch is looked up once, and the result is built with vectorised operations. When only ids are needed, whole
texts are passed to the UDF, which is far cheaper than passing one string per word.
"""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.tokens import tokens_with_whitespace

UNKNOWN_TOKEN = "[UNK]"
CONTINUATION_PREFIX = "##"
MAX_SPLIT_LENGTH = 100

# Matches the same tokens as ``word_tokens``.
_WORD = re.compile(rf"[^\s{re.escape(string.punctuation)}]+|\S")

_TOKENIZED_TYPE = "struct<tokens: array<string>, token_ids: array<int>, offsets: array<int>, start_of_word: array<boolean>>"


@dataclass(frozen=True)
class Tokenizer:
    """Maps words to vocabulary ids. With ``subwords``, words are first split by greedy longest match (WordPiece)."""

    token_ids: Mapping[str, int]
    lower_case: bool = True
    subwords: bool = False
    unknown_id: int = 3

    def ids(self, text: Column | str) -> Column:
        """Return the vocabulary id of each token."""

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encode_word = cache(lambda word: [piece["id"] for piece in self.cut(word)])
            chunks = pc.ascii_split_whitespace(texts)
            dict_encoded = chunks.flatten().cast(pa.binary()).dictionary_encode()
            word_lists = (
                _WORD.findall(chunk.decode(errors="replace"))
                for chunk in dict_encoded.dictionary.to_pylist()
            )
            ids = pa.array(
                [
                    [id_ for word in words for id_ in encode_word(word)]
                    for words in word_lists
                ],
                pa.list_(pa.int32()),
            )
            chunk_token_ids = ids.take(dict_encoded.indices)
            return pa.ListArray.from_arrays(
                chunk_token_ids.offsets.take(chunks.offsets), chunk_token_ids.flatten()
            )

        return token_ids(F.coalesce(text, F.lit("")))

    def surfaces(self, text: Column | str) -> Column:
        """Return each token's surface form: its original text, including leading whitespace."""
        if not self.subwords:
            return tokens_with_whitespace(text)

        @F.arrow_udf("array<string>")
        def piece_surfaces(words: pa.Array) -> pa.Array:
            return _TokenBatch(self, words).per_text("surface")

        return piece_surfaces(tokens_with_whitespace(text))

    def tokenize(self, text: Column | str) -> Column:
        """Return a struct of four parallel arrays: ``tokens``, ``token_ids``, ``offsets`` and ``start_of_word``."""

        @F.arrow_udf(_TOKENIZED_TYPE)
        def tokenize(words: pa.Array) -> pa.Array:
            return _TokenBatch(self, words).described()

        return tokenize(tokens_with_whitespace(text))

    def cut(self, raw_word: str) -> list[dict]:
        """Split one word into tokens, each with its id, start offset in ``raw_word`` and surface form."""
        word = raw_word.lstrip()
        word_offset = len(raw_word) - len(word)
        token = word.lower() if self.lower_case else word
        pieces = self._longest_pieces(token) if self.subwords else [(token, 0)]
        if not pieces:
            return [
                {
                    "token": UNKNOWN_TOKEN,
                    "id": self.unknown_id,
                    "start": word_offset,
                    "surface": raw_word,
                }
            ]
        boundaries = [
            0,
            *[word_offset + start for _, start in pieces[1:]],
            len(raw_word),
        ]
        return [
            {
                "token": piece,
                "id": self.token_ids.get(piece, self.unknown_id),
                "start": word_offset + start,
                "surface": raw_word[boundaries[i] : boundaries[i + 1]],
            }
            for i, (piece, start) in enumerate(pieces)
        ]

    def _longest_pieces(self, token: str) -> list[tuple[str, int]]:
        """Return (piece, start offset) pairs, or an empty list if the token is too long or cannot be fully matched."""
        if len(token) > MAX_SPLIT_LENGTH:
            return []
        pieces, start = [], 0
        while start < len(token):
            prefix = CONTINUATION_PREFIX if start else ""
            end = next(
                (
                    e
                    for e in range(len(token), start, -1)
                    if prefix + token[start:e] in self.token_ids
                ),
                None,
            )
            if end is None:
                return []
            pieces.append((prefix + token[start:end], start))
            start = end
        return pieces


class _TokenBatch:
    """The tokens of a batch of texts, stored as one flat array with offsets for the word and text boundaries."""

    def __init__(self, tokenizer: Tokenizer, texts: pa.ListArray):
        self._words = texts.flatten()
        dict_encoded = self._words.dictionary_encode()
        piece_type = pa.struct(
            {
                "token": pa.string(),
                "id": pa.int32(),
                "start": pa.int32(),
                "surface": pa.string(),
            }
        )
        pieces = pa.array(
            [tokenizer.cut(word) for word in dict_encoded.dictionary.to_pylist()],
            pa.list_(piece_type),
        )
        pieces_by_word = pieces.take(dict_encoded.indices)
        self._pieces = pieces_by_word.flatten()
        self._first_piece_of_word = pieces_by_word.offsets.to_numpy()
        self._first_word_of_text = texts.offsets.to_numpy() - texts.offsets[0].as_py()

    def per_text(self, field: str) -> pa.ListArray:
        return self._grouped(self._pieces.field(field))

    def described(self) -> pa.StructArray:
        pieces_per_word = np.diff(self._first_piece_of_word)
        words_per_text = np.diff(self._first_word_of_text)
        word_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(self._words).to_numpy())]
        )
        text_starts = np.repeat(
            word_starts[self._first_word_of_text[:-1]], words_per_text
        )
        start_in_word = self._pieces.field("start").to_numpy()
        offsets = (
            np.repeat(word_starts[:-1] - text_starts, pieces_per_word) + start_in_word
        )

        start_of_word = np.zeros(len(offsets), dtype=bool)
        first_piece_idx = self._first_piece_of_word[:-1]
        start_of_word[first_piece_idx] = (start_in_word[first_piece_idx] > 0) | (
            offsets[first_piece_idx] == 0
        )
        columns = {
            "tokens": self.per_text("token"),
            "token_ids": self.per_text("id"),
            "offsets": self._grouped(pa.array(offsets, pa.int32())),
            "start_of_word": self._grouped(pa.array(start_of_word)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _grouped(self, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self._first_piece_of_word[self._first_word_of_text], values
        )
