"""Split text into word tokens and token sequences into balanced chunks."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import slice_by_index, indices, let
from chartloom.functions.text import SPACE, WHITESPACE, strip

# Matches consecutive characters other than ASCII punctuation and whitespace, or a single punctuation character.
_TOKEN = rf"[^\p{{Punct}}{SPACE}]+|\p{{Punct}}"
_BLANK, _IN_WORD, _PUNCTUATION = range(3)


def word_tokens(text: Column | str) -> Column:
    """Split text into word and punctuation tokens, in order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def tokens_with_whitespace(text: Column | str) -> Column:
    """Return tokens with their leading whitespace, so concatenating consecutive tokens restores the original span."""
    return F.regexp_extract_all(text, F.lit(rf"\G[{SPACE}]*+(?:{_TOKEN})"), 0)


def count_tokens(text: Column | str) -> Column:
    """Count the tokens in a text."""
    return F.regexp_count(text, F.lit(_TOKEN))


def count_chunks(n_tokens: Column, size: Column) -> Column:
    """Return the minimum number of chunks needed for ``n_tokens``, with at most ``size`` tokens per chunk."""
    return F.ceil(n_tokens / size).cast("int")


def split_balanced_chunks(items: Column, size: Column) -> Column:
    """Split an array evenly into the fewest chunks of at most ``size`` elements. Earlier chunks get the remainder."""

    def split(array: Column, n_chunks: Column) -> Column:
        def get_offset(i: Column) -> Column:
            return i * (F.size(array) / n_chunks).cast("int") + F.least(
                i, F.size(array) % n_chunks
            )

        return F.transform(
            indices(n_chunks),
            lambda i: slice_by_index(array, get_offset(i), get_offset(i + 1)),
        )

    return let(
        items,
        lambda array: let(
            count_chunks(F.size(array), size), lambda n_chunks: split(array, n_chunks)
        ),
    )


def original_text(spaced: Column) -> Column:
    """Reconstruct the text spanned by a slice of ``tokens_with_whitespace``, without surrounding whitespace."""
    return strip(F.array_join(spaced, ""))


def split_balanced_text_chunks(text: Column, size: Column) -> Column:
    """Split text into balanced chunks of at most ``size`` tokens, without allocating a string per token.

    Equivalent to applying ``split_balanced_chunks`` to the tokens and ``original_text`` to each chunk.
    """

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        # The last entry in the lookup table covers all higher code points.
        char_type_lookup = np.full(ord(max(WHITESPACE)) + 2, _IN_WORD, np.uint8)
        (
            char_type_lookup[list(map(ord, WHITESPACE))],
            char_type_lookup[list(map(ord, string.punctuation))],
        ) = (_BLANK, _PUNCTUATION)
        rows = zip(texts.to_pylist(), sizes.to_pylist())
        chunks = [
            _chunk_text(data.decode(errors="replace"), max_tokens, char_type_lookup)
            for data, max_tokens in rows
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    return chunk_texts(F.coalesce(text, F.lit("")).cast("binary"), size)


def _chunk_text(text: str, size: int, char_type_lookup: np.ndarray) -> list[str]:
    char_types = char_type_lookup.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    token_starts = np.flatnonzero(char_types[1:] > (char_types[:-1] == _IN_WORD))
    n_chunks = -(-len(token_starts) // size)
    base_size, remainder = divmod(len(token_starts), max(1, n_chunks))
    chunk_starts = token_starts[
        [i * base_size + min(i, remainder) for i in range(n_chunks)]
    ].tolist()
    return [
        text[start:end].rstrip() for start, end in pairwise([*chunk_starts, len(text)])
    ]
