"""Encode full texts into token ids and sentence boundaries using a ``tokenizers`` vocabulary file."""

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartloom.runtime import files

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_SENTENCE_END = r"""[.!?。！？]["')\]”’]*"""
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_LATIN_LETTERS = string.ascii_letters + _ACCENTED_LETTERS
_LETTER_RUN = f"^[{_LATIN_LETTERS}]+$"
_TEXT_BYTES_PER_LOOKUP = 12 * 2**20
_TEXT_BYTES_AT_ONCE = 2**19
_WORD_BATCH_SIZE = 500
_MARKER = "~"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_BYTES = 64 * 2**20

# Lookup tables for classifying UTF-8 bytes. A non-ASCII Latin letter is a lead byte plus a continuation byte.
_LATIN_LEAD_BYTE = 0xC3
_IS_SPACE, _IS_STOP, _IS_ASCII_LETTER, _IS_LATIN_TRAIL = (
    np.isin(np.arange(256), [character.encode()[-1] for character in characters])
    for characters in (
        string.whitespace,
        ".,!?;:",
        string.ascii_letters,
        _ACCENTED_LETTERS,
    )
)


@dataclass
class Encoder:
    """Text encoder built from a tokenizer's JSON ``definition``.

    Set ``by_word`` only if the tokenizer discards whitespace and never merges a word with the next word or trailing
    punctuation. Each distinct word is then encoded once and stored in a size-bounded cache, which produces the same
    ids several times faster.

    With ``keep_warm``, a worker keeps the tokenizer and cache in memory between tasks, even while idle.
    """

    definition: str
    by_word: bool = False
    keep_warm: bool = True

    @classmethod
    def load(cls, spark: SparkSession, path: str, by_word: bool = False) -> "Encoder":
        """Load a vocabulary file on the driver. Executors do not need a copy of the file."""
        return cls(files.read_bytes(spark, path).decode(), by_word)

    @classmethod
    def default(cls, spark: SparkSession, directory: str | None = None) -> "Encoder":
        """Load the default subword vocabulary from ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
        directory = directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls.load(spark, files.join(directory, DEFAULT_VOCABULARY), by_word=True)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and sentence-end token offsets. A newline also ends a sentence."""
        if not self.by_word:
            yield from (self._encode_whole(text.as_py()) for text in texts)
            return
        for batch in _batch_by_bytes(texts, _TEXT_BYTES_PER_LOOKUP):
            yield from self._encode_words(batch)
        pa.default_memory_pool().release_unused()

    def end_task(self) -> None:
        """Drop the tokenizer and cache and release unused memory to the OS, unless ``keep_warm`` is set."""
        if not self.keep_warm:
            for name in ("_words", "_tokenizer"):
                vars(self).pop(name, None)
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordCache":
        return _WordCache(self._tokenizer)

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        boundaries = re.finditer(rf"{_SENTENCE_END}(?!\S)|\n", text)
        ends = np.unique(np.searchsorted(starts, [match.end() for match in boundaries]))
        return np.array(encoding.ids, np.uint32), ends[ends > 0]

    def _encode_words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_batches, offset_batches = zip(
            *map(_split_words, _batch_by_bytes(texts, _TEXT_BYTES_AT_ONCE))
        )
        words = pa.chunked_array(word_batches).dictionary_encode()
        distinct = words.chunk(0).dictionary if len(words) else word_batches[0]
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        ).to_numpy()
        ids_by_word = self._words.ids_of(pc.ascii_ltrim_whitespace(distinct))
        starts_line = np.asarray(pc.match_substring(distinct, "\n"))
        ends_sentence = np.asarray(
            pc.match_substring_regex(distinct, f"{_SENTENCE_END}$")
        )

        for batch_indices, text_offsets in zip(
            np.split(word_indices, np.cumsum(list(map(len, word_batches)))),
            offset_batches,
        ):
            encoded = ids_by_word.take(batch_indices)
            ids = encoded.values.to_numpy()
            word_ends = encoded.offsets.to_numpy()
            is_end = np.append(starts_line[batch_indices], False) | np.append(
                False, ends_sentence[batch_indices]
            )
            text_ends = word_ends[text_offsets]
            sentence_ends = pc.unique(word_ends[is_end]).to_numpy()
            bounds = zip(
                text_ends.tolist(),
                sentence_ends.searchsorted(text_ends, "right").tolist(),
            )
            for (start, first), (end, last) in pairwise(bounds):
                yield ids[start:end], sentence_ends[first:last] - start


def _batch_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    batch_ids = pc.binary_length(texts).to_numpy().cumsum() // n_bytes
    return map(
        texts.slice, *np.unique(batch_ids, return_index=True, return_counts=True)[1:]
    )


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return (
        word_list[start : start + _WORD_BATCH_SIZE]
        for start in range(0, len(word_list), _WORD_BATCH_SIZE)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's word offset followed by the total word count.

    Punctuation after a Latin letter starts a new word.
    """
    contiguous = pa.concat_arrays([texts])
    text_starts = np.append(0, pc.binary_length(contiguous).to_numpy().cumsum())
    data = np.frombuffer(contiguous.buffers()[2], np.uint8, text_starts[-1])
    # Only bytes below ASCII "A" can mark a word boundary, so skip the rest.
    positions = np.flatnonzero(data[1:] < ord("A")) + 1
    current = data[positions]
    previous = data[positions - 1]
    lead = data[positions - 2]
    after_letter = _IS_ASCII_LETTER[previous] | (
        _IS_LATIN_TRAIL[previous] & (lead == _LATIN_LEAD_BYTE)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[positions] = (_IS_SPACE[current] & ~_IS_SPACE[previous]) | (
        _IS_STOP[current] & after_letter
    )
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), contiguous.buffers()[2]
    )
    return words, starts.searchsorted(text_starts)


class _LetterRunEncoder:
    """Fast path for words made of Latin letters. Skips normalization and pre-tokenization, which dominate runtime.

    ``applies`` is true if those steps never split such a word and only map it character by character.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            if tokenizer.pre_tokenizer is None:
                return text
            return " ".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        self._tokenize = tokenizer.model.tokenize
        self._spellings = [
            preprocess(chr(code)) if chr(code) in _LATIN_LETTERS else " "
            for code in range(0x100)
        ]
        normalized = _LATIN_LETTERS.translate(self._spellings)
        has_added_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.applies = (
            normalized == preprocess(_LATIN_LETTERS)
            and " " not in normalized
            and not has_added_words
        )

    def folded(self, words: pa.Array) -> pa.Array:
        """Lowercase words where doing so does not change their token ids."""
        if (
            self.applies
            and string.ascii_uppercase.translate(self._spellings)
            == string.ascii_lowercase
        ):
            return pc.if_else(
                pc.match_substring_regex(words, _LETTER_RUN),
                pc.ascii_lower(words),
                words,
            )
        return words

    def encode(self, words: list[str]) -> pa.Array:
        """Return the token ids of each word. Words must contain only Latin letters."""
        normalized = " ".join(words).translate(self._spellings).split(" ")
        return pa.array(
            [[token.id for token in self._tokenize(word)] for word in normalized],
            _ID_LIST_TYPE,
        )


class _WordCache:
    """Arrow-backed FIFO cache of token ids by word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._letter_runs = _LetterRunEncoder(tokenizer)
        self._known = pa.schema(
            {"word": pa.string(), "ids": _ID_LIST_TYPE}
        ).empty_table()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and storing any cache misses."""
        dict_encoded = self._letter_runs.folded(words).dictionary_encode()
        distinct = dict_encoded.dictionary
        positions = pc.index_in(self._known["word"], distinct)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct)) == 0)
        use_fast_path = (
            np.asarray(pc.match_substring_regex(distinct.take(misses), _LETTER_RUN))
            & self._letter_runs.applies
        )
        fast_indices = misses[use_fast_path]
        slow_indices = misses[~use_fast_path]
        new_ids = [pa.array([], _ID_LIST_TYPE)]
        new_ids += map(
            self._letter_runs.encode, _batch_words(distinct.take(fast_indices))
        )
        new_ids += map(self._encode_together, _batch_words(distinct.take(slow_indices)))
        new_entries = pa.table(
            {
                "word": distinct.take(np.append(fast_indices, slow_indices)),
                "ids": pa.concat_arrays(new_ids),
            }
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, *new_ids]
        )
        row_indices = np.empty(len(distinct), np.int64)
        row_indices[np.concatenate([hits, fast_indices, slow_indices])] = np.arange(
            len(distinct)
        )
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > _CACHE_BYTES:
            self._known = pa.Table.from_batches(
                self._known.to_batches()[1:], new_entries.schema
            )
        return ids.take(row_indices[dict_encoded.indices.to_numpy()])

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one marker-delimited string for speed, or individually if any word contains the marker."""
        marker_ids, joined_ids = self._encode(
            [_MARKER, f" {_MARKER} ".join([*words, ""])]
        )
        ids = np.array(joined_ids, np.uint32)
        ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(ends) != len(words):
            return pa.array(self._encode(words), _ID_LIST_TYPE)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
