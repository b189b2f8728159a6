"""Align the output of two tokenizers into groups of tokens that cover the same byte span of a text."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm.spilled_runs import ID_BITS, encode_pair_keys
from chartloom.runtime import files

DEFAULT_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
_TEXT_BYTES_AT_ONCE = 2 * 2**20
_WORD_BATCH_BYTES = 2**17
_WORDS_PER_LINE = 100
_CACHE_BYTES = 64 * 2**20
_ID_LIST_TYPE = pa.list_(pa.int32())

# A byte-level vocabulary maps these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass
class ByteLevelVocabulary:
    """A byte-level tokenizer from the ``tokenizers`` library, built from its JSON ``definition``."""

    definition: bytes

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by token id."""
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.binary(),
        )

    def encode(self, spaced: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts as token ids. Special token strings are treated as plain text."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                spaced, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


@dataclass
class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to every text."""

    definition: bytes

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token, indexed by token id."""

        def decode_piece(piece: str) -> bytes:
            is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(decode_piece, map(self._model.id_to_piece, range(len(self._model)))),
            pa.binary(),
        )

    def encode(self, spaced: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts as token ids."""
        return self._model.encode([text[1:] for text in spaced], num_threads=1)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)


Vocabulary = ByteLevelVocabulary | SentencePieceVocabulary


@dataclass
class TokenizerPair:
    """The two vocabularies to align, ``a`` and ``b``.

    Set ``by_word`` only if neither tokenizer uses context across the boundary between a word and the following space.
    Each distinct word is then aligned once and stored in a bounded cache, giving the same groups several times faster.
    """

    a: Vocabulary
    b: Vocabulary
    by_word: bool = False
    _known: list[pa.RecordBatch] = field(default_factory=list, init=False, repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, path_a: str, path_b: str, by_word: bool = False
    ) -> "TokenizerPair":
        """Load two vocabularies, each a byte-level ``.json`` or a SentencePiece model. Executors do not need the files."""

        def read(path: str) -> Vocabulary:
            return (
                ByteLevelVocabulary
                if path.endswith(".json")
                else SentencePieceVocabulary
            )(files.read_bytes(spark, path))

        return cls(read(path_a), read(path_b), by_word)

    @classmethod
    def default(cls, spark: SparkSession, folder: str | None = None) -> "TokenizerPair":
        """Load ``DEFAULT_VOCABULARIES`` from ``folder``, falling back to the local directory in ``TOKENIZER_DIR``."""
        folder = folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls.load(
            spark,
            *(files.join(folder, name) for name in DEFAULT_VOCABULARIES),
            by_word=True,
        )

    def unused_copy(self) -> "TokenizerPair":
        """Return a copy without the loaded tokenizers or the cache."""
        return TokenizerPair(
            *(type(vocab)(vocab.definition) for vocab in (self.a, self.b)), self.by_word
        )

    def align(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Prefix each text with a space, align its tokens, and yield batches of ``n_a``, ``n_b``, ``links`` and ``groups``.

        A group ends at each token boundary shared by both tokenizers. Its link is the last token from each, packed by
        ``encode_pair_keys``. Groups are serialized as ``a1,a2|b1;a3|b2,b3``. A text has no tokens if it is empty or
        either tokenizer cannot encode it losslessly.
        """
        if max(len(self.a.token_bytes), len(self.b.token_bytes)) > 2**ID_BITS:
            raise ValueError(f"Expected vocabularies of at most {2**ID_BITS:,} tokens")
        for batch in _batch_by_bytes(texts, _TEXT_BYTES_AT_ONCE):
            spaced = pc.binary_join_element_wise("", batch.cast(pa.string()), " ")
            words, word_offsets = (
                _split_words(spaced)
                if self.by_word
                else (spaced, np.arange(len(batch) + 1))
            )
            dict_encoded = words.dictionary_encode()
            alignments, indices = self._look_up(dict_encoded.dictionary)
            yield _merge_word_alignments(
                alignments, indices[dict_encoded.indices.to_numpy()], word_offsets
            )
        pa.default_memory_pool().release_unused()

    def _look_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return cached or newly computed alignments for distinct words, unordered, and each word's row index."""
        cached_batches, hit_indices = [], np.zeros(0, int)
        if self._known:
            cache = pa.Table.from_batches(self._known)
            matches = pc.index_in(cache["word"], words)
            cached_batches = cache.filter(matches.is_valid()).to_batches()
            hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_batches = [
            self._align_words(batch)
            for batch in _batch_by_bytes(words.take(miss_indices), _WORD_BATCH_BYTES)
        ]
        if self.by_word and new_batches:
            self._known.append(pa.concat_batches(new_batches))
            # The most frequent words are seen first, so keep the oldest batches and evict from the middle.
            while (
                sum(batch.get_total_buffer_size() for batch in self._known)
                > _CACHE_BYTES
            ):
                del self._known[len(self._known) * 3 // 4]
        return pa.concat_batches([*cached_batches, *new_batches]), np.argsort(
            np.append(hit_indices, miss_indices)
        )

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        encoded = [
            (_encode_words_in_lines if self.by_word else _encode_lossless)(vocab, words)
            for vocab in (self.a, self.b)
        ]
        is_valid = pc.and_(
            pc.and_(*(ids.is_valid() for ids in encoded)), pc.not_equal(words, " ")
        )
        byte_offsets = _lengths_to_offsets(
            pc.binary_length(words).to_numpy() * np.asarray(is_valid)
        )
        ids_a, ids_b = (ids.filter(is_valid).flatten().to_numpy() for ids in encoded)
        offsets_a = _token_offsets(self.a, ids_a)
        offsets_b = _token_offsets(self.b, ids_b)
        splits_a = np.flatnonzero(np.isin(offsets_a, offsets_b, kind="table"))
        splits_b = np.flatnonzero(np.isin(offsets_b, offsets_a, kind="table"))

        def format_ids(ids: np.ndarray, splits: np.ndarray) -> pa.Array:
            return pc.binary_join(
                pa.ListArray.from_arrays(splits, pa.array(ids).cast(pa.string())), ","
            )

        groups = pc.binary_join_element_wise(
            format_ids(ids_a, splits_a), format_ids(ids_b, splits_b), "|"
        )
        group_offsets = offsets_a[splits_a].searchsorted(byte_offsets)
        return pa.record_batch(
            {
                "word": words,
                "n_a": np.diff(splits_a[group_offsets]).astype(np.int32),
                "n_b": np.diff(splits_b[group_offsets]).astype(np.int32),
                "links": pa.ListArray.from_arrays(
                    group_offsets,
                    encode_pair_keys(ids_a[splits_a[1:] - 1], ids_b[splits_b[1:] - 1]),
                ),
                "groups": pc.binary_join(
                    pa.ListArray.from_arrays(group_offsets, groups), ";"
                ),
            }
        )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _token_offsets(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    return _lengths_to_offsets(pc.binary_length(vocabulary.token_bytes).to_numpy()[ids])


def _batch_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // batch_bytes
    return map(
        texts.slice, *np.unique(batch_ids, return_index=True, return_counts=True)[1:]
    )


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte offsets of their boundaries."""
    offsets = _lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte offset is in a Unicode range that contains no whitespace."""
    prev1, prev2, prev3 = (
        data.take(offsets - n_bytes, mode="clip") for n_bytes in (1, 2, 3)
    )
    return (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 < 0xE0))
        | (prev3 == 0xE0)
        | (prev3 >= 0xE4)
    )


def _split_words(spaced: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and the word offsets of the text boundaries."""
    data, byte_offsets = _to_bytes_and_offsets(spaced)
    is_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_start[space_offsets] = _follows_non_whitespace(data, space_offsets)
    is_start[byte_offsets[1:] - 1] = False
    is_start[byte_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, starts.searchsorted(byte_offsets)


def _encode_lossless(vocabulary: Vocabulary, spaced: pa.Array) -> pa.Array:
    """Return the token ids of each text, or null if they do not decode to the original bytes."""
    ids = pa.array(
        vocabulary.encode(spaced.to_numpy(zero_copy_only=False).tolist()), _ID_LIST_TYPE
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, vocabulary.token_bytes.take(ids.values)),
        b"",
    )
    return pa.ListArray.from_arrays(
        ids.offsets, ids.values, mask=pc.not_equal(decoded, spaced.cast(pa.binary()))
    )


def _encode_words_in_lines(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Like ``_encode_lossless``, but join words into lines for speed. A word that may end in whitespace ends its line."""
    data, offsets = _to_bytes_and_offsets(words)
    is_line_boundary = ~_follows_non_whitespace(data, offsets)
    is_line_boundary[::_WORDS_PER_LINE] = is_line_boundary[-1] = True
    ids = _encode_lossless(
        vocabulary,
        pc.binary_join(
            pa.ListArray.from_arrays(np.flatnonzero(is_line_boundary), words), ""
        ),
    )
    if ids.null_count:
        return _encode_lossless(vocabulary, words)
    return pa.ListArray.from_arrays(
        _token_offsets(vocabulary, ids.values.to_numpy()).searchsorted(offsets),
        ids.values,
    )


def _merge_word_alignments(
    alignments: pa.RecordBatch, indices: np.ndarray, word_offsets: np.ndarray
) -> pa.RecordBatch:
    """Merge the word alignments at ``indices`` into one per text. A text has no tokens if any of its words has none."""
    n_a = alignments["n_a"].to_numpy()
    n_b = alignments["n_b"].to_numpy()
    is_valid = np.minimum.reduceat(n_a[indices], word_offsets[:-1]) > 0
    n_words = np.diff(word_offsets)
    indices = indices[np.repeat(is_valid, n_words)]
    word_offsets = _lengths_to_offsets(n_words * is_valid)
    links = alignments["links"].take(indices)
    return pa.record_batch(
        {
            "n_a": np.diff(_lengths_to_offsets(n_a[indices])[word_offsets]),
            "n_b": np.diff(_lengths_to_offsets(n_b[indices])[word_offsets]),
            "links": pa.ListArray.from_arrays(
                links.offsets.take(word_offsets), links.values
            ),
            "groups": pc.binary_join(
                pa.ListArray.from_arrays(
                    word_offsets, alignments["groups"].take(indices)
                ),
                ";",
            ),
        }
    )
