"""Text metrics shared by the quality rules and the quality classifier."""

import string
from collections import Counter
from functools import cached_property

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))


class TextMetrics:
    """Metrics for a UTF-8 text. Each is computed lazily and cached, so unused metrics cost nothing.

    Words are split on ASCII whitespace, and lines on newlines.
    """

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    def count_of(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Number of code points within words."""
        return len(self.data.decode(errors="replace")) - self.count_of(
            string.whitespace.encode()
        )

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbol characters typical of markup and spam."""
        return self.count_of(SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        """Number of ASCII letters and non-ASCII characters."""
        return self.count_of(string.ascii_letters.encode() + _UTF8_LEAD_BYTES)

    @cached_property
    def n_capitals(self) -> int:
        """Number of uppercase ASCII letters."""
        return self.count_of(string.ascii_uppercase.encode())

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_counts(self) -> Counter:
        """Occurrence count of each word."""
        return Counter(self.words)

    @cached_property
    def n_top_word(self) -> int:
        """Occurrence count of the most frequent word."""
        return max(self.word_counts.values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return REPEAT_WINDOW + sum(
            min(curr - prev, REPEAT_WINDOW) for prev, curr in zip(starts, starts[1:])
        )
