"""A bidirectional FM-index over a list of words (Lam et al., 2009), with search for words at edit distance 1.

The indexed text is the words with a delimiter before, between and after them. A match is a suffix array interval in
that text, paired with an interval of the same size in the reversed text, so it can be extended in either direction.
Each search step is vectorized over all matches in a batch of queries.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

RIGHTWARDS, LEFTWARDS = 1, -1
_END, _DELIMITER = 0, 1
_QUERY_BATCH_SIZE = 2**14


class DelimitedText(NamedTuple):
    """Words encoded as one symbol array, with the positions of the delimiters before each word and after the last."""

    symbols: np.ndarray
    delimiters: np.ndarray


class Matches(NamedTuple):
    """Partial matches as parallel arrays: query index, next query position, and the two suffix array intervals."""

    query: np.ndarray
    place: np.ndarray
    rank: np.ndarray
    mirror_rank: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray, advance: int = 0) -> "Matches":
        """Return the selected matches with their query positions shifted by ``advance`` symbols."""
        selected = Matches(*(field[selector] for field in self))
        return selected._replace(place=selected.place + advance)


def build_delimited_texts(*word_lists: Sequence[str]) -> list[DelimitedText]:
    """Encode each list as a delimited text, mapping code points to shared symbol ids greater than the delimiter."""
    code_points = [
        np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        for words in word_lists
    ]
    symbol_ids = _DELIMITER + np.cumsum(
        np.bincount(np.concatenate(code_points)) > 0, dtype=np.int32
    )
    word_offsets = [np.cumsum([0, *map(len, words)]) for words in word_lists]
    return [
        DelimitedText(
            np.insert(symbol_ids[points], offsets, _DELIMITER),
            offsets + np.arange(len(offsets)),
        )
        for points, offsets in zip(code_points, word_offsets)
    ]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with a unique smallest symbol."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        while (radix := ranks.max() + 1) < 2**31 and prefix_length < len(text):
            ranks = ranks * radix + np.roll(ranks, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(ranks)
        is_new_rank = np.diff(ranks[order], prepend=-1) > 0
        if is_new_rank.all():
            return order
        ranks[order] = np.cumsum(is_new_rank)


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, whose size is logarithmic in the alphabet size."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        terminated = np.append(text, np.int32(_END))
        self.suffixes = build_suffix_array(terminated)
        symbols = terminated[self.suffixes - 1]
        self._zeros_before = {}
        for bit in reversed(range((n_symbols - 1).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._zeros_before[bit] = np.cumsum(
                np.append(False, is_zero), dtype=np.int32
            )
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Equal symbols are now contiguous. Each symbol's shift maps its run to the ranks of suffixes starting with it.
        counts = np.bincount(symbols, minlength=n_symbols)
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shifts = np.cumsum(counts) - counts
        self._shifts[symbols[run_starts]] -= run_starts

    def prepend(
        self, rank: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending a symbol to each interval.

        Return the new rank and size, and the number of suffixes in the original interval preceded by a smaller symbol.
        """
        n_smaller = np.zeros_like(size)
        for bit, zeros_before in self._zeros_before.items():
            zero_rank = zeros_before[rank]
            is_one = symbols >> bit & 1 == 1
            n_zeros = zeros_before[rank + size] - zero_rank
            n_smaller += is_one * n_zeros
            rank = np.where(is_one, zeros_before[-1] + rank - zero_rank, zero_rank)
            size = np.where(is_one, size - n_zeros, n_zeros)
        return rank + self._shifts[symbols], size, n_smaller

    def symbols_before(
        self, rank: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of interval indices and the distinct symbols preceding each interval's suffixes."""
        indices = np.arange(len(rank))
        symbols = np.zeros(len(rank), np.int32)
        for bit, zeros_before in self._zeros_before.items():
            zero_rank = zeros_before[rank]
            n_zeros = zeros_before[rank + size] - zero_rank
            has_zero, has_one = n_zeros > 0, n_zeros < size
            rank = np.append(
                zero_rank[has_zero], (zeros_before[-1] + rank - zero_rank)[has_one]
            )
            size = np.append(n_zeros[has_zero], (size - n_zeros)[has_one])
            indices = np.append(indices[has_zero], indices[has_one])
            symbols = np.append(symbols[has_zero], symbols[has_one] | 1 << bit)
        return indices, symbols


class BidirectionalIndex:
    """A bidirectional FM-index of distinct words. All word and query symbols must be less than ``n_symbols``."""

    def __init__(self, words: DelimitedText, n_symbols: int):
        self._transforms = {
            LEFTWARDS: _BurrowsWheelerTransform(words.symbols, n_symbols),
            RIGHTWARDS: _BurrowsWheelerTransform(words.symbols[::-1], n_symbols),
        }
        self._delimiters, self._suffixes = (
            words.delimiters,
            self._transforms[LEFTWARDS].suffixes,
        )

    def empty_matches(self, positions: np.ndarray) -> Matches:
        """Return a zero-length match for each query, starting at the given position."""
        zeros = np.zeros(len(positions), np.int64)
        return Matches(
            np.arange(len(positions)),
            positions,
            zeros,
            zeros,
            zeros + len(self._suffixes),
        )

    def extend(self, matches: Matches, symbols: np.ndarray, direction: int) -> Matches:
        """Extend each match by one symbol. One interval is looked up, and the other is narrowed to stay in sync."""
        if direction == LEFTWARDS:
            rank, size, n_smaller = self._transforms[direction].prepend(
                matches.rank, matches.size, symbols
            )
            return matches._replace(
                rank=rank, mirror_rank=matches.mirror_rank + n_smaller, size=size
            )
        rank, size, n_smaller = self._transforms[direction].prepend(
            matches.mirror_rank, matches.size, symbols
        )
        return matches._replace(
            rank=matches.rank + n_smaller, mirror_rank=rank, size=size
        )

    def one_edit_away(
        self,
        queries: DelimitedText,
        n_exact: np.ndarray,
        is_indexed: np.ndarray,
        direction: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and word indices for pairs that differ by one edit after the first ``n_exact`` symbols.

        Each query is scanned in the given direction, from delimiter to delimiter. Its exact match is pruned once no
        word has that prefix, other than the query itself when ``is_indexed`` is set. Each pair is reported once.
        """
        starts, ends = (queries.delimiters[:-1], queries.delimiters[1:])[::direction]
        initial = self.empty_matches(starts)
        for batch_start in range(0, len(starts), _QUERY_BATCH_SIZE):
            exact = initial.take(np.s_[batch_start : batch_start + _QUERY_BATCH_SIZE])
            edited, completed = exact.take(np.s_[:0]), []
            while len(exact.query) or len(edited.query):
                editable = exact.take(
                    abs(exact.place - starts[exact.query]) > n_exact[exact.query]
                )
                edited = _concat_matches(
                    edited, *self._edits(editable, queries.symbols, direction)
                )
                is_complete = edited.place == ends[edited.query] + direction
                completed += [edited.take(is_complete)] if is_complete.any() else []
                edited = self._read_on(
                    edited.take(~is_complete), queries.symbols, direction
                )
                exact = self._read_on(
                    exact.take(exact.place != ends[exact.query]),
                    queries.symbols,
                    direction,
                )
                exact = exact.take(exact.size > is_indexed[exact.query])
            hits = _concat_matches(edited, *completed)
            yield hits.query, self._delimiters.searchsorted(self._suffixes[hits.rank])

    def _read_on(
        self, matches: Matches, pattern: np.ndarray, direction: int
    ) -> Matches:
        """Extend each match with its next query symbol, dropping those that no longer match."""
        if not len(matches.query):
            return matches
        extended = self.extend(matches, pattern[matches.place], direction)
        return extended.take(extended.size > 0, direction)

    def _edits(
        self, matches: Matches, pattern: np.ndarray, direction: int
    ) -> tuple[Matches, ...]:
        """Branch on symbols that differ from the query's, returning substitutions, insertions and deletions."""
        if not len(matches.query):
            return ()
        search_rank = matches.rank if direction == LEFTWARDS else matches.mirror_rank
        match_indices, symbols = self._transforms[direction].symbols_before(
            search_rank, matches.size
        )
        is_mismatch = symbols != pattern[matches.place[match_indices]]
        symbols = symbols[is_mismatch]
        branches = self.extend(
            matches.take(match_indices[is_mismatch]), symbols, direction
        )
        in_word = symbols > _DELIMITER
        in_query = pattern[branches.place] != _DELIMITER
        matches_next = symbols == pattern.take(branches.place + direction, mode="clip")
        return (
            branches.take(in_word & in_query, direction),
            branches.take(in_word),
            branches.take(in_query & matches_next, 2 * direction),
        )


def _concat_matches(*parts: Matches) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))
