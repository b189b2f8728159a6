"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of 64-bit word hashes."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

# The base must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A span of words shared by an item and a document, with its 0-based start offset in each."""

    item_start: int
    doc_start: int
    length: int


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``length`` words, using prefix sums for constant time per window."""
    n_windows = max(len(words) - length + 1, 0)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words.view(np.uint64) * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
        out=sums[1:],
    )
    return (
        (sums[length:] - sums[:n_windows])
        * np.full(n_windows, _HASH_BASE_INVERSE, np.uint64).cumprod()
    ).view(np.int64)


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked words (earliest on ties) until none has ``min_match`` words.

    The longest length is found by binary search, scanning both texts' window hashes at each step. Matching pairs are
    never enumerated, so repetitive text adds no extra cost.
    """
    texts = (_MarkedText(item), _MarkedText(document))
    tiles = []

    def has_no_match(length: int) -> bool:
        hashes, doc_hashes = (text.free_windows(length)[1] for text in texts)
        hashes.sort()
        return not (
            len(hashes)
            and (
                hashes.take(hashes.searchsorted(doc_hashes), mode="clip") == doc_hashes
            ).any()
        )

    lengths = range(min_match, min(len(item), len(document)) + 1)
    while lengths and not has_no_match(min_match):
        longest = (
            lengths[bisect_left(lengths, True, key=has_no_match) - 1]
            if has_no_match(lengths[-1])
            else lengths[-1]
        )
        tiles += _mark_matches(*texts, longest)
        lengths = range(min_match, longest)
    return tiles


class _MarkedText:
    """A text's words, with a mask of those not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.is_free = np.ones(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked words."""
        n_free = np.concatenate([[0], self.is_free.cumsum()])
        starts = np.flatnonzero(n_free[length:] - n_free[:-length] == length)
        return starts, rolling_hashes(self.words, length)[starts]


def _mark_matches(item: _MarkedText, document: _MarkedText, length: int) -> list[Tile]:
    """Match each unmarked item window, in order, to the first identical unmarked document window, and mark both."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), document.free_windows(length)
    order = np.argsort(doc_hashes, kind="stable")
    lower_bounds, upper_bounds = (
        doc_hashes[order].searchsorted(item_hashes, side).tolist()
        for side in ("left", "right")
    )
    candidate_iters, tiles = {}, []
    for item_start, lower, upper in zip(
        item_starts.tolist(), lower_bounds, upper_bounds
    ):
        if (
            lower == upper
            or not item.is_free[
                item_span := slice(item_start, item_start + length)
            ].all()
        ):
            continue
        for rank in candidate_iters.setdefault(lower, iter(range(lower, upper))):
            doc_span = slice(
                doc_start := int(doc_starts[order[rank]]), doc_start + length
            )
            if document.is_free[doc_span].all() and np.array_equal(
                item.words[item_span], document.words[doc_span]
            ):
                item.is_free[item_span] = document.is_free[doc_span] = False
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles
