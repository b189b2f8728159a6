"""Pure-Python reference implementation of spelling groups that tries every edit of every word."""

from collections import Counter
from collections.abc import Collection, Iterable


def brute_force_neighbours(words: Collection[str]) -> dict[str, set[str]]:
    """Map each word to the words at edit distance 1."""
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        for i in range(len(word)):
            for candidate in (
                word[:i] + letter + word[i + 1 :] for letter in ("", *alphabet)
            ):
                if candidate != word and candidate in neighbours:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)
    return neighbours


def brute_force_groups(
    occurrences: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return rows of (word, preferred form, root, count, neighbour count, preferred form's count)."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = brute_force_neighbours(counts)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]
