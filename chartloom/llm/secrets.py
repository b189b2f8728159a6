"""Secret detection using known patterns and a compression-based entropy estimate.

Identifiers and words compress well against the surrounding code or an identifier dictionary, so they add few bytes to
Zstandard's output. Random keys and passwords add about one byte per character. These high-entropy strings are reported
when they follow a sensitive keyword, either on the same line or as a possibly multiline value starting on the next.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.rows import per_text

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
DICTIONARY_WORDS = 4000
_RANKING_TASKS = 16

# Known secret formats as (regex, minimum length of its last group). The full match is reported.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"

# A high-entropy string after one of these keywords is likely to be a secret.
SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passphrase",
    "passw",
    "private",
    "pwd",
    "secret",
    "token",
)
# A keyword with one of these suffixes still counts as a complete name, e.g. "passw" + "ord".
_NAME_SUFFIXES = (b"", b"s", b"d", b"ord")

# Common parts of identifiers in code and configuration files.
COMMON_IDENTIFIERS = """
access account address admin application authentication authorization base64 bearer builder cache callback certificate
client config configuration connection context controller create credentials current database decode default delete
development encode encrypted endpoint environ environment error example expiration expires factory file from generate
handler hash header identifier index length load local manager message middleware name options parameter password path
placeholder private process production property provider public read refresh repository request required response secret
security server service session settings sha256 signature storage store string system timeout token type update user
username validate validator value variable version your
""".split()

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_~-]+(?:[.!@#$%^&*][A-Za-z0-9+/_~-]+)*")
# A digit next to a letter, or an uppercase letter after a lowercase one, indicates that a string is not prose.
_NOT_PROSE = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
# Separator between a name and its value.
_SEPARATOR = re.compile(r"""[\s"'`:=|>(\[{\\-]*+""")
# Matches from the end of a line to the start of a value on a later line, skipping any key block headers.
_LINE_CONTINUATION = re.compile(
    r"""[ \t\r]*+\n(?:[A-Z][A-Za-z-]++: .*+\n)*+\s*+["']?"""
)
# Line break within a multiline value, including the JSON-escaped form.
_LINE_BREAK = re.compile(r"""\\n|["']?\r?\n[ \t]*+["']?""")
# Entropy of a random lowercase letter relative to a random Base64 character.
_LOWERCASE_ENTROPY_RATIO = math.log(26, 64)


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for detecting secrets that match no known pattern.

    A candidate must have at least ``min_length`` characters and add at least ``min_bytes_per_char`` to the compressed
    size of the ``context`` characters on either side. It must start within ``reach`` characters after a sensitive
    keyword on the same line, or start the line after a name with no value or after another secret. A word-like
    candidate must be the assigned value itself, and has a lower threshold because its alphabet is smaller.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 300
    min_bytes_per_char: float = 0.7


@dataclass
class SecretScanner:
    """Scans a single text for secrets. ``dictionary`` holds the identifiers used to prime the compressor."""

    dictionary: bytes
    novelty: NoveltyConfig = NoveltyConfig()

    def spans(self, data: bytes) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret in a UTF-8 text."""
        text = data.decode(errors="replace")
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        known_mask = bytearray(len(text))
        for _, start, end in spans:
            known_mask[start:end] = b"\1" * (end - start)
        spans += [
            (NOVEL_KIND, start, end)
            for start, end in self._novel_spans(text)
            if not all(known_mask[start:end])
        ]
        return sorted(spans, key=lambda span: span[1])

    def bytes_per_char(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context, excluding its other copies."""
        candidate = text[start:end]
        width = self.novelty.context
        context = (
            f"{text[end : end + width]}\n{text[max(start - width, 0) : start]}".replace(
                candidate, ""
            )
        )
        return (
            self._compressed_size(context + candidate) - self._compressed_size(context)
        ) / len(candidate)

    def _compressed_size(self, text: str) -> int:
        # Add compressible padding, since Zstandard would otherwise store short text uncompressed.
        return len(self._compressor.compress(b" " * 64 + text.encode()))

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            self.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        return zstandard.ZstdCompressor(
            level=19,
            dict_data=dictionary,
            write_content_size=False,
            write_dict_id=False,
        )

    def _novel_spans(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per character so that offsets match the original text.
        lowered = text.encode("ascii", "replace").lower()
        keyword_hits = [
            hit
            for word in SENSITIVE_WORDS
            for hit in re.finditer(word.encode() + rb"(\w*)", lowered)
        ]
        value_starts = {
            _SEPARATOR.match(text, hit.end()).end()
            for hit in keyword_hits
            if hit[1] in _NAME_SUFFIXES
        }
        offset = 0
        for hit in sorted(keyword_hits, key=re.Match.end):
            offset = max(offset, hit.end())
            limit = self._end_of_reach(text, hit.end())
            while (
                offset < limit
                and (match := _CANDIDATE.search(text, offset))
                and match.start() < limit
            ):
                offset = match.end()
                if self._is_novel(match, is_value=match.start() in value_starts):
                    line_spans = list(self._lines_of_value(match))
                    offset = line_spans[-1][1]
                    yield from line_spans

    def _end_of_reach(self, text: str, keyword_end: int) -> int:
        window = (
            text[keyword_end : keyword_end + self.novelty.reach]
            .partition("\n")[0]
            .rstrip()
        )
        continuation = _SEPARATOR.fullmatch(window[-1:]) and _LINE_CONTINUATION.match(
            text, keyword_end + len(window)
        )
        return continuation.end() + 1 if continuation else keyword_end + len(window)

    def _is_novel(self, match: re.Match, is_value: bool = False) -> bool:
        is_word_like = not _NOT_PROSE.search(match[0])
        if len(match[0]) < self.novelty.min_length or (
            is_word_like and not (is_value and match[0].isalpha())
        ):
            return False
        threshold = self.novelty.min_bytes_per_char * (
            _LOWERCASE_ENTROPY_RATIO if is_word_like else 1
        )
        return self.bytes_per_char(match.string, *match.span()) >= threshold

    def _lines_of_value(self, line: re.Match) -> Iterator[tuple[int, int]]:
        """Yield the spans of a secret's first line and any continuation lines. A block's last line may be short."""
        text, n_lines = line.string, 0
        while True:
            yield line.span()
            n_lines = n_lines + 1
            line_break = _LINE_BREAK.match(text, line.end())
            if not (
                line := line_break and _CANDIDATE.match(text, line_break.end())
            ) or line[0].startswith("--"):
                return
            is_last = n_lines > 1 and text.startswith(
                ("=", "\n-", "\r\n-", "\\n-"), line.end()
            )
            if not (
                self._is_novel(line)
                or (is_last and len(line[0]) < self.novelty.min_length)
            ):
                return


def scan_secrets(
    documents: DataFrame,
    identifiers: Iterable[str] | None = None,
    novelty: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Spans are sorted by start, then by kind in ``PATTERNS`` order, with ``novel`` last. If
    ``identifiers`` is omitted, the dictionary is built from the corpus using :func:`find_frequent_identifiers`.

    Texts are never truncated, and null or empty text has no spans. Rows with null or duplicate ids are all scanned,
    other columns are ignored, and empty input returns no rows.
    """
    identifiers = (
        find_frequent_identifiers(documents) if identifiers is None else identifiers
    )
    scanner = SecretScanner(build_identifier_dictionary(identifiers), novelty)
    return documents.select(
        "doc_id", per_text(scanner.spans, SPANS_SCHEMA).alias("spans")
    )


def find_frequent_identifiers(
    documents: DataFrame, n_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the top words and identifier parts by document frequency, excluding digits to omit widely copied keys."""
    parts = F.array_distinct(
        F.regexp_extract_all("text", F.lit("[A-Za-z][a-z]{3,15}"), 0)
    )
    counts = (
        documents.select(F.explode(parts).alias("part"))
        .groupBy("part")
        .count()
        .filter(F.col("count") > 1)
    )
    # Each partition sends its top words to the driver, so the partition count must not grow with the corpus.
    top_parts = (
        counts.repartition(_RANKING_TASKS)
        .orderBy(F.desc("count"), "part")
        .limit(n_words)
    )
    return [row.part for row in top_parts.collect()]


def build_identifier_dictionary(identifiers: Iterable[str]) -> bytes:
    """Build a compression dictionary of the common and given identifiers in upper, lower and capitalized case.

    The order is reversed so that the first identifiers end up last, where back-references are cheapest.
    """
    words = list(
        dict.fromkeys(word.lower() for word in [*COMMON_IDENTIFIERS, *identifiers])
    )
    return " ".join(
        f"_{word.upper()}_{word}_{word.capitalize()}" for word in reversed(words)
    ).encode()
