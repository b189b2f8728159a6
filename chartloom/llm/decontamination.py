"""Detect benchmark contamination in training documents, including reordered, recased or edited passages.

A seed is a word n-gram of the minimum tile length. A single pass over the corpus keeps only the seeds that may occur
in the benchmark, so the search shuffles no document text. Documents and items are then joined on seed. Shared seeds
cover every tile, so they are enough to tile a pair regardless of document length. Each side has one row per distinct
seed, and evenly spaced positions are stored as ranges, so a text of a million zeros yields a single small row.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartloom.llm.rows import (
    salted_join_by_key,
    null_to_empty,
    find_hot_row_keys,
    row_key,
    filter_by_keys,
)
from chartloom.llm.tiling import Tile, greedy_string_tiling, rolling_hashes
from chartloom.operators.skew import salted_join
from chartloom.runtime.workspace import stage

_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"
_ITEM_SEEDS_SCHEMA = "array<struct<seed: bigint, starts: array<int>, words: array<bigint>, n_words: int>>"
_DOCUMENT_SEEDS_SCHEMA = "array<struct<seed: bigint, places: array<struct<start: int, stop: int, step: int>>>>"
_TEXT_BATCH_SIZE = 500
_MAX_FILTER_BITS = 28
_SPARE_FILTER_BITS = 12
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
# Matches a character from a script without spaces (tokenized as its own word) or a non-ASCII separator.
_NON_ASCII_WORD_BREAK = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)


@dataclass(frozen=True)
class TilingConfig:
    """Leak thresholds: tiles of at least ``min_match`` words must cover a ``min_coverage`` fraction of the item."""

    min_match: int = 4
    min_coverage: float = 0.5


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (in word offsets) for each item found in a document.

    Words are lowercased alphanumeric sequences, and texts are never truncated. Documents and items that are null, empty
    or shorter than ``min_match`` words never match. Duplicate rows count once, rows with a null or duplicate id are
    each searched, and other columns are ignored. The result is empty if either input is empty.
    """
    leaks = _find_leaks_by_key(documents, benchmark, config)
    return leaks.select(
        F.col("key.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        "coverage",
        "tiles",
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of :func:`find_leaks` matches (``n_items``).

    ``item_id`` is the item with the highest ``coverage``, with ties broken by lowest id. Clean rows get null and 0.
    """
    leak_summary = (
        _find_leaks_by_key(documents, benchmark, config)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item.id", F.struct(-F.col("coverage"), "item")).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    keys = documents.select(row_key().alias("key"))
    flagged = salted_join_by_key(
        keys, leak_summary, find_hot_row_keys(documents)
    ).fillna(0, ["n_items", "coverage"])
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select(
        F.col("key.id").alias("doc_id"), contaminated, "n_items", "item_id", "coverage"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` match, preserving all columns."""
    contaminated_keys = stage(
        _find_leaks_by_key(documents, benchmark, config).select("key").distinct(),
        "leaked-documents",
    )
    return filter_by_keys(documents, contaminated_keys, listed=False).select("row.*")


def _find_leaks_by_key(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    item_seeds = stage(_extract_item_seeds(benchmark, config), "item-seeds")
    doc_seeds = stage(
        _extract_document_seeds(documents, _build_seed_filter(item_seeds), config),
        "document-seeds",
    )
    pairs = stage(_find_candidate_pairs(doc_seeds, item_seeds, config), "tiling-pairs")
    shared_seeds = salted_join(pairs, item_seeds, "item", by="key").join(
        doc_seeds, ["key", "seed"]
    )
    seeds_by_pair = shared_seeds.groupBy("key", "item", "n_words", "needed")
    seeds_by_pair = seeds_by_pair.agg(
        F.collect_list(F.struct("words", "starts", "places")).alias("seeds")
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_TILES_SCHEMA))

    @F.arrow_udf(_TILES_SCHEMA)
    def tiles_udf(seed_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_tile_shared_seeds(seeds.as_py()) for seeds in seed_lists], arrow_type
        )

    tiled = seeds_by_pair.withColumn(
        "tiles", F.explode_outer(F.array(tiles_udf("seeds")))
    )
    n_covered = F.aggregate(
        F.col("tiles.length"), F.lit(0), lambda total, length: total + length
    )
    leaks = tiled.where(n_covered >= F.col("needed"))
    return leaks.select(
        "key", "item", (n_covered / F.col("n_words")).alias("coverage"), "tiles"
    )


def _tile_shared_seeds(seeds: Sequence[dict]) -> list[Tile]:
    """Run greedy string tiling on the item and document spans covered by their shared seeds."""

    def reconstruct_spans(
        starts: list[np.ndarray], sentinel: int
    ) -> tuple[np.ndarray, np.ndarray]:
        covered = np.concatenate(starts).astype(np.int32)[:, None] + np.arange(
            words.shape[1], dtype=np.int32
        )
        positions, first_indices = np.unique(covered, return_index=True)
        seed_indices = np.cumsum(list(map(len, starts))).searchsorted(
            first_indices // words.shape[1], "right"
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        return np.insert(
            words[seed_indices, first_indices % words.shape[1]], gaps, sentinel
        ), np.insert(positions, gaps, -1)

    words = np.array([seed["words"] for seed in seeds])
    ranges = [
        [np.arange(**range_args) for range_args in seed["places"]] for seed in seeds
    ]
    item_words, item_positions = reconstruct_spans(
        [seed["starts"] for seed in seeds], sentinel=0
    )
    doc_words, doc_positions = reconstruct_spans(
        list(map(np.concatenate, ranges)), sentinel=1
    )
    tiles = greedy_string_tiling(item_words, doc_words, min_match=words.shape[1])
    return sorted(
        Tile(item_positions[i], doc_positions[d], length) for i, d, length in tiles
    )


def _hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of word hashes for each text."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.slice(start, _TEXT_BATCH_SIZE)),
            _NON_ASCII_WORD_BREAK,
            r" \1 ",
        )
        for text in normalized.cast(pa.large_binary()):
            words = text.as_py().translate(_SEPARATORS_TO_SPACES).split()
            yield np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.int64)


def _extract_item_seeds(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Return a row per ``item`` and ``seed`` with ``starts``, ``words`` and ``needed``, the leak threshold in words."""
    arrow_type = to_arrow_type(DataType.fromDDL(_ITEM_SEEDS_SCHEMA))

    def extract_seeds(words: np.ndarray) -> list[tuple]:
        starts_by_seed = defaultdict(list)
        for start, seed in enumerate(rolling_hashes(words, config.min_match).tolist()):
            starts_by_seed[seed].append(start)
        return [
            (seed, starts, words[starts[0] : starts[0] + config.min_match], len(words))
            for seed, starts in starts_by_seed.items()
        ]

    @F.arrow_udf(_ITEM_SEEDS_SCHEMA)
    def item_seeds_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_seeds(words) for words in _hash_words(texts)], arrow_type
        )

    items = benchmark.select(row_key("item_id").alias("item"), _valid_text()).distinct()
    min_covered_words = F.greatest(
        F.ceil(F.col("n_words") * config.min_coverage - 1e-9), F.lit(1)
    )
    seeds = items.select("item", F.inline_outer(item_seeds_udf("text")))
    return seeds.where(F.isnotnull("seed")).withColumn("needed", min_covered_words)


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap (at most 32 MB) indexed by the top bits of each benchmark seed. False positives only cost time."""
    n_bits = min(seeds.count().bit_length() + _SPARE_FILTER_BITS, _MAX_FILTER_BITS)
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - n_bits).alias("slot"))
    bitmasks = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**n_bits // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _extract_document_seeds(
    documents: DataFrame, seed_filter: np.ndarray, config: TilingConfig
) -> DataFrame:
    """Return a row per document and distinct ``seed`` that passes the filter, with start positions in ``places``."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)
    unused_bits = 65 - (64 * len(seed_filter)).bit_length()
    arrow_type = to_arrow_type(DataType.fromDDL(_DOCUMENT_SEEDS_SCHEMA))

    def extract_seeds(words: np.ndarray) -> list[tuple]:
        seeds = rolling_hashes(words, config.min_match)
        slots = (seeds.view(np.uint64) >> unused_bits).view(np.int64)
        hits = np.flatnonzero(broadcast_filter.value[slots >> 6] >> (slots & 63) & 1)
        ranges_by_seed = defaultdict(list)
        for position, seed in zip(memoryview(hits), memoryview(seeds[hits])):
            _add_position(ranges_by_seed[seed], position)
        return list(ranges_by_seed.items())

    @F.arrow_udf(_DOCUMENT_SEEDS_SCHEMA)
    def document_seeds_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_seeds(words) for words in _hash_words(texts)),
            arrow_type,
            size=len(texts),
        )

    doc_seeds = documents.select(
        row_key().alias("key"), F.inline_outer(document_seeds_udf(_valid_text()))
    )
    return doc_seeds.where(F.isnotnull("seed")).dropDuplicates(["key", "seed"])


def _add_position(ranges: list[tuple[int, int, int]], position: int) -> None:
    """Extend the last range if ``position`` fits its step, or start a new one. Positions must be in ascending order."""
    start, stop, step = ranges[-1] if ranges else (None, 0, 0)
    if start == stop - 1 or position == stop - 1 + step:
        ranges[-1] = start, position + 1, position + 1 - stop
    else:
        ranges.append((position, position + 1, 1))


def _valid_text() -> Column:
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the ``key`` and ``item`` of every pair that could reach the coverage threshold.

    Uses prefix filtering: an item's most frequent seeds are excluded from the join while their combined coverage stays
    below the threshold. This keeps common phrases from generating candidate pairs, without causing false negatives.
    """
    seed_counts = salted_join(
        item_seeds, doc_seeds.groupBy("seed").count(), "seed", by="item"
    )
    seed_counts = seed_counts.select(
        "item", "seed", "count", "needed", F.explode("starts").alias("start")
    )
    covered_words = seed_counts.withColumn(
        "word", F.explode(F.sequence("start", F.col("start") + config.min_match - 1))
    )
    frequency_order = F.desc("count"), F.col("seed")
    is_new = (
        F.row_number().over(
            Window.partitionBy("item", "word").orderBy(*frequency_order)
        )
        == 1
    )
    running_coverage = F.count_if("is_new").over(
        Window.partitionBy("item").orderBy(*frequency_order)
    )
    with_coverage = (
        covered_words.repartition("item")
        .withColumn("is_new", is_new)
        .withColumn("covered", running_coverage)
    )
    probe_seeds = (
        with_coverage.where(F.col("covered") >= F.col("needed"))
        .select("item", "seed")
        .distinct()
    )
    return (
        salted_join(doc_seeds, probe_seeds, "seed", by="key")
        .select("key", "item")
        .distinct()
    )
