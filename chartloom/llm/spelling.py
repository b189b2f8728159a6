"""Group spelling variants under their most frequent form.

A single edit leaves at least one half of a word unchanged. Each word is therefore searched twice in an FM-index: once
matching the first half exactly and the rest with one edit, and once in the opposite direction. The vocabulary is indexed
in shards of bounded size. Each word is indexed under four blocking keys, the halves it could share with a neighbour, so
a query only searches the shard for its own key.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.fm_index import (
    LEFTWARDS,
    RIGHTWARDS,
    BidirectionalIndex,
    build_delimited_texts,
)
from chartloom.operators.skew import look_up, salted_join
from chartloom.runtime.execution import partition_by
from chartloom.runtime.workspace import stage

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
_HALVES_PER_WORD = 4
_TILE_COLUMNS = ("shard", "index_part", "query_part")


@dataclass(frozen=True)
class SpellingConfig:
    """Word length and count thresholds, and the minimum frequency ratio of a preferred form to its variant.

    ``index_symbols`` is the target index size per task and does not affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: int = 2
    index_symbols: int = 2**19

    def __post_init__(self):
        if self.min_length < 1 or self.form_ratio <= 1:
            raise ValueError(
                "A word needs a letter, and a form must be more frequent than its variant"
            )


def extract_word_occurrences(
    documents_df: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of the character class ``letters``, with A-Z lowercased.

    Texts are never truncated, and null or empty texts yield no words. Duplicate rows and rows with a null id are
    included. Other columns are ignored.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(f"[{letters}]{{{min_length},}}"), 0)
    return documents_df.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root`` and counts for each distinct ``word`` that meets the length and count thresholds.

    ``n`` is the word's row count and ``n_near`` its number of neighbours: words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbour, with ties broken by code-point order, provided its
    count ``form_n`` is at least ``form_ratio * n``; otherwise both are null. ``root`` is the end of the ``form`` chain.

    Words may have any length. Null words and other columns are ignored, and empty input returns no rows.
    """
    counts_df = (
        occurrences_df.filter(F.length("word") >= config.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary_df = stage(
        counts_df.filter(F.col("n") >= config.min_count), "vocabulary"
    )
    top_neighbour = F.min(
        F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")
    ).alias("best")
    neighbours_by_word = find_edit_neighbours(
        vocabulary_df, config.index_symbols
    ).groupBy("word")
    candidates_df = vocabulary_df.join(
        neighbours_by_word.agg(F.count("*").alias("n_near"), top_neighbour),
        "word",
        "left",
    )
    form = F.when(F.col("best.near_n") >= config.form_ratio * F.col("n"), F.col("best"))
    columns = {
        "form": form["near"],
        "form_n": form["near_n"],
        "n_near": F.zeroifnull("n_near"),
    }
    forms_df = stage(candidates_df.withColumns(columns).drop("best"), "forms")
    root = F.coalesce("root", "word").alias("root")
    return forms_df.join(_resolve_roots(forms_df), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_edit_neighbours(
    vocabulary_df: DataFrame, index_symbols: int = SpellingConfig.index_symbols
) -> DataFrame:
    """Return all ``word`` and ``near`` pairs at edit distance 1, with the neighbour's count ``near_n``.

    ``vocabulary_df`` must be a materialized table of distinct, non-empty words and their counts ``n``.
    """
    tiles = partition_by(
        _assign_tiles(vocabulary_df, index_symbols), *_TILE_COLUMNS
    ).groupBy(*_TILE_COLUMNS)
    matches_df = tiles.applyInArrow(
        _search_tile, "word string, direction int, near string, near_n bigint"
    )
    # An edit at the midpoint can leave both halves unchanged, so both search directions return the same match.
    is_duplicate = (F.col("direction") == LEFTWARDS) & F.startswith(
        "near", _blocking_key(F.length("word"), RIGHTWARDS)
    )
    return matches_df.filter(~is_duplicate).drop("direction")


def _blocking_key(length: Column, direction: int) -> Column:
    """Return the prefix or suffix of ``word`` that a query with this length and direction must match exactly."""
    prefix_length = F.floor(length / 2).cast("int")
    return (
        F.left("word", prefix_length)
        if direction == RIGHTWARDS
        else F.right("word", length - prefix_length)
    )


def _assign_tiles(vocabulary_df: DataFrame, index_symbols: int) -> DataFrame:
    """Assign words to tiles, with an ``indexed`` flag and a search ``direction`` (null if not queried in that tile).

    A shard is normally a single tile. A skewed shard is split into parts, with a tile for every (index, query) pair.
    """
    length = F.length("word")
    n_symbols = F.sum(F.length("word") + 1)
    n_shards = math.ceil(
        _HALVES_PER_WORD
        * (vocabulary_df.select(n_symbols).first()[0] or 1)
        / index_symbols
    )

    def assign_shard(query_length: Column, direction: int) -> Column:
        key = _blocking_key(query_length, direction)
        shard = F.pmod(F.xxhash64(key, F.lit(direction)), F.lit(n_shards))
        return F.struct(
            shard.alias("shard"),
            F.when(key == _blocking_key(length, direction), direction).alias(
                "direction"
            ),
        )

    assignments = [
        assign_shard(length + delta, direction)
        for direction in (RIGHTWARDS, LEFTWARDS)
        for delta in (-1, 1)
    ]
    sharded_df = vocabulary_df.select(
        "word", F.col("n").cast("bigint"), F.inline(F.array(*assignments))
    )
    parts_df = sharded_df.groupBy("shard").agg(
        F.ceil(n_symbols / (2 * index_symbols)).alias("n_parts")
    )
    sharded_df = look_up(
        sharded_df,
        stage(parts_df.filter(F.col("n_parts") > 1), "crowded-shards"),
        "shard",
        by="word",
    )

    n_parts = F.coalesce("n_parts", F.lit(1))
    own_part = F.col("own")
    other_part = F.col("other")
    salted_df = sharded_df.withColumn("own", F.pmod(F.xxhash64("word"), n_parts))
    salted_df = salted_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    index_row = (
        own_part,
        other_part,
        F.lit(True),
        F.when(own_part == other_part, F.col("direction")),
    )
    query_row = (
        other_part,
        own_part,
        F.lit(False),
        F.when(own_part != other_part, F.col("direction")),
    )
    roles = F.stack(F.lit(2), *index_row, *query_row).alias(
        "index_part", "query_part", "indexed", "direction"
    )
    return salted_df.select("shard", "word", "n", roles).filter(
        F.col("indexed") | F.isnotnull("direction")
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    entries = (
        tile.filter(tile["indexed"])
        .group_by(["word", "n"], use_threads=False)
        .aggregate([])
    )
    query_words = {
        d: tile["word"].filter(pc.equal(tile["direction"], d))
        for d in (RIGHTWARDS, LEFTWARDS)
    }
    texts = build_delimited_texts(
        *(words.to_numpy() for words in (entries["word"], *query_words.values()))
    )
    index = BidirectionalIndex(
        texts[0], 1 + max(int(text.symbols.max()) for text in texts)
    )

    def search(direction: int, queries) -> pa.Table:
        lengths = np.diff(queries.delimiters) - 1
        words = query_words[direction]
        n_exact = lengths // 2 if direction == RIGHTWARDS else lengths - lengths // 2
        matches = index.one_edit_away(
            queries, n_exact, pc.is_in(words, entries["word"]).to_numpy(), direction
        )
        query_ids, entry_ids = np.hstack([np.zeros((2, 0), int), *matches])
        columns = {
            "word": words.take(query_ids),
            "direction": np.full(len(query_ids), direction, np.int32),
        }
        return pa.table(
            {
                **columns,
                "near": entries["word"].take(entry_ids),
                "near_n": entries["n"].take(entry_ids),
            }
        )

    return pa.concat_tables(map(search, query_words, texts[1:]))


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Chains are short, as counts grow geometrically."""
    edges_df = forms_df.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        ancestors_df = stage(
            salted_join(
                edges_df, edges_df.toDF("root", "above"), "root", by="word", how="left"
            ),
            "roots",
        )
        edges_df = ancestors_df.select(
            "word", F.coalesce("above", "root").alias("root")
        )
        if ancestors_df.filter(F.isnotnull("above")).isEmpty():
            return edges_df
