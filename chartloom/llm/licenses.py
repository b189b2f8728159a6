"""Licence detection by exact phrase matching and an exact set-similarity join of text blocks with licence templates.

Blocks and templates are represented as sets of tokens (word bigrams). A block contains a template if it has at least
the fraction ``threshold`` of the template's tokens. Tokens are ordered by ascending corpus frequency, so the prefix,
length and positional filters of Xiao et al. (2008) leave few candidate pairs to verify, with no false negatives.
Only built-in Spark functions run on the executors.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import indices, let
from chartloom.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from chartloom.llm.rows import (
    salted_join_by_key,
    null_to_empty,
    find_hot_row_keys,
    row_key,
)
from chartloom.operators.relational import literal_table
from chartloom.runtime.workspace import stage

THRESHOLD = 0.8
MAX_TEMPLATE_TOKENS = 500_000
# Lowercase letters, digits and non-ASCII characters. Java matches this several times faster than the negated class.
WORD = "[a-z0-9\x80-\U0010ffff]+"
# A blank line, or a line break after a sentence. This keeps the lines of a wrapped sentence in one block.
BLOCK_END = r"[.!?\n][ \t\r]*+\n"


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase matches (``places``), sorted ``labels`` and a ``score`` for each row.

    Each entry in ``places`` holds a phrase's 0-based start position (``word``) and its ``label``. ``labels`` covers
    both phrase and template matches. The score is 1 if a phrase matches, otherwise the highest containment that meets
    the threshold, or 0 if none does.

    Texts of any length are scanned in full, and null text is treated as empty. Rows with a null or duplicate id are
    each scanned, other columns are ignored, and empty input returns no rows. Ties within a family go to the longest
    template.
    """
    matches = _match_templates(documents, templates, threshold)
    best_matches = matches.groupBy("key", "block", "family").agg(
        F.max(F.struct("containment", "size", "label")).alias("best")
    )
    doc_matches = best_matches.groupBy("key").agg(
        F.collect_set("best.label").alias("found"),
        F.max("best.containment").alias("best"),
    )

    scanned = documents.select(
        row_key().alias("key"),
        F.inline(F.array(_find_phrase_positions(F.col("text"), phrases))),
    )
    labels = F.array_sort(
        F.array_union(F.col("places.label"), F.coalesce("found", F.array()))
    )
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    return salted_join_by_key(
        scanned, doc_matches, find_hot_row_keys(documents)
    ).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "places",
        labels.alias("labels"),
        score.alias("score"),
    )


def find_template_blocks(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return all template matches: ``doc_id``, 0-based ``block`` and ``template``, ``label`` and ``containment``.

    Edge cases are handled as in :func:`scan_licenses`, except that duplicate rows are reported once.
    """
    matches = _match_templates(documents, templates, threshold)
    return matches.select(
        F.col("key.id").alias("doc_id"), "block", "template", "label", "containment"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _find_phrase_positions(text: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(words: Column, phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                [words[start + offset] == word for offset, word in enumerate(phrase)],
            )

        n_starts = F.when(
            F.array_contains(words, max(phrase, key=len)),
            F.size(words) - len(phrase) + 1,
        )
        starts = F.filter(indices(n_starts), matches_at)
        label_col = F.lit(label).alias("label")
        return F.transform(
            starts,
            lambda start: F.struct(start.cast("bigint").alias("word"), label_col),
        )

    def scan_words(words: Column) -> Column:
        empty_array = F.array().cast("array<struct<word: bigint, label: string>>")
        matches = [
            find_phrase(words, re.findall(WORD, phrase.lower()), label)
            for phrase, label in phrases.items()
        ]
        n_words = F.size(words).cast("bigint")
        return F.struct(
            n_words.alias("n_words"),
            F.sort_array(F.concat(empty_array, *matches)).alias("places"),
        )

    return let(_words(null_to_empty(text)), scan_words)


def _match_templates(
    documents: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    spark = documents.sparkSession
    token_sets = [_bigram_set(template.text) for template in templates]
    if (
        not 0 < threshold <= 1
        or not all(token_sets)
        or sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"Expected a threshold above 0 and up to 1, two words or more in each template,"
            f" and at most {MAX_TEMPLATE_TOKENS:,} tokens in all"
        )

    def broadcast_table(rows: Sequence[Sequence], schema: str) -> DataFrame:
        return F.broadcast(literal_table(spark, rows, schema))

    # Tokens absent from every template cannot contribute to an overlap, so filter them out before any shuffle.
    vocabulary = sorted(set().union(*token_sets))
    token_lookup = broadcast_table(
        [(*pair, token) for token, pair in enumerate(vocabulary)],
        "a string, b string, token int",
    )
    tokens = stage(
        _extract_bigrams(documents).join(token_lookup, ["a", "b"]).drop("a", "b"),
        "block-tokens",
    )
    token_counts = dict(tokens.groupBy("token").count().collect())
    tokens_by_frequency = sorted(
        range(len(vocabulary)), key=lambda token: token_counts.get(token, 0)
    )
    rank_by_bigram = {
        vocabulary[token]: rank for rank, token in enumerate(tokens_by_frequency)
    }

    template_rows, prefix_rows = [], []
    for template_id, (template, token_set) in enumerate(zip(templates, token_sets)):
        ranks, min_overlap = sorted(map(rank_by_bigram.get, token_set)), max(
            math.ceil(threshold * len(token_set) - 1e-9), 1
        )
        template_rows.append(
            (
                template_id,
                template.label,
                template.family or template.label,
                len(ranks),
                min_overlap,
                ranks,
            )
        )
        prefix_rows += [
            (rank, template_id, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    global_min_overlap = min(
        (min_overlap for *_, min_overlap in prefix_rows), default=1
    )

    ranked_tokens = tokens.join(
        broadcast_table(list(enumerate(tokens_by_frequency)), "rank int, token int"),
        "token",
    )
    blocks = ranked_tokens.groupBy("key", "block").agg(
        F.sort_array(F.collect_set("rank")).alias("ranks")
    )
    eligible_blocks = blocks.filter(F.size("ranks") >= global_min_overlap)
    prefix = F.slice("ranks", 1, F.size("ranks") - global_min_overlap + 1)
    probes = eligible_blocks.select("*", F.posexplode(prefix).alias("place", "rank"))
    prefix_matches = probes.join(
        broadcast_table(prefix_rows, "rank int, template int, needed int"), "rank"
    )
    # Positional filter: the overlap starts at the first shared token, so enough block tokens must remain from there.
    candidates = prefix_matches.filter(
        F.size("ranks") - F.col("place") >= F.col("needed")
    )

    template_schema = "template int, label string, family string, size int, needed int, template_ranks array<int>"
    pairs = candidates.select("key", "block", "ranks", "template").distinct()
    pairs = pairs.join(broadcast_table(template_rows, template_schema), "template")
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    return pairs.filter(overlap >= F.col("needed")).withColumn(
        "containment", overlap / F.col("size")
    )


def _bigram_set(text: str) -> set[tuple[str, str]]:
    words = re.findall(WORD, text.lower())
    return set(zip(words, words[1:]))


def _extract_bigrams(documents: DataFrame) -> DataFrame:
    """Explode documents into word bigrams (``a``, ``b``), each with its ``key`` and ``block``."""
    texts = documents.select(row_key().alias("key"), "text")
    blocks = texts.select(
        "key", F.posexplode(F.split("text", BLOCK_END)).alias("block", "text")
    )
    words = blocks.select("key", "block", _words(F.col("text")).alias("a"))
    bigrams = F.arrays_zip("a", F.slice("a", 2, F.size("a")).alias("b"))
    return words.select("key", "block", F.inline_outer(bigrams))
