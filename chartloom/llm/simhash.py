"""Near-duplicate detection with SimHash (Charikar, 2002). Fingerprints are deduplicated before the similarity search."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.anchors import TILE_SIDE, link_fingerprints
from chartloom.llm.components import find_component_roots
from chartloom.llm.rows import per_text, row_key, filter_by_keys
from chartloom.operators.skew import salted_join
from chartloom.runtime.workspace import stage

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Texts match if their fingerprints are within Hamming distance ``max_distance``. ``tile_side`` only sets task size."""

    shingle_words: int = 3
    max_distance: int = 3
    tile_side: int = TILE_SIDE

    def fingerprint(self, data: bytes) -> int:
        """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

        The text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single
        shingle, and a text with no words has fingerprint 0.
        """
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            ),
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
        )


def find_near_duplicate_groups(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any other. Rows with null or
    duplicate ids are preserved; ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """
    members_df = stage(_assign_components(documents_df, config), "simhash-members")
    component_ids_df = members_df.groupBy("root").agg(
        F.min("key.id").alias("component_id")
    )
    labeled_df = salted_join(members_df, component_ids_df, "root", by="key")
    return labeled_df.select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, nulls first. Ties are broken by a digest of the text, then arbitrarily.
    """
    members_df = stage(
        _assign_components(documents_df, config).groupBy("root", "key").count(),
        "simhash-members",
    )
    joined_df = salted_join(
        members_df,
        members_df.groupBy("root").agg(F.min("key").alias("first")),
        "root",
        by="key",
    )
    is_canonical = F.col("key") == F.col("first")
    # If the canonical row's key is duplicated, remove all its copies along with the near-duplicates, then add one back.
    drop_keys_df = stage(
        joined_df.filter(~is_canonical | (F.col("count") > 1)).select("key", "first"),
        "near-duplicates",
    )
    deduped_df = filter_by_keys(documents_df, drop_keys_df, listed=False)
    if not (restore_keys_df := drop_keys_df.filter(is_canonical)).isEmpty():
        deduped_df = deduped_df.union(
            filter_by_keys(documents_df, restore_keys_df, listed=True).dropDuplicates(
                ["key"]
            )
        )
    return deduped_df.select("row.*")


def _assign_components(documents_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the ``root`` fingerprint of its connected component."""
    fingerprint = per_text(config.fingerprint, "bigint")
    hashed_df = stage(
        documents_df.select(row_key().alias("key"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    distinct_df = stage(
        hashed_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = find_component_roots(
        link_fingerprints(distinct_df, config.max_distance, config.tile_side)
    )
    joined_df = salted_join(
        hashed_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        by="key",
        how="left",
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
