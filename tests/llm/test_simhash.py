"""Test SimHash groups against reference fingerprints and brute-force pairwise Hamming distances."""

import random
from itertools import combinations

import pytest
import xxhash

from chartloom.llm import queries
from chartloom.llm.anchors import link_fingerprints, assign_anchors
from chartloom.llm.components import find_component_roots
from chartloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from chartloom.operators.relational import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower_ascii,
    collect_sorted_tuples,
    split_words,
)
from tests.support import read_table_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "one TWO", "a b c", "a b c d", "É é x\x0by\x1cz", "w " * 70_000],
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert SimHashConfig().fingerprint(text.encode()) == signed(
        reference_fingerprint(text)
    )


def test_groups_match_reference_on_sample_table(spark, tables):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(tables, "documents")
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    ]
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, tables)
    ) == sort_null_safe(expected)


@pytest.mark.parametrize(
    "max_distance, tile_side", [(0, 500), (1, 500), (3, 500), (3, 7), (5, 40)]
)
def test_anchor_components_match_all_pairs_components(spark, max_distance, tile_side):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]:
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))),
        }
    dense_cluster = {5 << 32 | rng.getrandbits(22) for _ in range(300)}
    fingerprints = sorted(map(signed, fingerprints | dense_cluster))
    df = literal_table(spark, [[value] for value in fingerprints], "fingerprint bigint")
    edges = collect_sorted_tuples(link_fingerprints(df, max_distance, tile_side))
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    df = spark.range(1024).toDF("fingerprint")
    assert assign_anchors(df, 3).count() <= 34 * 1024
    assert link_fingerprints(df, 3).count() <= 8 * 1024


def test_connected_components_of_long_paths_and_stars(spark):
    path = random.Random(0).sample(range(150), 150)
    pairs = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(200, 260)),
        *((999, n) for n in range(300, 700)),
    ]
    edges_df = literal_table(
        spark, [sorted(pair) for pair in pairs], "parent bigint, child bigint"
    )
    expected = reference_components({node for pair in pairs for node in pair}, pairs)
    assert collect_sorted_tuples(find_component_roots(edges_df)) == sort_null_safe(
        item for item in expected.items() if item[0] != item[1]
    )


def test_handles_edge_case_rows(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    component_ids = [1, 1, 1, 4, 4, 4, None, 1, 4, -8, 2**62]
    expected = sort_null_safe(
        (doc_id, component_id)
        for (doc_id, _), component_id in zip(EDGE_CASE_ROWS, component_ids)
    )
    assert (
        collect_sorted_tuples(find_near_duplicate_groups(df), "doc_id", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_null_safe(
        EDGE_CASE_ROWS[index] for index in (3, 5, 6, 7, 9, 10)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
