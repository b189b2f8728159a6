"""Test token alignment against a reference implementation that encodes full texts and counts pairs in a dictionary."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm import queries
from chartloom.llm.alignment import align_tokenizers
from chartloom.llm.spilled_runs import SpillConfig
from chartloom.llm.token_groups import DEFAULT_VOCABULARIES, TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_prose,
    collect_sorted_tuples,
)
from tests.support import data_dir, executed_plans, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        " ",
        "\x1c",
        "\x00",
        "﻿",
    ],
    *[
        "the",
        "Tokenizers",
        "it's",
        "'ll",
        "12345",
        ".",
        "...",
        "é",
        "naïve",
        "да",
        "語",
        "ก",
        "한",
        "😀",
        "�",
    ],
    *["<|endoftext|>", "<s>", "<unk>", "<0x41>"],
]


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    path_a, path_b = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_VOCABULARIES
    )
    tokenizer_a = Tokenizer.from_file(path_a)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=path_b)


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer_a, tokenizer_b = plain_tokenizers()
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    ids_a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    # A byte-level token has one character per byte.
    ends_a, ends_b = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (map(tokenizer_a.id_to_token, ids_a), pieces)
    )
    spans = pairwise(sorted(ends_a.keys() & ends_b.keys()))
    return [
        (ids_a[ends_a[start] : ends_a[end]], ids_b[ends_b[start] : ends_b[end]])
        for start, end in spans
    ]


def serialise_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    doc_groups = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def build_document_row(doc_id, groups: list) -> tuple:
        token_pairs = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[a, b] == max_counts[b] for a, b in token_pairs)
        return (
            doc_id,
            *token_counts,
            len(groups),
            serialise_groups(groups),
            n_best,
            sum(map(counts.get, token_pairs)),
        )

    pairs = [(a, b, count, count == max_counts[b]) for (a, b), count in counts.items()]
    return sort_null_safe(
        build_document_row(*row) for row in doc_groups
    ), sort_null_safe(pairs)


@pytest.fixture(scope="module")
def tokenizers(spark) -> TokenizerPair:
    return TokenizerPair.default(spark)


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize(
    "pieces",
    [EDGE_CASE_FRAGMENTS, [*EDGE_CASE_FRAGMENTS, "▁"]],
    ids=["spelled", "some not spelled"],
)
def test_edge_case_groups_match_full_text_encoding(
    tokenizers, monkeypatch, by_word, pieces
):
    monkeypatch.setattr("chartloom.llm.token_groups._TEXT_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr("chartloom.llm.token_groups._CACHE_BYTES", 200_000)
    rng = random.Random(0)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(6000)]
    aligned = pa.Table.from_batches(
        replace(tokenizers, by_word=by_word).align(pa.array(texts))
    )
    assert aligned["groups"].to_pylist() == [
        serialise_groups(reference_groups(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "spilling", [SpillConfig(), SpillConfig(run_records=1, radix=3, fan_in=2)]
)
def test_edge_case_rows_match_reference_across_spill_configs(
    spark, tokenizers, spilling
):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "a▁b is not spelled"),
        (10, "0" * 100_000),
        *((n, generate_prose(n)) for n in range(20, 60)),
    ]
    aligned = align_tokenizers(
        documents(spark, rows).repartition(7), tokenizers, spilling
    )
    assert (
        collect_sorted_tuples(aligned.documents),
        collect_sorted_tuples(aligned.pairs),
    ) == reference_alignment(rows)


def test_counts_map_to_correct_rows_after_multiple_spills(
    spark, tokenizers, monkeypatch
):
    monkeypatch.setattr("chartloom.llm.token_groups._TEXT_BYTES_AT_ONCE", 1000)
    rows = [(n, generate_prose(n % 40) if n % 7 else None) for n in range(150)]
    aligned = align_tokenizers(
        documents(spark, rows).coalesce(1),
        tokenizers,
        SpillConfig(run_records=900, fan_in=3),
    )
    assert collect_sorted_tuples(aligned.documents) == reference_alignment(rows)[0]


def test_tied_pairs_are_all_marked_best(spark, tokenizers):
    aligned = align_tokenizers(
        documents(spark, [(1, "17"), (2, "27"), (3, "17 27 37")]), tokenizers
    )
    assert collect_sorted_tuples(aligned.pairs, "count", "is_best") == [
        (1, False),
        (2, True),
        (2, True),
    ]
    counts = collect_sorted_tuples(
        aligned.documents, "doc_id", "n_groups", "n_best", "count_sum"
    )
    assert counts == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 3, 2, 5)]


def test_neither_texts_nor_postings_are_shuffled(spark, tokenizers):
    with executed_plans(spark) as plans:
        queries.token_alignments(spark, data_dir("sf0.001")).collect()
    shuffle_inputs = [
        part.partition("\n")[0]
        for plan in plans
        for part in plan.split(") Exchange\n")[1:]
    ]
    assert shuffle_inputs and not any(
        "text#" in columns or "postings#" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, tokenizers, rows):
    aligned = align_tokenizers(documents(spark, rows), tokenizers)
    assert (
        collect_sorted_tuples(aligned.documents),
        collect_sorted_tuples(aligned.pairs),
    ) == reference_alignment(rows)


def test_token_alignments_match_reference_on_sample_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dir("sf0.001"), "documents")
    ]
    expected = [
        (
            doc_id,
            n_a,
            n_b,
            n,
            n,
            n_best,
            count_sum,
            hashlib.sha256(groups.encode()).hexdigest() if n else "",
        )
        for doc_id, n_a, n_b, n, groups, n_best, count_sum in reference_alignment(rows)[
            0
        ]
    ]
    assert collect_sorted_tuples(
        queries.token_alignments(spark, data_dir("sf0.001"))
    ) == sort_null_safe(expected)


def test_token_mapping_selects_most_frequent_aligned_token(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dir("sf0.001"), "documents")
    ]
    pair_counts = defaultdict(Counter)
    for a, b, count, _ in sorted(reference_alignment(rows)[1]):
        pair_counts[b][a] = count
    expected = [
        (b, a, n, n / counts.total())
        for b, counts in pair_counts.items()
        for a, n in counts.most_common(1)
    ]
    assert collect_sorted_tuples(
        queries.token_mapping(spark, data_dir("sf0.001"))
    ) == sort_null_safe(expected)
