"""Test sequence packing against a brute-force search over cuts, and check that token IDs round-trip exactly."""

import os
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from chartloom.llm import queries
from chartloom.llm.encoder import Encoder
from chartloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from chartloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_sorted_tuples,
)
from tests.support import collect_dicts, read_table_rows


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder.default(spark)


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("unpadded", [(), (4, 8), (1, 2, 4, 8)])
@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_cost(unpadded, segments):
    boundaries = list(accumulate(length for length, _ in segments))
    penalties = dict(zip(boundaries, (penalty for _, penalty in segments)))

    def compute_cost(cuts) -> float:
        lengths = np.diff([0, *cuts])
        padding = sum(10 - length for length in lengths if length not in unpadded)
        return np.inf if lengths.max() > 10 else padding + sum(map(penalties.get, cuts))

    candidates = (
        [*inner, boundaries[-1]]
        for n in range(len(boundaries))
        for inner in combinations(boundaries[:-1], n)
    )
    cuts = find_optimal_cuts(boundaries, list(penalties.values()), 10, unpadded)
    assert cuts[-1] == boundaries[-1] and compute_cost(cuts) == min(
        map(compute_cost, candidates)
    )


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\u0301",
    "~",
    "'s",
    "ΑΣ",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [".", ",", "!", "\x1c", "word", "Élan", "àíßÿÞ", "×", "ª"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, fragments):
    texts = [*fragments, "".join(fragments), ""]
    assert [ids.tolist() for ids, _ in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_encodes_each_word_when_tokenizer_lacks_end_of_word_marker():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "~": 1, ".": 2, "One": 3, "one": 4}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoded = Encoder(tokenizer.to_str(), by_word=True).encode(
        pa.array(["One one. two"])
    )
    assert [(ids.tolist(), ends.tolist()) for ids, ends in encoded] == [
        ([3, 4, 2, 0], [3])
    ]


def test_full_cache_and_small_batches_preserve_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("chartloom.llm.encoder._CACHE_BYTES", 5000)
    monkeypatch.setattr("chartloom.llm.encoder._TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr("chartloom.llm.encoder._TEXT_BYTES_PER_LOOKUP", 2000)
    texts = [generate_prose(n % 7, 10 * n) for n in range(30)]
    assert [
        ids.tolist() for ids, _ in replace(encoder).encode(pa.array(texts))
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize("by_word", [True, False])
def test_sentence_boundaries_match_across_encoding_modes(encoder, by_word):
    texts = pa.array(
        ["First.", "", 'One two. Is it 4.5 at example.com? "Yes!"\nAnd so on']
    )
    assert [
        ends.tolist() for _, ends in replace(encoder, by_word=by_word).encode(texts)
    ] == [[2], [], [3, 13, 16]]


@pytest.mark.parametrize("by_word", [True, False])
def test_newline_is_sentence_boundary(encoder, by_word):
    texts = pa.array(["\n", "\nred green\r\n\nblue.\nblack\n", "\nwhite"])
    assert [
        ends.tolist() for _, ends in replace(encoder, by_word=by_word).encode(texts)
    ] == [[], [2, 4, 5], []]


def min_sequence_count(texts: list[str], tokenize) -> int:
    """Count the sequences used by greedily packing whole sentences, the minimum for any order-preserving packing."""
    n_sequences, remaining = 0, 0
    for text in texts:
        *lengths, last_length = [
            len(tokenize(sentence)) for sentence in re.split(r"(?<=[.!?])\s", text)
        ]
        for length in [*lengths, last_length + 1]:
            for n_tokens in [length] if length <= 2048 else [1] * length:
                n_sequences, remaining = (
                    (n_sequences, remaining - n_tokens)
                    if n_tokens <= remaining
                    else (n_sequences + 1, 2048 - n_tokens)
                )
    return n_sequences


def test_packs_sample_table_losslessly_with_low_padding(spark, tables, ids_of):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
        )
    )
    ids_by_doc = {doc_id: ids_of(text) + [1] for doc_id, text in texts.items()}
    pieces = sorted(
        collect_dicts(queries.packed_pieces(spark, tables)),
        key=lambda row: (row["sequence_id"], row["offset"]),
    )
    assert [piece["doc_id"] for piece in pieces] == sorted(
        piece["doc_id"] for piece in pieces
    )
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["offset"]) == (
            doc_offsets[piece["doc_id"]],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4").tobytes()
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    padded_total = sum(map(PackingConfig().padded_length, sequence_lengths.values()))
    assert max(
        sequence_lengths.values()
    ) <= 2048 and padded_total <= 2048 * min_sequence_count(
        list(texts.values()), ids_of
    )
    assert sequence_lengths.total() > 0.99 * padded_total


def test_minimizes_sequence_count_when_short_sequences_are_disabled(
    spark, tables, encoder, ids_of
):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
        )
    )
    pieces = pack_documents(
        read_table(spark, tables, "documents"),
        encoder,
        PackingConfig(min_unpadded=2048),
    )
    assert pieces.select("sequence_id").distinct().count() <= min_sequence_count(
        list(texts.values()), ids_of
    )


def test_cuts_at_sentence_boundaries_unless_sentence_exceeds_capacity(spark, encoder):
    df = documents(spark, [(1, "one two three. " * 5), (2, "word " * 25)])
    pieces = collect_sorted_tuples(
        pack_documents(df, encoder, PackingConfig(capacity=10)),
        "doc_id",
        "start",
        "length",
        "sequence_id",
    )
    assert all(start % 4 == 0 for doc_id, start, *_ in pieces if doc_id == 1)
    assert (
        sum(length for _, _, length, _ in pieces) == 47
        and len({piece[-1] for piece in pieces}) == 6
    )


def test_shards_preserve_order_regardless_of_partitioning(spark, encoder):
    df = documents(
        spark,
        [(n**5 - 1000, generate_prose(n, 20)) for n in range(300)] + [(None, "first")],
    )
    config = PackingConfig(capacity=128, shard_bytes=5000, plan_tokens=1500)
    pieces = sorted(
        collect_sorted_tuples(
            pack_documents(df, encoder, config), "sequence_id", "offset", "doc_id"
        )
    )
    repartitioned_pieces = pack_documents(df.repartition(7), encoder, config)
    assert pieces == sorted(
        collect_sorted_tuples(repartitioned_pieces, "sequence_id", "offset", "doc_id")
    )
    first_id, *other_ids = [doc_id for *_, doc_id in pieces]
    assert (
        first_id is None
        and other_ids == sorted(other_ids)
        and len({piece[0] >> 32 for piece in pieces}) > 3
    )


@pytest.mark.parametrize(
    "crowded_id", [lambda n: None, lambda n: 7, lambda n: 2**62 + n]
)
def test_skewed_ids_are_distributed_across_shards_in_order(spark, encoder, crowded_id):
    rows = [
        (crowded_id(n) if n < 400 else n, generate_prose(n, 20)) for n in range(600)
    ]
    pieces = pack_documents(
        documents(spark, rows), encoder, PackingConfig(capacity=128, shard_bytes=5000)
    )
    first_pieces = sorted(
        collect_sorted_tuples(
            pieces.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    )
    assert [doc_id for *_, doc_id in first_pieces] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: n or 0
    )
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, *_ in first_pieces).values())
        < 100
    )


@pytest.mark.parametrize("doc_id", [lambda n: 2**62 + 3 * n, lambda n: 7])
def test_shard_size_stays_bounded_beyond_max_ranges(
    spark, encoder, monkeypatch, doc_id
):
    monkeypatch.setattr("chartloom.llm.packing.MAX_RANGES", 2)
    rows = [(doc_id(n), generate_prose(n, 20)) for n in range(600)]
    pieces = pack_documents(
        documents(spark, rows), encoder, PackingConfig(capacity=128, shard_bytes=5000)
    )
    first_pieces = sorted(
        collect_sorted_tuples(
            pieces.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    )
    assert [packed_id for *_, packed_id in first_pieces] == [
        input_id for input_id, _ in rows
    ]
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, *_ in first_pieces).values())
        < 100
    )


def test_duplicate_rows_are_distributed_across_shards(spark, encoder):
    df = spark.range(0, 900, 1, 12).selectExpr(
        "if(id % 3 = 0, id, 452) AS doc_id", f"'{generate_prose(1, 20)}' AS text"
    )
    pieces = pack_documents(df, encoder, PackingConfig(capacity=128, shard_bytes=8000))
    first_pieces = sorted(
        collect_sorted_tuples(
            pieces.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    )
    assert [doc_id for *_, doc_id in first_pieces] == sorted(
        [*range(0, 900, 3), *[452] * 600]
    )
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, *_ in first_pieces).values())
        <= 150
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark, encoder, ids_of):
    config = PackingConfig(capacity=100)
    pieces = pack_documents(documents(spark, EDGE_CASE_ROWS), encoder, config)
    stream = defaultdict(list)
    for row in (
        assemble_sequences(pieces, config, pad_id=-1).orderBy("sequence_id").collect()
    ):
        n_ids = sum(row.piece_lengths)
        assert len(row.input_ids) == (
            n_ids if n_ids in (1, 2, 4, 8, 16, 32, 64) else 100
        )
        stream["ids"] += row.input_ids[:n_ids]
        stream["padding"] += row.input_ids[n_ids:]
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (-np.inf if row[0] is None else row[0], row[1] or ""),
    )
    assert stream["ids"] == [
        token for _, text in sorted_rows for token in [*ids_of(text), 1]
    ]
    assert set(stream["padding"]) == {-1}
    assert pack_documents(documents(spark, []), encoder).count() == 0


def test_byte_level_tokenizer_round_trips_text(spark):
    encoder = Encoder.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = generate_prose(1, 200)
    pieces = pack_documents(
        documents(spark, [(1, text)]), encoder, PackingConfig(capacity=64, end_id=50256)
    )
    ids = np.frombuffer(
        b"".join(row.ids for row in pieces.orderBy("start").collect()), "<u4"
    )
    assert Tokenizer.from_str(encoder.definition).decode(ids.tolist()) == text
