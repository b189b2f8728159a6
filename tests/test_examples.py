"""Tests for tokenization, chunking, encoding and training example sampling."""

import pytest
from pyspark.sql import functions as F

from chartloom.functions.tokens import split_balanced_chunks
from chartloom.models.config import TaskConfig
from chartloom.operators.encoding import Encoding
from chartloom.plans import examples
from chartloom.sources.encoded import load_encoded
from tests.support import read_csv_rows, write_files


def encode(spark, encoding: Encoding, pairs: list[tuple[list[int], list[int]]]) -> list:
    return encoding.pad(
        encoding.join(
            spark.createDataFrame(pairs, "a array<int>, b array<int>"), "a", "b"
        )
    ).collect()


def test_remainder_tokens_are_assigned_to_leading_chunks(spark):
    chunks_col = split_balanced_chunks(F.sequence(F.lit(1), F.lit(101)), F.lit(50))
    chunks, empty_result = (
        spark.range(1)
        .select(
            chunks_col, split_balanced_chunks(F.array().cast("array<int>"), F.lit(50))
        )
        .first()
    )
    assert chunks == [list(range(1, 35)), list(range(35, 69)), list(range(69, 102))]
    assert empty_result == []


def test_max_chunk_size_is_configurable_per_side(spark, tables):
    sides_df = examples.chunk_pair_sides(
        spark, tables, max_chunk_size=33, max_discharge_chunk_size=31
    )
    sizes_by_side = dict(
        sides_df.groupBy("side")
        .agg(F.sort_array(F.collect_set("chunk_size")))
        .collect()
    )
    assert sizes_by_side == {"admission": [30, 31, 32, 33], "discharge": [30, 31]}


def test_pair_encoding_adds_special_tokens_and_pads_left_or_right(spark):
    (right_padded,) = encode(spark, Encoding(8), [([7, 8], [9])])
    assert right_padded.input_ids == [1, 7, 8, 2, 9, 2, 0, 0]
    assert right_padded.segment_ids == [0, 0, 0, 0, 1, 1, 0, 0]
    assert right_padded.padding_mask == [1, 1, 1, 1, 1, 1, 0, 0]
    (left_padded,) = encode(
        spark,
        Encoding(8, padding_id=5, start_id=101, separator_id=102, pad_left=True),
        [([7, 8], [9])],
    )
    assert left_padded.input_ids == [5, 5, 101, 7, 8, 102, 9, 102]
    assert left_padded.segment_ids == [4, 4, 0, 0, 0, 0, 1, 1]
    assert left_padded.padding_mask == [0, 0, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("max_length", [3, 10, 11])
def test_truncation_matches_iterative_longest_first(spark, max_length):
    pairs = [([7] * a, [8] * b) for a in range(12) for b in range(12)]
    for (first, second), row in zip(pairs, encode(spark, Encoding(max_length), pairs)):
        n_ids = len(first) + len(second)
        while len(first) + len(second) > max_length - 3:
            (first if len(first) > len(second) else second).pop()
        assert (
            row.input_ids == [1, *first, 2, *second, 2, *[0] * max_length][:max_length]
        )
        assert row.n_dropped == n_ids - len(first) - len(second)


def test_padding_rejects_sequences_over_max_length(spark):
    joined_df = Encoding(8).join(
        spark.createDataFrame([([7] * 6,)], "a array<int>"), "a"
    )
    with pytest.raises(Exception, match="does not have 5 elements"):
        Encoding(5).pad(joined_df).collect()


def test_chunking_and_encoding_use_wordpiece_vocabulary_file(spark, tmp_path):
    tokens = ["[SEP]", "[PAD]", "[CLS]", "un", "##well", "##s", "[UNK]", "!"]
    write_files(
        tmp_path,
        {
            "vocab.txt": "\n".join(tokens),
            "corpus/a_train.txt": "UnWells  unx!\n[SEP]\nun\n",
        },
    )
    corpus_dir = str(tmp_path / "corpus")
    options = {"vocabulary": str(tmp_path / "vocab.txt")}

    tokenized_row = (
        examples.tokenize_subwords(spark, corpus_dir, **options)
        .filter("side = 'admission'")
        .first()
    )
    assert tokenized_row.tokens == ["un", "##well", "##s", "[UNK]", "!"]
    assert (tokenized_row.token_ids, tokenized_row.offsets) == (
        [3, 4, 5, 6, 7],
        [0, 2, 6, 9, 12],
    )
    assert tokenized_row.start_of_word == [True, False, False, True, False]

    chunks_df = examples.chunk_pair_sides(
        spark, corpus_dir, subwords=True, min_chunk_size=2, max_chunk_size=2, **options
    )
    assert chunks_df.filter("side = 'admission'").first().chunk_texts == [
        "UnWell",
        "s  unx",
        "!",
    ]
    encoded_row = examples.encode_text_pairs(
        spark, corpus_dir, subwords=True, encoding=Encoding(10), **options
    ).first()
    assert encoded_row.input_ids == [2, 3, 4, 5, 6, 7, 0, 3, 0, 1]


def test_sequence_length_stats_support_subwords(spark, odd_tables):
    stats_df = examples.sequence_length_stats(spark, odd_tables, subwords=True)
    (encoded_row,) = (
        examples.encode_text_pairs(spark, odd_tables, subwords=True)
        .filter("split = 'val'")
        .collect()
    )
    assert stats_df.filter(
        "dataset = 'pairs' AND split = 'val'"
    ).first().max_length == sum(encoded_row.padding_mask)


def test_examples_are_partitioned_by_split_and_saved_with_reports(
    spark, odd_tables, tmp_path
):
    examples.pair_training_examples(spark, odd_tables, str(tmp_path), seed=1)
    rows = examples.pair_training_examples(
        spark, odd_tables, str(tmp_path), encoding=Encoding(128)
    ).collect()
    output_dir = tmp_path / "pair_examples"
    assert sorted(path.name for path in output_dir.glob("table/split=*")) == [
        "split=train",
        "split=val",
    ]
    assert sorted(load_encoded(spark, str(output_dir)).collect()) == sorted(rows)
    assert len({row[:4] for row in rows}) == len(rows)
    assert {len(vector) for row in rows for vector in row[-3:]} == {128}
    assert read_csv_rows(output_dir / "reports" / "splits_without_mismatches") == [
        {"split": "val", "n_records": "1"}
    ]
    assert len(read_csv_rows(output_dir / "reports" / "incomplete_records")) == 3


@pytest.mark.parametrize(
    "multilabel, label_ids",
    [(False, [[0], [0], [], []]), (True, [[1, 0, 1], [1, 0, 1], [0, 1, 0], [0, 0, 0]])],
)
def test_encode_task_supports_files_without_id_column(
    spark, tmp_path, multilabel, label_ids
):
    csv_text = 'text,tags\nunwell,a\nunwell,a\nUnwell un,"b,unlisted"\n,\n'
    write_files(
        tmp_path,
        {"vocab.txt": "[PAD]\n[CLS]\n[SEP]\n[UNK]\nun\n##well", "test.csv": csv_text},
    )
    config = TaskConfig(
        "task",
        None,
        "tags",
        list("aba"),
        test_file=str(tmp_path / "test.csv"),
        multilabel=multilabel,
    )
    examples.encode_task(
        spark,
        config,
        str(tmp_path),
        vocabulary=str(tmp_path / "vocab.txt"),
        encoding=Encoding(5),
    )
    encoded_rows = (
        load_encoded(spark, str(tmp_path / "task_encoded"))
        .orderBy("row_name")
        .collect()
    )
    assert [row[:4] for row in encoded_rows] == [
        ("test", None, f"test.csv:{n}", 2 if n < 3 else 0) for n in range(4)
    ]
    assert [row.input_ids for row in encoded_rows] == [
        [1, 4, 5, 2, 0],
        [1, 4, 5, 2, 0],
        [1, 3, 4, 2, 0],
        [1, 2, 0, 0, 0],
    ]
    assert [row.label_ids for row in encoded_rows] == label_ids
