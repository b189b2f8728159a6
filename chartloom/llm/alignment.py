"""Aligning the tokens of two tokenizers over a corpus, as needed to distil a model into one with another vocabulary.

Texts are tokenized once and never shuffled. That pass stores a row per document beside the runs of its links, which are
then counted and handed back by ``spilled_runs``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.rows import null_to_empty, cache_per_worker
from chartloom.llm.spilled_runs import (
    RUNS_SCHEMA,
    RunWriter,
    SpillConfig,
    compute_row_contributions,
    count_pairs,
    explode_pair_counts,
)
from chartloom.llm.token_groups import TokenizerPair
from chartloom.runtime.workspace import stage

_DOCUMENTS_SCHEMA = "row_no bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string"


class Alignment(NamedTuple):
    """The aligned ``documents``, and the linked ``pairs``, of which the best map side B's ids to side A's."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    spilling: SpillConfig = SpillConfig(),
    condense: Callable[[bytes], str] = bytes.decode,
) -> Alignment:
    """Cut every text into groups of tokens that cover the same bytes, and count the pairs of ids that end a group.

    Each document comes back with ``doc_id``, its numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and the ``groups``
    as ``a1,a2|b1;a3|b2,b3``, or what ``condense`` makes of that long text. The last two tokens of a group are a link.
    ``count_sum`` adds up how often the corpus holds the ids of each link linked, and ``n_best`` counts the links for
    which no other partner of the B id has a higher count; ties are all best. ``pairs`` has ``a_id``, ``b_id``, their
    ``count`` and ``is_best``.

    A text that is null or empty, or that a tokenizer does not spell byte for byte, has no tokens: zeros and no groups.
    Texts of any length are read whole. Every row counts and comes back, also a repeated one or one with a null id.
    Other columns are ignored, and an empty table gives no rows.
    """
    own_tokenizers = cache_per_worker(documents.sparkSession, tokenizers.unused_copy())
    both_kinds = StructType.fromDDL(f"{_DOCUMENTS_SCHEMA}, {RUNS_SCHEMA}")
    schema = to_arrow_schema(both_kinds)

    def document_rows(rows: pa.RecordBatch, aligned: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            **{name: rows[name] for name in ("row_no", "doc_id")},
            **{name: aligned[name] for name in ("n_a", "n_b")},
            "n_groups": aligned["links"].value_lengths().cast(pa.int64()),
            "groups": [
                condense(groups.as_py())
                for groups in aligned["groups"].cast(pa.binary())
            ],
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(rows), field.type))
                for field in schema
            ],
            schema,
        )

    def align_and_spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = RunWriter(spilling)
        for rows in batches:
            for aligned in own_tokenizers().align(rows["text"]):
                yield document_rows(rows[: len(aligned)], aligned)
                writer.add(rows["row_no"][0].as_py(), aligned["links"])
                rows = rows[len(aligned) :]
                if writer.is_full:
                    yield pa.RecordBatch.from_pylist(writer.spill(), schema)
        yield pa.RecordBatch.from_pylist(writer.spill(), schema)

    texts = documents.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    # A task stores its rows and its runs together, so their row numbers agree even if the task is repeated.
    spilled = stage(texts.mapInArrow(align_and_spill, both_kinds), "token-links")
    runs = spilled.where(F.isnotnull("digit")).select(
        *StructType.fromDDL(RUNS_SCHEMA).names
    )
    rows = spilled.where(F.isnotnull("row_no")).select(
        *StructType.fromDDL(_DOCUMENTS_SCHEMA).names
    )
    counted = count_pairs(runs, spilling)
    credited = rows.join(
        compute_row_contributions(runs, counted), "row_no", "left"
    ).fillna(0, ["n_best", "count_sum"])
    return Alignment(credited.drop("row_no"), explode_pair_counts(counted))


def get_best_token_mapping(pairs: DataFrame) -> DataFrame:
    """For each linked ``b_id``, its commonest ``a_id``, the lowest on ties, with that ``count`` and its ``share``."""
    partner = F.min(F.when(F.col("is_best"), F.col("a_id"))).alias("a_id")
    share = (F.max("count") / F.sum("count")).alias("share")
    return pairs.groupBy("b_id").agg(partner, F.max("count").alias("count"), share)
