"""Synthetic texts and edge-case rows for testing the web-text operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.relational import literal_table

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = "key row salt copy spans score label words digest fingerprint root shard place payload count ids a.b".split()


def generate_prose(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random nonsense words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrstgkmp", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, generate_prose(4)),
    (4, generate_prose(4)),
    (4, generate_prose(5)),
    (None, generate_prose(6)),
    (None, None),
    (7, generate_prose(4)),
    (-8, "Ünïcode 😀 İstanbul no break \x00 " + generate_prose(8)),
    (2**62, "\n".join(generate_prose(1000 + line, 100) for line in range(700))),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = literal_table(spark, list(rows), schema).repartition(3)
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_null_safe(tuple(row) for row in df.select(*columns or "*").collect())


def sort_null_safe(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls do not break comparisons."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
