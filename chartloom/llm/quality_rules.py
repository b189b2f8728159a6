"""Quality rules, applied as a cascade that short-circuits at the first rejection.

All rules are first profiled on a sample, then ordered greedily by rejections per second on the texts that earlier rules
have not rejected. The order affects only the cost of a run, never which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.measures import TextMetrics
from chartloom.llm.rows import per_text, row_key

SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true for texts that should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class RuleProfile:
    """Text count and per-rule runtime for a group of sampled texts with identical rule results."""

    rejected: Sequence[bool]
    n_texts: int
    seconds: Sequence[float]


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

DEFAULT_RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda metrics: 100 * metrics.n_repeat_words
        > MAX_REPEAT_PERCENT * metrics.n_words,
    ),
    Rule(
        "repeated_lines", lambda metrics: metrics.n_dup_lines > 0.5 * len(metrics.lines)
    ),
    Rule(
        "one_word_dominates",
        lambda metrics: metrics.n_top_word > max(MIN_WORDS, 0.3 * metrics.n_words),
    ),
    Rule("many_symbols", lambda metrics: metrics.n_symbols > 0.25 * metrics.n_words),
    Rule(
        "mostly_capitals", lambda metrics: metrics.n_capitals > 0.6 * metrics.n_letters
    ),
    Rule("few_letters", lambda metrics: metrics.n_letters < 0.4 * metrics.word_chars),
    Rule(
        "odd_word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 20 * metrics.n_words,
    ),
)


def profile_rules(
    documents: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[RuleProfile]:
    """Time each rule on about ``sample_size`` texts sampled from the whole table, collecting only aggregates."""

    def time_rules(data: bytes) -> list[tuple[bool, float]]:
        results = []
        for rule in rules:
            metrics = TextMetrics(data)
            start = time.perf_counter()
            results.append((bool(rule.rejects(metrics)), time.perf_counter() - start))
        return results

    sample = documents.filter(
        F.pmod(F.xxhash64(row_key()), F.lit(max(documents.count(), 1))) < sample_size
    )
    trials = sample.select(
        per_text(time_rules, "array<struct<rejected: boolean, seconds: double>>").alias(
            "trial"
        )
    )
    seconds = F.array(
        *[F.sum(F.col("trial.seconds")[rule_index]) for rule_index in range(len(rules))]
    )
    return [
        RuleProfile(*row)
        for row in trials.groupBy("trial.rejected").agg(F.count("*"), seconds).collect()
    ]


def order_rules(rules: Sequence[Rule], profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order the rules greedily by rejections per second on the sampled texts that pass all earlier rules."""

    def compute_priority(rule_index: int) -> tuple[float, float]:
        seconds = sum(profile.seconds[rule_index] for profile in profiles)
        rejections = sum(
            profile.n_texts for profile in profiles if profile.rejected[rule_index]
        )
        return rejections / max(seconds, 1e-9), -seconds

    pending, cascade = list(range(len(rules))), []
    while pending:
        best_index = max(pending, key=compute_priority)
        pending.remove(best_index)
        cascade.append(rules[best_index])
        profiles = [profile for profile in profiles if not profile.rejected[best_index]]
    return cascade


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    counts: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``rejected_by`` and the requested :class:`TextMetrics` ``counts`` for each row.

    ``rejected_by`` names the first rule to reject the text, so it depends on the timings when several rules would.
    Texts are never truncated. Null text is treated as empty, and is therefore too short. Rows with null or duplicate
    ids are evaluated independently, other columns are ignored, and empty input returns no rows.
    """
    verdict = _build_verdict_column(documents, rules, counts, sample_size)
    return documents.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with all columns unchanged."""
    return documents.filter(
        _build_verdict_column(documents, rules, (), sample_size)["kept"]
    )


def _build_verdict_column(
    documents: DataFrame, rules: Sequence[Rule], counts: Sequence[str], sample_size: int
) -> Column:
    cascade = order_rules(rules, profile_rules(documents, rules, sample_size))

    def evaluate_rules(data: bytes) -> tuple:
        metrics = TextMetrics(data)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in counts),
        )

    return per_text(
        evaluate_rules,
        ", ".join(
            [
                "kept boolean",
                "rejected_by string",
                *(f"{name} bigint" for name in counts),
            ]
        ),
    )
