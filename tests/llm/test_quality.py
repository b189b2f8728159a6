"""Test quality rules against reference counts, and evaluate the quality classifier on held-out rows."""

import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.llm import quality_classifier, queries
from chartloom.llm.quality_classifier import (
    FourierMap,
    KernelConfig,
    fit_isotonic_curve,
    score_quality,
)
from chartloom.llm.quality_rules import (
    RuleProfile,
    Rule,
    apply_quality_rules,
    filter_by_quality,
    order_rules,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_prose,
    collect_sorted_tuples,
    split_words,
)
from tests.support import pairwise_auc, collect_dicts, read_table_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id bigint, label int"


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_verdicts_on_sample_table(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tables, "labels")
    }
    rows = collect_dicts(queries.quality_verdicts(spark, tables))
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            texts[row["doc_id"]]
        )
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labeled_rows = [
        row for row in rows if row["doc_id"] in labels and row["n_words"] >= 10
    ]
    assert (
        np.mean([row["kept"] for row in labeled_rows if not labels[row["doc_id"]]])
        < 0.02
    )
    assert all(
        row["kept"]
        for row in labeled_rows
        if labels[row["doc_id"]] and not row["base_failed"]
    )


def test_rules_handle_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "a b c d e f\na b c d e f\n\n\nx a b c d e"),
        (10, "w " * 6),
    ]
    df = documents(spark, rows)
    result = apply_quality_rules(df, counts=COUNT_COLUMNS)
    assert collect_sorted_tuples(result, "doc_id", *COUNT_COLUMNS) == sort_null_safe(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_null_safe(
        row for row in EDGE_CASE_ROWS if split_words(row[1])
    )
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_each_default_rule_rejects_matching_text(spark):
    words = generate_prose(1).split()
    texts_by_rule = {
        "too_short": generate_prose(1, 9),
        "repeated_phrases": " ".join(words + words[:20]),
        "repeated_lines": generate_prose(1, 300) + "\nmenu" * 6,
        "one_word_dominates": " buy ".join(words),
        "many_symbols": "# ".join(words),
        "mostly_capitals": generate_prose(1).upper(),
        "few_letters": " ".join(map(str, range(100, 140))),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    result = apply_quality_rules(documents(spark, enumerate(texts_by_rule.values())))
    assert collect_sorted_tuples(result, "doc_id", "rejected_by") == list(
        enumerate(texts_by_rule)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    broad, narrow, disjoint = rules = [
        Rule(name, bool) for name in ("wide", "narrow", "other")
    ]
    profiles = [
        RuleProfile([True, True, False], 40, [40, 40, 40]),
        RuleProfile([True, False, False], 10, [10, 10, 10]),
        RuleProfile([False, False, True], 5, [5, 5, 5]),
    ]
    assert order_rules(rules, profiles) == [broad, disjoint, narrow]


def test_cheap_rule_short_circuits_expensive_rule(spark):
    rules = [
        Rule("slow", lambda text: time.sleep(0.005) or True),
        Rule("quick", lambda text: text.n_words < 15),
    ]
    df = documents(spark, [(n, generate_prose(n, n)) for n in range(30)])
    assert (
        3
        <= sum(profile.n_texts for profile in profile_rules(df, rules, sample_size=10))
        <= 20
    )
    assert dict(
        collect_sorted_tuples(apply_quality_rules(df, rules), "doc_id", "rejected_by")
    ) == {n: "quick" if n < 15 else "slow" for n in range(30)}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierMap.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_pools_violators_by_weight():
    knots, values = fit_isotonic_curve([(3, 0, 3), (1, 0.1, 1), (2, 1, 1), (4, 1, 1)])
    assert (knots.tolist(), values.tolist()) == ([1, 2.75, 4], [0.1, 0.25, 1])


def test_summed_normal_equations_match_direct_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_ROWS_PER_SUM", 15)
    df = documents(
        spark,
        [
            (n, generate_prose(n) if n % 2 else generate_prose(n).upper())
            for n in range(40)
        ],
    )
    statistics = quality_classifier.compute_document_statistics(df)
    config = KernelConfig(n_features=16)
    labels = documents(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
    model = quality_classifier.fit_quality_model(statistics, labels, config)
    features = model.features(
        np.array([row.statistics for row in statistics.orderBy("doc_id").collect()])
    )
    expected_weights = np.linalg.solve(
        features.T @ features + config.ridge * np.eye(16),
        features.T @ (np.arange(40) % 2),
    )
    assert model.weights == pytest.approx(expected_weights)


def test_calibrated_scores_match_reference_cross_validation(spark):
    df = documents(spark, [(n, generate_prose(n, 5 + 3 * n)) for n in range(50)])
    statistics = quality_classifier.compute_document_statistics(df)
    config = KernelConfig(n_features=16)
    y_true = np.array([(n > 20) != (n % 6 == 0) for n in range(50)], int)
    labels = documents(spark, enumerate(y_true.tolist()), LABEL_SCHEMA)
    model = quality_classifier.fit_quality_model(statistics, labels, config)

    fold = F.pmod(F.xxhash64("statistics"), F.lit(quality_classifier._FOLDS))
    _, rows, folds = map(
        np.array, zip(*sorted(statistics.withColumn("fold", fold).collect()))
    )
    features = model.features(rows)

    def fit_predict_ridge(train_mask: np.ndarray) -> np.ndarray:
        x_train = features[train_mask]
        return features @ np.linalg.solve(
            x_train.T @ x_train + config.ridge * np.eye(16),
            x_train.T @ y_true[train_mask],
        )

    out_of_fold_scores = np.array(
        [fit_predict_ridge(folds != folds[n])[n] for n in range(50)]
    )
    bins = np.floor(out_of_fold_scores / 0.001)
    # Max-min formula for isotonic regression: max over starts of the min over ends of the mean of an interval containing the bin.
    means = np.array(
        [
            [y_true[(bins >= low) & (bins <= max(low, high))].mean() for high in bins]
            for low in bins
        ]
    )
    fitted = np.array(
        [means[bins <= bin_id][:, bins >= bin_id].min(axis=1).max() for bin_id in bins]
    )
    assert np.unique(model.probabilities.round(9)) == pytest.approx(
        np.unique(fitted.round(9))
    )
    assert model.probabilities == pytest.approx(
        np.interp(model.knots, np.sort(out_of_fold_scores), np.sort(fitted))
    )
    scores = [score for _, score in sorted(model.score(statistics).collect())]
    assert scores == pytest.approx(
        np.interp(fit_predict_ridge(folds >= 0), model.knots, model.probabilities),
        abs=1e-6,
    )


def test_duplicate_ids_are_weighted_without_materializing_many_to_many_join(spark):
    texts = [generate_prose(1), generate_prose(2).upper()]
    n_copies = 30_000
    config = KernelConfig(n_features=16)
    distinct_df = quality_classifier.compute_document_statistics(
        documents(spark, enumerate(texts))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.when(F.col("doc_id") == 0, n_copies).otherwise(1))
    )
    statistics = distinct_df.withColumn("copy", copy_index)
    labels = statistics.select(
        "doc_id", (F.col("copy") % 4 != 1).cast("int").alias("label")
    )
    model = quality_classifier.fit_quality_model(
        statistics.drop("copy"), labels, config
    )
    features = model.features(
        np.array([row.statistics for row in distinct_df.orderBy("doc_id").collect()])
    )
    weighted = features.T * [n_copies**2, 1]
    expected_weights = np.linalg.solve(
        weighted @ features + config.ridge * np.eye(16), weighted @ [0.75, 0]
    )
    assert features @ model.weights == pytest.approx(
        features @ expected_weights, abs=1e-3
    )


def test_held_out_scores_meet_auc_and_accuracy_thresholds(spark, tables):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tables, "labels")
    }
    rows = collect_dicts(queries.quality_scores(spark, tables))
    assert len(rows) == len(read_table_rows(tables, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        (labels[row["doc_id"]], row["score"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert pairwise_auc(*zip(*held_out)) > 0.99
    assert np.mean([label == (score >= 0.7) for label, score in held_out]) > 0.97


def test_scoring_handles_edge_case_rows(spark):
    labels = documents(
        spark,
        [
            (1, 0),
            (2, 0),
            (3, None),
            (4, 1),
            (4, 1),
            (7, 5),
            (-8, 1),
            (None, 0),
            (99, 1),
        ],
        LABEL_SCHEMA,
    )
    scores = collect_sorted_tuples(
        score_quality(documents(spark, EDGE_CASE_ROWS), labels)
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in sort_null_safe(EDGE_CASE_ROWS)
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] < dict(scores)[7]


def test_scoring_handles_empty_labels_and_documents(spark):
    empty_labels = documents(spark, [], LABEL_SCHEMA)
    assert collect_sorted_tuples(
        score_quality(documents(spark, EDGE_CASE_ROWS[:2]), empty_labels)
    ) == [(1, 0.5), (2, 0.5)]
    assert score_quality(documents(spark, []), empty_labels).count() == 0
