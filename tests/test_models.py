"""Tests for classifiers on small synthetic datasets."""

import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartloom.models.config import TaskConfig
from chartloom.models.experiment import fit_and_save, load_classifier, with_predictions
from chartloom.models.linear import LinearSettings
from chartloom.models.multilabel import NaiveBayesSettings
from chartloom.models.network import score_encoded
from chartloom.models.terms import with_terms
from chartloom.operators.encoding import Encoding
from chartloom.plans import records, training
from chartloom.plans.examples_sql import ENCODED_ADMISSION_NOTES
from chartloom.runtime.workspace import stage
from tests.support import (
    data_dir,
    read_json_rows,
    read_part_texts,
    plan_text,
    run_sql,
    read_table_rows,
    write_files,
)

LABEL_KEYWORDS = {"flu": "Fever", "cut": "wound", "cold": "sneezes"}


def make_noise_text(rng: random.Random) -> str:
    return " ".join(f"word{rng.randrange(40)}" for _ in range(8))


def dataset(spark, targets: list[str]):
    """Build training rows whose text contains random noise plus the keyword for each of their labels."""
    rng = random.Random(0)
    documents = [
        f"{make_noise_text(rng)} {' '.join(LABEL_KEYWORDS.get(label, '') for label in target.split(','))}"
        for target in targets
    ]
    rows = [
        (i, "train", target, text)
        for i, (target, text) in enumerate(zip(targets, documents))
    ]
    return with_terms(
        spark.createDataFrame(rows, "id int, split string, truth string, text string")
    )


def texts(spark, *values: str | None):
    return spark.createDataFrame(
        [(value,) for value in values], "text string"
    ).coalesce(1)


def test_linear_model_learns_keywords_and_preserves_unseen_class_index(spark, tmp_path):
    train_df = dataset(spark, ["flu", "cut", "cold", "unlisted"] * 60)
    model = fit_and_save(
        train_df, ["flu", "unseen", "cut", "cold"], LinearSettings(), str(tmp_path)
    )
    scored_rows = with_predictions(
        model, texts(spark, "FEVER!", "a wound", "sneezes", "", None)
    ).collect()
    assert [row.prediction for row in scored_rows[:3]] == [0, 2, 3]
    assert all(
        sum(row.probs) == pytest.approx(1) and row.probs[1] < 1e-9
        for row in scored_rows
    )


@pytest.mark.parametrize("truths, probs", [([], [0.5, 0.5]), (["cut"] * 3, [0, 1])])
def test_falls_back_to_constant_model_with_fewer_than_two_classes(
    spark, tmp_path, truths, probs
):
    model = fit_and_save(
        dataset(spark, truths), ["flu", "cut"], LinearSettings(), str(tmp_path)
    )
    assert with_predictions(
        model, texts(spark, "fever")
    ).first().probs == pytest.approx(probs)


@pytest.mark.parametrize("balance, rare_share", [(True, 0.5), (False, 0.1)])
def test_class_balancing_equalizes_priors(spark, tmp_path, balance, rare_share):
    train_df = dataset(spark, ["common"] * 360 + ["rare"] * 40)
    model = fit_and_save(
        train_df,
        ["common", "rare"],
        LinearSettings(balance, regularization=10),
        str(tmp_path),
    )
    assert with_predictions(model, texts(spark, "")).first().probs[1] == pytest.approx(
        rare_share, abs=0.02
    )


def test_scores_are_independent_of_batch_position(spark, tmp_path):
    settings = LinearSettings(regularization=0.01, l1_share=0)
    model = fit_and_save(
        dataset(spark, ["flu", "cut"] * 50), ["flu", "cut"], settings, str(tmp_path)
    )
    text = " ".join(f"word{i}" for i in range(37))
    assert with_predictions(model, texts(spark, *[text] * 3000)).distinct().count() == 1


def test_multilabel_model_learns_keyword_for_each_label(spark, tmp_path):
    train_df = dataset(
        spark, ["flu,cut", "flu,flu", "cold,unlisted", "", "cut,cold"] * 40
    )
    settings = NaiveBayesSettings(balance_classes=False)
    model = fit_and_save(
        train_df, ["cold", "unseen", "cut", "flu"], settings, str(tmp_path)
    )
    assert model.weights.count() == 3
    input_df = with_terms(texts(spark, "fever and sneezes", "wound", ""))
    input_df = input_df.withColumn("id", F.monotonically_increasing_id())
    logits = np.array([row.logits for row in sorted(model.score(input_df).collect())])
    assert (logits > 0).astype(int).tolist() == [
        [1, 0, 0, 1],
        [0, 0, 1, 0],
        [0, 0, 0, 0],
    ]
    restricted_logits = np.array(
        [
            row.logits
            for row in sorted(
                model.restricted_to(["flu", "new"]).score(input_df).collect()
            )
        ]
    )
    assert (restricted_logits[:, 0] == logits[:, 3]).all() and (
        restricted_logits[:, 1] < 0
    ).all()


@pytest.fixture
def config_file(tmp_path) -> str:
    rng = random.Random(0)
    lines = [
        f"{i};'{make_noise_text(rng)};\n{LABEL_KEYWORDS[label]}';{label}\n"
        for i, label in enumerate(["flu", "cut"] * 50)
    ]
    config = {
        "experiment_name": "triage",
        "metric": "roc_auc",
        "data": {
            "data_dir": str(tmp_path),
            "train_filename": "train.csv",
            "test_filename": "test.csv",
            "dev_split": 0.25,
            "label_list": "labels.txt",
            "parsing": {"label_column": "illness", "delimiter": ";", "quote_char": "'"},
        },
    }
    header = "id;text;illness\n"
    contents = {
        "train.csv": header + "".join(lines[:80]),
        "test.csv": header + "".join(lines[80:]),
    }
    write_files(
        tmp_path, {**contents, "labels.txt": "flu cut", "task.yaml": json.dumps(config)}
    )
    return str(tmp_path / "task.yaml")


def test_configured_task_holds_out_validation_split_and_writes_results(
    spark, config_file, tmp_path
):
    scored_df = training.train_classifier(spark, config_file, str(tmp_path))
    assert dict(scored_df.groupBy("split").count().collect()) == {"val": 20, "test": 20}
    output_dir = tmp_path / "triage"
    assert {
        (row["split"], row["metric_value"])
        for row in read_json_rows(output_dir / "metrics")
    } == {("val", 1), ("test", 1)}
    assert (
        len(read_json_rows(output_dir / "loss")),
        len(read_json_rows(output_dir / "report")),
    ) == (2, 10)
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in output_dir.glob("probabilities/*/part-*")
        )
        == 40
    )
    rescored_df = training.train_classifier(
        spark, config_file, model_dir=str(output_dir / "model")
    )
    assert sorted(rescored_df.collect()) == sorted(scored_df.collect())


def test_configured_multilabel_task_can_be_tuned(spark, config_file, tmp_path):
    config = TaskConfig(
        **{**vars(TaskConfig.read(spark, config_file)), "multilabel": True}
    )
    trials = training.tune_classifier(
        spark, output_dir=str(tmp_path), config=config, n_trials=2
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert (best_trial.trial_no, best_trial.val_rows, best_trial.val_auc) == (0, 20, 1)
    assert json.loads(
        (tmp_path / "triage_search" / "best_settings.json").read_text()
    ) == json.loads(best_trial.settings)


def test_unknown_metric_is_rejected_before_training(spark):
    with pytest.raises(KeyError):
        training.train_classifier(
            spark,
            TaskConfig("task", "no such file", "label", ["0", "1"], metric="top_k"),
        )


def test_score_encoded_accepts_custom_network(spark):
    def load_network():
        return lambda input_ids, segment_ids, mask: np.column_stack(
            [(input_ids * segment_ids).sum(axis=1), mask.sum(axis=1)]
        )

    encoding = Encoding(8)
    pairs_df = spark.createDataFrame(
        [([7], [9] * n) for n in range(4)], "a array<int>, b array<int>"
    )
    scored_df = score_encoded(
        encoding.pad(encoding.join(pairs_df, "a", "b")).coalesce(1),
        load_network,
        8,
        batch_size=3,
    )
    assert [row.logits for row in scored_df.collect()] == [
        [9 * n + 2, n + 4] for n in range(4)
    ]


def test_supplied_network_scores_match_direct_onnx_inference(spark):
    input_dir = data_dir("sf0.001")
    onnxruntime = pytest.importorskip("onnxruntime")
    encoded = run_sql(input_dir, ENCODED_ADMISSION_NOTES).sort_by("id").to_pydict()
    inputs = {
        name: np.array(encoded[name])
        for name in ("input_ids", "segment_ids", "padding_mask")
    }
    exp_logits = np.exp(
        onnxruntime.InferenceSession(
            read_table_rows(input_dir, "networks")[0]["content"]
        ).run(None, inputs)[0]
    )
    probs = [
        row.probs
        for row in training.score_with_supplied_network(spark, input_dir)
        .orderBy("id")
        .collect()
    ]
    assert probs == pytest.approx(
        exp_logits / exp_logits.sum(axis=1, keepdims=True), abs=1e-5
    )


def test_informative_terms_get_separate_weights_in_million_term_vocabulary(
    spark, tmp_path
):
    # Apart from the 40 informative terms, every term appears in two rows, one per class.
    noise_expr = "array_join(transform(sequence(0, 499), n -> concat('w', id div 2, 'x', n)), ' ')"
    columns = (
        "'train' AS split",
        "string(id % 2) AS truth",
        f"concat({noise_expr}, ' clue', id % 40) AS text",
    )
    train_df = stage(
        with_terms(spark.range(0, 4000, 1, 4).selectExpr(*columns)), "wide"
    )
    model = fit_and_save(
        train_df, ["0", "1"], LinearSettings(tolerance=1e-3), str(tmp_path)
    )
    assert (
        model.regression.numFeatures == 1_000_040
        and model.regression.coefficients.numNonzeros() == 40
    )
    scored_df = with_predictions(
        model, spark.range(40).selectExpr("id", "concat('new w7x7 clue', id) AS text")
    )
    assert all(row.prediction == row.id % 2 for row in scored_df.collect())
    assert not re.search("Python|Arrow|Exchange", plan_text(scored_df))


def test_document_frequencies_use_train_split_and_vocabulary_truncation_is_logged(
    spark, tmp_path, caplog
):
    rows = [
        ("train", "ab"[n % 2], f"all once{n} {'half' * (n < 6)} {'few' * (n < 2)}")
        for n in range(12)
    ]
    rows += [("val", "a", "few")] * 5
    rows = with_terms(
        spark.createDataFrame(rows, "split string, truth string, text string")
    )
    model = fit_and_save(rows, ["a", "b"], LinearSettings(), str(tmp_path))
    assert model.frequencies.docFreq == [6, 2] and "vocabulary" not in caplog.text
    assert fit_and_save(
        rows, ["a", "b"], LinearSettings(max_weights=1), str(tmp_path)
    ).frequencies.docFreq == [6]
    assert "cut to its 1 most frequent terms" in caplog.text
    assert (
        fit_and_save(
            rows, ["a", "b"], LinearSettings(min_documents=7), str(tmp_path)
        ).regression
        is None
    )


def test_convergence_warning_is_logged_only_when_fit_does_not_converge(
    spark, tmp_path, caplog
):
    train_df = dataset(spark, ["flu", "cut", "cold"] * 40)
    fit_and_save(train_df, list(LABEL_KEYWORDS), LinearSettings(), str(tmp_path))
    assert "converged" not in caplog.text
    fit_and_save(
        train_df, list(LABEL_KEYWORDS), LinearSettings(max_iterations=2), str(tmp_path)
    )
    assert "stopped after 2 iterations" in caplog.text


def test_informative_terms_per_label_are_not_capped(spark, tmp_path, monkeypatch):
    keywords = " ".join(f"clue{i}" for i in range(250))
    rows = [
        (i, "train", *(("flu", keywords) if i % 2 else ("", "well")))
        for i in range(300)
    ]
    rows = with_terms(
        spark.createDataFrame(rows, "id int, split string, truth string, text string")
    )
    model = fit_and_save(rows, ["flu"], NaiveBayesSettings(), str(tmp_path))
    assert model.weights.count() == 250
    rowwise_scores = sorted(model.score(rows).collect())
    monkeypatch.setattr("chartloom.models.term_weights.MAX_WEIGHTS_IN_TASK", 249)
    model = load_classifier(spark, str(tmp_path))
    assert (
        not model.scores_in_row
        and sorted(model.score(rows).collect()) == rowwise_scores
    )
    monkeypatch.setattr("chartloom.operators.skew.MAX_BROADCAST_ROWS", 0)
    assert sorted(model.score(rows).collect()) == rowwise_scores


@pytest.mark.parametrize(
    "job, labels",
    [
        (training.train_mortality_classifier, "10"),
        (training.train_stay_classifier, "2031"),
        (training.train_stay_classifier, "31"),
    ],
)
def test_predictions_are_independent_of_config_label_order(
    spark, tmp_path, job, labels
):
    lines = "".join(f"{i},sign{label},{label}\n" for i, label in enumerate(labels * 40))
    path = write_files(tmp_path, {"rows.csv": f"id,text,label\n{lines}"})
    scored_rows = job(
        spark, config=TaskConfig("task", path, "label", list(labels), test_file=path)
    ).collect()
    assert len(scored_rows) == 40 * len(labels) and all(
        row.prediction == row[2] for row in scored_rows
    )


def test_saved_model_can_be_evaluated_on_risk_factor_dataset(
    spark, odd_tables, tmp_path
):
    test_rows = records.risk_factor_dataset(spark, odd_tables, str(tmp_path)).collect()
    model_dir = str(tmp_path / "model")
    fit_and_save(
        dataset(spark, ["401"] * 9 + ["250"]),
        ["250", "401"],
        NaiveBayesSettings(False),
        model_dir,
    )
    data_config = {
        "data_dir": str(tmp_path),
        "test_filename": "risk_factors/csv",
        "label_list": "codes.txt",
    }
    data_config["parsing"] = {"label_column": "labels"}
    config = {
        "experiment_name": "external",
        "metric": "risk_factor_metrics",
        "data": data_config,
    }
    write_files(
        tmp_path,
        {"labels/codes.txt": "401 V458 250 401", "task.yaml": json.dumps(config)},
    )

    scores_df = training.evaluate_classifier(
        spark, str(tmp_path / "task.yaml"), str(tmp_path), model_dir=model_dir
    )
    label_counts = {
        label: sum(label in row.labels for row in test_rows) for label in ("250", "401")
    }
    assert sorted(
        scores_df.select("label", "n_positive", "n_negative", "precision").collect()
    ) == [
        ("250", label_counts["250"], len(test_rows) - label_counts["250"], 0),
        (
            "401",
            label_counts["401"],
            len(test_rows) - label_counts["401"],
            label_counts["401"] / len(test_rows),
        ),
    ]
    lines = "".join(
        read_part_texts(tmp_path / "external" / "probabilities" / "split=test")
    ).splitlines()
    assert len({line.split()[0] for line in lines}) == len(test_rows) > 1
