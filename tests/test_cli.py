"""Tests for running jobs through the command-line interface."""

import pytest

from chartloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_supports_help(capsys):
    assert {"mortality_dataset", "train_classifier", "keep_summaries_current"} <= set(
        cli.discover_jobs()
    )
    for args in [[], *[[name] for name in cli.discover_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--admission-only" in capsys.readouterr().out


def test_false_disables_boolean_option(odd_tables, tmp_path):
    dir_args = ["--input-dir", odd_tables, "--output-dir", str(tmp_path)]
    cli.main(["mortality_dataset", *dir_args, "--admission-only", "False"])
    assert [path.name for path in tmp_path.iterdir()] == ["mortality_full_text"]


def test_parses_yaml_config_option_and_writes_result(spark, odd_tables, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "encode_text_pairs",
            "--input-path",
            odd_tables,
            "--encoding",
            "{max_length: 16}",
            "--result",
            result_path,
        ]
    )
    assert {
        len(row.input_ids) for row in spark.read.parquet(result_path).collect()
    } == {16}


def test_file_writing_job_requires_output_dir(odd_tables, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["mortality_dataset", "--input-dir", odd_tables])
    assert "--output-dir" in capsys.readouterr().err
