"""Test that operators that number, spill or repartition rows are deterministic under task retries."""

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import DataFrame

from chartloom.llm.alignment import align_tokenizers
from chartloom.llm.line_dedup import remove_repeated_lines
from chartloom.llm.sharding import ShardingConfig, shuffle_into_shards
from chartloom.llm.spelling import (
    SpellingConfig,
    group_spellings,
    extract_word_occurrences,
)
from chartloom.llm.spilled_runs import SpillConfig
from chartloom.llm.token_groups import TokenizerPair
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.session import build_session
from chartloom.runtime.workspace import stage
from tests.llm.corpus import documents, generate_prose, collect_sorted_tuples


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it yields a batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def results_without_and_with_failures() -> dict[str, tuple]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    spark = build_session("retries", "local[8, 2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    texts = [
        "\n".join(generate_prose(seed, 8) for seed in (n, -1, -2, -3 - n % 50))
        for n in range(200)
    ]
    input_df = stage(
        documents(spark, enumerate(texts)).select("doc_id", "text"), "documents"
    )
    operators = {
        "spelling": lambda df: group_spellings(
            extract_word_occurrences(df), SpellingConfig(min_length=2, min_count=1)
        ),
        "sharding": lambda df: shuffle_into_shards(
            df, ShardingConfig(3, block_rows=40)
        ),
        "alignment": lambda df: align_tokenizers(
            df, TokenizerPair.default(spark), SpillConfig(500)
        ).documents,
        "line dedup": remove_repeated_lines,
    }

    def run_baseline_and_retried(operator) -> tuple:
        return collect_sorted_tuples(operator(input_df)), collect_sorted_tuples(
            stage(fail_first_attempt(operator(fail_first_attempt(input_df))), "result")
        )

    try:
        return dict(
            zip(
                operators,
                run_concurrently(
                    spark,
                    *[
                        partial(run_baseline_and_retried, op)
                        for op in operators.values()
                    ]
                ),
            )
        )
    finally:
        spark.stop()


def test_task_retries_do_not_change_results():
    # Use a subprocess: the shared session does not retry tasks, and a process can have only one SparkContext.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(results_without_and_with_failures).result()
    for name, (baseline, retried) in results.items():
        assert len(baseline) >= 200 and retried == baseline, name
