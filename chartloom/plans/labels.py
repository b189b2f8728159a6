"""Jobs that build label sets and vocabularies from billing codes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.codes import CODE_SYSTEMS, DIAGNOSIS
from chartloom.operators import labels
from chartloom.operators.notes import admissions_with_text
from chartloom.operators.outcomes import survivor_stays
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import output_folder, store
from chartloom.sources.hospital import Hospital
from chartloom.sources.rules import Rules, read_rule_lists
from chartloom.sources.task_files import write_label_file


def stay_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the length of stay in days and its class label for each admission the patient survived."""
    return survivor_stays(Hospital(spark, input_dir).admissions())


def short_code_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect each admission's distinct three-digit diagnosis and procedure groups, in source file order."""
    return labels.format_short_codes(
        labels.collect_short_code_sets(Hospital(spark, input_dir).codes(*CODE_SYSTEMS))
    )


def short_code_vocab(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the three-digit code groups by first occurrence, and write one label file per code system."""
    vocabulary = labels.build_short_code_vocabulary(
        Hospital(spark, input_dir).codes(*CODE_SYSTEMS)
    )
    return _write_vocabularies(
        vocabulary, output_folder(spark, output_dir, "short_code_vocab")
    )


def hierarchy_labels(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Expand each admission's codes into three-digit groups, four-digit codes and the words in their titles."""
    hospital = Hospital(spark, input_dir)
    (stop_words,) = read_rule_lists(spark, rules or input_dir, "stop_words")
    return labels.collect_hierarchy_sets(
        hospital.codes(*CODE_SYSTEMS), hospital.titles(*CODE_SYSTEMS), stop_words
    )


def hierarchy_vocab(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules | None = None,
) -> DataFrame:
    """Sort and index the hierarchy labels of admissions that have a note, and write one label file per code system."""
    hospital = Hospital(spark, input_dir)
    label_sets = hierarchy_labels(spark, input_dir, rules=rules)
    eligible_admissions = admissions_with_text(hospital.notes(), hospital.admissions())
    vocabulary = labels.build_sorted_vocabulary(
        label_sets.join(eligible_admissions, "hadm_id", "left_semi")
    )
    return _write_vocabularies(
        vocabulary, output_folder(spark, output_dir, "hierarchy_vocab")
    )


def multi_hot_labels(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Multi-hot encode each admission's diagnosis hierarchy labels against the ``diagnosis_labels`` rule list."""
    hospital = Hospital(spark, input_dir)
    stop_words, vocabulary = read_rule_lists(
        spark, rules or input_dir, "stop_words", "diagnosis_labels"
    )
    label_sets = labels.collect_hierarchy_sets(
        hospital.codes(DIAGNOSIS), hospital.titles(DIAGNOSIS), stop_words
    )
    return labels.encode_label_sets(label_sets, vocabulary)


def _write_vocabularies(vocabulary: DataFrame, folder: str) -> DataFrame:
    vocab_df = store(vocabulary, files.join(folder, "table"))
    write_tasks = [
        partial(
            write_label_file,
            vocab_df.filter(F.col("code_system") == system),
            files.join(folder, f"{system}.txt"),
        )
        for system in CODE_SYSTEMS
    ]
    run_concurrently(vocab_df.sparkSession, *write_tasks)
    return vocab_df
