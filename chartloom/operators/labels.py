"""Label sets, vocabularies and class weights derived from billing codes.

All arrays hold distinct labels or codes, so their size is bounded by the code dictionary rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.codes import (
    LONG_DIGITS,
    SHORT_DIGITS,
    label_indices,
    multi_hot_encode,
    tokenize_title,
    truncate_code,
)
from chartloom.operators.relational import build_lookup_table

ADMISSION_KEY = ("code_system", "hadm_id")
_CODE_KEY = ("code_system", "icd9_code")


def _truncated_code(digits: int) -> Column:
    return truncate_code(F.col("icd9_code"), digits, F.col("code_system"))


def _drop_empty_codes(codes_df: DataFrame) -> DataFrame:
    return codes_df.filter(F.col("icd9_code") != "")


def short_code_occurrences(codes_df: DataFrame) -> DataFrame:
    """Map each non-empty code to its three-digit category, as ``label``."""
    return _drop_empty_codes(codes_df).select(
        *ADMISSION_KEY, "row_id", _truncated_code(SHORT_DIGITS).alias("label")
    )


def collect_first_occurrences(df: DataFrame) -> DataFrame:
    """Collect each admission's distinct labels and their first ``row_id`` into ``uses``, sorted by ``row_id``."""
    first_df = (
        df.filter(F.isnotnull("hadm_id"))
        .groupBy(*ADMISSION_KEY, "label")
        .agg(F.min("row_id").alias("row_id"))
    )
    return first_df.groupBy(*ADMISSION_KEY).agg(
        F.sort_array(F.collect_list(F.struct("row_id", "label"))).alias("uses")
    )


def collect_short_code_sets(codes_df: DataFrame) -> DataFrame:
    """Collect the distinct three-digit categories per code system and admission into ``labels``, in file order."""
    return collect_first_occurrences(short_code_occurrences(codes_df)).select(
        *ADMISSION_KEY, F.col("uses.label").alias("labels")
    )


def format_short_codes(label_sets_df: DataFrame) -> DataFrame:
    """Format label sets for a task file, as comma-separated ``short_codes`` and a label count."""
    return label_sets_df.select(
        *ADMISSION_KEY,
        F.array_join("labels", ",").alias("short_codes"),
        F.size("labels").alias("n_labels")
    )


def build_short_code_vocabulary(codes_df: DataFrame) -> DataFrame:
    """Build a vocabulary of all three-digit categories, indexed per code system in order of first occurrence."""
    labels_df = (
        short_code_occurrences(codes_df)
        .groupBy("code_system", "label")
        .agg(
            F.min("row_id").alias("first_row"),
            F.count_distinct("hadm_id").alias("n_admissions"),
        )
    )
    return _assign_label_indices(labels_df, "first_row")


def extract_title_words(titles_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return the sorted, distinct ``words`` across all titles of each code."""
    words = F.flatten(F.collect_set(tokenize_title("long_title", stop_words)))
    return build_lookup_table(
        titles_df, _CODE_KEY, F.sort_array(F.array_distinct(words)).alias("words")
    )


def collect_hierarchy_sets(
    codes_df: DataFrame, titles_df: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Collect sorted ``labels`` per code system and admission: three- and four-digit codes, plus title words."""
    joined_df = (
        _drop_empty_codes(codes_df)
        .filter(F.isnotnull("hadm_id"))
        .join(extract_title_words(titles_df, stop_words), list(_CODE_KEY), "left")
    )
    code_labels = F.concat(
        F.array(_truncated_code(SHORT_DIGITS), _truncated_code(LONG_DIGITS)),
        F.coalesce("words", F.array()),
    )
    labels = F.sort_array(F.array_distinct(F.flatten(F.collect_set(code_labels))))
    return joined_df.groupBy(*ADMISSION_KEY).agg(labels.alias("labels"))


def build_sorted_vocabulary(label_sets_df: DataFrame) -> DataFrame:
    """Build a vocabulary of distinct labels, indexed per code system in code point order."""
    df = label_sets_df.select("code_system", F.explode("labels").alias("label"))
    return _assign_label_indices(
        df.groupBy("code_system", "label").agg(F.count("*").alias("n_admissions")),
        "label",
    )


def _assign_label_indices(labels_df: DataFrame, order_col: str) -> DataFrame:
    label_idx = (
        F.row_number().over(Window.partitionBy("code_system").orderBy(order_col)) - 1
    )
    return labels_df.select(
        "code_system", "label", label_idx.alias("label_idx"), "n_admissions"
    )


def encode_label_sets(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Multi-hot encode each admission's labels as ``label_vector``, and count its out-of-vocabulary labels."""
    vector = multi_hot_encode(
        label_indices(F.col("labels"), vocabulary), len(vocabulary)
    )
    n_in_vocab = F.size(
        F.array_intersect(constant(list(vocabulary), "array<string>"), "labels")
    )
    return df.select(
        "hadm_id",
        vector.alias("label_vector"),
        (F.size("labels") - n_in_vocab).alias("n_unlisted"),
    )


def balancing_weight(count, total, n_labels):
    """Compute an inverse-frequency class weight, with add-one smoothing so unseen labels get a finite weight.

    The arguments may be columns, numbers or arrays.
    """
    return (total + n_labels) / (n_labels * (count + 1))


def label_weights(
    occurrences_df: DataFrame, vocabulary_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the occurrence count ``n_train`` and the class ``weight`` to each ``label`` in each group's vocabulary."""
    counts_df = occurrences_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n_train")
    )
    joined_df = vocabulary_df.join(counts_df, [*group_cols, "label"], "left").fillna(
        0, "n_train"
    )
    window = Window.partitionBy(*group_cols)
    weight = balancing_weight(
        F.col("n_train"), F.sum("n_train").over(window), F.count("*").over(window)
    )
    return joined_df.withColumn("weight", weight)
