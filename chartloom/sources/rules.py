"""Readers for user settings: heading lists, synonyms, stop words, label lists and token vocabularies.

Settings do not grow with the data, so they are read once, subject to a size limit, and embedded in the query plan.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from chartloom.runtime import files
from chartloom.runtime.execution import collect_bounded
from chartloom.sources.csv_files import CsvColumn, read_csv
from chartloom.sources.default_rules import DEFAULT_RULES
from chartloom.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

MAX_ENTRIES = 1_000_000
_MAX_FILE_BYTES = 64 * 2**20

# Rule lists keyed by name, or a folder containing a ``rule_lists`` table or one ``<name>.txt`` file per list.
Rules = Mapping[str, Sequence[str]] | str


def read_settings_file(spark: SparkSession, path: str) -> str:
    """Read a settings file as text, raising ``ValueError`` if it exceeds the size limit."""
    content = files.read_bytes(spark, path, _MAX_FILE_BYTES + 1)
    if len(content) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a settings file")
    return content.decode("utf-8-sig")


def read_rule_lists(
    spark: SparkSession, rules: Rules | files.Paths, *names: str
) -> list[list[str]]:
    """Return the entries of each named list, in order and untrimmed.

    Lists missing from a mapping or a folder of text files fall back to their defaults. A table is assumed complete.
    """
    if not names:
        return []
    if isinstance(rules, Mapping):
        user_rules = rules
    elif has_table(spark, rules, "rule_lists"):
        rows = _collect_rule_rows(spark, rules, names)
        user_rules = {
            name: [row.entry for row in rows if row.list_name == name] for name in names
        }
    else:
        paths = [
            (name, files.join(folder, f"{name}.txt"))
            for folder in files.as_path_list(rules)
            for name in names
        ]
        user_rules = {
            name: _read_lines(spark, path)
            for name, path in paths
            if files.exists(spark, path)
        }
    merged_rules = {**DEFAULT_RULES, **user_rules}
    missing = [name for name in names if name not in merged_rules]
    if missing:
        raise ValueError(f"No rule list named {', '.join(missing)}")
    for name in set(names) - set(user_rules):
        logger.warning("No list %s was given, so the short built-in one is used", name)
    return [list(merged_rules[name]) for name in names]


def read_synonyms(
    spark: SparkSession, folder: files.Paths, csv_file: str | None = None
) -> dict[str, str]:
    """Map headings to canonical names from ``csv_file`` or else the rule table, keeping the last entry per heading."""
    if csv_file:
        pairs = read_csv(
            spark,
            csv_file,
            [CsvColumn("old_heading", "entry"), CsvColumn("new_heading", "maps_to")],
        )
        rows = sorted(
            collect_bounded(pairs, MAX_ENTRIES, "synonyms"),
            key=lambda row: (row.file_path, row.file_order),
        )
    else:
        rows = (
            _collect_rule_rows(spark, folder, ["heading_synonyms"])
            if has_table(spark, folder, "rule_lists")
            else []
        )
    synonyms = {row.entry: row.maps_to for row in rows}
    return {
        heading: name
        for heading, name in synonyms.items()
        if heading is not None and name is not None
    }


def read_token_ids(
    spark: SparkSession, folder: files.Paths, vocabulary_file: str | None = None
) -> dict[str, int]:
    """Map tokens to IDs from a file with one token per line or else the rule table, keeping the first ID per token."""
    if vocabulary_file:
        indexed_tokens = list(enumerate(_read_lines(spark, vocabulary_file)))
    elif has_table(spark, folder, "rule_lists"):
        indexed_tokens = [
            (row.pos, row.entry)
            for row in _collect_rule_rows(spark, folder, ["tokens"])
        ]
    else:
        raise ValueError("Name a vocabulary file, as the input has no rule_lists table")
    return {token: token_id for token_id, token in reversed(indexed_tokens)}


def _collect_rule_rows(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[Row]:
    entries = read_table(spark, folder, "rule_lists").filter(
        F.col("list_name").isin(*names)
    )
    return sorted(
        set(collect_bounded(entries, MAX_ENTRIES, "rule entries")),
        key=lambda row: row.pos,
    )


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    text = read_settings_file(spark, path).replace("\r\n", "\n")
    return text.removesuffix("\n").split("\n") if text else []
