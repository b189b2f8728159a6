"""Parquet tables of a web corpus. Table ``x`` is stored at ``<folder>/x.parquet``, as a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
