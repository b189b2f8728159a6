"""Writers for evaluation results and prediction files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_results(rows: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as JSON Lines, gzipped if ``compressed``, and read the result back."""
    options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        if compressed
        else {}
    )
    rows.write.options(**options).json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_probabilities(
    rows: DataFrame, path: str, row_id: str, probs: Column, by: Sequence[str] = ()
) -> None:
    """Write each row's ID and probabilities as a space-separated line, partitioned by the ``by`` columns."""
    line = F.concat_ws(" ", row_id, probs.cast("array<string>"))
    writer = (
        rows.select(line.alias("line"), *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*by).text(path)
