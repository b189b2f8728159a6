"""Data quality reports for input that a job skipped or rejected."""

import logging

from pyspark.sql import DataFrame

from chartloom.runtime import files
from chartloom.sources.csv_files import csv_writer

logger = logging.getLogger(__name__)


def write_report(findings: DataFrame, folder: str, name: str) -> None:
    """Write the findings as CSV under ``<folder>/reports/<name>``, and log a warning if there are any."""
    path = files.join(folder, "reports", name)
    csv_writer(findings).save(path)
    if not findings.sparkSession.read.csv(path, "first string", header=True).isEmpty():
        logger.warning("Found %s; they are listed in %s", name.replace("_", " "), path)
