"""Save and load encoded examples, partitioned by split, for reuse in training.

Padded vectors are mostly padding, which takes Parquet as long to process as real ids. The ids are therefore stored
unpadded, alongside their format metadata, and padded on read.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.operators.encoding import Encoding
from chartloom.runtime import files
from chartloom.runtime.workspace import store


def save_encoded(joined: DataFrame, folder: str, encoding: Encoding) -> None:
    """Write the output of ``Encoding.join`` under ``<folder>/table/split=<name>/``, overwriting existing examples."""
    store(joined, files.join(folder, "table"), "split")
    metadata = {"encoding": asdict(encoding), "schema": joined.schema.jsonValue()}
    files.write_json(joined.sparkSession, files.join(folder, "format.json"), metadata)


def load_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved examples, with ``input_ids``, ``segment_ids`` and ``padding_mask`` padded to full length."""
    metadata = files.read_json(spark, files.join(folder, "format.json"))
    if metadata is None:
        raise FileNotFoundError(f"No encoded examples in {folder}")
    schema = StructType.fromJson(metadata["schema"])
    unpadded_df = (
        spark.read.schema(schema)
        .parquet(files.join(folder, "table"))
        .select(*schema.names)
    )
    return Encoding(**metadata["encoding"]).pad(unpadded_df)
