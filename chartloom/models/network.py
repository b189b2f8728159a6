"""Batch inference on encoded text with an externally fine-tuned network."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from chartloom.operators.encoding import INPUT_VECTOR_COLUMNS
from chartloom.runtime import files
from chartloom.sources.tables import has_table, read_table

MAX_NETWORK_BYTES = 2**30

# Takes matrices of input ids, segment ids and padding masks, and returns a matrix of logits.
Network = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def score_encoded(
    encoded_df: DataFrame,
    loader: Callable[[], Network],
    length: int,
    batch_size: int = 64,
) -> DataFrame:
    """Replace the three input vectors with the network's ``logits``. Each Python worker calls ``loader`` once."""

    def make_predictor() -> Network:
        network = loader()
        return lambda ids, segments, mask: np.asarray(
            network(ids, segments, mask), np.float64
        )

    predict = predict_batch_udf(
        make_predictor,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[length]] * 3,
    )
    return encoded_df.withColumn("logits", predict(*INPUT_VECTOR_COLUMNS)).drop(
        *INPUT_VECTOR_COLUMNS
    )


def read_network(spark: SparkSession, path: str, task: str) -> bytes:
    """Read an ONNX model from a file, or look it up by task in a directory's ``networks`` table.

    The model will be broadcast, so it must not exceed ``MAX_NETWORK_BYTES``.
    """
    if has_table(spark, path, "networks"):
        networks_df = (
            read_table(spark, path, "networks")
            .filter(F.col("task") == task)
            .orderBy("network_id")
        )
        row = networks_df.select(
            F.substring("content", 1, MAX_NETWORK_BYTES + 1)
        ).first()
        if row is None:
            raise FileNotFoundError(
                f"The networks of {path} have none for the task {task}"
            )
        model_bytes = bytes(row[0])
    else:
        model_bytes = files.read_bytes(spark, path, MAX_NETWORK_BYTES + 1)
    if len(model_bytes) > MAX_NETWORK_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; put it on the executors and pass your own loader"
        )
    return model_bytes


def onnx_loader(spark: SparkSession, model_bytes: bytes) -> Callable[[], Network]:
    """Broadcast an ONNX model and return a function that loads it.

    The model's first output must be the logits. Requires ``onnxruntime`` on the executors.
    """
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    def load() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=["CPUExecutionProvider"]
        )

        def predict(
            input_ids: np.ndarray, segment_ids: np.ndarray, padding_mask: np.ndarray
        ) -> np.ndarray:
            inputs_by_name = {
                "input_ids": input_ids,
                "segment_ids": segment_ids,
                "token_type_ids": segment_ids,
                "padding_mask": padding_mask,
                "attention_mask": padding_mask,
            }
            input_feed = {
                spec.name: inputs_by_name[spec.name].astype(
                    np.int32 if "int32" in spec.type else np.int64
                )
                for spec in session.get_inputs()
            }
            return session.run(None, input_feed)[0]

        return predict

    return load
