"""Utilities for small-file I/O and listings on any Hadoop-compatible file system (local, HDFS or object store).

Intended only for marker files, settings and fixed-size model weights. Use Spark's readers for tables.
"""

import io
import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

# One or more files, folders or glob patterns.
Paths = Sequence[str] | str


def as_path_list(paths: Paths) -> list[str]:
    """Return the paths as a deduplicated list, preserving order."""
    return [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))


def join(folder: str, *names: str) -> str:
    """Append path components to ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if the folder already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
        file_system.deleteOnExit(hadoop_path)


class UniqueFolder:
    """A new, uniquely named folder under ``parent``. Its ``path`` is not shared, so it is always safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = join(parent, f"{name}-{uuid.uuid4().hex}")
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._made, True)


def change_part_file_suffix(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Rename the part files in ``folder``, replacing the suffix ``old`` with ``new``."""
    for path in matching(spark, join(escape_glob(folder), f"part-*{old}")):
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        if not file_system.rename(
            hadoop_path, _get_fs_and_path(spark, path.removesuffix(old) + new)[1]
        ):
            raise OSError(f"Could not rename {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path).close()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file, or its first ``limit`` bytes, decompressing it based on its file extension."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path, then rename it so that readers never see a partial write."""
    folder, _, name = str(path).rpartition("/")
    file_system, temp_path = _get_fs_and_path(
        spark, join(folder or ".", f".{name}.{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_option = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context_cls = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        temp_path, _get_fs_and_path(spark, path)[1], options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the named arrays from an ``.npz`` file."""
    return dict(np.load(io.BytesIO(read_bytes(spark, path))))


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write named arrays to a single ``.npz`` file atomically."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())
