"""A Parquet table that supports upserts and deletes, for deployments without a transactional table format."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.arrays import constant
from chartloom.operators.relational import latest_per_key
from chartloom.operators.skew import MAX_BROADCAST_ROWS
from chartloom.runtime import files, manifest

ROWS_PER_FILE = 2**18

_VERSIONS_FILE = "versions.json"
_BOUNDS_FILE = "_bounds.npz"
_MAX_RANGES = 32
_MAX_BUCKETS = 2**17


class KeyedTable:
    """A versioned merge-on-read table that stores the changed rows of each version in a separate directory.

    A version becomes visible only once it is recorded in a small pointer file. Commits are atomic, and their cost
    depends on the size of the change rather than the table. Recommitting a version is a no-op, so batch replays are
    idempotent. A full snapshot is written every ``snapshot_interval`` versions, which caps the number of directories
    a read must merge. Directories older than the latest snapshot are not read by new queries and can be removed.

    The index is the first key column and must be an integer. Each file holds one sorted index range and at most
    ``rows_per_file`` rows. Min/max bounds are stored with the files, so a key lookup reads about one file per directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        snapshot_interval: int = 32,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._snapshot_interval = snapshot_interval
        self._columns = StructType.fromDDL(schema).names
        self._index = key[0]
        self._rows_per_file = rows_per_file
        self._stored_schema = f"{schema}, deleted boolean, version bigint"

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((last for _, last in self._versions()["changes"]), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        paths = self._paths_as_of(self.last_version() if version is None else version)
        return self._current_rows(self._scan(paths), len(paths))

    def look_up(self, version: int, lookup_df: DataFrame) -> DataFrame:
        """Return the rows as of ``version`` whose index value appears in the single-column ``lookup_df``.

        Files are pruned by their min/max bounds, however scattered the lookup values are. If there are too many
        values to broadcast, per-bucket bounds are used for pruning instead. A few range predicates covering all
        values are also pushed down to the scan to enable Parquet page skipping.
        """
        paths = self._paths_as_of(version)
        lookup_df = lookup_df.toDF(self._index).dropna().distinct()
        values = (
            np.sort(lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()[0].to_numpy())
            if paths
            else np.zeros(0, int)
        )
        if len(values) <= MAX_BROADCAST_ROWS:
            lows = highs = values
            lookup_df = F.broadcast(
                self._spark.tvf.explode(
                    constant(values.tolist(), "array<bigint>")
                ).toDF(self._index)
            )
        else:
            lows, highs = _compute_bucket_bounds(lookup_df)
        candidate_paths = [
            file for path in paths for file in self._files_within(path, lows, highs)
        ]
        stored = self._scan(candidate_paths).filter(
            _build_range_predicate(self._index, lows, highs)
        )
        return self._current_rows(
            stored.join(lookup_df, self._index, "left_semi"), len(paths)
        )

    def net_changes(self, after: int) -> DataFrame:
        """Return the latest change per key committed after version ``after``, including its ``deleted`` flag."""
        paths = self._change_paths(after, self.last_version())
        return (
            latest_per_key(self._scan(paths), self._key, "version")
            if len(paths) > 1
            else self._scan(paths)
        )

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Rows flagged in an optional ``deleted`` column are deleted."""
        if version <= self.last_version():
            return
        self._write("changes", version, df)
        if version - self._last_snapshot(version) >= self._snapshot_interval:
            self._write("snapshot", version, self.read(version))

    def replace(self, version: int, keys_df: DataFrame, df: DataFrame) -> None:
        """For each of the unique keys in ``keys_df``, upsert its row from ``df``, or delete it if there is no match."""
        changes_df = keys_df.join(
            df.withColumn("deleted", F.lit(False)), self._key, "left"
        )
        self.commit(version, changes_df.fillna(True, "deleted"))

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        versioned_df = df.select(
            *self._columns,
            is_deleted.alias("deleted"),
            F.lit(version).cast("bigint").alias("version"),
        )
        writer = versioned_df.orderBy(self._index).write.option(
            "maxRecordsPerFile", self._rows_per_file
        )
        writer.parquet(self._path(kind, version), mode="overwrite")
        self._write_bounds(self._path(kind, version))
        versions = self._versions()
        ranges = versions[kind]
        ranges.append(
            [
                ranges.pop()[0] if ranges and ranges[-1][1] == version - 1 else version,
                version,
            ]
        )
        files.write_json(
            self._spark, files.join(self._folder, _VERSIONS_FILE), versions
        )

    def _write_bounds(self, path: str) -> None:
        """Write per-file min/max bounds for a multi-file version. Like a file listing, this collects one row per file."""
        written_df = self._scan([path])
        index_col = F.col(self._index)
        if manifest.count_files(written_df) > 1:
            bounds_df = (
                written_df.filter(index_col.isNotNull())
                .groupBy("_metadata.file_name")
                .agg(F.min(index_col), F.max(index_col))
            )
            names, lows, highs = (
                column.to_numpy() for column in bounds_df.toArrow().columns
            )
            arrays = {"names": names.astype(bytes), "lows": lows, "highs": highs}
            files.write_arrays(self._spark, files.join(path, _BOUNDS_FILE), **arrays)

    def _files_within(
        self, path: str, lows: np.ndarray, highs: np.ndarray
    ) -> list[str]:
        """Return a version's files that overlap any of the sorted ranges, or its directory if none can be pruned."""
        if not files.exists(self._spark, files.join(path, _BOUNDS_FILE)):
            return [path]
        bounds = files.read_arrays(self._spark, files.join(path, _BOUNDS_FILE))
        overlaps = highs.searchsorted(bounds["lows"]) < lows.searchsorted(
            bounds["highs"], "right"
        )
        return (
            [path]
            if overlaps.all()
            else [files.join(path, name.decode()) for name in bounds["names"][overlaps]]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _current_rows(self, stored: DataFrame, n_dirs: int) -> DataFrame:
        latest_df = (
            latest_per_key(stored, self._key, "version") if n_dirs > 1 else stored
        )
        return latest_df.filter(~F.col("deleted")).select(*self._columns)

    def _paths_as_of(self, version: int) -> list[str]:
        snapshot = self._last_snapshot(version)
        return (
            [self._path("snapshot", snapshot)] if snapshot >= 0 else []
        ) + self._change_paths(snapshot, version)

    def _change_paths(self, after: int, max_version: int) -> list[str]:
        ranges = (
            range(max(first, after + 1), min(last, max_version) + 1)
            for first, last in self._versions()["changes"]
        )
        return [
            self._path("changes", version)
            for version_range in ranges
            for version in version_range
        ]

    def _last_snapshot(self, max_version: int) -> int:
        return max(
            (
                min(last, max_version)
                for first, last in self._versions()["snapshot"]
                if first <= max_version
            ),
            default=-1,
        )

    def _versions(self) -> dict[str, list[list[int]]]:
        """Return the committed change and snapshot versions as contiguous, inclusive ``[first, last]`` ranges."""
        versions = files.read_json(
            self._spark, files.join(self._folder, _VERSIONS_FILE)
        )
        if versions is None and files.glob_exists(
            self._spark, files.join(self._folder, "changes-*", "_COMMITTED")
        ):
            raise ValueError(
                f"The table in {self._folder} has an older format, without a pointer; build it anew"
            )
        return versions or {"changes": [], "snapshot": []}

    def _path(self, kind: str, version: int) -> str:
        return files.join(self._folder, f"{kind}-{version:010d}")


def _compute_bucket_bounds(values_df: DataFrame) -> np.ndarray:
    """Group a column into a bounded number of equal-width buckets and return their sorted min and max values."""
    value_col = values_df[0]
    min_value, max_value = values_df.select(F.min(value_col), F.max(value_col)).first()
    bucket = F.shiftright(
        value_col, ((max_value - min_value) // _MAX_BUCKETS).bit_length()
    )
    _, *bounds = (
        values_df.groupBy(bucket)
        .agg(F.min(value_col), F.max(value_col))
        .toArrow()
        .columns
    )
    return np.sort([bound.to_numpy() for bound in bounds])


def _build_range_predicate(column: str, lows: np.ndarray, highs: np.ndarray) -> str:
    """Build a SQL predicate that covers all the sorted ranges and excludes the widest gaps between them."""
    split_indices = (
        np.sort(np.argsort(highs[:-1].astype(float) - lows[1:])[: _MAX_RANGES - 1]) + 1
    )
    range_groups = (
        zip(np.split(lows, split_indices), np.split(highs, split_indices))
        if len(lows)
        else []
    )
    return (
        " OR ".join(
            f"`{column}` >= {low[0]} AND `{column}` <= {high[-1]}"
            for low, high in range_groups
        )
        or "false"
    )
