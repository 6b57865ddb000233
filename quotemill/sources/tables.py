"""Parquet tables with atomic overwrite, append and upsert operations."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from quotemill.bloom import might_match
from quotemill.session import get_shuffle_partitions
from quotemill.skew import join_lookup, estimated_size_bytes
from quotemill.sources.versions import Version, VersionedFolder

MAX_PENDING_CHANGES = 16
MIN_DEFAULT_BUCKETS = 8

# Used when a bucketed table's manifest does not specify a bucket count.
_FALLBACK_BUCKET_COUNT = 16


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on ``column``, for tables without a natural partition key such as year.

    A batch reads every bucket containing one of its keys, so ``count`` should be well above the number
    of keys in a typical batch. It defaults to one bucket per cluster core and is fixed at the first write.
    """

    column: str
    count: int | None = None

    def __post_init__(self):
        if self.count is not None and self.count < 1:
            raise ValueError("A table needs at least one bucket.")


def bucket_id(column: str, n_buckets: int) -> Column:
    """Return each row's bucket ID, based on a hash of ``column``."""
    return pmod(xxhash64(column), lit(n_buckets))


class VersionedTable:
    """A Parquet table in a :class:`~quotemill.sources.versions.VersionedFolder`."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = str(path)
        self._partition_by = list(partition_by)
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current().number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        version = self.versions.current()
        return self._scan(
            self.versions.paths(version), _load_schema(version, self._path)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._write(df, keep_earlier=False)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return only the new rows, read back from storage."""
        return self._write(df, keep_earlier=True)

    def _write(self, df: DataFrame, keep_earlier: bool) -> DataFrame:
        with self.versions.commit(
            keep_earlier=keep_earlier, schema=df.schema.jsonValue()
        ) as folder:
            df.write.parquet(folder, partitionBy=self._partition_by or None)
        return self._scan([folder], df.schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*folders).select(*schema.fieldNames())


class IncrementalTable(ABC):
    """A merge-on-read table whose update cost scales with the affected data, not the table size.

    ``part`` defines the partitioning: hash buckets of ``key``, or an integer expression on it with bounded
    cardinality. Changes are appended to their partitions and merged on read. Each partition is compacted
    independently once it has ``max_pending`` pending batches. Subclasses define which rows to keep per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending: int,
        part: Column | BucketSpec,
    ):
        self._spark = spark
        self._path = str(path)
        self._key = list(key)
        self._max_pending = max_pending
        self._layout = part
        self._versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current().number > 0

    def compact(self, min_pending: int = 1) -> None:
        """Compact partitions with at least ``min_pending`` pending batches, so reads need no merge."""
        to_compact = [
            folder
            for folders in self._folders().values()
            if len(folders) > min_pending
            for folder in folders
        ]
        if to_compact:
            self._write(self._merged(to_compact), superseded=to_compact)

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so each bucket is handled by a single task.

        Intended for tables with a :class:`BucketSpec` and few rows per key. A write then adds one
        file per bucket instead of one per task per bucket.
        """
        n_buckets = self._n_buckets()
        return df.repartitionById(
            min(n_buckets, get_shuffle_partitions(self._spark)), self._part(n_buckets)
        )

    @abstractmethod
    def _resolve(self, df: DataFrame) -> DataFrame:
        """Drop superseded rows from ``df``, which holds all stored rows for its keys."""

    def _reset(self, df: DataFrame) -> None:
        self._write(df, superseded=self._versions.current().folders)

    def _record(self, changes: DataFrame) -> DataFrame:
        written_df = self._scan(self._write(changes))
        self.compact(self._max_pending)
        return written_df

    def _resolved(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``, which must determine the partition."""
        if only is None:
            return self._merged(self._versions.current().folders)
        folders_by_partition = self._folders()
        partition_ids, n_bytes = only.agg(
            collect_set(self._part(self._n_buckets())),
            estimated_size_bytes(only.columns),
        ).first()
        partitions = [
            folders_by_partition[partition_id] for partition_id in partition_ids
        ]
        df = self._scan([folder for folders in partitions for folder in folders])
        df = join_lookup(df, only, only.columns, "left_semi", n_bytes).select(
            *df.columns
        )
        return (
            self._resolve(df) if any(len(folders) > 1 for folders in partitions) else df
        )

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Read whole partitions and merge pending changes. Rows ruled out by the Bloom filter skip the shuffle."""
        partitions = _group_by_partition(folders).values()
        compacted_df = self._scan([base for base, *deltas in partitions if not deltas])
        delta_folders = [folder for _, *deltas in partitions for folder in deltas]
        if not delta_folders:
            return compacted_df
        base_df = self._scan([base for base, *deltas in partitions if deltas])
        changes_df = self._scan(delta_folders)
        maybe_changed = might_match(changes_df.select(*self._key))
        merged_df = self._resolve(base_df.filter(maybe_changed).unionByName(changes_df))
        return compacted_df.unionByName(base_df.filter(~maybe_changed)).unionByName(
            merged_df
        )

    def _n_buckets(self) -> int | None:
        if not isinstance(self._layout, BucketSpec):
            return None
        version = self._versions.current()
        if version.number:
            return version.n_buckets or _FALLBACK_BUCKET_COUNT
        return self._layout.count or max(
            self._spark.sparkContext.defaultParallelism, MIN_DEFAULT_BUCKETS
        )

    def _part(self, n_buckets: int | None) -> Column:
        return (
            bucket_id(self._layout.column, n_buckets) if n_buckets else self._layout
        ).cast("int")

    def _folders(self) -> dict[int, list[str]]:
        return _group_by_partition(self._versions.current().folders)

    def _write(self, df: DataFrame, superseded: Sequence[str] = ()) -> list[str]:
        """Commit ``df``, replacing the ``superseded`` folders, and return the new folders."""
        previous_folders = set(self._versions.current().folders)
        n_buckets = self._n_buckets()
        with self._versions.commit_partitions(
            superseded, df.schema.jsonValue(), n_buckets
        ) as folder:
            df.withColumn("part", self._part(n_buckets)).write.partitionBy(
                "part"
            ).parquet(folder)
        return [
            folder
            for folder in self._versions.current().folders
            if folder not in previous_folders
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = _load_schema(self._versions.current(), self._path)
        reader = self._spark.read.schema(
            StructType([*schema]).add("commit", "string").add("part", "integer")
        )
        commit_paths = {
            f"{self._path}/{folder.partition('/')[0]}" for folder in folders
        }
        # A SQL string sends the list to the JVM in one call, regardless of the number of buckets.
        partition_filter = f"format_string('commit=%s/part=%s', commit, part) IN ({', '.join(map(repr, folders)) or 'NULL'})"
        return (
            reader.option("basePath", self._path)
            .parquet(*commit_paths)
            .filter(partition_filter)
            .drop("commit", "part")
        )


class UpsertTable(IncrementalTable):
    """A table in which the latest write for a key replaces that key's existing rows.

    Without ``part``, the table has a single partition, which is suitable for small results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending: int = MAX_PENDING_CHANGES,
        part: Column | BucketSpec | None = None,
    ):
        super().__init__(
            spark, path, key, max_pending, lit(0) if part is None else part
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``only`` is given, filter to its keys and scan only their partitions."""
        return self._resolved(only).filter("_present").drop("_present", "_version")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._reset(self._stamped(df))

    def upsert(self, df: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Insert or replace the rows for each key in ``df``. This operation is idempotent.

        If ``touched``, a DataFrame of distinct keys, is given, exactly those keys are written and any missing
        from ``df`` are deleted. Returns the written keys, read back from storage to avoid recomputation.
        """
        return self._record(self._stamped(df, touched)).select(*self._key)

    def _stamped(self, df: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        flagged_df = df.withColumn("_present", lit(True))
        if touched is not None:
            flagged_df = touched.join(flagged_df, self._key, "left").select(
                *flagged_df.columns
            )
        return flagged_df.withColumn(
            "_version", lit(self._versions.current().number + 1)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self._key).orderBy(desc("_version"))
        latest_df = df.withColumn("_age", rank().over(version_window)).filter(
            col("_age") == 1
        )
        return latest_df.filter("_present").drop("_age")


def _load_schema(version: Version, path: str) -> StructType:
    if version.schema is None:
        raise FileNotFoundError(f"There is no table at {path}.")
    return StructType.fromJson(version.schema)


def _group_by_partition(folders: Sequence[str]) -> dict[int, list[str]]:
    """Group folders by partition ID, oldest first: the base folder followed by its deltas."""
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[int(folder.rpartition("=")[2])].append(folder)
    return folders_by_partition
