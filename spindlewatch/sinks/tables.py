"""Parquet tables, either overwritten on each run or versioned and updated incrementally.

A versioned table is partitioned, for example by day or by serial number bucket. An update writes
the affected partitions once, to a new directory, and then commits a numbered manifest that maps
each partition to its directories. Nothing is overwritten, so readers always see a complete version
and an interrupted update leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spindlewatch import filesystem
from spindlewatch.operators.key_filter import group_partitions_for_filter, split_by_keys
from spindlewatch.session import allow_unsorted_writes, one_listing_task_per_core
from spindlewatch.sources.tables import create_small_dataframe
from spindlewatch.workspace import checkpoint

SERIAL_BUCKETS = 32


@dataclass(frozen=True)
class Manifest:
    """A table version: write IDs per partition (``writes``) and job metadata (``notes``)."""

    version: int = 0
    schema: str = ""
    writes: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A versioned Parquet table stored under ``path``.

    ``part`` is the partition expression. It must yield a non-null number, date or simple string.
    """

    spark: SparkSession
    path: str
    schema: str
    part: Column | None = None

    def manifest(self, version: int | None = None) -> Manifest:
        """Load a version's manifest (default: latest). Version 0 precedes the first write."""
        version = self._latest_version() if version is None else version
        if not version:
            return Manifest()
        return Manifest(
            **json.loads(
                filesystem.read_text_file(self.spark, self._manifest_at(version))
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or some ``partitions`` of the latest version, isolated from later updates."""
        return self.read_writes(self.manifest().writes, partitions)

    def read_writes(
        self, writes: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but for the ``writes`` of any manifest or from :meth:`stage`."""
        if not (paths := self.folders(writes, partitions)):
            return create_small_dataframe(self.spark, [], self.schema).limit(0)
        with one_listing_task_per_core(self.spark):
            globs = map(filesystem.escape_glob, paths)
            return self.spark.read.schema(self.schema).parquet(*globs)

    def rows_per_part(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by table partition."""
        return dict(rows.groupBy(self._part_name()).count().collect())

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the given ``partitions`` (default: the whole table) with ``rows``."""
        self.publish(self.stage(self._gathered(rows)), partitions, **notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows. Not idempotent: a rerun writes duplicates."""
        self.publish(self.stage(self._gathered(rows)), (), **notes)

    def merge(
        self,
        changes: DataFrame,
        keys: Collection[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Write ``merge_fn(existing rows, changes)``, rewriting only the affected partitions.

        ``merge_fn`` must preserve existing rows whose ``keys`` are not in ``changes``. Most such
        rows bypass it and are copied without a shuffle.
        """
        changes = checkpoint(changes)
        current_writes = self.manifest().writes
        staged = {}
        change_counts = self.rows_per_part(changes)
        for partitions in group_partitions_for_filter(change_counts):
            updates = changes.filter(self._part_name().isin(partitions))
            candidates, unmatched = split_by_keys(
                self.read_writes(current_writes, partitions), updates.select(*keys)
            )
            staged |= self.stage(
                self._gathered(merge_fn(candidates, updates)).unionByName(unmatched)
            )
        if change_counts or notes:
            self.publish(staged, change_counts, **notes)

    def upsert(self, changes: DataFrame, keys: Collection[str]) -> None:
        """Upsert ``changes``: replace the rows that match on ``keys`` and insert the rest."""
        self.merge(
            changes,
            keys,
            lambda old, new: old.join(new, [*keys], "anti").unionByName(new),
        )

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions that have changed since ``version``."""
        old = self.manifest(version).writes
        new = self.manifest().writes
        return {
            partition
            for partition in old | new
            if old.get(partition) != new.get(partition)
        }

    def stage(self, rows: DataFrame, **options) -> dict[str, list[str]]:
        """Write rows to a new, uncommitted directory and return the write IDs per partition."""
        write_id = uuid.uuid4().hex
        columns = StructType.fromDDL(self.schema).names
        output_df = rows.select(*columns, self._part_name().alias("part"))
        allow_unsorted_writes(rows.sparkSession)
        output_df.write.options(**options).parquet(
            f"{self.path}/{write_id}", partitionBy="part"
        )
        paths = filesystem.glob_sizes(
            self.spark, f"{filesystem.escape_glob(self.path)}/{write_id}/part=*"
        )
        return {path.rpartition("=")[2]: [write_id] for path in paths}

    def publish(self, staged: dict, replaced: Collection[str] | None, **notes) -> None:
        """Commit a version that drops the ``replaced`` partitions and adds ``staged`` writes."""
        current = self.manifest()
        replaced = current.writes if replaced is None else replaced
        writes = {
            partition: ids
            for partition, ids in current.writes.items()
            if partition not in replaced
        }
        writes |= {
            partition: writes.get(partition, []) + ids
            for partition, ids in staged.items()
        }
        new_manifest = Manifest(
            current.version + 1, self.schema, writes, current.notes | notes
        )
        payload = json.dumps(asdict(new_manifest))
        filesystem.write_text_atomic(
            self.spark, self._manifest_at(new_manifest.version), payload
        )

    def folders(
        self, writes: dict, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data directories of ``writes``, optionally limited to ``partitions``."""
        return [
            f"{self.path}/{write_id}/part={partition}"
            for partition, write_ids in writes.items()
            if partitions is None or partition in partitions
            for write_id in write_ids
        ]

    def superseded(self) -> list[str]:
        """List directories the latest version does not reference. Cleanup is left to the owner."""
        referenced = {
            tuple(path.split("/")[-2:]) for path in self.folders(self.manifest().writes)
        }
        paths = filesystem.glob_sizes(
            self.spark, f"{filesystem.escape_glob(self.path)}/*/part=*"
        )
        return [path for path in paths if tuple(path.split("/")[-2:]) not in referenced]

    def _part_name(self) -> Column:
        return lit("all") if self.part is None else self.part.cast("string")

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by table partition to reduce the file count; Spark splits skewed partitions."""
        if self.part is None:
            return rows
        return (
            rows.withColumn("_part", self.part).hint("rebalance", "_part").drop("_part")
        )

    def _manifest_at(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as streams create too many to list."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_at(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an existing versioned table for reading."""
    manifest = StoredTable(spark, path, "").manifest()
    if not manifest.version:
        raise FileNotFoundError(f"no table has been published in {path}")
    return StoredTable(spark, path, manifest.schema)


def serial_bucket(num_buckets: int = SERIAL_BUCKETS) -> Column:
    """Hash ``serial_number`` into a partition bucket. A table's bucket count must never change."""
    return pmod(xxhash64("serial_number"), lit(num_buckets))


def write_table(
    rows: DataFrame, output: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the unversioned Parquet table ``name`` under ``output`` and read it back."""
    path = f"{output}/{name}"
    allow_unsorted_writes(rows.sparkSession)
    writer = rows.write.options(partitionOverwriteMode="static").partitionBy(
        *partition_by
    )
    writer.parquet(path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
