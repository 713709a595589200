"""Idempotent upserts on plain Parquet, for jobs that must be safe to interrupt and retry."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import itemgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.operators.dedupe import last_per_key
from sparkmart.operators.joins import lookup
from sparkmart.sources.files import (
    ManagedDirectory,
    join_path,
    list_directory,
    read_json,
    write_json,
)
from sparkmart.sources.tables import MissingTableError

DELETED_COLUMN = "is_deleted"
VERSION_COLUMN = "version"

# A retried batch needs the previous version, and a concurrent reader may need one more.
RETAINED_VERSIONS = 3
# Number of directories at the same compaction level that triggers a merge within a partition.
MERGED_AT_ONCE = 8

_SECONDS_PER_WEEK = 7 * 86_400
_WEEK_PARTITIONS = 128

# Maps each partition to its (directory name, compaction level) entries, oldest first.
_Folders = dict[str, list[tuple[str, int]]]


class PartitionLayout(NamedTuple):
    """A low-cardinality integer ``partition`` expression and a sort key, ``order``."""

    partition: Column
    order: str


def weekly_layout(
    time_column: str, units_per_second: int = 1_000_000
) -> PartitionLayout:
    """Build a weekly layout for a time key. Partition numbers wrap around after about 2.5 years."""
    week = F.floor(
        F.col(time_column).cast("long") / (_SECONDS_PER_WEEK * units_per_second)
    )
    return PartitionLayout(F.pmod(week, F.lit(_WEEK_PARTITIONS)), time_column)


class ChangeTable:
    """A merge-on-read table that stores changed rows and resolves each key to its latest version.

    Upserts write only the changed rows, and lookups prune by partition and key range. A version
    becomes visible once its manifest is written, so readers never see partial writes and
    recommitting a version is a no-op. Compaction is tiered and only touches partitions that keep
    changing, which limits write amplification to a few rewrites per row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        layout: PartitionLayout | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._layout = layout or PartitionLayout(F.lit(0), self._keys[0])
        self._own_folders: dict[str, ManagedDirectory] = {}

    def versions(self, before: int | None = None) -> list[int]:
        """Return the retained versions, optionally only those earlier than ``before``."""
        return [manifest[VERSION_COLUMN] for manifest in self._records(before)]

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def commit(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must be unique by key. A true ``is_deleted`` deletes the key.

        Directories written by this instance are removed once no retained version references them.
        """
        manifests = self._records()
        if manifests and version <= manifests[-1][VERSION_COLUMN]:
            return
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        changes = changes.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))
        folders = manifests[-1]["folders"] if manifests else {}
        changes_dir = self._add_folder(folders, changes, merges=0)
        self._compact(folders, changes.schema)

        slot = (manifests[-1]["slot"] + 1) % RETAINED_VERSIONS if manifests else 0
        manifest = {
            VERSION_COLUMN: version,
            "slot": slot,
            "changes": changes_dir,
            "folders": folders,
        }
        manifest["schema"] = changes.schema.jsonValue()
        write_json(self._spark, self._record_path(slot), manifest)
        for name in self._own_folders.keys() - self._needed_folders():
            self._own_folders.pop(name).remove()

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by ``version``, including deletions."""
        manifest = self._record(before=version + 1)
        reader = self._spark.read.schema(_parse_schema(manifest))
        df = reader.parquet(join_path(self._path, "data", manifest["changes"]))
        return df.drop(VERSION_COLUMN, DELETED_COLUMN, "part")

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the latest snapshot earlier than version ``before``.

        ``matching`` filters the result with a semi join. It must contain only key columns, including
        those used by the layout. ``with_version`` adds the version that last wrote each row.
        """
        manifest = self._record(before)
        folders = manifest["folders"]
        schema = _parse_schema(manifest)
        if matching is None:
            df = self._scan(folders, folders, schema)
        else:
            df = self._scan_for(matching, folders, schema)
        if any(len(entries) > 1 for entries in folders.values()):
            df = last_per_key(df, self._keys, [VERSION_COLUMN])
        df = df.filter(~F.col(DELETED_COLUMN))
        return (
            df.drop(DELETED_COLUMN)
            if with_version
            else df.drop(DELETED_COLUMN, VERSION_COLUMN)
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories, which are safe to delete while no job is writing to the table."""
        orphan_names = (
            set(list_directory(self._spark, join_path(self._path, "data")))
            - self._needed_folders()
        )
        return [join_path(self._path, "data", name) for name in sorted(orphan_names)]

    def _scan_for(
        self, lookup_keys: DataFrame, folders: _Folders, schema: StructType
    ) -> DataFrame:
        partition_expr, sort_key = self._layout
        by_partition = lookup_keys.groupBy(partition_expr.cast("string").alias("part"))
        key_ranges = (
            by_partition.agg(F.min(sort_key), F.max(sort_key))
            .toArrow()
            .to_pydict()
            .values()
        )
        partitions, min_keys, max_keys = key_ranges
        in_range = reduce(
            or_, map(F.col(sort_key).between, min_keys, max_keys), F.lit(False)
        )
        df = self._scan(folders, partitions, schema).filter(in_range)
        return lookup(
            df, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        ).select(df.columns)

    def _scan(
        self, folders: _Folders, partitions: Iterable[str], schema: StructType
    ) -> DataFrame:
        paths = [
            join_path(self._path, "data", name, f"part={partition}")
            for partition in partitions
            for name, _ in folders.get(partition, ())
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def _add_folder(self, folders: _Folders, rows: DataFrame, merges: int) -> str:
        directory = ManagedDirectory(self._spark, join_path(self._path, "data"))
        self._own_folders[directory.name] = directory
        partitioned_df = rows.withColumn("part", self._layout.partition).hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", self._layout.order)
        sorted_df.write.mode("append").partitionBy("part").parquet(directory.path)
        for name in list_directory(self._spark, directory.path):
            if name.startswith("part="):
                folders.setdefault(name.removeprefix("part="), []).append(
                    (directory.name, merges)
                )
        return directory.name

    def _compact(self, folders: _Folders, schema: StructType) -> None:
        level = 0
        while to_compact := {
            partition: entries[-MERGED_AT_ONCE:]
            for partition, entries in folders.items()
            if [entry_level for _, entry_level in entries[-MERGED_AT_ONCE:]]
            == [level] * MERGED_AT_ONCE
        }:
            for partition in to_compact:
                del folders[partition][-MERGED_AT_ONCE:]
            # Keep tombstones only while an older directory may still contain the deleted key.
            has_older_data = self._layout.partition.isin(
                [int(part) for part in to_compact if folders[part]]
            )
            latest_df = last_per_key(
                self._scan(to_compact, to_compact, schema), self._keys, [VERSION_COLUMN]
            )
            level += 1
            self._add_folder(
                folders,
                latest_df.filter(~F.col(DELETED_COLUMN) | has_older_data),
                level,
            )

    def _needed_folders(self) -> set[str]:
        manifests = self._records()
        entry_lists = (
            entries
            for manifest in manifests
            for entries in manifest["folders"].values()
        )
        return {name for entries in entry_lists for name, _ in entries} | {
            m["changes"] for m in manifests
        }

    def _record(self, before: int | None) -> dict:
        manifests = self._records(before)
        if not manifests:
            raise MissingTableError(f"{self._path} holds no such version")
        return manifests[-1]

    def _records(self, before: int | None = None) -> list[dict]:
        manifests = (
            read_json(self._spark, self._record_path(slot))
            for slot in range(RETAINED_VERSIONS)
        )
        visible_manifests = [
            m for m in manifests if m and (before is None or m[VERSION_COLUMN] < before)
        ]
        return sorted(visible_manifests, key=itemgetter(VERSION_COLUMN))

    def _record_path(self, slot: int) -> str:
        return join_path(self._path, "_committed", f"{slot}.json")


def _parse_schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])
