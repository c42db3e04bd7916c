"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before the new data is committed. Here every write goes to a new directory
under ``data/`` and is committed by a manifest under ``versions/`` that lists the table's directories and files.
A failed write leaves the table unchanged, and existing DataFrames continue to read their original snapshot.

A table supports one writer at a time. A writer deletes its own data directories once they have been unreferenced for
``VERSIONS_KEPT`` consecutive versions. Those from earlier runs are never deleted; ``unused_folders`` lists them.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from orderlens.operators.shuffles import repartition_by_size
from orderlens.sources import files
from orderlens.sources.tables import create_small_dataframe

VERSIONS_KEPT = 8
ROWS_PER_FILE = 4_000_000
_PART = "part"

# Maps each companion table's name to its active version number, or None if it has no active version.
CompanionVersions = dict[str, int | None]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, data paths per partition, and commit label."""

    number: int
    label: str | None
    schema: dict
    folders: dict[str, list[str]]
    companions: CompanionVersions = field(default_factory=dict)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directories and files of the given partitions (all by default)."""
        selected_partitions = self.folders if partitions is None else partitions
        return [
            path for name in selected_partitions for path in self.folders.get(name, ())
        ]

    def writes(self) -> set[str]:
        """Return the names of the directories under ``data/`` that this version references."""
        return {path.split("/")[1] for path in self.paths()}


class VersionedTable:
    """A Parquet table, optionally partitioned by ``partition``, a low-cardinality expression with plain string values.

    Each partition is sorted by the first column and written to files of bounded size, so that range filters can
    skip files and updates rewrite little data.

    A write's optional ``label`` is an idempotency key: the write is skipped if the current version has the same label.
    This lets a job or stream retry its last step after a restart without duplicating rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: Column | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.partition = partition
        self._seen: Version | None = None
        self._last_use_of_own_writes: dict[str, int] = {}

    def version(self, number: int) -> Version:
        """Load the version with the given number from its manifest."""
        return Version(**files.read_json(self.spark, self._version_file(number)))

    def current(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        return self._latest()

    def has_label(self, label: str | None) -> bool:
        """Return whether the current version was committed with this label."""
        return (
            label is not None
            and (current := self.current()) is not None
            and current.label == label
        )

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not already exist."""
        if self._latest() is None:
            self._publish(Version(0, None, schema.jsonValue(), {}))
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) of the current version."""
        if (current := self.current()) is None:
            raise FileNotFoundError(f"no table in {self.folder}")
        return self.read_paths(current.paths(partitions))

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files, relative to the table root."""
        schema = StructType.fromJson(self.current().schema)
        locations = [f"{self.folder}/{path}" for path in paths]
        return (
            self.spark.read.schema(schema).parquet(*locations)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def as_sql(self) -> str:
        """Return a self-contained Spark SQL query for the current version, suitable for a metastore view."""
        current = self.current()
        schema = StructType.fromJson(current.schema)
        if not current.paths():
            return f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
        root = files.qualify_path(self.spark, self.folder)
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{root}/{{{','.join(current.paths())}}}`"

    def files_holding(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Return the files in the given partitions (all by default) that contain rows selected by ``row_filter``."""
        if not self.current().paths(partitions):
            return []
        relative_path = substring_index(
            "_metadata.file_path", "/", -3 if self.partition is None else -4
        )
        matched_df = row_filter(
            self.read(partitions).withColumn("_file", relative_path)
        )
        return sorted(
            name for (name,) in matched_df.select("_file").distinct().collect()
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        along_with: CompanionVersions | None = None,
    ) -> None:
        """Overwrite the table's schema and data."""
        self.replace_paths(None, rows, label, along_with)

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        along_with: CompanionVersions | None = None,
        size: int | None = None,
    ) -> None:
        """Append rows. Pass the row count as ``size`` to avoid an extra count when the table is partitioned."""
        self.replace_paths((), rows, label, along_with, size)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, label: str | None = None
    ) -> None:
        """Atomically overwrite the given partitions. Rows that belong to other partitions are appended."""
        self.replace_paths(self.current().paths(partitions), rows, label)

    def replace_paths(
        self,
        paths: Collection[str] | None,
        rows: DataFrame,
        label: str | None = None,
        along_with: CompanionVersions | None = None,
        size: int | None = None,
    ) -> None:
        """Atomically remove the given paths (all if None), add the rows and update the companion versions."""
        if not self.has_label(label):
            self._write(paths, rows, label, along_with or {}, size=size)

    def compact(self, fan_in: int | None = None) -> None:
        """Compact many small writes into one, preserving the current label.

        With ``fan_in``, compaction is tiered: once a generation has that many writes, they merge into one in the next.
        The directory count and write amplification then both grow logarithmically with the number of writes.
        """
        current, generation, to_merge = self.current(), 0, set()
        while fan_in:
            candidates = {
                write_id
                for write_id in current.writes()
                if write_id.startswith(f"{generation}-")
            }
            if len(candidates) + bool(to_merge) < fan_in:
                break
            to_merge, generation = to_merge | candidates, generation + 1
        if paths := [
            path
            for path in current.paths()
            if not fan_in or path.split("/")[1] in to_merge
        ]:
            self._write(paths, self.read_paths(paths), current.label, {}, generation)

    def partitions_changed_since(self, number: int) -> list[str]:
        """Return the partitions whose data paths differ between the given version and the current one."""
        before = self.version(number).folders
        after = self.current().folders
        return sorted(
            name
            for name in before.keys() | after.keys()
            if before.get(name) != after.get(name)
        )

    def unused_folders(self) -> list[str]:
        """Return the data directories that the current version does not reference."""
        referenced = self.current().writes()
        data_dir = f"{self.folder}/data"
        return [
            f"{data_dir}/{name}"
            for name in files.list_names(self.spark, data_dir)
            if name not in referenced
        ]

    def _latest(self) -> Version | None:
        if self._seen is None or files.exists(
            self.spark, self._version_file(self._seen.number + 1)
        ):
            names = [
                name
                for name in files.list_names(self.spark, f"{self.folder}/versions")
                if name.endswith(".json")
            ]
            self._seen = (
                self.version(int(names[-1].removesuffix(".json"))) if names else None
            )
        return self._seen

    def _write(
        self,
        removed_paths: Collection[str] | None,
        rows: DataFrame,
        label: str | None,
        companion_updates: CompanionVersions,
        generation: int = 0,
        size: int | None = None,
    ) -> None:
        current = self.current()
        latest = self._latest()
        folders = {}
        if current is not None and removed_paths is not None:
            table_schema = StructType.fromJson(current.schema).simpleString()
            if rows.schema.simpleString() != table_schema:
                raise ValueError(
                    f"rows of {rows.schema.simpleString()} do not fit a table of {table_schema}"
                )
            retained = {
                name: list(self._without(paths, set(removed_paths)))
                for name, paths in current.folders.items()
            }
            folders = {name: paths for name, paths in retained.items() if paths}
        number = latest.number + 1 if latest else 0
        write_id = f"{generation}-{uuid.uuid4().hex}"
        self._last_use_of_own_writes[write_id] = number
        for name, folder in self._store(rows, f"data/{write_id}", size).items():
            folders[name] = [*folders.get(name, ()), folder]
        companions = (current.companions if current else {}) | companion_updates
        version = Version(number, label, rows.schema.jsonValue(), folders, companions)
        self._publish(version)
        self._remove_own_writes(
            version.writes() | (current.writes() if current else set()), number
        )

    def _without(self, paths: list[str], removed_paths: set[str]) -> Iterator[str]:
        """Yield ``paths`` except ``removed_paths``, expanding partly removed directories into their remaining files."""
        affected_dirs = {path.rpartition("/")[0] for path in removed_paths}
        for path in paths:
            if path in affected_dirs:
                child_paths = (
                    f"{path}/{name}"
                    for name in files.list_names(self.spark, f"{self.folder}/{path}")
                )
                yield from (
                    file
                    for file in child_paths
                    if file.endswith(".parquet") and file not in removed_paths
                )
            elif path not in removed_paths:
                yield path

    def _store(self, rows: DataFrame, folder: str, size: int | None) -> dict[str, str]:
        """Write uncommitted data files and return the directory of each partition."""
        path = f"{self.folder}/{folder}"
        if self.partition is None:
            rows.write.parquet(path)
            return {"": folder}
        # Range partitioning writes small partitions to few files and splits large ones across many tasks.
        # Each task sorts its whole range, so the number of ranges scales with the row count.
        sort_keys = (_PART, rows.columns[0])
        size = rows.count() if size is None else size
        partitioned_df = repartition_by_size(
            rows.withColumn(_PART, self.partition), size, *sort_keys, in_ranges=True
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
        sorted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            _PART
        ).parquet(path)
        prefix = f"{_PART}="
        partition_dirs = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    def _publish(self, version: Version) -> None:
        files.create_json(
            self.spark, self._version_file(version.number), asdict(version)
        )
        self._seen = version

    def _remove_own_writes(self, referenced: set[str], number: int) -> None:
        for write_id, last_used_version in list(self._last_use_of_own_writes.items()):
            if write_id in referenced:
                self._last_use_of_own_writes[write_id] = number
            elif number - last_used_version >= VERSIONS_KEPT:
                file_system, path = files.resolve_path(
                    self.spark, f"{self.folder}/data/{write_id}"
                )
                file_system.delete(path, True)
                del self._last_use_of_own_writes[write_id]

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010d}.json"


class CompanionTable(VersionedTable):
    """A table committed atomically with its ``leader``, whose manifest records this table's active version."""

    def __init__(self, leader: VersionedTable, folder: str):
        super().__init__(leader.spark, folder)
        self.leader, self.name = leader, self.folder.rpartition("/")[2]

    def current(self) -> Version | None:
        number = self.leader.current().companions.get(self.name)
        return None if number is None else self.version(number)

    def stage(self, rows: DataFrame, replacing: bool = False) -> CompanionVersions:
        """Stage rows that become visible only when the result is passed as ``along_with`` to a write on the leader."""
        self.replace_paths(None if replacing else (), rows)
        return {self.name: self._latest().number}
