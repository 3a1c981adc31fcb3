"""Versioned tables stored as plain Spark output folders, with a small manifest that lists the current folders.

Spark cannot overwrite files that the same job reads, and an overwrite that fails midway loses rows. Every write
therefore goes to a new folder, and a new ``_versions/<number>.json`` manifest is committed only after it succeeds.
Tables are partitioned by date, hash or a label such as a run id, and a write leaves other partitions untouched.
Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from airtally.folders import (
    COMPACT_OPTIONS,
    PARQUET_OPTIONS,
    Folder,
    ManagedFolder,
    ScratchFolder,
)
from airtally.periods import Period
from airtally.session import apply_job_settings, tune_shuffle_partitions
from airtally.sources.specs import TableSpec, to_ddl, month_of
from airtally.sources.targets import SUPERSEDED_SUFFIX

log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_SINGLE_PARTITION = "all"
_KEY_PREFIXES = "stems"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1


class Table:
    """A versioned Parquet table. A table that has never been written reads as empty."""

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spark = folder.spark
        self.spec = spec
        self._folder = folder
        self._written: list[ManagedFolder] = []
        self._version_removers: list[Callable[[], object]] = []
        self._last_seen: _Version | None = None

    def create(self) -> None:
        """Create the table and record its schema if it does not exist."""
        if not self.exists():
            self._record(_Version(0, to_ddl(self.spec.columns)))

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self._current().number >= 0

    def was_written(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._current().number > 0

    def require_written(self) -> Table:
        """Return this table, or raise if it was never written, so a wrong path is not mistaken for an empty table."""
        if not self.was_written():
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self

    def last_batch(self) -> int:
        """Return the highest committed batch id, or -1 if there is none."""
        return self._current().last_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.last_batch() >= batch_id

    def parts(self, period: Period | None = None) -> list[str]:
        """Return all partition names, or only the daily and monthly partitions that overlap ``period``."""
        partitions = sorted(self._current().folders)
        if period is None:
            return partitions
        return [
            part
            for part in partitions
            if str(period.first_day)[: len(part)] <= part <= str(period.last_day)
        ]

    def daily_months(self) -> set[str]:
        """Return the months of a date-partitioned table that are stored as daily partitions."""
        return {month_of(part) for part in self.parts() if month_of(part) != part}

    def parts_with(self, ids: DataFrame) -> list[str]:
        """Return the partitions that may contain any of ``ids``, by key prefix. There are no false negatives."""
        version = self._current()
        if not version.folders:
            return []
        index_paths = [
            (self._folder / name / _KEY_PREFIXES).path
            for name in _get_top_level_folders(version)
        ]
        index = self.spark.read.schema("stem string, folder string").parquet(
            *index_paths
        )
        matches = (
            index.join(ids.select(self.spec.stem()).distinct(), "stem", "left_semi")
            .select("folder")
            .distinct()
        )
        folders = {name for (name,) in matches.collect()}
        return sorted(
            part
            for part, names in version.folders.items()
            if not folders.isdisjoint(names)
        )

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of the table, or of the given partitions, for use with any Parquet reader."""
        folders = self._current().folders
        return [
            (self._folder / name).path
            for part in folders
            if self._among(part, partitions)
            for name in folders[part]
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. It remains readable during the next write."""
        paths = self.paths(partitions)
        if not paths:
            columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in self.spec.columns.items()
            )
            return self.spark.range(0).select(*columns).filter(lit(False))
        return tune_shuffle_partitions(
            self.spark.read.schema(to_ddl(self.spec.columns)).parquet(*paths)
        )

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int = -1,
        daily_months: Collection[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``. A partition that gets no rows is emptied.

        A month also selects its daily partitions. Rows in ``daily_months`` are partitioned by day. For a table without
        date or hash partitioning, ``partitions`` holds the single label to write under. Pass ``gather=False`` to skip
        the shuffle when the rows are already clustered by partition.
        """
        commit = self.prepare(df, partitions, batch_id, daily_months, gather)
        commit()

    def prepare(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int = -1,
        daily_months: Collection[str] = (),
        gather: bool = True,
    ) -> Callable[[], None]:
        """Write the files for an ``overwrite`` and return a commit function that makes them visible to readers."""
        base_version = self._current()
        new_folders = self._write(
            df, partitions or [_SINGLE_PARTITION], daily_months, gather
        )
        if not all(self._among(part, partitions) for part in new_folders):
            raise ValueError(
                f"rows for {self.spec.name} lie outside the parts being replaced: {sorted(new_folders)}"
            )
        unchanged = {
            part: names
            for part, names in base_version.folders.items()
            if not self._among(part, partitions)
        }
        return partial(self._publish, base_version, unchanged | new_folders, batch_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append ``df`` without rewriting existing files."""
        base_version = self._current()
        new_folders = self._write(df, [_SINGLE_PARTITION], self.daily_months())
        merged_folders = {
            part: base_version.folders.get(part, []) + names
            for part, names in new_folders.items()
        }
        self._publish(base_version, base_version.folders | merged_folders, batch_id)

    def relabel(self, partition: str, label: str) -> None:
        """Rename a labelled partition, replacing any partition that already has the new label."""
        base_version = self._current()
        other_folders = {
            name: folders
            for name, folders in base_version.folders.items()
            if name != partition
        }
        self._publish(
            base_version, other_folders | {label: base_version.folders[partition]}
        )

    def clear(self) -> None:
        """Truncate the table."""
        base_version = self._current()
        if base_version.folders:
            self._publish(base_version, {})

    def _among(self, part: str, partitions: Collection[str] | None) -> bool:
        return (
            partitions is None
            or part in partitions
            or (self.spec.dated_by is not None and month_of(part) in partitions)
        )

    def _write(
        self,
        df: DataFrame,
        labels: Collection[str],
        daily_months: Collection[str],
        gather: bool = True,
    ) -> dict[str, list[str]]:
        """Write to a new folder and return a mapping from each partition to its data folders.

        ``gather`` rebalances by partition, giving each as many tasks as its size requires, so that no task writes a
        file to every partition.
        """
        spec = self.spec
        folder = ManagedFolder(self._folder, "data")
        self._written.append(folder)
        typed = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in spec.columns.items()
            )
        )
        validated = spec.constraints.enforce(typed, spec.name)
        if not (partition_column := spec.dated_by or spec.hashed_by):
            (label,) = labels
            validated.write.options(**PARQUET_OPTIONS).parquet(folder.path)
            return {label: [folder.name]}

        with_partition = validated.withColumn("part", spec.part(daily_months))
        clustered = (
            with_partition.hint("rebalance", "part") if gather else with_partition
        )
        sorted_df = clustered.sortWithinPartitions(
            "part", spec.sorted_by or partition_column
        )
        options = COMPACT_OPTIONS if spec.dated_by else PARQUET_OPTIONS
        sorted_df.write.options(**options).parquet(folder.path, partitionBy="part")
        partition_folders: dict[str, list[str]] = {}
        for value in (name.removeprefix("part=") for name in folder.names("part=*")):
            part = spec.part_name(
                None if value == _NULL_PARTITION else value, daily_months
            )
            partition_folders.setdefault(part, []).append(f"{folder.name}/part={value}")
        if partition_folders and spec.located_by:
            ids = self.spark.read.schema(
                f"{spec.located_by} string, part string"
            ).parquet(folder.path)
            key_prefixes = ids.select(spec.stem(), "part").distinct()
            folder_col = concat(
                lit(f"{folder.name}/part="), coalesce("part", lit(_NULL_PARTITION))
            ).alias("folder")
            key_prefixes.select("stem", folder_col).write.parquet(
                (folder / _KEY_PREFIXES).path
            )
        return partition_folders

    def _publish(
        self, base_version: _Version, folders: dict[str, list[str]], batch_id: int = -1
    ) -> None:
        """Commit ``folders``, then delete folders this instance wrote that the last two versions do not reference."""
        if self._current().number != base_version.number:
            raise FileExistsError(
                f"another job has written {self._folder.path} meanwhile"
            )
        new_version = _Version(
            max(base_version.number, 0) + 1,
            base_version.schema,
            folders,
            max(base_version.last_batch, batch_id),
        )
        self._record(new_version)
        changed_partitions = [
            part
            for part, names in folders.items()
            if names != base_version.folders.get(part)
        ]
        log.info(
            "%s is at version %d, with new files for %s",
            self.spec.name,
            new_version.number,
            changed_partitions,
        )
        in_use = _get_top_level_folders(base_version) | _get_top_level_folders(
            new_version
        )
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    def _record(self, version: _Version) -> None:
        """Write a manifest. Only this instance's last two are retained, so long-running streams do not pile them up."""
        manifest = json.dumps(asdict(version), indent=1)
        self._version_removers.append(
            (self._folder / _VERSIONS_DIR).add_text(
                _version_filename(version.number), manifest
            )
        )
        self._last_seen = version
        if len(self._version_removers) > 2:
            self._version_removers.pop(0)()

    def _current(self) -> _Version:
        cached = self._last_seen
        schema = to_ddl(self.spec.columns)
        if cached is None or (self._folder / _VERSIONS_DIR).last_name(
            "*.json"
        ) != _version_filename(cached.number):
            self._last_seen = _read_latest_version(self._folder)
        version = self._last_seen or _Version(-1, schema)
        if version.schema != schema:
            raise ValueError(
                f"{self._folder.path} has the columns ({version.schema}), not ({schema})"
            )
        return version


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _read_latest_version(table_dir: Folder) -> _Version | None:
    versions_dir = table_dir / _VERSIONS_DIR
    latest_file = versions_dir.last_name("*.json")
    return (
        _Version(**json.loads(versions_dir.read_text(latest_file)))
        if latest_file
        else None
    )


def _get_top_level_folders(version: _Version) -> set[str]:
    return {
        name.partition("/")[0] for names in version.folders.values() for name in names
    }


class Store:
    """The tables of one job, each stored in a folder named after it under ``location``.

    Analysts read the customer table from the ``published`` folder, whose path never changes.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = apply_job_settings(spark)
        self.folder = Folder(spark, str(location))
        self.published = self.folder / "published"
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared checkpoint folder."""
        return cls(spark, ScratchFolder(spark).path)

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables or self._tables[spec.name].spec != spec:
            self._tables[spec.name] = Table(self.folder / spec.name, spec)
        return self._tables[spec.name]

    def open(self, spec: TableSpec) -> Table:
        """Open a table with its stored schema, for readers that support any job's variant of the table."""
        version = _read_latest_version(self.folder / spec.name)
        columns = (
            dict(column.split(" ") for column in version.schema.split(", "))
            if version
            else spec.columns
        )
        return Table(self.folder / spec.name, replace(spec, columns=columns))

    def create(self, *specs: TableSpec) -> None:
        """Create any missing tables. Existing tables keep their rows and must have a matching schema."""
        for spec in specs:
            self[spec].create()

    def unused_paths(self) -> list[str]:
        """Return orphaned folders left by earlier or failed runs. Call this only while no job is writing."""
        archive_dir = Folder(self.spark, self.published.path + SUPERSEDED_SUFFIX)
        unused = [(archive_dir / name).path for name in archive_dir.names()]
        for table_dir in (self.folder / name for name in self.folder.names()):
            if version := _read_latest_version(table_dir):
                in_use = _get_top_level_folders(version)
                unused += [
                    (table_dir / name).path
                    for name in table_dir.names("data-*")
                    if name not in in_use
                ]
        return unused
