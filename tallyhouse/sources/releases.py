"""Publish multiple tables atomically.

A job writes its tables to a new folder under its target, then commits a small manifest that lists
them. Readers use the latest manifest, so they never see partial output, and a failed run leaves the
previous release current. Nothing is overwritten or deleted. Existing data is referenced in place
rather than copied. If that data belongs to an export, reads fail once the export changes, unless
`COPY_SOURCES_SETTING` was enabled.
"""

import dataclasses
import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.frames import run_concurrently, union_all
from tallyhouse.plans.key_ranges import cluster_by_key
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.datasets import TOMBSTONE_COLUMN, VERSION_COLUMN, Dataset
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.schemas import STATE_TABLES
from tallyhouse.sources.store import (
    Store,
    get_latest_release,
    get_manifest_location,
    open_published,
)

Target = str | PathLike | None

# When this Spark setting is true, jobs copy the exported tables they depend on, so the export can safely change.
COPY_SOURCES_SETTING = "spark.tallyhouse.copySources"

# Number of same-generation folders compacted into one of the next generation. Rows are rewritten once per generation.
MERGE_FOLDERS = 8


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _parse_generation(path: str) -> int:
    match = re.search(r"\.merged(\d+)$", path)
    return int(match[1]) if match else 0


class Release:
    """Builder for the next release of a target folder. Stage the changes to each table, then call `publish`.

    Without a target, the release is written to a scratch folder that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, target: Target = None):
        self._spark = spark
        self._target = Location(spark, target or new_scratch_path(spark))
        self._number = get_latest_release(self._target) + 1
        self._folder = f"{self._target.uri}/{self._number:08d}-{uuid.uuid4().hex[:8]}"
        self.previous: Store = open_published(spark, self._target.uri)
        self._tables: dict[str, Dataset | DataFrame] = dict(self.previous.tables)
        self._notes = dict(self.previous.notes)
        self._writes: dict[str, Callable[[], Dataset]] = {}

    def copy_state(self, store: Store, own: Collection[str] = ()) -> "Release":
        """Initialize the state tables from `store` rather than the target, so reruns are idempotent.

        Tables in `own` are always copied out of an export, for jobs that continue after it is refreshed.
        """
        if self._target.uri in store.folders:
            raise ValueError(
                "The target must differ from the source, or a rerun would apply the input twice."
            )
        copy_all = self._spark.conf.get(COPY_SOURCES_SETTING, "false").lower() == "true"
        for name in sorted(STATE_TABLES.keys() & store.tables.keys()):
            self._tables[name] = self._secured(
                store.tables[name], copy_all or name in own
            )
        self._notes["last_ids"] = store.notes.get("last_ids", {})
        return self

    def declare(self, schemas: Mapping[str, str]) -> "Release":
        """Declare empty tables with the given schemas."""
        self._tables |= {name: Dataset(schema) for name, schema in schemas.items()}
        return self

    def replace(self, name: str, df: DataFrame, format: str = "parquet") -> "Release":
        """Replace the entire table with `df`, written as Parquet or JSON Lines."""
        return self._plan(name, partial(self._write_whole, name, df, format))

    def append(self, name: str, df: DataFrame) -> "Release":
        """Append rows to a table, creating it if it does not exist."""
        return self._plan(name, partial(self._write_additions, name, df))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> "Release":
        """Call `replace` for each table."""
        for name, df in tables.items():
            self.replace(name, df)
        return self

    def append_all(self, tables: Mapping[str, DataFrame]) -> "Release":
        """Call `append` for each table."""
        for name, df in tables.items():
            self.append(name, df)
        return self

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> "Release":
        """Upsert rows by key and delete the `removed` keys, writing only the changes."""
        return self._plan(name, partial(self._write_changes, name, df, key, removed))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Collection[str] | None = None,
    ) -> "Release":
        """Write the table partitioned by `column`, replacing only the partitions in `values` if given."""
        return self._plan(
            name, partial(self._write_partitions, name, df, column, values)
        )

    def note(self, **notes: Any) -> "Release":
        """Store small metadata values in the manifest. Later releases inherit them."""
        self._notes |= notes
        return self

    def note_last_ids(self, **last_ids: int) -> "Release":
        """Record the highest ID assigned so far for each of the given tables."""
        return self.note(last_ids=self._notes.get("last_ids", {}) | last_ids)

    def publish(self, **notes: Any) -> Store:
        """Write the tables, commit them atomically, and return a store that reads them from the target."""
        for name, table in self._tables.items():
            if isinstance(table, DataFrame) and name not in self._writes:
                self.replace(name, table)
        tables = self._tables | dict(
            zip(self._writes, run_concurrently(self._spark, self._writes.values()))
        )
        notes = self._notes | notes
        manifest = {
            "tables": {
                name: dataclasses.asdict(table) for name, table in tables.items()
            },
            "notes": notes,
        }
        get_manifest_location(self._target, self._number).create_text(
            json.dumps(manifest, indent=1)
        )
        return dataclasses.replace(self.previous, tables=tables, notes=notes)

    def _secured(self, table: Dataset | DataFrame, copy: bool) -> Dataset | DataFrame:
        """Copy or fingerprint exported data so a refresh cannot silently alter it. DataFrames are copied on publish."""
        if isinstance(table, DataFrame):
            return table
        export_paths = [path for path in table.paths if path.endswith(".parquet")]
        if export_paths and copy:
            return table.read(self._spark)
        fingerprints = {
            path: table.pins.get(path) or Location(self._spark, path).fingerprint()
            for path in export_paths
        }
        return dataclasses.replace(table, pins=fingerprints)

    def _plan(self, name: str, write_fn: Callable[[], Dataset]) -> "Release":
        if name in self._writes:
            raise ValueError(f"This release already changes {name!r}.")
        self._writes[name] = write_fn
        return self

    def _save(
        self,
        folder: str,
        df: DataFrame,
        format: str = "parquet",
        partition: str | None = None,
    ) -> str:
        path = f"{self._folder}/{folder}"
        df.write.save(path, format, partitionBy=partition, ignoreNullFields="false")
        return path

    def _write_whole(
        self, name: str, df: DataFrame, format: str = "parquet"
    ) -> Dataset:
        return Dataset(_get_schema_ddl(df), [self._save(name, df, format)], format)

    def _current(self, name: str) -> Dataset | None:
        """Return the table's current dataset, compacting its folders if needed before another is added."""
        table = self._tables.get(name)
        if isinstance(table, DataFrame):
            return self._write_whole(f"{name}.copy", table)
        if table is None:
            return None
        append_paths = self._merged(
            name,
            table.paths[1:],
            lambda paths: Dataset(table.schema, paths).read(self._spark),
        )
        change_paths = self._merged(
            f"{name}.changes",
            table.changes,
            lambda paths: dataclasses.replace(table, changes=paths).read_changes(
                self._spark
            ),
        )
        return dataclasses.replace(
            table, paths=[*table.paths[:1], *append_paths], changes=change_paths
        )

    def _merged(
        self,
        name: str,
        paths: Sequence[str],
        read_fn: Callable[[Sequence[str]], DataFrame],
    ) -> Sequence[str]:
        """Compact the latest `MERGE_FOLDERS` folders while they share a generation, sorting by the first column."""
        latest_paths = paths[-MERGE_FOLDERS:]
        if len(latest_paths) < MERGE_FOLDERS or _parse_generation(
            latest_paths[0]
        ) != _parse_generation(latest_paths[-1]):
            return paths
        df = read_fn(latest_paths)
        compacted_path = self._save(
            f"{name}.merged{_parse_generation(latest_paths[0]) + 1}",
            cluster_by_key(df, df.columns[0]),
        )
        return self._merged(name, [*paths[:-MERGE_FOLDERS], compacted_path], read_fn)

    def _write_additions(self, name: str, df: DataFrame) -> Dataset:
        existing = self._tables.get(name)
        if isinstance(existing, Dataset) and existing.changes:
            return self._write_changes(name, df, existing.key)
        table = self._current(name)
        if table is None:
            return self._write_whole(name, df)
        if table.format != "parquet":
            raise ValueError(
                f"{name!r} is a {table.format} report, which can only be replaced."
            )
        return dataclasses.replace(table, paths=[*table.paths, self._save(name, df)])

    def _write_changes(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> Dataset:
        table = self._current(name)
        if table is None:
            return self._write_whole(name, df)
        changes_df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if removed is not None:
            deleted_keys = (
                removed.select(*key).distinct().join(df, list(key), "left_anti")
            )
            changes_df = union_all(
                [changes_df, deleted_keys.withColumn(TOMBSTONE_COLUMN, F.lit(True))]
            )
        version = (
            table.version + 1
        )  # Independent of the release number, since a table can move between targets.
        path = self._save(
            name, changes_df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint"))
        )
        return dataclasses.replace(
            table, key=list(key), changes=[*table.changes, path], version=version
        )

    def _write_partitions(
        self, name: str, df: DataFrame, column: str, values: Collection[str] | None
    ) -> Dataset:
        path = self._save(name, df, partition=column)
        new_paths = [
            f"{path}/{entry}"
            for entry in Location(self._spark, path).names()
            if entry.startswith(column)
        ]
        retained_paths = []
        if values is not None and name in self._tables:
            replaced_partitions = {f"{column}={value}" for value in values}
            retained_paths = [
                old_path
                for old_path in self._tables[name].paths
                if old_path.rpartition("/")[2] not in replaced_partitions
            ]
        return Dataset(
            _get_schema_ddl(df), retained_paths + new_paths, partition=column
        )


def list_superseded_folders(spark: SparkSession, target: str | PathLike) -> list[str]:
    """List folders from earlier or failed runs that the current release does not reference, for a retention job."""
    location = Location(spark, target)
    current_release = get_latest_release(location)
    tables = open_published(spark, target).tables.values()
    referenced_folders = {
        path.removeprefix(f"{location.uri}/").split("/")[0]
        for table in tables
        for path in (*table.paths, *table.changes)
    }
    release_folders = [
        name
        for name in location.names()
        if re.fullmatch(r"\d{8}-\w{8}", name) and int(name[:8]) <= current_release
    ]
    return [
        f"{location.uri}/{name}"
        for name in release_folders
        if name not in referenced_folders
    ]


def write_json_lines(report: DataFrame, name: str, target: Target = None) -> DataFrame:
    """Publish a report as JSON Lines, replacing the previous version, and read it back."""
    return (
        Release(report.sparkSession, target)
        .replace(name, report, "json")
        .publish()[name]
    )


def read_json_lines(
    spark: SparkSession, name: str, target: str | PathLike
) -> DataFrame:
    """Read the current version of a published report with the schema it was saved with."""
    return open_published(spark, target)[name]
