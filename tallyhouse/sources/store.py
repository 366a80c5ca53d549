"""Resolve a job's input tables by name from one or more folders."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import JOB_SETTINGS, apply_defaults
from tallyhouse.sources.datasets import Dataset
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Store:
    """Named tables, read lazily with their declared schemas: `store["product"]`.

    `notes` holds metadata that the publishing job saved with its tables, such as the last processed batch.
    """

    spark: SparkSession
    tables: Mapping[str, Dataset | DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    folders: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        apply_defaults(self.spark, JOB_SETTINGS)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"No table {name!r} in {', '.join(self.folders) or 'this store'}."
            )
        table = self.tables[name]
        return table.read(self.spark) if isinstance(table, Dataset) else table

    def with_tables(self, **overrides: DataFrame) -> "Store":
        """Return a copy of this store with the given tables added or replaced."""
        return replace(self, tables={**self.tables, **overrides})

    def last_id(self, name: str) -> int:
        """Return the highest id ever assigned in a table, including deleted rows, or 0 if there is none."""
        max_id_row = self[name].select("id").orderBy(F.desc("id")).first()
        candidate_ids = [
            max_id_row and max_id_row.id,
            self.notes.get("last_ids", {}).get(name),
        ]
        return max((value for value in candidate_ids if value is not None), default=0)


Source = str | PathLike | Sequence[str | PathLike] | Store


def get_manifest_location(folder: Location, release_number: int) -> Location:
    """Return the location of a release's manifest. The release is published once this file exists."""
    return folder / f"_releases/{release_number:08d}.json"


def get_latest_release(folder: Location) -> int:
    """Return a folder's latest release number, or 0 if it has none. Releases are numbered consecutively from 1."""
    latest, step = 0, 1
    while get_manifest_location(folder, latest + step).exists():
        latest, step = latest + step, step * 2
    while step := step // 2:
        if get_manifest_location(folder, latest + step).exists():
            latest += step
    return latest


def open_published(spark: SparkSession, folder: str | PathLike) -> Store:
    """Open the latest release in a job's output folder, or return an empty store if there is none."""
    location = Location(spark, folder)
    release_number = get_latest_release(location)
    if release_number == 0:
        return Store(spark, folders=(location.uri,))
    manifest = json.loads(get_manifest_location(location, release_number).read_text())
    tables = {name: Dataset(**entry) for name, entry in manifest["tables"].items()}
    return Store(spark, tables, manifest["notes"], (location.uri,))


def _open_folder(spark: SparkSession, folder: str | PathLike) -> Store:
    published = open_published(spark, folder)
    if published.tables:
        return published
    location = Location(spark, folder)
    file_names = set(location.names())
    exported_tables = {
        name: Dataset(schema, [f"{location.uri}/{name}.parquet"])
        for name, schema in SCHEMAS.items()
        if f"{name}.parquet" in file_names
    }
    if not exported_tables:
        raise FileNotFoundError(
            f"{location.uri} holds neither exported tables nor a published release."
        )
    return replace(published, tables=exported_tables)


def open_store(spark: SparkSession, source: Source) -> Store:
    """Open an export (a folder with one `<table>.parquet` per table) or the output folder of a job.

    If several folders contain the same table, the first takes precedence. This allows combining the
    state published by one job with a new export of the logs.
    """
    if isinstance(source, Store):
        return source
    folders = [source] if isinstance(source, str | PathLike) else source
    tables, notes, uris = {}, {}, ()
    for store in (_open_folder(spark, folder) for folder in folders):
        tables = {**store.tables, **tables}
        notes = {**store.notes, **notes}
        uris = uris + store.folders
    return Store(spark, tables, notes, uris)
