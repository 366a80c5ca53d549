"""Table storage metadata and read logic."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.frames import union_all
from tallyhouse.sources.filesystem import Location

# Metadata columns in change folders: the table version that wrote the row, and whether the row marks a deletion.
VERSION_COLUMN = "_version"
TOMBSTONE_COLUMN = "_removed"


class SourceChangedError(RuntimeError):
    """Raised when export files referenced by a published table have changed."""


@dataclass(frozen=True)
class Dataset:
    """A table stored as a list of folders.

    `changes` lists folders of upserts and deletes that are merged on read, keeping the latest `version`
    per `key`. If `partition` is set, each path is a `column=value` folder. `pins` holds the fingerprints
    of paths that belong to an external export.
    """

    schema: str
    paths: Sequence[str] = ()
    format: str = "parquet"
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    partition: str | None = None
    version: int = 0
    pins: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        for path, fingerprint in self.pins.items():
            if Location(spark, path).fingerprint() != fingerprint:
                raise SourceChangedError(
                    f"{path} has changed since a release was built on it. Run that job again."
                )
        base_df = self._read_paths(spark)
        if not self.changes:
            return base_df
        changes_df = self.read_changes(spark)
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col(TOMBSTONE_COLUMN)).select(*base_df.columns)
        )

    def read_changes(self, spark: SparkSession) -> DataFrame:
        """Return the latest change record for each key."""
        changes_df = spark.read.schema(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean, {VERSION_COLUMN} bigint"
        ).parquet(*self.changes)
        if len(self.changes) == 1:
            return changes_df
        latest = F.max_by(F.struct(*changes_df.drop(*self.key).columns), VERSION_COLUMN)
        return (
            changes_df.groupBy(*self.key)
            .agg(latest.alias("_latest"))
            .select(*self.key, "_latest.*")
        )

    def _read_paths(self, spark: SparkSession) -> DataFrame:
        def load(paths: Sequence[str], **options: str) -> DataFrame:
            return spark.read.load(
                list(paths), self.format, self.schema, mode="FAILFAST", **options
            )

        if not self.paths:
            row = F.lit(None).cast(f"struct<{self.schema}>").alias("row")
            return spark.range(0).select(row).select("row.*").limit(0)
        if self.partition is None:
            return load(self.paths)
        paths_by_release = defaultdict(list)
        for path in self.paths:
            paths_by_release[path.rpartition("/")[0]].append(path)
        df = union_all(
            load(paths, basePath=base_path)
            for base_path, paths in paths_by_release.items()
        )
        return df.select(*Dataset(self.schema).read(spark).columns)
