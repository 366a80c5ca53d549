"""File operations missing from the DataFrame API, for any file system Spark can access."""

import hashlib
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    uri: str
    size: int
    modified_millis: int


class Location:
    """A local or remote file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def files(self) -> list[FileEntry]:
        """Recursively list the files at this path, including the empty and hidden files that Spark's readers skip."""
        entries = []
        folders = [self._path] if self.exists() else []
        while folders:
            for status in self._files.listStatus(folders.pop()):
                if status.isDirectory():
                    folders.append(status.getPath())
                else:
                    entries.append(
                        FileEntry(
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return sorted(entries)

    def fingerprint(self) -> str:
        """Return a hash of the file metadata that changes when a file is added, removed or rewritten."""
        return hashlib.sha256(
            repr([tuple(file) for file in self.files()]).encode()
        ).hexdigest()

    def copy_to(self, destination: "Location") -> None:
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._path,
            destination._files,
            destination._path,
            False,
            self._files.getConf(),
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see partial content."""

        def write(uri: str) -> None:
            stream = self._files.create(Location(self._spark, uri)._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.create_with(write)

    def create_with(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` to create a file or folder at a staging path, then rename it to this path."""
        staging = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        write_fn(staging.uri)
        staging.move_to(self)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, destination: "Location") -> None:
        """Rename this file or folder, failing if the destination already exists."""
        if destination.exists():
            raise FileExistsError(destination.uri)
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"Could not move {self.uri} to {destination.uri}.")


class TemporaryFolder(Location):
    """A temporary folder created under `parent` and deleted on application exit, or earlier by `remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
