"""File system helpers that use the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """An entry in a directory listing. `modified` is in milliseconds since the Unix epoch."""

    path: str
    size: int
    modified: int
    is_folder: bool = False


class Location:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _plain_fs(self):
        """The raw file system, bypassing local checksum files because they don't support colons in names."""
        is_checksummed = is_instance_of(
            self.spark.sparkContext._gateway,
            self._fs,
            "org.apache.hadoop.fs.LocalFileSystem",
        )
        return self._fs.getRawFileSystem() if is_checksummed else self._fs

    def uri(self) -> str:
        """Return the path in the URI format used by Spark's `_metadata.file_path`."""
        return self._path.toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in directory listings."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def entries(self) -> list[FileEntry]:
        """List the files and subdirectories in this directory."""
        return [
            FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
                status.isDirectory(),
            )
            for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory in a single operation. The target must not exist."""
        if target.exists() or not self._plain_fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file to `target`, streaming its contents."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._plain_fs,
            self._path,
            target._fs,
            target._path,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
