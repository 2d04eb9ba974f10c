"""Path operations on any Hadoop file system configured for the session."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# Moved files keep their old modification time, so file streams must not skip files by age.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class FileState(NamedTuple):
    """Metadata that identifies a specific version of a file."""

    name: str
    modified_ms: int
    length: int


class Location:
    """A file or directory path, with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        # Look up the fully qualified name in one call to avoid a classpath scan for each segment.
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        file_system = self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # The local file system cannot build a checksum path for a file name containing a colon.
        skip_checksum = ":" in self.name and file_system.getScheme() == "file"
        return file_system.getRawFileSystem() if skip_checksum else file_system

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def children(self) -> list[Location]:
        """List directory entries sorted by name; empty if the directory doesn't exist."""
        return [self / name for name in sorted(self.modification_times())]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, by the file system's clock."""
        if not self.exists():
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._file_system.listStatus(self._handle)
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def files(self) -> list[FileState]:
        """List this file, or this directory's files sorted by name; empty for a missing path."""
        entries = self._file_system.listStatus(self._handle) if self.exists() else []
        return sorted(
            FileState(
                entry.getPath().getName(), entry.getModificationTime(), entry.getLen()
            )
            for entry in entries
            if entry.isFile()
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_whole(self, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in this run."""
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._handle)
