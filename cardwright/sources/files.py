"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or directory path. ``str(location)`` can be passed to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def overlaps(self, other: Location) -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_path, other_path = (
            f"{location._resolved().rstrip('/')}/" for location in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self}")

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._file_system.delete(self._path, True)

    def _resolved(self) -> str:
        """Return the path with symlinks resolved. Only local file systems have symlinks."""
        uri = self._path.toUri()
        if uri.getScheme() != "file":
            return self._text
        return self.spark._jvm.java.io.File(uri.getPath()).getCanonicalPath()
