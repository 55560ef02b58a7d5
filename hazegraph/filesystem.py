"""Hadoop file system operations that Spark's readers and writers do not provide."""

import time
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a URI that Spark's readers accept."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _absolute(self) -> str:
        return self._system.makeQualified(self._path).toString().rstrip("/") + "/"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return other._absolute.startswith(self._absolute)

    def entry_names(self) -> list[str]:
        """List the entry names of a directory, or the file's own name for a file."""
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Set the modification time to now, strictly later than any previously touched file's."""
        time.sleep(0.002)
        self._system.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def read_text(self) -> str:
        """Read the contents of a small file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def count_row_groups(self) -> int:
        """Return a Parquet file's row group count, which is its maximum read parallelism."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def create_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = self.draft()
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def draft(self) -> "Location":
        """Return a unique temporary path in a sibling directory that Spark's readers ignore."""
        return (
            Location(self.spark, self.uri.rpartition("/")[0])
            / "_drafts"
            / uuid.uuid4().hex
        )

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, failing if it already exists."""
        if target.exists():
            raise FileExistsError(f"{target.uri} was written by another job")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
