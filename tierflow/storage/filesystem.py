"""Directory and small-file operations on any filesystem that Spark supports."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession


class Location:
    """A path or URI, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._made_here = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> Location:
        """Return the fully qualified location (scheme and absolute path) that a catalog needs."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet. Its parent directory must exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, self._path.getParent().toString()).new_child(
            "_draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def new_child(self, prefix: str) -> Location:
        """Return a new, unique path in this directory."""
        child = self / f"{prefix}-{uuid4().hex}"
        child._made_here, child._fs = True, self._fs
        return child

    def written_child(self, name: str, writer: DataFrameWriter) -> Location:
        """Fully overwrite the working subdirectory ``name`` with Parquet output and return it."""
        child = self / name
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(child.uri)
        child._made_here = True
        return child

    def discard(self) -> None:
        """Delete this path recursively. Only paths created or written by this run are allowed."""
        if not self._made_here:
            raise PermissionError(f"{self.uri} was not made by this run")
        self._fs.delete(self._path, True)
