"""Directory operations on any file system available through Spark's Hadoop configuration."""

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def contains(self, relative_path: str) -> bool:
        return self._files.exists(self._to_path(self._path, relative_path))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._to_path(target)):
            raise OSError(f"Could not move {self._path.toString()} to {target}")

    def remove_if_own(self) -> bool:
        """Delete the directory if the current run created it. Return whether it was deleted."""
        if (qualified_path := self._qualified()) not in _made_in_this_run:
            return False
        _made_in_this_run.remove(qualified_path)
        return self._files.delete(self._path, True)

    def _qualified(self) -> str:
        return self._files.makeQualified(self._path).toString()


class NewFolder(Folder):
    """A directory the current run is about to create. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def mark_as_made(self) -> None:
        """Record that the directory was created by a write in the current run."""
        _made_in_this_run.add(self._qualified())

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
