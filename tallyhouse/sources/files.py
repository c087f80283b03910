"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and host so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last path by name that matches ``pattern``, or ``None`` if none match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            error_type = (
                FileExistsError if self._system.exists(destination) else OSError
            )
            raise error_type(f"could not rename {source} to {target}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on ``release`` or when the application exits."""
        folder = self._path(path)
        if self._system.exists(folder):
            raise FileExistsError(path)
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)

    def release(self, path: str) -> None:
        """Delete ``path`` only if this application created it as a temporary folder."""
        folder = self._path(path)
        if self._system.cancelDeleteOnExit(folder):
            self._system.delete(folder, True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
