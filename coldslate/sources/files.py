"""Basic file operations on any filesystem that Spark supports."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Hadoop FileSystem wrapper for directory listings and small marker files. Never deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
