"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def modified(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path is missing."""
        if not self._files.exists(self._root):
            return None
        return self._files.getFileStatus(self._root).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove(self) -> None:
        """Delete the path recursively. Use only on data written by this application."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._root, name))

    def read_text(self, name: str) -> str:
        input_stream = self._files.open(self._path_of(self._root, name))
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_of(self._root, f"_{uuid.uuid4().hex}")
        output_stream = self._files.create(temp_path, False)
        try:
            output_stream.write(content)
        finally:
            output_stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._root, name)
        ):
            raise FileExistsError(
                f"Another writer has created {self.absolute()}/{name}"
            )
