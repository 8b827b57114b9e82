"""File utilities built on the Hadoop FileSystem API, which resolve paths as Spark does."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path as Spark reports it, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's direct children."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def remove(self) -> None:
        """Delete the file or folder recursively."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write the file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self.absolute()}")

    def create_temporary_folder(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self.absolute()} exists already")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
