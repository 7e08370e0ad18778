"""Folder listings and small metadata files on any file system configured for the cluster."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, which PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current job."""
        self._system.delete(self._path, True)

    def move_into(self, parent: "Folder") -> None:
        parent.create()
        if not self._system.rename(
            self._path, self._path_class(parent._path, self._path.getName())
        ):
            raise OSError(f"{self.uri} could not be moved into {parent.uri}")

    def entries(self) -> dict[str, bool]:
        """Map each direct child's name to whether it is a folder. Return an empty dict if this folder is missing."""
        if not self.exists:
            return {}
        return {
            entry.getPath().getName(): entry.isDirectory()
            for entry in self._system.listStatus(self._path)
        }

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._path, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern."""
        return [
            match.getPath().toString()
            for match in self._system.globStatus(self._path_class(self._path, pattern))
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. The target must not already exist."""
        target_path = self._path_class(self._path, name)
        temp_path = self._path_class(self._path, f"draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
