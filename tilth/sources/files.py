"""Read and write small metadata files on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._path(name))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._path(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> list[str]:
        """List the data files in the directory, non-recursively."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._root)
            if entry.isFile()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove_file(self, name: str) -> None:
        self._system.delete(self._path(name), False)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def _path(self, name: str):
        return self._new_path(self._root, name)
