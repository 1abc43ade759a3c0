"""File operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self._fs.exists(self._at(subdir)):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._at(pattern)))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subdirectory. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{name} could not become {new_name}.")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
