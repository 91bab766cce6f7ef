"""File operations on any storage Spark can write to: a shared mount, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return [matches[index].getPath().toString() for index in range(len(matches))]

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._hadoop.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class StagingFolder(FileSystem):
    """A randomly named directory created by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/{uuid.uuid4().hex}"
        self.make_folder(self.path)

    def discard(self) -> None:
        self._hadoop.delete(self._path(self.path), True)

    def discard_child(self, name: str) -> None:
        if not name.isidentifier():
            raise ValueError(
                f"{name} is not the plain name of something in this folder"
            )
        self._hadoop.delete(self._path(f"{self.path}/{name}"), True)
