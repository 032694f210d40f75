"""Small-file I/O and directory listing on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._files.makeQualified(self._root).toString()

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._files.exists(self._path(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(subdir)) if self.exists(subdir) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._path(name), target):
            raise FileExistsError(f"{target.toString()} was written by another run")

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as :meth:`create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists.

        On HDFS, only one of two concurrent writers succeeds. On other file systems the last
        writer wins, so the scheduler should not start concurrent runs of the same job.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)
