"""Basic file operations for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.path: str = self._root.toString()
        self._claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        return [match.getPath().getName() for match in matches]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if new_name in self or not self._files.rename(self._child(name), target):
            raise FileExistsError(self / new_name)

    def claim(self, prefix: str) -> str:
        """Generate a unique name starting with ``prefix`` and mark it as owned by this instance."""
        name = prefix + uuid.uuid4().hex[:12]
        self._claimed.add(name)
        return name

    def release(self, name: str) -> bool:
        """Delete a subdirectory only if this instance claimed it. Return whether it was deleted."""
        return name in self._claimed and self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(self._root, name)


class TemporaryFolder(Folder):
    """A uniquely named directory created under ``parent`` and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillsight-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
