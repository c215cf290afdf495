"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def child(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Fetch the listing from the JVM as one string, because a Py4J call per entry is slow for large directories.
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._path(folder))
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("/\n")
        return sorted(path.rsplit("/", 1)[1] for path in listing.split("/\n") if path)

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, which must not exist yet."""
        overwrite = False
        stream = self._files.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents."""
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(self, folder: str) -> TemporaryFolder:
        """Create a new directory that is deleted when the application exits."""
        hadoop_path = self._path(folder)
        if self._files.exists(hadoop_path):
            raise FileExistsError(folder)
        self._files.mkdirs(hadoop_path)
        self._files.deleteOnExit(hadoop_path)
        return TemporaryFolder(folder, self._files, hadoop_path)


class TemporaryFolder:
    """A temporary directory owned by this application, which may only delete directories it created."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._files = hadoop_fs
        self._handle = hadoop_path

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)
