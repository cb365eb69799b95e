"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every executor."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches the glob ``pattern``."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small UTF-8 file, or ``None`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` as UTF-8 using :func:`write_bytes_atomically`."""
    write_bytes_atomically(spark, location, text.encode())


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: if ``location`` already exists. The existing file is left unchanged.
    """
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


class TemporaryFolder:
    """A uniquely named directory that is deleted on :meth:`close` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._file_system, self._path = _get_filesystem_and_path(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
        self.location: str = self._file_system.makeQualified(self._path).toString()

    def close(self) -> None:
        """Recursively delete only the directory created by this instance."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
