"""File operations that the DataFrame API lacks, for any file system that Spark can write to."""

import os
import re
import sys

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrow_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and the path within it, for use on executors."""
    local_path = re.sub("^file:(//)?", "", path)
    if "://" in local_path:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(local_path)


class HadoopFiles:
    """File system access using the session's Hadoop configuration. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, hadoop_path = self._locate(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        file_system, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path)
        ]

    def write_note(self, path: str, text: str = "") -> None:
        """Create a small text file and any missing parent directories."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        file_system, hadoop_path = self._locate(path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self, path: str) -> str:
        file_system, hadoop_path = self._locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
