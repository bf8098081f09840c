"""File stream sources and file system operations not covered by Spark's readers and writers.

Operations use the Hadoop FileSystem API, so they work on any storage the cluster can access.
None of them deletes or overwrites data.
"""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from saleslens import settings


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively.

    By default, Spark ignores files modified more than a week before the newest one, which can
    skip delayed or restored files. Long-running jobs can lower the ``MAX_FILE_AGE`` setting to
    bound the number of file names they track.
    """
    max_file_age = settings.get_max_file_age(spark)
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._path_type(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._storage.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create the directory if the path does not exist."""
        if not self.exists(name):
            self._storage.mkdirs(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._matches(pattern))

    def last_number(
        self, format_name: Callable[[int], str], last_known: int = 0
    ) -> int:
        """Binary search for the last number in a contiguous 1-based series, without listing it."""

        def is_missing(number: int) -> bool:
            return not self.exists(format_name(number))

        upper_bound = last_known + 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=last_known + 1, key=is_missing) - 1
        )

    def _matches(self, pattern: str):
        return self._storage.globStatus(self._at(pattern)) or []

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes."""
        return self._storage.getContentSummary(self._at(name)).getLength()

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or directory to its final name."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        if not self._storage.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"could not rename {staging_name} to {name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._storage.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file. Fails if the path already exists."""
        stream = self._storage.create(self._at(name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
