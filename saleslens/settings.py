"""Session settings for tuning the library, and a context manager for temporary overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.saleslens.broadcastBytes"
SLICE_ROWS = "spark.saleslens.sliceRows"
WRITE_ROWS = "spark.saleslens.writeRows"
MAX_FILE_AGE = "spark.saleslens.maxFileAge"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row threshold below which a key or group is not split across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "25000"))


def get_write_rows(spark: SparkSession) -> int:
    """Return the limit on the average number of rows sorted per task in a partitioned write."""
    return int(spark.conf.get(WRITE_ROWS, "1000000"))


def get_max_file_age(spark: SparkSession) -> str:
    """Return the maximum age of files a stream reads and tracks, relative to the newest file."""
    return spark.conf.get(MAX_FILE_AGE, "36500d")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
