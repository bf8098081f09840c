"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Spark's overwrite modes delete the old files before the new ones are in place. Here every write goes
to a new folder and is committed by a numbered manifest listing the folders that make up the table.
Nothing is deleted; ``StoredTable.unused_folders`` lists what a retention policy may expire.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from saleslens import settings
from saleslens.operators.joins import LookupTable
from saleslens.operators.picking import last_per_group
from saleslens.sources.folders import Folder

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    token: str | None = None


class StoredTable:
    """A single-writer table with atomic writes.

    ``partition_by`` names a date or integer partition column. When appends take an unpartitioned
    table past ``max_folders``, the smaller half of its folders is compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        max_folders: int = 32,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.max_folders = max_folders
        self._root = Folder(spark, path)
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def has_applied(self, token: str) -> bool:
        """Return whether the latest commit used this idempotency token, so a retry must skip it."""
        return self._current().token == token

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._current().folders
        if partitions is not None:
            selected = self._partition_names(partitions)
            folders = [name for name in folders if _basename(name) in selected]
        return self._scan(folders)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, self._write(df), drop=lambda name: True, token=token)

    def replace_partitions(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        written = self._write(df)
        replaced = self._partition_names(partitions) | {
            _basename(name) for name in written
        }
        self._commit(df, written, drop=lambda name: _basename(name) in replaced)

    def exchange(self, partitions: Collection, df: DataFrame) -> None:
        """Atomically truncate ``partitions`` and append ``df``, which may span any partitions."""
        truncated = self._partition_names(partitions)
        self._commit(
            df, self._write(df), drop=lambda name: _basename(name) in truncated
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the partition values in ``df`` as strings, since Python cannot hold every date."""
        values = df.select(self.partition_by).distinct()
        return [value for (value,) in values.select(values[0].cast("string")).collect()]

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows, which are cheaper to read than to recompute."""
        written = self._write(df)
        self._commit(df, written, drop=lambda name: False, token=token)
        if not self.partition_by and len(self._seen.folders) > self.max_folders:
            self._compact()
        return self._scan(written)

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed or in-progress writes, and superseded partitions."""
        used = set(self._current().folders)
        partly_used = {name.split("/")[0] for name in used} - used
        names = [name for name in self._root.names("data/*") if name not in partly_used]
        for write_dir in sorted(partly_used):
            names += [
                f"{write_dir}/{leaf}"
                for leaf in self._root.names(f"data/{write_dir}/*=*")
            ]
        return [f"{self._root.path}/data/{name}" for name in names if name not in used]

    def _compact(self) -> None:
        by_size = sorted(
            self._seen.folders, key=lambda name: self._root.size(f"data/{name}")
        )
        small_folders = by_size[: len(by_size) // 2 + 1]
        df = self._condensed(self._scan(small_folders))
        self._commit(
            df, self._write(df), lambda name: name in small_folders, self._seen.token
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame) -> list[str]:
        name = f"write={uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._root.path}/data/{name}", partitionBy=self.partition_by
        )
        if not self.partition_by:
            return [name]
        return [
            f"{name}/{leaf}"
            for leaf in self._root.names(f"data/{name}/{self.partition_by}=*")
        ]

    def _commit(
        self,
        df: DataFrame,
        written: list[str],
        drop: Callable[[str], bool],
        token: str | None = None,
    ) -> None:
        current = self._current()
        retained = [name for name in current.folders if not drop(name)]
        version = _Version(
            current.number + 1, df.schema.jsonValue(), retained + written, token
        )
        staging_path = f"versions/_draft-{uuid.uuid4().hex}"
        self._root.write_text(staging_path, json.dumps(asdict(version)))
        self._root.publish(staging_path, _version_file(version.number))
        self._seen = version

    def _current(self) -> _Version:
        latest = self._root.last_number(_version_file, self._seen.number)
        if latest != self._seen.number:
            self._seen = _Version(
                **json.loads(self._root.read_text(_version_file(latest)))
            )
        return self._seen

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not self._seen.number:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        schema = StructType.fromJson(self._seen.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self._root.path}/data"
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        paths = [f"{base_path}/{name}" for name in folders]
        # Cap listing parallelism: launching a task per folder takes longer than listing it.
        num_tasks = self.spark.conf.get(
            _LISTING_PARALLELISM, str(settings.get_shuffle_partitions(self.spark))
        )
        with settings.applied(self.spark, {_LISTING_PARALLELISM: num_tasks}):
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(*schema.names)
            )

    def _partition_names(self, values: Collection) -> set[str]:
        return {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        }


class KeyedTable(StoredTable):
    """A merge-on-read table with one current row per key, for streams that update earlier output.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads and
    compaction deduplicate to the latest row per key, ordered by the ``newest_by`` columns and then
    by write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_folders: int = 32,
    ):
        super().__init__(spark, path, max_folders=max_folders)
        self.keys = keys
        self.newest_by = newest_by

    def upsert(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the stored rows."""
        versioned = df.withColumn(
            _VERSION_COLUMN, lit(self._current().number + 1).cast("bigint")
        )
        return self.append(versioned, token).drop(_VERSION_COLUMN)

    def current(
        self, where: Column | str = "true", matching: LookupTable | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        ``where`` and ``matching`` may reference key columns only. They are applied before
        deduplication to avoid shuffling the whole table.
        """
        df = self.read().filter(where)
        if matching:
            df = matching.join(df, "semi")
        if len(self._seen.folders) > 1:
            df = self._condensed(df)
        return df.drop(_VERSION_COLUMN)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self.keys, [*self.newest_by, _VERSION_COLUMN])


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"
