"""Spark data source and writer for WARC web archives.

Tasks open files through PyArrow, so an archive can be stored on any filesystem that PyArrow can
access from every executor: a mounted directory, HDFS, S3 or GCS.
"""

import io
import json
import operator
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleslens.functions.columns import expand_struct_once
from saleslens.llm.warc_records import compress_record, split_http_message, read_records

SPLIT_BYTES = 32 * 2**20

# Maps string columns to their WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}

# ``other_fields`` holds the remaining header fields, keyed by lowercase name. HTTP blocks are split
# into ``http_header`` and ``payload``; any other block is stored entirely in ``payload``.
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "content_length": "long",
    "other_fields": "map<string, string>",
    "http_header": "binary",
    "payload": "binary",
}

_MANIFEST = "_splits"
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_RECORD = 1024
_BUFFER_BYTES = 2**20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a ``.warc`` or ``.warc.gz`` file, or a directory tree of them, as one row per record.

    Predicates in ``where`` on header columns are pushed down to the reader, which skips the blocks
    of non-matching records. Blocks are decoded only if ``columns`` includes ``http_header`` or
    ``payload``. Missing fields are null, and a directory without archives returns no rows.

    Spark 4.1 retains a Python source's pushed filters for every later use of the same DataFrame,
    which drops rows. To avoid this, only ``where`` is pushed down; later filters run in Spark.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .option("splitBytes", split_bytes)
        .load(path)
    )
    filtered = records if where is None else records.where(where)
    return filtered.select(expand_struct_once(struct("*")))


def write_warc(records: DataFrame, path: str, split_bytes: int = SPLIT_BYTES) -> None:
    """Write rows with any subset of ``COLUMN_TYPES`` as a new archive, one file per task.

    Null fields are omitted and a null payload is written as empty. Each task attempt writes its own
    file, and Spark commits a manifest of the successful ones, split at record boundaries roughly
    every ``split_bytes``. Readers use the manifest, so files orphaned by executor loss are ignored.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _to_gzip_member(row.as_py())
            for batch in batches
            for row in batch.to_struct_array()
        )
        if first_member := next(members, None):
            splits = _write_file(chain([first_member], members), path, split_bytes)
            yield pa.RecordBatch.from_pylist([split._asdict() for split in splits])

    path = _to_absolute_path(path)
    columns = [
        (col(name) if name in records.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in COLUMN_TYPES.items()
    ]
    splits = records.select(columns).mapInArrow(
        write_partition, "file string, start long, end long"
    )
    splits.write.json(f"{path}/{_MANIFEST}", compression="none")


class WarcDataSource(datasource.DataSource):
    """The ``warc`` format, with a ``splitBytes`` option. Use ``read_warc`` for safe pushdown."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        split_bytes = int(self.options.get("splitBytes", SPLIT_BYTES))
        return WarcReader(self.options["path"], schema, split_bytes)


class _Split(NamedTuple):
    file: str
    start: int
    end: int


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions and reads the records whose headers match the pushed filters."""

    def __init__(self, path: str, schema: StructType, split_bytes: int = SPLIT_BYTES):
        self._path = _to_absolute_path(path)
        self._split_bytes = split_bytes
        self._schema = to_arrow_schema(schema)
        self._filters = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack small files and large-file splits into partitions of about ``split_bytes``."""
        groups, group_bytes = [[]], 0
        for split in sorted(_list_splits(self._path)):
            if (
                group_bytes
                and group_bytes + split.end - split.start > self._split_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(tuple(split))
            # Opening a file costs about as much as reading an eighth of a split.
            group_bytes += split.end - split.start + self._split_bytes // 8
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += _BYTES_PER_RECORD + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, splits: Iterable[tuple[str, int, int]]) -> Iterator[dict]:
        filesystem, _ = _storage(self._path)
        needs_block = not {"http_header", "payload"}.isdisjoint(self._schema.names)
        for file_path, start, end in splits:
            with filesystem.open_input_file(file_path) as raw_file:
                if raw_file.size() < end:
                    raise EOFError(f"{file_path} is shorter than when it was written")
                file = io.BufferedReader(raw_file, _BUFFER_BYTES)
                for fields, read_block in read_records(file, start, end):
                    row = _parse_header_columns(fields)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield (
                            row | _read_block_columns(row, read_block)
                            if needs_block
                            else row
                        )


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    return predicate.attribute[0] in (*HEADER_FIELDS, "content_length")


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    match predicate:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_header_columns(fields: dict[str, str]) -> dict:
    remaining = dict(fields)
    row = {
        column: remaining.pop(field.lower(), None)
        for column, field in HEADER_FIELDS.items()
    }
    return row | {
        "content_length": int(remaining.pop("content-length")),
        "other_fields": remaining,
    }


def _read_block_columns(row: dict, read_block: Callable[[], bytes]) -> dict:
    block = read_block()
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    header, payload = split_http_message(block)
    return {"http_header": header, "payload": payload}


def _to_gzip_member(row: dict) -> bytes:
    fields = {field: row[column] for column, field in HEADER_FIELDS.items()}
    fields.update(row["other_fields"] or ())
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return compress_record(
        non_null_fields, (row["http_header"] or b"") + (row["payload"] or b"")
    )


def _write_file(members: Iterable[bytes], path: str, split_bytes: int) -> list[_Split]:
    filesystem, directory = _storage(path)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    splits, start, end = [], 0, 0
    with filesystem.open_output_stream(
        f"{directory}/{file_name}", None, _BUFFER_BYTES
    ) as file:
        for member in members:
            if end - start >= split_bytes:
                splits.append(_Split(file_name, start, end))
                start = end
            end += file.write(member)
    return [*splits, _Split(file_name, start, end)]


def _list_splits(path: str) -> Iterator[_Split]:
    """Yield the splits in each directory's manifest, or one split per file if it has none."""
    filesystem, root = _storage(path)
    root_info = filesystem.get_file_info(root)
    if root_info.is_file:
        yield _Split(root, 0, root_info.size)
        return
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    paths = {entry.path for entry in entries}
    for entry in entries:
        directory = posixpath.dirname(entry.path)
        if entry.base_name == _MANIFEST and f"{entry.path}/_SUCCESS" not in paths:
            raise ValueError(f"the archive in {directory} was never finished")
        if posixpath.basename(directory) == _MANIFEST and entry.extension == "json":
            with filesystem.open_input_stream(entry.path) as manifest:
                for split in (
                    _Split(**json.loads(line)) for line in manifest.read().splitlines()
                ):
                    yield split._replace(
                        file=f"{posixpath.dirname(directory)}/{split.file}"
                    )
        elif entry.is_file and entry.path.endswith((".warc", ".warc.gz")):
            if f"{directory}/{_MANIFEST}" not in paths:
                yield _Split(entry.path, 0, entry.size)


def _to_absolute_path(path: str) -> str:
    return path.rstrip("/") if ":/" in path else os.path.abspath(path)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
