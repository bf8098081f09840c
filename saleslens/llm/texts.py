"""Text blocks stored as flat NumPy arrays for vectorised byte and word operations.

A block holds about a megabyte of text, or a single longer text. This bounds task memory and keeps
the arrays in the CPU cache. Variable-length lists use the Arrow layout: a flat values array, plus
``offsets`` marking the start of each list and the end of the last.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2**20

# Fixed overhead added to each text's size, which also caps the number of texts per block.
_BYTES_PER_TEXT = 512

# Spark's default 64 MiB batch is buffered several times, in both Python and the JVM, and off-heap.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


def byte_mask_excluding(excluded: bytes) -> bytes:
    """Build a translation table that maps the excluded bytes to 0 and all others to 1."""
    return bytes(byte not in excluded for byte in range(256))


NOT_SPACE = byte_mask_excluding(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the offsets into ``list_array.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_byte_slices(
    raw: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield ``raw[start:end]`` for each start and end."""
    return (raw[start:end] for start, end in zip(starts.data, ends.data, strict=True))


def xxh64(values: Iterable[bytes], seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each value as a signed integer."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(value, seed) for value in values), np.uint64).view(
        np.int64
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a block, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    # The bytes of all words, concatenated without separators.
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def encoded(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        byte_offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class TextBlock:
    """A block of texts, stored as concatenated UTF-8 bytes with per-text offsets."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a block from an Arrow column, treating nulls as empty strings."""
        values = [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"".join(values), lengths_to_offsets([len(value) for value in values])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter_byte_slices(self.raw, self.offsets[:-1], self.offsets[1:])

    @property
    def data(self) -> np.ndarray:
        """The raw bytes as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(self.raw.lower(), self.offsets)

    def characters_before(self) -> np.ndarray:
        """Return the number of code points that start before each byte offset in the block."""
        return lengths_to_offsets(self.data & 0xC0 != 0x80)

    def words(
        self, byte_mask: bytes = NOT_SPACE, breaks: np.ndarray | None = None
    ) -> WordSpans:
        """Find maximal runs of bytes in ``byte_mask``, also splitting at byte offsets in ``breaks``."""
        in_word = np.frombuffer(b"\0" + self.raw.translate(byte_mask) + b"\0", np.bool_)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.offsets] = True
        if breaks is not None:
            is_boundary[breaks] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        ends = np.flatnonzero(prev_in_word & is_boundary)
        return WordSpans(
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
            self.data[in_word[1:-1]],
        )


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a text column into row slices that exceed ``block_bytes`` by at most one text."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_TEXT
    )
    block_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    return (
        slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(column)])
    )


def apply_block_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Run ``func(texts, *extra_cols)`` per block as an Arrow UDF that returns one value per text."""

    @arrow_udf(return_type)
    def process_blocks(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        return pa.concat_arrays(
            [
                func(
                    TextBlock.of(texts[rows]),
                    *(column[rows] for column in extra_arrays)
                )
                for rows in blocks(texts)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return process_blocks(text, *extra_cols)


def map_partition_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows in blocks sized by the ``text`` column."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in blocks(batch["text"], block_bytes)
        )
        # The Python worker is reused, so release Arrow's unused memory for later stages.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_blocks, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
