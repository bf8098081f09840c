"""Deduplicate passages using content-defined chunking.

A rolling gear hash covers the last 16 bytes. In each sliding window of ``cut_window`` words, a cut
point follows the word whose end has the minimum hash. Cut points depend only on local content, so
an insertion does not shift distant ones, and consecutive ones are at most ``cut_window`` words apart.

A chunk runs from a cut point to the first one at least ``min_words`` later. Chunks overlap, with one
starting at every cut point, so copies of a passage stay aligned. Chunks are compared by a 128-bit
digest of their bytes; the first occurrence is kept and later duplicates are removed.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    struct,
    when,
    zeroifnull,
)

from saleslens.llm.corpus import doc_id, text
from saleslens.llm.texts import (
    TextBlock,
    to_list_array,
    to_struct_array,
    list_offsets,
    offsets_to_parent_indices,
    apply_block_udf,
    map_partition_blocks,
    iter_byte_slices,
)
from saleslens.operators.joins import null_safe_join

# A random 16-bit number for each byte value. A byte no longer affects the hash after 16 shifts.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
_GEAR_BYTES = 16

# UTF-8 sequences with this lead byte or higher encode U+3000 and above, where most scripts are
# written without spaces. Each such character starts a new word.
_UNSPACED_SCRIPT_LEAD_BYTE = 0xE3

_CHUNK_SCHEMA = "digest_high long, digest_low long, doc_id long, tag int, chunk_no int"
_CLEANED_SCHEMA = (
    "n_chunks long, n_removed_chunks long, removed_chars long,"
    " removed_spans array<struct<start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings.

    Duplicates shorter than ``min_words`` are never removed. Those of at least
    ``min_words + 2 * cut_window + 7`` words (51 by default) are always detected.
    """

    min_words: int = 22
    cut_window: int = 11

    def chunks(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return chunk start and end byte positions in the block, and per-text chunk offsets."""
        words = texts.words(
            breaks=np.flatnonzero(texts.data >= _UNSPACED_SCRIPT_LEAD_BYTE)
        )
        text_indices = offsets_to_parent_indices(words.offsets)
        hashes = _compute_gear_hashes(texts, words.ends, text_indices)

        sort_keys = hashes.astype(np.int64) << 32 | np.arange(len(words))
        n_windows = max(len(words) - self.cut_window + 1, 0)
        window_mins = sort_keys[:n_windows].copy()
        for shift in range(1, self.cut_window):
            np.minimum(
                window_mins, sort_keys[shift : shift + n_windows], out=window_mins
            )
        in_same_text = text_indices[:n_windows] == text_indices[self.cut_window - 1 :]
        is_cut = np.zeros(len(words) + 1, np.bool_)
        is_cut[(window_mins[in_same_text] & 0xFFFFFFFF) + 1] = True
        is_cut[words.offsets] = True

        cuts = np.flatnonzero(is_cut)
        first_words = cuts[:-1][
            cuts[:-1] + self.min_words <= words.offsets[text_indices[cuts[:-1]] + 1]
        ]
        last_words = cuts[np.searchsorted(cuts, first_words + self.min_words)] - 1
        return (
            words.starts[first_words],
            words.ends[last_words],
            np.searchsorted(first_words, words.offsets),
        )


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each input row's ``text`` with duplicate chunks removed, plus removal statistics.

    The first occurrence, by document id and then position in the text, is kept. ``removed_spans``
    are end-exclusive code point ranges in the original text. A few words may remain at each edge of
    a duplicate passage. ``n_repeated_chunks`` includes the retained first occurrences.

    Null and short texts are returned unchanged. Null ids sort first, and ties on id are broken by
    a text hash. Rows with the same id and text get the same result: their chunks count as repeated,
    but they are not deduplicated against each other. Empty input returns no rows.

    First occurrences are found by aggregating on the digest rather than joining on it, so even a
    very common passage is shuffled only once per task. Each document is then joined to its list of
    first-occurrence chunks, and its other chunks are removed.
    """

    def hash_chunks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_chunk_batch(block, config) for block in blocks)

    def deduplicate_block(
        texts: TextBlock, first_occurrences: pa.Array
    ) -> pa.StructArray:
        return _remove_duplicate_chunks(texts, first_occurrences, config)

    keyed_docs = docs.select(
        doc_id(), F.hash(text()).alias("tag"), col("text").cast("string")
    )
    chunk_position = struct("doc_id", "tag", "chunk_no")
    first_occurrences = (
        map_partition_blocks(keyed_docs, hash_chunks, _CHUNK_SCHEMA)
        .groupBy("digest_high", "digest_low")
        .agg(F.min(chunk_position).alias("first"), count("*").alias("occurrences"))
        .groupBy("first.doc_id", "first.tag")
        .agg(
            collect_list("first.chunk_no").alias("firsts"),
            count_if(col("occurrences") > 1).alias("n_originals"),
        )
    )
    cleaned = apply_block_udf(
        deduplicate_block, _CLEANED_SCHEMA, col("text"), col("firsts")
    )
    n_repeated = zeroifnull("n_originals") + col("cleaned.n_removed_chunks")
    joined = null_safe_join(
        keyed_docs, first_occurrences, ["doc_id", "tag"]
    ).withColumn("cleaned", cleaned)
    return joined.select(
        "doc_id",
        "cleaned.n_chunks",
        n_repeated.alias("n_repeated_chunks"),
        "cleaned.n_removed_chunks",
        "cleaned.removed_chars",
        "cleaned.removed_spans",
        when(col("text").isNotNull(), col("cleaned.text")).alias("text"),
    )


def _compute_gear_hashes(
    texts: TextBlock, ends: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + gear[byte]`` at ``ends``, resetting per text."""
    # Zero padding prevents one text's bytes from affecting the next text's hash.
    hashes = np.insert(
        _GEAR_TABLE[texts.data], np.repeat(texts.offsets[:-1], _GEAR_BYTES), 0
    )
    shift = 1
    while shift < _GEAR_BYTES:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes[ends - 1 + (text_indices + 1) * _GEAR_BYTES]


def _build_chunk_batch(docs: pa.RecordBatch, config: ChunkingConfig) -> pa.RecordBatch:
    texts = TextBlock.of(docs["text"])
    starts, ends, offsets = config.chunks(texts)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, iter_byte_slices(texts.raw, starts, ends))
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    text_indices = offsets_to_parent_indices(offsets)
    return pa.record_batch(
        {
            "digest_high": high,
            "digest_low": low,
            "doc_id": docs["doc_id"].take(text_indices),
            "tag": docs["tag"].take(text_indices),
            "chunk_no": (np.arange(len(text_indices)) - offsets[text_indices]).astype(
                np.int32
            ),
        }
    )


def _remove_duplicate_chunks(
    texts: TextBlock, first_occurrences: pa.Array, config: ChunkingConfig
) -> pa.StructArray:
    starts, ends, offsets = config.chunks(texts)
    is_duplicate = np.ones(len(starts), np.bool_)
    is_duplicate[
        offsets[offsets_to_parent_indices(list_offsets(first_occurrences))]
        + first_occurrences.flatten().to_numpy()
    ] = False
    starts = starts[is_duplicate]
    ends = ends[is_duplicate]
    text_indices = offsets_to_parent_indices(offsets)[is_duplicate]
    n_removed = np.bincount(text_indices, minlength=len(texts))

    # Merge adjacent or overlapping chunks of the same text into a single span.
    is_span_start = np.ones(len(starts), np.bool_)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    cleaned = []
    for text_index in range(len(texts)):
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        keep_starts = np.append(texts.offsets[text_index], ends[span_slice])
        keep_ends = np.append(starts[span_slice], texts.offsets[text_index + 1])
        cleaned.append(b"".join(iter_byte_slices(texts.raw, keep_starts, keep_ends)))

    char_offsets = texts.characters_before()
    text_starts = char_offsets[texts.offsets[text_indices]]
    starts = char_offsets[starts] - text_starts
    ends = char_offsets[ends] - text_starts
    return to_struct_array(
        n_chunks=np.diff(offsets),
        n_removed_chunks=n_removed,
        removed_chars=np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        removed_spans=to_list_array(
            span_offsets, to_struct_array(start=starts, end=ends)
        ),
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
    )
