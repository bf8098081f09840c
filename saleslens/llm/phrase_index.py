"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document rather than by term. A segment covers a few megabytes of text
and has one row per term, with the term's positions in the segment. The postings of even very
frequent terms are thus spread across segments, and each segment can be searched independently.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from saleslens import settings
from saleslens.llm.corpus import BroadcastValue, ascii_lower, doc_id, text, text_tag
from saleslens.llm.texts import (
    TextBlock,
    to_list_array,
    byte_mask_excluding,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    map_partition_blocks,
    concat_ranges,
)
from saleslens.workspace import new_folder, pin

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 8 * 2**20
DOCUMENTS_PER_FILE = 50_000
ROW_GROUP_BYTES = 4 * 2**20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TERM_BYTES = byte_mask_excluding(
    bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
)

# Sentinel term for the row that lists a segment's documents, with their term offsets as positions.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = (
    "segment long, term string, positions array<int>,"
    " documents array<struct<doc_id: long, text_tag: long>>"
)
_MATCH_SCHEMA = (
    "segment long, doc_no int, doc_id long, phrase string, start long, end long"
)

# The Parquet v2 writer delta-encodes the ascending positions and sorted terms.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    # Writers and readers hold a whole row group in memory, by default 128 MiB.
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": 2**17,
}

# By default, Spark decodes 4,096 full texts per batch.
_TEXT_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2**18


def extract_terms(value: Column) -> Column:
    """Tokenize a text using the same rules as the index."""
    return regexp_extract_all(ascii_lower(value), lit(_TERM_PATTERN), 0)


class PhraseIndex:
    """A persisted, query-independent index that can be reused across benchmarks.

    Every indexed row is a document, identified by ``segment`` and ``doc_no``, even if its id is
    null or duplicated. A null text has no terms.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Index all terms in ``docs`` without a shuffle and write the index to a new directory.

        A task holds only one segment and one row group in memory, so it can write a large file.
        Fewer files mean fewer subprocesses, which Hadoop spawns for each local file. Triggers a
        count of ``docs`` first.
        """

        def build_postings(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, block in enumerate(
                blocks, TaskContext.get().partitionId() << 32
            ):
                yield from _build_segment_batches(segment, block)

        spark = docs.sparkSession
        path = path or new_folder(spark, "phrase-index")
        rows = docs.select(doc_id(), text_tag(), text())
        postings = map_partition_blocks(
            rows, build_postings, _POSTINGS_SCHEMA, segment_bytes
        )
        with settings.applied(spark, _scan_settings(docs)):
            postings.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``doc_id``, ``text_tag``, ``doc_no`` and ``n_words`` per document."""
        offsets = col("positions")

        def build_entry(document: Column, doc_no: Column) -> Column:
            n_words = (offsets[doc_no + 1] - offsets[doc_no]).cast("long")
            return document.withField("doc_no", doc_no).withField("n_words", n_words)

        directories = self.postings.filter(col("term") == _DIRECTORY_TERM)
        return directories.select(
            "segment", inline(transform("documents", build_entry))
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return all matches for the distinct values of the ``phrase`` column.

        A match contains the phrase's terms in order, with at most ``slop`` intervening terms in
        total. ``start`` and ``end`` are zero-based term offsets in the document, end exclusive. Only
        the shortest match per start is returned. A null phrase or one without terms matches nothing.

        Phrases are split by total size into blocks of about ``block_bytes``, so their number is not
        limited. Each block is broadcast, and only the postings of its terms are shuffled.
        """
        spark = self.postings.sparkSession
        phrases = pin(
            phrases.select("phrase")
            .filter(size(extract_terms("phrase")) > 0)
            .distinct()
        )
        total_bytes = phrases.agg(F.sum(octet_length("phrase"))).first()[0]
        if not total_bytes:
            return spark.createDataFrame([], _MATCH_SCHEMA)
        path = new_folder(spark, "phrase-matches")
        n_blocks = math.ceil(total_bytes / block_bytes)
        for block_id in range(n_blocks):
            block = phrases.filter(pmod(xxhash64("phrase"), n_blocks) == block_id)
            self._append_matches(block, slop, path)
        return spark.read.schema(_MATCH_SCHEMA).parquet(path)

    def _append_matches(self, block: DataFrame, slop: int, path: str) -> None:
        queries = BroadcastValue(
            block.sparkSession, _PhraseBatch.of(block.toArrow()["phrase"])
        )

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _SegmentSearch(
                pa.Table.from_batches(batches), queries.value, slop
            ).matches()

        terms = explode(array_append(extract_terms("phrase"), _DIRECTORY_TERM)).alias(
            "term"
        )
        query_postings = self.postings.join(
            broadcast(block.select(terms).distinct()), "term", "semi"
        )
        matches = query_postings.groupBy("segment").applyInArrow(
            search_segment, _MATCH_SCHEMA
        )
        # Most tasks produce few matches, so rebalance to avoid writing many small files.
        matches.hint("rebalance").write.mode("append").parquet(path)
        queries.release()


def _scan_settings(docs: DataFrame) -> dict[str, str]:
    """Return settings for small read batches and large partitions, keeping any session overrides."""
    spark = docs.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(docs.count() / DOCUMENTS_PER_FILE),
    )
    defaults = {
        "spark.sql.parquet.columnarReaderBatchSize": _TEXT_BATCH_SIZE,
        "spark.sql.files.maxPartitionNum": n_tasks,
    }
    return {key: spark.conf.get(key, str(value)) for key, value in defaults.items()}


def _build_segment_batches(
    segment: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        terms: pa.Array, offsets: list, positions: np.ndarray, documents: pa.Array
    ):
        posting_lists = to_list_array(offsets, positions.astype(np.int32))
        columns = [np.full(len(terms), segment), terms, posting_lists, documents]
        return pa.record_batch(columns, ["segment", "term", "positions", "documents"])

    words = TextBlock.of(docs["text"]).lowered().words(_TERM_BYTES)
    doc_keys = to_list_array(
        [0, len(docs)], docs.select(["doc_id", "text_tag"]).to_struct_array()
    )
    yield build_batch(
        pa.array([_DIRECTORY_TERM]), [0, len(docs) + 1], words.offsets, doc_keys
    )

    codes, terms = words.encoded()
    order = pc.sort_indices(terms).to_numpy()
    ranks = np.argsort(order)[codes]
    positions = np.sort(ranks << 32 | np.arange(len(words))) & 0xFFFFFFFF
    terms = terms.take(order).view(pa.string())
    yield build_batch(
        terms,
        lengths_to_offsets(np.bincount(ranks)),
        positions,
        pa.nulls(len(terms), doc_keys.type),
    )


@dataclass(frozen=True)
class _PhraseBatch:
    """Dictionary-encoded queries. A slot is one term of one phrase; ``codes`` index ``terms``."""

    texts: pa.Array
    offsets: np.ndarray
    codes: np.ndarray
    terms: pa.BinaryArray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Self:
        texts = column.combine_chunks()
        words = TextBlock.of(texts).lowered().words(_TERM_BYTES)
        return cls(texts, words.offsets, *words.encoded())


class _SegmentSearch:
    """Searches one segment for a batch of phrases, with posting lists flattened into sorted keys."""

    def __init__(self, rows: pa.Table, phrases: _PhraseBatch, slop: int):
        positions = rows["positions"].combine_chunks()
        directory_index = pc.index(rows["term"], _DIRECTORY_TERM).as_py()
        self.phrases, self.slop = phrases, slop
        self.segment = rows["segment"][0].as_py()
        self.doc_ids = rows["documents"][directory_index].values.field("doc_id")
        self.doc_offsets = positions[directory_index].values.to_numpy()
        self.list_offsets = list_offsets(positions)
        keys = (
            offsets_to_parent_indices(self.list_offsets) << 32
            | positions.flatten().to_numpy()
        )
        self.keys = np.append(keys, 2**62)
        # Map each slot to its posting list index, or -1 if the term is not in the segment.
        list_indices = pc.index_in(
            phrases.terms, rows["term"].combine_chunks().cast(pa.binary())
        )
        self.lists = (
            list_indices.fill_null(-1).to_numpy().astype(np.int64)[phrases.codes]
        )
        self.first_slots = phrases.offsets[:-1]
        self.lengths = np.diff(phrases.offsets)

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield matches by intersecting each phrase's posting lists, rarest term first."""
        sizes = np.where(self.lists < 0, 0, np.diff(self.list_offsets)[self.lists])
        slots_by_frequency = np.argsort(
            offsets_to_parent_indices(self.phrases.offsets) << 32 | sizes
        )
        rarest_slots = slots_by_frequency[self.first_slots]

        candidates = np.flatnonzero(sizes[rarest_slots])
        batch_ids = (
            np.cumsum(sizes[rarest_slots[candidates]])
            * (self.slop + 1)
            // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            anchors = rarest_slots[batch]
            postings = concat_ranges(
                self.list_offsets[self.lists[anchors]], sizes[anchors]
            )
            phrase_ids = np.repeat(batch, sizes[anchors])
            max_starts = (self.keys[postings] & 0xFFFFFFFF) - (
                rarest_slots - self.first_slots
            )[phrase_ids]
            starts = np.maximum(max_starts[:, None] - np.arange(self.slop + 1), 0)
            phrase_ids, start = np.divmod(
                np.unique(phrase_ids[:, None] << 32 | starts), 2**32
            )
            yield self._confirmed(
                *self._intersected(phrase_ids, start, slots_by_frequency)
            )

    def _next(self, slot: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each slot's first posting at or after ``position``, or 2**31 if there is none."""
        base = self.lists[slot] << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + position)] - base, 2**31
        )

    def _intersected(
        self, phrase_ids: np.ndarray, start: np.ndarray, slots_by_frequency: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates whose remaining terms, rarest first, occur near their expected offsets."""
        rank = 1
        while len(active := np.flatnonzero(self.lengths[phrase_ids] > rank)):
            first_slot = self.first_slots[phrase_ids[active]]
            slot = slots_by_frequency[first_slot + rank]
            expected = start[active] + slot - first_slot
            unmatched = active[self._next(slot, expected) > expected + self.slop]
            phrase_ids = np.delete(phrase_ids, unmatched)
            start = np.delete(start, unmatched)
            rank = rank + 1
        return phrase_ids, start

    def _confirmed(self, phrase_ids: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        """Return candidates whose terms occur in order, within ``slop``, in a single document."""
        first_slot = self.first_slots[phrase_ids]
        length = self.lengths[phrase_ids]
        end = start.copy()
        for term_index in range(length.max(initial=0)):
            active = length > term_index
            end[active] = self._next(first_slot[active] + term_index, end[active]) + 1
        doc_no = np.searchsorted(self.doc_offsets, start, "right") - 1
        max_end = np.minimum(start + length + self.slop, self.doc_offsets[doc_no + 1])
        matches = {
            "segment": np.full(len(phrase_ids), self.segment),
            "doc_no": doc_no.astype(np.int32),
            "doc_id": self.doc_ids.take(doc_no),
            "phrase": self.phrases.texts.take(phrase_ids),
            "start": start - self.doc_offsets[doc_no],
            "end": end - self.doc_offsets[doc_no],
        }
        is_match = (self._next(first_slot, start) == start) & (end <= max_end)
        return pa.record_batch(matches).filter(is_match)
