"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

If fingerprints are split into n blocks, any two within Hamming distance k < n must match on at
least n - k blocks. Fingerprints are therefore bucketed on every combination of n - k blocks, and
distances are computed only within a bucket. This produces no false negatives.

Exact duplicates share a fingerprint and enter the join once. A skewed bucket is usually dominated
by one cluster of near-duplicates, which a sorted-neighbourhood pass connects in linear time. The
cluster's members then only need to be compared with the rest of the bucket. For that step, the
bucket is split into cells and each pair of cells (a tile) gets its own join key, so no task
receives the whole bucket. Tasks emit only enough edges to preserve connectivity, never all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from saleslens.llm.components import find_component_roots, contract_local_edges
from saleslens.llm.corpus import (
    doc_id,
    pack_rows,
    materialize_compacted,
    text,
    text_tag,
)
from saleslens.llm.texts import (
    TextBlock,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_block_udf,
    concat_ranges,
    iter_byte_slices,
    xxh64,
)
from saleslens.operators.joins import LookupTable, join_lookup
from saleslens.workspace import pin

# Approximate cost of shuffling one row, measured in fingerprint comparisons.
_COMPARISONS_PER_ROW = 100
_SORTED_NEIGHBOURS = 32
_EDGE_BATCH_SIZE = 2**19
_EDGE_SCHEMA = "node long, other long"
_DOCUMENT_KEYS = ["doc_id", "text_tag"]
_TILE_KEYS = ["bucket", "low", "high"]


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and hash seed.

    ``cell_size`` limits the number of fingerprints on each side of a pairwise comparison.
    ``blocks`` defaults to a value based on the corpus size. Both affect performance only and never
    change the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    cell_size: int = 512
    blocks: int | None = None

    def fingerprint(self, text_col: Column) -> Column:
        """Compute the SimHash of a text: the strict bitwise majority of its XXH64 shingle hashes.

        Words are split on ASCII whitespace, lowercased (ASCII only) and joined with single spaces.
        A text shorter than a shingle counts as one shingle. A null or blank text returns zero.
        """
        return apply_block_udf(
            partial(_compute_fingerprints, self.shingle_words, self.seed),
            "long",
            text_col,
        )

    def block_masks(self, n_fingerprints: int) -> list[int]:
        """Return bit masks such that any near-duplicate pair is equal under at least one.

        More blocks mean more masks but smaller buckets, which avoids quadratic runtime on a large
        corpus.
        """
        max_distance = self.max_distance

        def estimate_cost(blocks: int) -> float:
            bucket_size = n_fingerprints / 2 ** (64 * (blocks - max_distance) / blocks)
            return math.comb(blocks, max_distance) * (
                1 + bucket_size / _COMPARISONS_PER_ROW
            )

        n_blocks = self.blocks or min(range(max_distance + 1, 65), key=estimate_cost)
        block_bits = [
            2 ** (64 * (i + 1) // n_blocks) - 2 ** (64 * i // n_blocks)
            for i in range(n_blocks)
        ]
        masks = [
            sum(subset) for subset in combinations(block_bits, n_blocks - max_distance)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges to connect all near-duplicates among the distinct fingerprints."""
        bucket_keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in self.block_masks(fingerprints.count())
        ]
        bucketed = fingerprints.select(
            "fingerprint", explode(array(bucket_keys)).alias("bucket")
        )
        skewed_counts = (
            bucketed.groupBy("bucket").count().filter(col("count") > self.cell_size)
        )
        skewed_keys = LookupTable(pin(skewed_counts.select("bucket")), ["bucket"])
        small_buckets = (
            skewed_keys.join(bucketed, "anti")
            .groupBy("bucket")
            .agg(_collect_fingerprints())
        )
        candidate_buckets = small_buckets.filter(size("members") > 1)
        edges = self._tile_links(candidate_buckets.withColumn("others", col("members")))
        if skewed_keys.rows.isEmpty():
            return edges

        skewed_rows = pin(skewed_keys.join(bucketed, "semi"))
        roots = find_component_roots(edges.union(self._neighbour_links(skewed_rows)))
        remaining_edges = self._tile_links(
            find_candidate_tiles(skewed_rows, roots, self.cell_size)
        )
        return remaining_edges.union(roots.select("node", "root"))

    def _tile_links(self, tiles: DataFrame) -> DataFrame:
        """Find near-duplicate edges between each tile's ``members`` and ``others``."""

        def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
            return np.split(
                list_array.flatten().to_numpy(), list_offsets(list_array)[1:-1]
            )

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles_by_batch = (
                zip(*map(to_numpy_arrays, batch.columns), strict=True)
                for batch in batches
            )
            return _find_near_duplicate_edges(
                self.max_distance, chain.from_iterable(tiles_by_batch)
            )

        return tiles.select("members", "others").mapInArrow(
            verify_candidates, _EDGE_SCHEMA
        )

    def _neighbour_links(self, skewed_rows: DataFrame) -> DataFrame:
        """Find edges between sorted neighbours, using a per-bucket bit rotation as the sort key."""
        step = min(self.cell_size, _SORTED_NEIGHBOURS)

        def iter_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for values in (batch["fingerprint"].to_numpy() for batch in batches):
                for start in range(0, len(values), step):
                    yield values[start : start + step], values[start : start + 2 * step]

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _find_near_duplicate_edges(self.max_distance, iter_windows(batches))

        shift_sql = "int(pmod(bucket, 64))"
        rotated = expr(
            f"(fingerprint << {shift_sql}) | (fingerprint >>> (64 - {shift_sql}))"
        )
        return (
            skewed_rows.orderBy("bucket", rotated)
            .select("fingerprint")
            .mapInArrow(verify_candidates, _EDGE_SCHEMA)
        )


def find_candidate_tiles(
    skewed_rows: DataFrame, roots: DataFrame, cell_size: int
) -> DataFrame:
    """Return the cell pairs (``members``, ``others``) that could still merge two components.

    ``skewed_rows`` has one row per ``bucket`` and ``fingerprint``; ``roots`` holds the components
    found so far. Each bucket is split into cells of about ``cell_size`` fingerprints. Its largest
    component fills the trailing (inner) cells and everything else fills the leading (outer) cells.
    Inner cells are never paired with each other.
    """
    labelled = skewed_rows.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = pin(labelled.withColumn("root", coalesce("root", "fingerprint")))
    component_sizes = labelled.groupBy("bucket", "root").count()
    layouts = component_sizes.groupBy("bucket").agg(
        max_by("root", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / cell_size).alias("outer_cells"),
        ceil(F.max("count") / cell_size).alias("inner_cells"),
    )
    n_outer = col("outer_cells")
    n_inner = col("inner_cells")
    hashed = xxhash64("fingerprint")
    inner_cell = when(col("root") == col("largest"), n_outer + pmod(hashed, n_inner))
    cells = pin(
        join_lookup(labelled, layouts.filter(n_outer > 0), ["bucket"], "inner")
        .groupBy(
            "bucket",
            n_outer,
            n_inner,
            inner_cell.otherwise(pmod(hashed, n_outer)).alias("cell"),
        )
        .agg(_collect_fingerprints())
    )

    cell = col("cell")
    high_cells = sequence(cell, n_outer + n_inner - 1)
    low_cells = sequence(lit(0), least(cell, n_outer - 1))
    left = cells.filter(cell < n_outer).withColumns(
        {"low": cell, "high": explode(high_cells)}
    )
    right = cells.withColumns({"low": explode(low_cells), "high": cell})
    # Force a sort-merge join: Spark estimates sizes before the explode and might broadcast a side.
    tiles = left.join(
        right.withColumnRenamed("members", "others").hint("merge"), _TILE_KEYS
    )
    return tiles.select("members", "others")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``fingerprint`` and connected component of near-duplicates for each input row.

    ``component_id`` is the minimum id in the component, including the document's own, and
    ``component_size`` is its row count. Null and blank texts have fingerprint zero and are matched
    like any other. Null ids are ignored, so ``component_id`` is null only if all ids are null.
    Duplicate rows are counted separately, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, config).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all columns, choosing the lowest id (nulls last).

    Ties are broken by text hash and then by the remaining columns. Only rows that tie on both id
    and text need to be shuffled for this.
    """
    duplicate_keys = pin(
        _assign_components(docs, config)
        .filter("component_size > 1")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            bool_or(col("leader") == _dedup_sort_key()).alias("leads"),
            count("*").alias("copies"),
        )
        .filter("NOT leads OR copies > 1")
    )
    rows = pack_rows(docs, doc_id(), text_tag())
    deduped = (
        LookupTable(duplicate_keys.select(_DOCUMENT_KEYS), _DOCUMENT_KEYS)
        .join(rows, "anti")
        .select("row")
    )
    tied_keys = duplicate_keys.filter("leads").select(_DOCUMENT_KEYS)
    if tied_keys.count():
        tied_groups = (
            LookupTable(tied_keys, _DOCUMENT_KEYS)
            .join(rows, "semi")
            .groupBy(*_DOCUMENT_KEYS)
        )
        deduped = deduped.union(
            tied_groups.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduped.select("row.*")


def _collect_fingerprints() -> Column:
    return collect_list("fingerprint").alias("members")


def _dedup_sort_key() -> Column:
    """Return the sort key for rows within a component: id (nulls last), then text hash."""
    return struct(isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEYS)


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's keys, fingerprint, component ``leader`` and ``component_size``."""
    fingerprint = config.fingerprint(text()).alias("fingerprint")
    rows = materialize_compacted(
        docs.select(doc_id(), text_tag(), fingerprint), "fingerprints"
    )
    edges = config.links(pin(rows.select("fingerprint").distinct()))
    roots = LookupTable(
        find_component_roots(edges).withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    rows = roots.join(rows).withColumn("root", coalesce("root", "fingerprint"))

    components = rows.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("leader"), count("*").alias("n")
    )
    return join_lookup(rows, components.filter("n > 1"), ["root"]).withColumns(
        {
            "leader": coalesce("leader", _dedup_sort_key()),
            "component_size": coalesce("n", lit(1)),
        }
    )


def _compute_fingerprints(shingle_words: int, seed: int, texts: TextBlock) -> pa.Array:
    words = texts.lowered().words()
    word_lengths = words.ends - words.starts
    n_words = np.diff(words.offsets)
    joined_words = np.insert(words.data, np.cumsum(word_lengths), ord(" ")).tobytes()
    word_starts = lengths_to_offsets(word_lengths + 1)

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(n_shingles))
    start_word = concat_ranges(words.offsets[:-1], n_shingles)
    end_word = np.minimum(start_word + shingle_words, words.offsets[text_indices + 1])
    hashes = xxh64(
        iter_byte_slices(
            joined_words, word_starts[start_word], word_starts[end_word] - 1
        ),
        seed,
    )

    # Deriving bit counts from a histogram of each byte takes one eighth of the work per hash.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    fingerprints = np.zeros(len(texts), np.int64)
    for shift in range(0, 64, 8):
        byte_counts = np.bincount(
            text_indices << 8 | hashes >> shift & 255, minlength=256 * len(texts)
        )
        majority_bits = (
            2 * byte_counts.reshape(-1, 256) @ byte_to_bits > n_shingles[:, None]
        )
        fingerprints |= (majority_bits @ (1 << np.arange(8))) << shift
    return pa.array(fingerprints)


def _find_near_duplicate_edges(
    max_distance: int, tiles: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    def build_contracted_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(contract_local_edges(*np.hstack(edges))), ["node", "other"]
        )

    edges, n_edges = [], 0
    for members, others in tiles:
        distances = np.bitwise_count((members[:, None] ^ others).view(np.uint64))
        match_indices = np.flatnonzero((distances <= max_distance) & (distances > 0))
        if len(match_indices):
            rows, columns = np.divmod(match_indices, len(others))
            edges.append(np.stack([members[rows], others[columns]]))
            n_edges += len(match_indices)
        if n_edges >= _EDGE_BATCH_SIZE:
            yield build_contracted_batch(edges)
            edges, n_edges = [], 0
    if edges:
        yield build_contracted_batch(edges)
