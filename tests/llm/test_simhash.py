"""Test SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from saleslens.llm.components import find_component_roots
from saleslens.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_candidate_tiles,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    ascii_lower,
    make_corpus,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_connected_components(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_groups_match_all_pairs_reference(spark, at_scale):
    texts = [
        f"{generate_text(seed % 5, 300)} {generate_text(100 + seed, seed // 2)}"
        for seed in range(40)
    ]
    rows = with_edge_case_rows(
        [*texts, "One  TWO\nthree", "one two three", "a b c d e"]
    )
    fingerprints = [(id_, fingerprint(text)) for id_, text in rows]
    groups = reference_connected_components(value for _, value in fingerprints)
    expected = []
    assert any(len(group) > 2 for group in groups.values())
    for id_, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        ]
        expected.append((id_, value, min(set(ids) - {None}), len(ids)))
    assert_rows(find_near_duplicate_groups(make_corpus(spark, rows)), expected)


@pytest.mark.parametrize(
    "simhash",
    [SimHashConfig(cell_size=2), SimHashConfig(cell_size=16), SimHashConfig(blocks=7)],
)
def test_preserves_connectivity_in_dense_fingerprint_clusters(spark, simhash):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(700)
    ]
    groups = reference_connected_components(
        to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks
    )
    fingerprints = spark.createDataFrame(
        [(value,) for value in groups], "fingerprint long"
    )
    expected = [
        (value, min(group)) for value, group in groups.items() if value != min(group)
    ]
    assert_rows(find_component_roots(simhash.links(fingerprints)), expected)


def test_candidate_tiles_skip_pairs_within_largest_component(spark, at_scale):
    component = range(200)
    other_nodes = range(200, 210)
    entries = [(node, 1) for node in [*component, *other_nodes]] + [
        (node, 2) for node in component
    ]
    hot_buckets = spark.createDataFrame(entries, "fingerprint long, bucket long")
    known_roots = [(node, 0) for node in component[1:]] + [(201, 200)]
    tiles = find_candidate_tiles(
        hot_buckets, spark.createDataFrame(known_roots, "node long, root long"), 8
    ).collect()
    pairs = {
        (min(a, b), max(a, b))
        for left, right in tiles
        for a in left
        for b in right
        if a != b
    }
    assert pairs == {
        pair for pair in combinations(range(210), 2) if pair[1] in other_nodes
    }
    assert max(len(cell) for tile in tiles for cell in tile) < 24


def test_larger_corpus_uses_longer_blocking_keys():
    mask_sets = [SimHashConfig().block_masks(size) for size in (10**4, 10**8, 10**11)]
    assert [len(masks) for masks in mask_sets] == [5, 15, 70]


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*pairwise(nodes), (500, 500)], "node long, other long"
    )
    assert_rows(find_component_roots(edges), [(node, 0) for node in range(1, 200)])


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 400) for seed in range(3))
    rows = [
        (None, text_a, "a"),
        (5, f"{text_a} more", "a"),
        (9, text_a, "a"),
        (None, text_c, "a"),
    ]
    rows += [
        (2, text_b, "b"),
        (2, text_b, "a"),
        (2, text_b, "a"),
        (7, None, None),
        (8, " ", "a"),
    ]
    assert_rows(
        drop_near_duplicates(make_corpus(spark, rows, "source")),
        [rows[1], rows[3], rows[5], rows[7]],
    )
