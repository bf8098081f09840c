"""Test context tree weighting and the unigram model against pure-Python references."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from saleslens.llm.context_tree import compute_code_lengths
from saleslens.llm.word_model import score_unigram_likelihood
from tests.compare import assert_rows
from tests.llm.samples import (
    ascii_lower,
    make_corpus,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def iter_bit_contexts(text, depth):
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    for byte_pos in range(depth, len(padded)):
        bits = f"{padded[byte_pos]:08b}"
        for bit_pos, bit in enumerate(bits):
            yield bits[:bit_pos], (padded[byte_pos - depth : byte_pos], bit)


def log_weighted(events):
    bit_counts = Counter()
    log_estimate = 0.0
    children = defaultdict(list)
    for i, (context, bit) in enumerate(events):
        log_estimate += math.log2((bit_counts[bit] + 0.5) / (i + 1))
        bit_counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    log_split = sum(map(log_weighted, children.values())) if children else log_estimate
    return math.log2(2**log_estimate / 2 + 2**log_split / 2)


@pytest.mark.parametrize("depth", [0, 3])
def test_code_lengths_match_weighted_probability_ratios(spark, depth):
    rows = with_edge_case_rows([generate_text(seed, 8, 20) for seed in range(6)])
    train_events = defaultdict(list)
    for doc_id, text in rows:
        for tree, event in (
            iter_bit_contexts(text, depth)
            if doc_id is not None and doc_id % 2 == 0
            else ()
        ):
            train_events[tree].append(event)
    log_probs = defaultdict(
        float, {tree: log_weighted(events) for tree, events in train_events.items()}
    )

    def compute_bits(text):
        contexts = iter_bit_contexts(text, depth)
        return sum(
            log_probs[tree] - log_weighted([*train_events[tree], event])
            for tree, event in contexts
        )

    actual = compute_code_lengths(
        make_corpus(spark, rows), col("doc_id") % 2 == 0, depth, broadcast_units=15
    )
    expected = [
        (doc_id, len((text or "").encode()), compute_bits(text))
        for doc_id, text in rows
    ]
    assert_rows(actual.select("doc_id", "n_bytes", "bits"), expected)


def test_unseen_text_compresses_better_than_reversed_text(spark):
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_text(2, 200)),
        (3, generate_text(2, 200)[::-1]),
    ]
    actual = compute_code_lengths(make_corpus(spark, rows), col("doc_id") == 1)
    bits_per_byte = dict(actual.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[2] < 2 and bits_per_byte[3] > 6


def test_lower_case_option_ignores_case(spark):
    docs = make_corpus(spark, enumerate(["some words", "SOME Words"]))
    first, second = compute_code_lengths(
        docs, col("doc_id") == 0, 1, lower_case=True
    ).collect()
    assert first.bits == pytest.approx(second.bits)


def test_empty_training_set_gives_eight_bits_per_byte_and_zero_log_likelihood(spark):
    docs = make_corpus(spark, [(1, "é!")])
    assert_rows(
        compute_code_lengths(docs, lit(False), 1).select("n_bytes", "bits"), [(3, 32.0)]
    )
    assert_rows(
        score_unigram_likelihood(docs, lit(False)).drop("text_tag"), [(1, 2, 0, 0, 0.0)]
    )


@pytest.mark.parametrize("broadcast_units", [0, 10, 1000])
def test_unigram_scores_match_reference_counts(spark, broadcast_units):
    rows = with_edge_case_rows(
        [generate_text(seed, 60, 40).title() for seed in range(10)]
    )
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id is not None and doc_id % 3
        for token in tokens
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, tokens in tokenized:
        score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    actual = score_unigram_likelihood(
        make_corpus(spark, rows), col("doc_id") % 3 > 0, broadcast_units
    )
    assert_rows(actual.drop("text_tag"), expected)
