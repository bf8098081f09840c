"""Test chunking and passage deduplication against a byte-by-byte rolling hash reference."""

import random
import re

from saleslens.llm.passages import _GEAR_TABLE, ChunkingConfig, remove_repeated_passages
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_text


def chunks(text, config):
    rolling_hashes, state = [], 0
    for character in text:
        for byte in character.encode():
            state = (2 * state + int(_GEAR_TABLE[byte])) % 2**16
        rolling_hashes.append(state)
    pattern = "[^ \t-\r][^ \t-\r\u3000-\U0010ffff]*"
    word_spans = [match.span() for match in re.finditer(pattern, text)]
    boundaries = {0, len(word_spans)}
    for start in range(len(word_spans) - config.cut_window + 1):
        window = range(start, start + config.cut_window)
        boundaries.add(
            min(window, key=lambda i: rolling_hashes[word_spans[i][1] - 1]) + 1
        )
    for boundary in sorted(boundaries):
        if candidate_ends := [
            end for end in boundaries if end >= boundary + config.min_words
        ]:
            yield word_spans[boundary][0], word_spans[min(candidate_ends) - 1][1]


def remove_passages_by_doc_id(docs):
    return {row.doc_id: row for row in remove_repeated_passages(docs).collect()}


def test_deduplication_matches_sequential_reference(spark):
    config = ChunkingConfig(min_words=4, cut_window=3)
    rng = random.Random(1)
    fragments = [
        *(generate_text(seed, 12) for seed in range(25)),
        "漢字かな漢文字列です",
        "a a a a a a a a",
    ]
    rows = list(
        enumerate(
            [
                *(" ".join(rng.choices(fragments, k=3)) for _ in range(25)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    seen, expected = set(), []
    for id_, text in rows:
        spans, removed_offsets = list(chunks(text or "", config)), set()
        for start, end in spans:
            if text[start:end] in seen:
                removed_offsets.update(range(start, end))
            seen.add(text[start:end])
        remaining_text = text and "".join(
            c for i, c in enumerate(text) if i not in removed_offsets
        )
        expected.append((id_, len(spans), len(removed_offsets), remaining_text))
    actual = remove_repeated_passages(make_corpus(spark, rows), config)
    assert_rows(actual.select("doc_id", "n_chunks", "removed_chars", "text"), expected)


def test_detects_51_word_passages_at_any_offset_and_ignores_21_word_passages(spark):
    texts = {}
    for seed in range(200):
        passage = generate_text(seed, 51 if seed % 2 else 21)
        for id_ in (seed, 1000 + seed):
            texts[id_] = (
                f"{generate_text(id_ + 5000, id_ % 37)} {passage} {generate_text(id_ + 9000, id_ % 23)}"
            )
    actual = remove_passages_by_doc_id(make_corpus(spark, texts.items()))
    for seed in range(200):
        first, second = actual[seed], actual[1000 + seed]
        assert first.text == texts[seed]
        assert (
            bool(first.n_repeated_chunks)
            == bool(second.removed_spans)
            == bool(seed % 2)
        )
        for start, end in second.removed_spans:
            assert texts[1000 + seed][start:end] in texts[seed]


def test_edited_duplicate_retains_only_text_around_insertion(spark):
    before = generate_text(1, 500)
    after = generate_text(2, 500)
    actual = remove_passages_by_doc_id(
        make_corpus(spark, [(1, f"{before} {after}"), (2, f"{before} new {after}")])
    )
    assert "new" in actual[2].text.split() and len(actual[2].text.split()) < 50


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    docs = make_corpus(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (2, text_b),
            (2, text_b),
            (2, "short"),
            (3, text_b),
        ],
    )
    assert_rows(
        remove_repeated_passages(docs).select("doc_id", "text"),
        [(None, text_a), (1, ""), (2, text_b), (2, text_b), (2, "short"), (3, "")],
    )
