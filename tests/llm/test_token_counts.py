"""Test token attribution against a reference that maps each token to its character offsets."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql.functions import col

from saleslens.llm.queries import VOCABULARY_FILE
from saleslens.llm.token_counts import count_tokens_by_field, count_tokens_by_section
from saleslens.llm.vocabularies import HuggingFaceTokenizer, Tokenizer
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)

# The vocabulary's original pre-tokenization regex.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return Tokenizer.from_rank_file(rank_file)


@pytest.fixture(scope="module")
def encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def attribute(encoding, text, sections, rule):
    section_by_offset = {}
    section_starts = [
        (span[0], i) for i, span in enumerate(sections) if None not in span
    ]
    for _, section_id in sorted(section_starts, reverse=True):
        section_by_offset.update(
            dict.fromkeys(range(*sections[section_id]), section_id)
        )
    char_offsets = iter(
        [offset for offset, character in enumerate(text) for _ in character.encode()]
    )
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    counts, n_crossing = Counter(), 0
    for token in tokens:
        token_offsets = sorted({next(char_offsets) for _ in token})
        section_ids = [
            section_by_offset[offset]
            for offset in token_offsets
            if offset in section_by_offset
        ] or [None]
        n_crossing += len(set(section_ids)) > 1
        section_by_rule = {
            "first": section_ids[0],
            "last": section_ids[-1],
            "largest": max(section_ids, key=section_ids.count),
        }
        counts[section_by_rule[rule]] += 1
    return (
        len(tokens),
        n_crossing,
        counts[None],
        [counts[n] for n in range(len(sections))],
    )


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_handles_overlapping_unordered_and_invalid_sections(
    spark, tokenizer, encoding, rule
):
    rng = random.Random(1)

    def generate_sections():
        starts = [rng.randrange(-3, 90) for _ in range(rng.randrange(25))]
        return [(start, start + rng.randrange(-1, 12)) for start in starts] + [
            (None, 5),
            (0, None),
        ]

    rows = [
        (*row, generate_sections())
        for row in with_edge_case_rows([generate_text(n, 12) for n in range(20)])
    ]
    schema = "doc_id long, text string, parts array<struct<start: int, end: int>>"
    docs = spark.createDataFrame([*rows, (99, "no sections", None)], schema)
    actual = count_tokens_by_section(docs, tokenizer, col("parts"), rule)
    expected = [
        (id_, *attribute(encoding, text or "", sections, rule))
        for id_, text, sections in rows
    ]
    assert_rows(
        actual.withColumn("sections", col("sections.n_tokens")),
        [*expected, (99, 2, 0, 2, None)],
    )


def test_token_with_leading_space_is_attributed_to_following_sentence(spark, tokenizer):
    row = count_tokens_by_section(
        make_corpus(spark, [(1, "One two. Three!\n\nFour")]), tokenizer
    ).first()
    assert (row.n_tokens, row.n_crossing, row.n_outside) == (8, 1, 0)
    assert row.sections == [(0, 9, 3), (9, 17, 4), (17, 21, 1)]


def test_fields_are_concatenated_before_encoding(spark, tokenizer):
    records = make_corpus(spark, [(1, "hello", None, "world")], "note", "answer")
    row = count_tokens_by_field(
        records, tokenizer, ["text", "answer", "note"], " "
    ).first()
    assert {s.field: s.n_tokens for s in row.sections} == {
        "text": 1,
        "answer": 2,
        "note": 0,
    }


def test_long_whitespace_runs_match_reference_tokenization(rank_file, encoding):
    tokenizer = Tokenizer.from_rank_file(rank_file)
    for length in (255, 256, 257, 258, 512, 513, 3000):
        for text in ("\n" * length, "a" + "\n" * length + "b", "\n" * length + " b"):
            tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
            assert tokenizer.token_lengths(text).tolist() == [
                len(token) for token in tokens
            ]
    assert tokenizer.token_lengths(" " * 2_000_000 + "x").sum() == 2_000_001


def test_json_and_rank_file_vocabularies_yield_same_counts(spark, rank_file, tokenizer):
    fixed_length_tokenizer = tokenizers.Tokenizer.from_file(
        str(rank_file.with_suffix(".json"))
    )
    fixed_length_tokenizer.enable_truncation(8)
    fixed_length_tokenizer.enable_padding(length=8)
    docs = make_corpus(
        spark, with_edge_case_rows([generate_text(seed, 60) for seed in range(5)])
    )
    actual = count_tokens_by_section(
        docs, HuggingFaceTokenizer(fixed_length_tokenizer.to_str())
    ).collect()
    expected = count_tokens_by_section(docs, tokenizer).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_all_tokens_from_normalising_tokenizers(spark, rank_file, name):
    path = str(rank_file.with_name(name))
    texts = [
        "ONE  two. Three!\nFour",
        "a.\n𓀀",
        "𓀀.\nb",
        generate_text(1, 99),
        *EDGE_CASE_TEXTS,
    ]
    if name.endswith(".model"):
        reference = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(reference.encode(text or "")) for text in texts]
    else:
        reference = tokenizers.Tokenizer.from_file(path)
        reference.encode_special_tokens = True
        expected = [
            len(reference.encode(text or "", add_special_tokens=False))
            for text in texts
        ]
    counts = count_tokens_by_section(
        make_corpus(spark, enumerate(texts)), Tokenizer.from_file(path)
    )
    actual = (
        counts.orderBy("doc_id").select("n_tokens", col("sections.n_tokens")).collect()
    )
    assert [(total, sum(section_counts)) for total, section_counts in actual] == [
        (n, n) for n in expected
    ]
    # Only SentencePiece preserves whitespace, and it splits "Four" in two without a leading space.
    assert actual[0][1] == ([4, 3, 2] if name.endswith(".model") else [3, 2, 1])
    # The hieroglyph is in neither vocabulary, so it becomes four byte tokens in the second sentence.
    assert actual[1][1][1] == 4


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="words.txt"):
        Tokenizer.from_file("words.txt")
