"""Test the phrase index and benchmark decontamination against a brute-force scan."""

import re

import pyarrow.parquet as pq
import pytest

from saleslens import settings
from saleslens.llm.decontamination import contamination_report, drop_contaminated
from saleslens.llm.phrase_index import PhraseIndex
from tests.compare import assert_rows
from tests.llm.samples import (
    ascii_lower,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_phrase_search(words, phrase, slop=0):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        n_matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            n_matched += word == phrase[n_matched]
            if n_matched == len(phrase):
                yield start, end
                break


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_scan(spark, slop, tmp_path):
    rows = with_edge_case_rows([generate_text(seed, 60, 4) for seed in range(25)])
    phrases = {generate_text(seed, 1 + seed % 6, 5) for seed in range(100, 140)}
    phrases |= {None, "?!", "X", "ÉCOLE, école", "😀 漢字かな"}
    PhraseIndex.build(
        make_corpus(spark, rows), str(tmp_path / "index"), segment_bytes=3000
    )
    queries = spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string")
    actual = PhraseIndex(spark, str(tmp_path / "index")).search(
        queries, slop, block_bytes=200
    )
    expected = [
        (doc_id, phrase, *span)
        for doc_id, text in rows
        for phrase in phrases
        for span in reference_phrase_search(terms(text), terms(phrase), slop)
    ]
    assert_rows(actual.select("doc_id", "phrase", "start", "end"), expected)


def test_phrase_does_not_match_across_documents(spark):
    index = PhraseIndex.build(make_corpus(spark, [(1, "b a"), (2, "b a")]).coalesce(1))
    assert (
        index.search(spark.createDataFrame([("a b",)], "phrase string"), slop=3).count()
        == 0
    )


def test_index_coalesces_small_input_splits(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(4 * cores, numPartitions=4 * cores).selectExpr(
        "id doc_id", "'a b' text"
    )
    docs.write.parquet(str(tmp_path / "docs"))
    with settings.applied(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        index = PhraseIndex.build(spark.read.parquet(str(tmp_path / "docs")))
    assert len(index.postings.inputFiles()) < 2 * cores
    assert_rows(
        index.documents().select("doc_id", "n_words"),
        [(n, 2) for n in range(4 * cores)],
    )


def test_postings_are_flushed_in_bounded_row_groups(spark, tmp_path):
    # Use hashes as words so that the data compresses poorly.
    words = "transform(sequence(1, 1000), n -> sha2(string(id * 1000 + n), 512))"
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id doc_id", f"concat_ws(' ', {words}) text"
    )
    index = PhraseIndex.build(docs, str(tmp_path / "index"))
    [file] = tmp_path.glob("index/part-*")
    assert file.stat().st_size / pq.read_metadata(file).num_row_groups < 6 * 2**20
    assert_rows(
        index.documents().select("doc_id", "n_words"), [(n, 1000) for n in range(200)]
    )


def test_contamination_report_matches_brute_force_scan(spark, at_scale):
    long_item = generate_text(1, 30)
    items = [
        (10, long_item),
        (9, long_item),
        (9, "Short item"),
        (None, "x"),
        (3, None),
        (4, "?"),
    ]
    item_terms = terms(long_item)
    rows = with_edge_case_rows(
        [
            f"{generate_text(2, 50)} {long_item} {generate_text(3, 50)} {' - '.join(item_terms[5:20])}",
            f"SHORT, item! {generate_text(4, 38)}",
            f"short item {generate_text(4, 39)}",
            " ".join(item_terms[:12]),
        ]
    )

    def score_overlap(text):
        words = terms(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item in items:
            for start in range(max(len(terms(item)) - 12, 1)):
                for span in reference_phrase_search(
                    words, terms(item)[start : start + 13]
                ):
                    matched_positions.update(range(*span))
                    item_ids.add(item_id)
        sorted_ids = sorted(map(str, item_ids - {None}))
        return (
            len(words),
            len(matched_positions),
            sorted_ids,
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )

    assert [score_overlap(text)[1:] for _, text in rows[:4]] == [
        (45, ["10", "9"], True),
        (2, ["9"], True),
        (2, ["9"], False),
        (0, [], False),
    ]
    docs = make_corpus(spark, rows)
    benchmark = make_benchmark(spark, items)
    report = contamination_report(PhraseIndex.build(docs), benchmark).drop("text_tag")
    assert_rows(report, [(doc_id, *score_overlap(text)) for doc_id, text in rows])
    assert_rows(
        drop_contaminated(docs, benchmark),
        [row for row in rows if not score_overlap(row[1])[3]],
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_corpus(spark, [(1, "some words")])
    assert_rows(drop_contaminated(docs, make_benchmark(spark, [])), [(1, "some words")])
