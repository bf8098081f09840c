"""Test corpus mixing against hand-computed targets and a reference that sorts by sampling hash."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from saleslens.llm.mixing import CorpusMixer, cyclic_weights, named_weights
from tests.compare import assert_rows
from tests.llm.samples import make_corpus


def test_redistributes_excess_budget_from_small_sources(spark, at_scale):
    sizes = {"Z": 905, "a": 80, "é": 10, "😀": 0, None: 5}
    rows = [
        (id_, "w\t" * size or None, name)
        for id_, (name, size) in enumerate(sizes.items())
    ]
    report = CorpusMixer(
        make_corpus(spark, rows, "source"), cyclic_weights(1, 2, 3)
    ).report()
    assert_rows(
        report.select("source", "size", "source_size", "target", "taken"),
        [
            ("Z", 905, 905, 715.0, 905),
            ("a", 80, 80, 240.0, 240),
            ("é", 10, 10, 30.0, 30),
            ("😀", 0, 0, 0.0, 0),
            (None, 5, 5, 15.0, 15),
        ],
    )


def test_threshold_sampling_matches_sorting_and_is_monotonic_in_budget(spark):
    rows = [
        (id_, "w " * (id_ % 7), "hot" if id_ % 4 else "cold") for id_ in range(20_000)
    ]
    docs = make_corpus(spark, rows, "source")
    budgets = [0.013, 0.5, 1.0]
    mixer = CorpusMixer(docs, named_weights({"cold": 2}, others=1), budgets, seed=5)
    sampling_hash = shiftrightunsigned(xxhash64(lit(5), "doc_id", "text"), 4)
    sorted_ids = [row.doc_id for row in docs.orderBy(sampling_hash).collect()]
    previous_taken = dict.fromkeys(sorted_ids, 0)
    for budget in budgets:
        report = {row.doc_id: row for row in mixer.report(budget).collect()}
        for source, share in (("cold", 2 / 3), ("hot", 1 / 3)):
            source_rows = [
                report[id_]
                for id_ in sorted_ids
                if report[id_].source == source and report[id_].size
            ]
            assert source_rows[0].target == pytest.approx(share * budget * 59_997)
            epochs, remainder = divmod(
                source_rows[0].target, source_rows[0].source_size
            )
            end_offsets = accumulate(row.size for row in source_rows)
            expected = [
                epochs + (end - row.size / 2 <= remainder)
                for row, end in zip(source_rows, end_offsets)
            ]
            assert [row.copies for row in source_rows] == expected
        assert all(report[id_].taken >= previous_taken[id_] for id_ in sorted_ids)
        previous_taken = {id_: row.taken for id_, row in report.items()}


def test_document_copies_match_report_regardless_of_partitioning(spark):
    rows = [(id_, f"one two {id_}", "ab"[id_ % 5 == 0]) for id_ in range(100)]
    rows += [rows[0], (None, "no id", "b"), (7, "unwanted", "c"), (8, None, None)]
    docs = make_corpus(spark, rows, "source")
    weights = named_weights({"a": 1, "b": 1})
    report = CorpusMixer(docs.repartition(7), weights).report().collect()
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.copies)]
    assert_rows(
        CorpusMixer(docs, weights).documents().select("doc_id", "source"), expected
    )
    assert {source for _, source in expected} == {"a", "b"}
