"""Test the repetition rules against a pure-Python reference implementation."""

from collections import defaultdict

from saleslens.llm.repetition import RepetitionRules, drop_repetitive, repetition_report
from tests.compare import assert_rows
from tests.llm.samples import (
    make_corpus,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def find_repeated_ngram_starts(n):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_positions(n, groups):
        return {
            start + offset
            for starts in groups
            for start in starts
            for offset in range(n)
        }

    def count_chars(positions):
        return sum(len(words[position]) for position in positions)

    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
        "n_repeat_words": len(get_covered_positions(3, find_repeated_ngram_starts(3))),
    }
    for n in (2, 3, 4):
        metrics[f"top_{n}gram_chars"] = max(
            [
                0,
                *(
                    count_chars(get_covered_positions(n, [starts]))
                    for starts in find_repeated_ngram_starts(n)
                ),
            ]
        )
    for n in range(5, 11):
        metrics[f"dup_{n}gram_chars"] = count_chars(
            get_covered_positions(
                n, [starts[1:] for starts in find_repeated_ngram_starts(n)]
            )
        )
    return metrics


def test_metrics_match_reference(spark):
    texts = [generate_text(seed, 20 + 7 * seed, 2 + seed % 5 * 3) for seed in range(30)]
    texts += ["a " * 70, "a b\na b\n \n \na b \na b\r\n<#>", "a b", "c a", "b c a b c"]
    rows = with_edge_case_rows(texts)
    report = repetition_report(make_corpus(spark, rows)).select(
        "doc_id", *reference_repetition_metrics("")
    )
    assert_rows(
        report,
        [(id_, *reference_repetition_metrics(text).values()) for id_, text in rows],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text_with_repeats(n_repeated):
        distinct_words = [f"w{i}" for i in range(100 - n_repeated)]
        return " ".join(distinct_words + distinct_words[:n_repeated])

    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        make_text_with_repeats(25),
        make_text_with_repeats(26),
        None,
    ]
    report = repetition_report(
        make_corpus(spark, enumerate(texts)), RepetitionRules(max_shares={})
    )
    assert_rows(
        report.select("doc_id", "base_failed", "kept", "failed_rules"),
        [
            (0, True, False, "too_short"),
            (1, False, True, ""),
            (2, False, True, ""),
            (3, True, False, "repeat_words"),
            (4, True, False, "too_short"),
        ],
    )


def test_repeated_paragraph_passes_base_rules_but_fails_ngram_rule(spark):
    paragraph = generate_text(2, 40)
    docs = make_corpus(
        spark,
        [
            (1, f"{paragraph} {generate_text(3, 120)} {paragraph}"),
            (2, generate_text(4, 200)),
        ],
    )
    failed_row = repetition_report(docs).filter("doc_id = 1").first()
    assert not failed_row.base_failed and "dup_10gram_chars" in failed_row.failed_rules
    assert_rows(drop_repetitive(docs).select("doc_id"), [(2,)])
