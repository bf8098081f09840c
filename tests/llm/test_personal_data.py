"""Test PII handling against reference regexes and counts. All addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from saleslens import settings
from saleslens.llm.personal_data import (
    DETECTORS,
    EntityDetector,
    DisclosurePolicy,
    Sanitiser,
)
from saleslens.llm.queries import personal_data_spans
from tests.compare import assert_rows
from tests.llm.samples import make_corpus, with_edge_case_rows
from tests.samples import LARGE_SCALE_CONF

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1]))
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_entities(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def untaught(spark):
    return Sanitiser(make_corpus(spark, []))


def test_detected_entities_match_reference_regexes(spark, untaught):
    rng = random.Random(1)
    fragments = [
        *"a@b.c _x@d.example 10.0.0.255 1.2.3.256 00000000000255.1.1.1 99999999999.1.1.1".split(),
        *(
            "4111 1111-1111 1111",
            "4111111111111112",
            "+1 (202) 555-0143",
            "+1234567",
            "é😀",
        ),
        *" .-@+1a\n   ",
    ]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(400)]
    )
    actual = untaught.report(make_corpus(spark, rows)).collect()
    assert_rows(
        [(row.doc_id, [(s.kind, s.start, s.end) for s in row.spans]) for row in actual],
        [(id_, reference_entities(text)) for id_, text in rows],
    )


def test_masking_replaces_overlapping_spans_once_and_preserves_clean_rows(
    spark, untaught
):
    rows = [
        (1, "é a@b.example, +100.200.100.200 5 😀", 0),
        (2, "clean", 9),
        (None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert_rows(
        untaught.mask(docs, "n_chars"), [(1, "é [EMAIL], [PHONE] 😀", 20), *rows[1:]]
    )


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)
def test_revealing_terms_are_generalised_or_removed(spark, overrides):
    texts = ["Write to Quirkley at Zyx: qz@mail.example"] * 9
    texts += [
        "Ask QUIRKLEY, not Quirk",
        "Once solo@mail.example",
        *["write to us at quick"] * 89,
    ]
    docs = make_corpus(spark, enumerate(texts))
    with settings.applied(spark, overrides):
        sanitiser = Sanitiser(docs)
        quirkley_disclosure = math.log(0.9 / 0.09) / -math.log(0.09)
        assert_rows(
            sanitiser.revealing_terms,
            [("quirkley", quirkley_disclosure, "qui…"), ("zyx", 1.0, "[REMOVED]")],
        )
        actual = {row.doc_id: row for row in sanitiser.report(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in actual[0].spans] == [
        ("email", 26, 41),
        ("term", 9, 17),
        ("term", 21, 24),
    ]
    assert [actual[id_].text for id_ in (0, 9, 10, 11)] == [
        "Write to qui… at [REMOVED]: [EMAIL]",
        "Ask qui…, not Quirk",
        "Once [EMAIL]",
        "write to us at quick",
    ]


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)
def test_deduplicated_counts_do_not_flag_common_words_in_repeated_signature(
    spark, overrides
):
    texts = ["Regards, Zyx: z@mail.example"] * 200 + ["with regards", "Ask Quirkley"]
    texts += [f"Quirkley wrote{n} q@mail.example" for n in range(9)]
    docs = make_corpus(spark, enumerate(texts + ["other"] * 789))
    quirkley_disclosure = math.log(0.9 / 0.009) / -math.log(0.009)
    with settings.applied(spark, overrides):
        assert Sanitiser(docs).revealing_terms.where("term = 'regards'").count() == 1
        revealing_terms = Sanitiser(
            docs, DisclosurePolicy(copies_count_once=True)
        ).revealing_terms
    assert_rows(
        revealing_terms.drop("replacement"),
        [("quirkley", quirkley_disclosure), ("zyx", 1.0)],
    )


def test_custom_detector_flags_terms_outside_context_window(spark):
    policy = DisclosurePolicy(
        (*DETECTORS, EntityDetector("illness", "(?i)dragonpox")), context_bytes=6
    )
    docs = make_corpus(
        spark, enumerate(["far néar Dragonpox close wide"] * 2 + ["other"])
    )
    revealing_terms = Sanitiser(docs, policy).revealing_terms.select("term")
    assert_rows(revealing_terms, [("far",), ("néar",), ("close",), ("wide",)])


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_flags_names_at_any_position_in_document(spark, copies_count_once):
    # The letters, names and addresses are synthetic test data.
    body = "thank you " * 30
    texts = [f"Dear Quirkley, {body} a{n} q@mail.example" for n in range(3)]
    texts += [
        f"Dear Zyx, {body} b{n} {'Zyx' * (n < 6)} z@mail.example" for n in range(10)
    ]
    texts += [f"Dear {'Vex' * (n < 2)}, {body} c{n} vex@mail.example" for n in range(5)]
    docs = make_corpus(spark, enumerate(texts + [f"Dear all, {body}"] * 82))
    sanitiser = Sanitiser(docs, DisclosurePolicy(copies_count_once=copies_count_once))
    expected = [(name, 1.0, "[REMOVED]") for name in ("quirkley", "zyx", "vex")]
    assert_rows(sanitiser.revealing_terms, expected)
    masked_row = sanitiser.mask(docs).where("doc_id = 0").first()
    assert masked_row.text == f"Dear [REMOVED], {body} a0 [EMAIL]"


def test_deduplicated_counts_do_not_flag_rare_words_in_duplicate_documents(spark):
    # The letters and addresses are synthetic test data.
    body = "thank you " * 30
    texts = [f"Marmalade {body} m@mail.example"] * 5
    texts += [f"Quirkley a{n} {body} q@mail.example" for n in range(2)]
    docs = make_corpus(spark, enumerate(texts + [body] * 20))
    revealing_terms = Sanitiser(
        docs, DisclosurePolicy(copies_count_once=True)
    ).revealing_terms
    assert_rows(revealing_terms.select("term"), [("quirkley",)])


@pytest.mark.parametrize("threshold", [0.45, 0.95])
def test_disclosure_matches_document_level_cooccurrence_reference(spark, threshold):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        person_id = rng.randrange(30)
        words = {f"w{int(rng.paretovariate(0.5))}" for _ in range(40)} | {
            f"name{person_id}"
        }
        rows.append((words, f"p{person_id}@mail.example" if rng.random() < 0.8 else ""))
    expected = {}
    for entity in {entity for _, entity in rows if entity}:
        entity_docs = [words for words, doc_entity in rows if doc_entity == entity]
        for term in set().union(*entity_docs):
            cooccurrences = sum(term in words for words in entity_docs)
            posterior = cooccurrences / sum(term in words for words, _ in rows)
            disclosure = 1 - math.log(posterior) / math.log(
                len(entity_docs) / len(rows)
            )
            if cooccurrences >= 2 and disclosure >= threshold:
                expected[term] = max(disclosure, expected.get(term, 0))
    docs = make_corpus(
        spark, enumerate(" ".join([*sorted(words), entity]) for words, entity in rows)
    )
    revealing_terms = Sanitiser(
        docs, DisclosurePolicy(max_disclosure=threshold)
    ).revealing_terms
    assert expected
    assert_rows(revealing_terms.drop("replacement"), expected.items())


def test_entity_in_every_document_yields_no_revealing_terms(spark):
    docs = make_corpus(spark, enumerate(["ask a@b.example"] * 3))
    assert Sanitiser(docs).revealing_terms.count() == 0


def test_handles_long_character_runs_and_many_entities(spark):
    dense_text = "é marker a@b.example " * 20_000
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 200_000,
        "a@" + "b." * 200_000,
        dense_text,
        dense_text,
    ]
    docs = make_corpus(spark, enumerate(texts))
    actual = Sanitiser(docs).report(docs).selectExpr("doc_id", "size(spans)")
    assert_rows(actual, enumerate([0, 0, 0, 1, 60_000, 60_000]))


def test_query_plan_has_no_python_udfs(spark, data_dir, capsys):
    personal_data_spans(spark, data_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
