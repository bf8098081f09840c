"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "1234 ... !?",
    "ÉCOLE école İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003wide\x1fcontrol\x00zero\x85next",
    "😀 漢字かな 😀 漢字かな\r\n😀 漢字かな\n\n\n<|endoftext|>",
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "row n_words kept measures size ticket copies count key term spans hits masked fingerprint "
    "root leader tag text_tag segment phrase digest payload target threshold learn score _salt "
    "_right_doc_id held_out a.b sections found"
).split()


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_cols), pa.string())}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Number the texts and add edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[1]), (None, None)]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that operators must pass through unread. Uses maps, which are not comparable."""
    return docs.select(
        "*", *(create_map(lit(1), lit(n)).alias(n) for n in CLASHING_NAMES)
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words grouped into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku lé mo nä pi ru".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for null."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
