"""Detect benchmark contamination by searching a positional index of the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from saleslens.llm.arrays import let
from saleslens.llm.corpus import doc_id, pack_rows, text, text_tag
from saleslens.llm.phrase_index import PhraseIndex, extract_terms
from saleslens.operators.joins import join_lookup

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_DOCUMENT_KEYS = ["segment", "doc_no"]


def extract_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``phrase`` per distinct word n-gram. Shorter items yield one phrase."""

    def build_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(terms, start, window_words), " ")
        )

    phrase = explode(let(extract_terms(text()), build_ngrams)).alias("phrase")
    ngrams = benchmark.select("item_id", "text").select(
        col("item_id").cast("string"), phrase
    )
    return ngrams.filter(col("phrase") != "").distinct()


def contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Report each indexed document's n-gram overlap with the benchmark.

    ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the matched items as
    sorted strings. A document is ``contaminated`` if it has hits and they make up at least
    ``min_hit_percent`` of ``n_words``. A positive ``slop`` allows inserted words within a match.

    Null and empty texts have no words or hits, and an empty benchmark matches nothing. Duplicate
    item ids are listed once; items with a null id count as hits but are not listed. The output has
    one row per indexed row, including duplicates and rows with a null id.
    """
    ngrams = extract_benchmark_ngrams(benchmark, window_words)
    matches = index.search(ngrams, slop)

    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        matches.withColumn("added", added_coverage)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sum("added").alias("n_hit"))
    )
    matched_ngrams = join_lookup(
        matches.select(*_DOCUMENT_KEYS, "phrase").distinct(),
        ngrams,
        ["phrase"],
        "inner",
    )
    matched_items = matched_ngrams.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("item_id").alias("item_ids")
    )

    n_hit = zeroifnull("n_hit")
    documents = index.documents().join(
        hits.join(matched_items, _DOCUMENT_KEYS), _DOCUMENT_KEYS, "left"
    )
    return documents.select(
        "doc_id",
        "text_tag",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **report_options: int
) -> DataFrame:
    """Drop the rows flagged by ``contamination_report``, preserving all input columns."""
    report = contamination_report(PhraseIndex.build(docs), benchmark, **report_options)
    join_keys = ["doc_id", "text_tag"]
    contaminated = report.filter("contaminated").select(join_keys).distinct()
    return join_lookup(
        pack_rows(docs, doc_id(), text_tag()), contaminated, join_keys, "anti"
    ).select("row.*")
