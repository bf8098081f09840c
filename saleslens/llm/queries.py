"""Run each corpus operator with its production settings on the full tables in a data directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from saleslens.llm.context_tree import compute_code_lengths
from saleslens.llm.corpus import doc_id, in_fold, text
from saleslens.llm.decontamination import contamination_report
from saleslens.llm.language import LanguageModel
from saleslens.llm.mixing import CorpusMixer, cyclic_weights
from saleslens.llm.page_archive import read_archive_inventory, archive_pages
from saleslens.llm.passages import remove_repeated_passages
from saleslens.llm.personal_data import (
    DETECTORS,
    TERM_KIND,
    DisclosurePolicy,
    Sanitiser,
)
from saleslens.llm.phrase_index import PhraseIndex
from saleslens.llm.repetition import repetition_report
from saleslens.llm.simhash import find_near_duplicate_groups
from saleslens.llm.token_counts import Tokenizer, count_tokens_by_section
from saleslens.llm.word_model import score_unigram_likelihood
from saleslens.operators.joins import null_safe_join
from saleslens.sources.datasets import table_path
from saleslens.workspace import new_folder

DISCLOSURE_POLICY = DisclosurePolicy(copies_count_once=True)
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir))
    return contamination_report(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return repetition_report(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict(spark, text())
    return docs.select(
        doc_id(), held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and sentence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens_by_section(
        read_table(spark, data_dir), Tokenizer.from_rank_file(path)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and revealing-term spans, along with its masked text."""

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir)
    entities = F.filter("spans", lambda span: span.kind != TERM_KIND)
    report = Sanitiser(docs, DISCLOSURE_POLICY).report(docs)
    return report.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the size of the corpus."""
    return CorpusMixer(
        read_table(spark, data_dir), cyclic_weights(*SOURCE_WEIGHTS)
    ).report()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a web archive, then read it back and return its inventory."""
    path = new_folder(spark, "page-archive")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_archive_inventory(spark, path).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the context tree and unigram models.

    Both models lowercase A to Z. A seventh of the documents is held out from training.
    """
    docs = read_table(spark, data_dir)
    held_out = in_fold(7, 2)
    join_keys = ["doc_id", "text_tag"]
    code_lengths = compute_code_lengths(
        docs, ~held_out, lower_case=True
    ).dropDuplicates(join_keys)
    return null_safe_join(
        score_unigram_likelihood(docs, ~held_out), code_lengths, join_keys
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10").alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id among its near-duplicates."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(read_table(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )
