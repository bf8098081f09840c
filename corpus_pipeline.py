"""Build a training mix from raw documents in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage receives
the full output of the previous stage and preserves its columns. Results are materialized as
Parquet in the shared directory, so losing an executor never recomputes an earlier stage.

Every stage supports empty input, nulls in any column and extra columns with arbitrary names.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saleslens.llm.corpus import materialize
from saleslens.llm.decontamination import drop_contaminated
from saleslens.llm.mixing import CorpusMixer, cyclic_weights
from saleslens.llm.personal_data import Sanitiser
from saleslens.llm.queries import DISCLOSURE_POLICY, SOURCE_WEIGHTS, read_table
from saleslens.llm.repetition import drop_repetitive
from saleslens.llm.simhash import SimHashConfig, drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, under 50 words or repetitive. Rows are evaluated independently."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and update ``n_chars``. No rows are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return Sanitiser(docs, DISCLOSURE_POLICY).mask(docs, length_column)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Null counts as a source."""
    return CorpusMixer(docs, cyclic_weights(*SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
]


def run(
    spark: SparkSession, sf_dir: str, report: Callable[[str], object] | None = None
) -> DataFrame:
    """Run the stages in order on the documents in a data directory.

    If provided, ``report`` is called after each stage with a message giving the document count.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        if report:
            report(f"documents after {name}: {docs.count():,}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents and the benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the training mix")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir, report=print).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
