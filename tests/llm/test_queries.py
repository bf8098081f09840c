"""Test every corpus query and pipeline stage on typical, edge-case and empty tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from saleslens import sql
from saleslens.llm import queries
from saleslens.llm.__main__ import main
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import (
    make_corpus,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)

QUERIES = [
    queries.benchmark_contamination,
    queries.repetition_quality,
    queries.document_languages,
    queries.sentence_token_counts,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.source_mix,
    queries.archived_pages,
    queries.language_model_scores,
    queries.simhash_groups,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
BENCHMARK_ITEM = generate_text(0, 30)
EDGE_CASE_ROWS = with_edge_case_rows(
    [
        generate_text(1, 80),
        generate_text(2, 80),
        BENCHMARK_ITEM,
        generate_text(3, 200_000),
        "x" * 1_500_000,
        "x " * 300_000,
    ]
)


def write_folder(spark, folder, rows, transform=lambda table: table):
    docs = make_corpus(spark, rows, "lang", "source")
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "pages": docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        transform(table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    labels = [("en", "a"), (None, None), ("fr", "b")]
    rows = [(*row, *labels[i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    return write_folder(
        spark, tmp_path_factory.mktemp("odd"), rows, with_clashing_columns
    )


@pytest.fixture(scope="module")
def null_corpus(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("null"), [(None,) * 4])


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_folder(
        spark, tmp_path_factory.mktemp("empty"), [], lambda table: table.limit(0)
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.archived_pages]
)
def test_queries_match_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create(name)
        expected = connection.sql(sql.load_statement(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("query", QUERIES)
def test_each_edge_case_row_yields_one_row_without_unexpected_nulls(
    query, odd_corpus, side_by_side
):
    result = side_by_side(lambda spark, query: query(spark, odd_corpus))
    assert Counter(result[0].to_pylist()) == Counter(id_ for id_, _ in EDGE_CASE_ROWS)
    columns_with_nulls = {
        name for name in result.column_names[1:] if result[name].null_count
    }
    assert columns_with_nulls <= {"text", "source", "refers_to"}


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_row_yields_one_row(query, null_corpus, side_by_side):
    assert len(side_by_side(lambda spark, query: query(spark, null_corpus))) == 1


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_yield_no_rows(query, empty_corpus, side_by_side):
    assert len(side_by_side(lambda spark, query: query(spark, empty_corpus))) == 0


@pytest.mark.parametrize("stage", STAGES)
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, stage, odd_corpus, side_by_side
):
    docs = queries.read_table(spark, odd_corpus).toArrow()
    result = side_by_side(
        lambda spark, stage: stage(
            spark, queries.read_table(spark, odd_corpus), odd_corpus
        )
    )
    assert result.schema == docs.schema
    input_rows = collect_rows(docs)
    assert len(result) > 0 and all(row in input_rows for row in collect_rows(result))


def test_cli_lists_all_queries_and_writes_result(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())
    folder = write_folder(
        spark, tmp_path, [(1, generate_text(1, 80), "en", "a"), (2, "short", "en", "a")]
    )
    main(["repetition_quality", folder, f"{folder}/result"])
    result = spark.read.parquet(f"{folder}/result")
    assert_rows(result.select("doc_id", "kept"), [(1, True), (2, False)])


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [
        (generate_text(1, 300), "a"),
        (f"{generate_text(2, 99)} someone@mail.example", "b"),
        ("too short", "a"),
        ("again and again " * 40, "a"),
        (generate_text(1, 300).replace(" ", "  ") + " edited", "b"),
        (f"{generate_text(3, 100)} {BENCHMARK_ITEM}", "b"),
    ]
    rows = [(id_, text, "en", source) for id_, (text, source) in enumerate(texts)]
    masked_text = f"{generate_text(2, 99)} [EMAIL]"
    log_lines = []
    result = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, rows), log_lines.append
    )
    assert [int(line.split()[-1]) for line in log_lines] == [4, 3, 2, 2, 3]
    # The 400-word budget allocates 133 words to source a and 267 to b, which rounds to
    # zero copies of the 300-word document and three copies of the 100-word document.
    assert_rows(result, [(1, masked_text, "en", "b", len(masked_text))] * 3)
