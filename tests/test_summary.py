"""Tests for the country summary output in each sink. The malformed messages are synthetic."""

import math

import pytest
from pyspark.errors import AnalysisException

from saleslens.plans.summary import country_summary
from saleslens.sources.topics import FolderTopic
from tests.compare import assert_rows, printed_rows, collect_rows
from tests.samples import message, make_messages_df, make_payment


def make_sale_message(country, amount):
    return message(make_payment(country=country, amount=amount))


@pytest.fixture
def summary(spark):
    messages = [
        *[make_sale_message("Ur", 1.0)] * 1234,
        make_sale_message("Ur", 0.5),
        make_sale_message("Ur", None),
        make_sale_message(" East|West ", 0.125),
        make_sale_message("Big", math.inf),
        make_sale_message("Refunds", -3.0),
        message("not json"),
    ]
    return country_summary.summarize(make_messages_df(spark, messages))


def test_console_shows_top_25_countries_without_truncation(spark, capsys):
    names = [f"The Very Long Republic of Number {i}" for i in range(30)]
    messages = make_messages_df(
        spark, [make_sale_message(name, float(i)) for i, name in enumerate(names)]
    )
    country_summary.print_summary(country_summary.summarize(messages))
    header, *rows = printed_rows(capsys.readouterr().out)
    assert header == ["country", "sales", "orders"]
    assert rows == [[names[i], f"{i}.00", "1"] for i in range(29, 4, -1)]


def test_summary_is_written_to_single_sorted_file(summary, tmp_path):
    country_summary.write_summary(summary, str(tmp_path))
    [part_file] = (tmp_path / "output").glob("part-*")
    assert part_file.read_text(encoding="utf-8").splitlines() == [
        "country|sales|orders",
        "Big|∞|1",
        "Ur|1,234.50|1,235",
        '"East|West"|0.12|1',
        "Refunds|-3.00|1",
        "||0",
    ]


def test_published_messages_are_unkeyed_and_parse_back_to_numbers(
    spark, summary, tmp_path
):
    topic = FolderTopic.inside(str(tmp_path), "summaries")
    country_summary.publish_summary(summary, topic)
    ordered_df = topic.read(spark).orderBy("msg_offset")
    assert collect_rows(ordered_df.selectExpr("msg_key", "string(msg_value)")) == [
        (None, '{"country":"Big","sales":"∞","orders":"1"}'),
        (None, '{"country":"Ur","sales":"1,234.50","orders":"1,235"}'),
        (None, '{"country":" East|West ","sales":"0.12","orders":"1"}'),
        (None, '{"country":"Refunds","sales":"-3.00","orders":"1"}'),
        (None, '{"orders":"0"}'),
    ]
    assert_rows(
        country_summary.restore_ranking(topic.read(spark)),
        [
            (1, "Ur", 1234.5, 1235),
            (2, " East|West ", 0.12, 1),
            (3, "Refunds", -3.0, 1),
            (4, "Big", None, 1),
            (5, None, None, 0),
        ],
    )


def test_no_sink_is_written_if_output_folder_exists(summary, tmp_path, capsys):
    (tmp_path / "output").mkdir()
    topic = FolderTopic.inside(str(tmp_path), "summaries")
    with pytest.raises(AnalysisException, match="already exists"):
        country_summary.write_to_all_sinks(summary, str(tmp_path), topic)
    assert [path.name for path in tmp_path.rglob("*")] == ["output"]
    assert capsys.readouterr().out == ""


def test_summary_is_evaluated_once_for_all_sinks(spark, tmp_path, capsys):
    nondeterministic_df = spark.range(1).selectExpr(
        "string(unix_micros(now())) AS country", "1D AS sales", "1L AS orders"
    )
    topic = FolderTopic.inside(str(tmp_path), "summaries")
    country_summary.write_to_all_sinks(nondeterministic_df, str(tmp_path), topic)
    _, (country, *_) = printed_rows(capsys.readouterr().out)
    assert country in next((tmp_path / "output").glob("part-*")).read_text()
    assert country.encode() in topic.read(spark).first().msg_value


def test_malformed_message_modes_keep_drop_or_fail(spark):
    messages = make_messages_df(
        spark, [make_sale_message("Ur", 2.0), message("not json")]
    )
    assert_rows(country_summary.summarize(messages), [("Ur", 2.0, 1), (None, None, 0)])
    assert_rows(country_summary.summarize(messages, "drop"), [("Ur", 2.0, 1)])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        country_summary.summarize(messages, "fail").collect()
