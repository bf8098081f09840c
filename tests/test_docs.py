"""Tests that every CLI command and named query is documented."""

import re
from pathlib import Path

from saleslens.catalog import QUERIES
from saleslens.cli import batch, continuous


def parse_first_table_column(doc_path):
    text = (Path(__file__).parents[1] / doc_path).read_text(encoding="utf-8")
    return set(re.findall(r"^\| `([\w-]+)` \|", text, re.MULTILINE))


def test_every_command_is_documented():
    commands = {command.name for command in (*batch.COMMANDS, *continuous.COMMANDS)}
    assert parse_first_table_column("README.md") == commands


def test_every_named_query_is_documented():
    assert parse_first_table_column("docs/queries.md") >= QUERIES.keys()
