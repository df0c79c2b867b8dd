"""Test that the documentation lists every CLI subcommand and named query."""

from pathlib import Path

import pytest

from kickstand.cli import COMMANDS
from kickstand.plans import catalog

ROOT = Path(__file__).parents[1]


@pytest.mark.parametrize(
    "path, names", [("README.md", COMMANDS), ("docs/queries.md", catalog())]
)
def test_all_commands_and_queries_are_documented(path, names):
    text = (ROOT / path).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []
