"""JDBC options and publishing statements (no database is started in tests)."""

from __future__ import annotations

import pytest

from barflow.sinks.jdbc import publish_statements, quote
from barflow.sources.jdbc import jdbc_read_options


def test_read_options_keep_wall_clock_and_split_reads():
    opts = jdbc_read_options("jdbc:x", "raw", "datetime", "2024-01-01", "2025-01-01", 8,
                             user="u")
    assert opts["preferTimestampNTZ"] == "true"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("datetime", "8")
    assert opts["user"] == "u"
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:x", "raw", "datetime")


def test_publish_is_delete_then_insert_of_named_columns():
    stmts = publish_statements("curated", "curated_stage", ["date", "price_usd"], "replace")
    assert stmts == ['DELETE FROM curated',
                     'INSERT INTO curated ("date", "price_usd") SELECT "date", "price_usd" '
                     'FROM curated_stage']
    assert len(publish_statements("c", "s", ["a"], "append")) == 1
    assert quote('we"ird') == '"we""ird"'
