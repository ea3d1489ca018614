"""Tests for append-only journal tables."""

import random
import shutil

import pytest

from seismolake.sources import journal
from seismolake.sources.journal import Journal
from tests.rows import table, collect_sorted_tuples

SCHEMA = "name STRING, value INT"


def rows(spark, values: dict):
    return table(
        spark,
        SCHEMA,
        [{"name": name, "value": value} for name, value in values.items()],
    )


def test_keyed_table_returns_latest_revision_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FOLD_FACTOR", 2)
    rng = random.Random(1)
    journal_table = Journal(spark, str(tmp_path), SCHEMA, ["name"])
    for _ in range(7):
        expected = {
            name: rng.choice([1, None]) for name in rng.sample([*"abcde", None], 3)
        }
        journal_table.revise(journal_table.read(), rows(spark, expected))
        assert collect_sorted_tuples(journal_table.read()) == collect_sorted_tuples(
            rows(spark, expected)
        )
    superseded = journal_table.superseded()
    assert [int(path[-1]) for path in superseded] == [0, 1, 2, 4]
    for path in superseded:
        shutil.rmtree(path.removeprefix("file:"))
    assert collect_sorted_tuples(journal_table.read()) == collect_sorted_tuples(
        rows(spark, expected)
    )


def test_unkeyed_table_keeps_all_rows_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FOLD_FACTOR", 2)
    journal_table = Journal(spark, str(tmp_path), SCHEMA)
    for value in (1, 1, 2, 3):
        journal_table.commit(rows(spark, {"a": value}))
    assert collect_sorted_tuples(journal_table.read(), "value") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(journal_table.read(before=3), "value") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(journal_table.last_added(), "value") == [(3,)]


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    journal_table = Journal(spark, str(tmp_path), SCHEMA)
    assert journal_table.commit(rows(spark, {"a": 1}), 0)
    assert not journal_table.commit(rows(spark, {"a": 2}), 0)
    journal_table.commit(rows(spark, {"unfinished": 3}), 1)
    next(tmp_path.glob("*/*1/*/_SUCCESS")).unlink()
    assert collect_sorted_tuples(journal_table.read()) == [("a", 1)]
    assert journal_table.commit(rows(spark, {"b": 4}), 1)
    assert collect_sorted_tuples(journal_table.read()) == [("a", 1), ("b", 4)]
    for entry in (0, 3):
        with pytest.raises(ValueError, match="expects entry 2"):
            journal_table.commit(rows(spark, {}), entry)
