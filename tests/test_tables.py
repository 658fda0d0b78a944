"""Replacing stored tables: odd column names, and failures that must keep the old rows."""

from __future__ import annotations

import pytest

from hirelake.sources import tables
from hirelake.sources.paths import fresh_name

OLD = [(1, "Clerk"), (2, "Typist")]


@pytest.fixture()
def database(spark, scratch):
    name = fresh_name("replace_test")
    tables.create_database(spark, name, f"{scratch}/{name}.db")
    tables.replace_table(spark, "jobs", spark.createDataFrame(OLD, "id bigint, job string"), f"{scratch}/t", name)
    return name


def stored(spark, database) -> list[tuple]:
    return sorted(tuple(r) for r in tables.read_table(spark, "jobs", database).collect())


def test_column_names_with_backticks(spark, scratch, database):
    rows = spark.createDataFrame([(7, "x")], "id bigint, `jo``b` string")
    assert tables.replace_table(spark, "jobs", rows, f"{scratch}/t", database) == 1
    assert tables.read_table(spark, "jobs", database).columns == ["id", "jo`b"]


@pytest.mark.parametrize("step", ["CREATE TABLE", "ALTER TABLE"])
def test_failed_replace_keeps_the_old_rows(spark, scratch, database, monkeypatch, step):
    run = type(spark).sql

    def refusing(session, text, *args, **kwargs):
        if text.startswith(step) and "_new_" in text:
            raise RuntimeError("refused")
        return run(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", refusing)
    with pytest.raises(RuntimeError):
        tables.replace_table(spark, "jobs", spark.createDataFrame([("a",)], "other string"), f"{scratch}/t", database)
    monkeypatch.undo()
    assert stored(spark, database) == OLD
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["jobs"]
