"""The table catalog: register, read, create, append and replace tables.

Stored tables are external Parquet tables in Spark's session catalog.
A replacement never overwrites in place: the new rows are written to a new
folder first and the table is switched to it with ``ALTER TABLE ... SET
LOCATION`` only after that write has committed, so a failed load leaves the
old rows readable and a reader never sees a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelake.schemas import SORT_WITHIN_FILES, STORED_TABLES


def qualified(table: str, database: str | None = None) -> str:
    return f"{database}.{table}" if database else table


def register_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str]
) -> None:
    """Register ``<tables_dir>/<name>.parquet`` as a temporary view per name."""
    base = tables_dir.rstrip("/")
    for name in names:
        spark.read.parquet(f"{base}/{name}.parquet").createOrReplaceTempView(name)


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A stored table resolved by name in the catalog."""
    return spark.table(qualified(table, database))


def table_location(spark: SparkSession, table: str, database: str | None = None) -> str:
    """The folder that holds a stored table now."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(table, database)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def _create_at(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def _switch(spark: SparkSession, table: str, database: str | None, schema: T.StructType, location: str) -> None:
    """Make ``table`` an external table over ``location``, whatever it was before.

    The new table is created under a name of its own first, so a schema the
    catalog refuses leaves the old table untouched. The old one steps aside
    and is dropped only once the new one has its name; if that fails, it comes
    back.
    """
    name = qualified(table, database)
    mark = uuid.uuid4().hex[:10]
    new, old = (qualified(f"{table}_{kind}_{mark}", database) for kind in ("new", "old"))
    _create_at(spark, new, schema, location)
    replaced = spark.catalog.tableExists(name)
    try:
        if replaced:
            spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        try:
            spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        except Exception:
            if replaced:
                spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
            raise
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    if replaced:
        spark.sql(f"DROP TABLE {old}")


def _version_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"


def create_or_replace_table(
    spark: SparkSession,
    table: str,
    root: str,
    database: str | None = None,
    schema: T.StructType | None = None,
) -> None:
    """Create the table empty as declared, in place of any table of that name, even with rows."""
    _switch(spark, table, database, schema or STORED_TABLES[table], _version_dir(root, table))


def append_rows(
    spark: SparkSession, rows: DataFrame, table: str, database: str | None = None
) -> None:
    """Append rows to an existing table, placing values by column name.

    ``insertInto`` matches by position, so the rows are first selected in the
    table's column order and cast to its types. Nothing is deduplicated.
    """
    name = qualified(table, database)
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist; create it before appending")
    target = spark.table(name).schema
    aligned = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(name)


def replace_table(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    root: str,
    database: str | None = None,
    count: bool = True,
    before_switch: Callable[[str], None] | None = None,
) -> int | None:
    """Replace all rows of a table with ``rows``, creating it when missing.

    The rows are written to a new folder; only after that commits does the
    table switch to it. When the new columns or types differ from the old,
    a new (external) table over the new folder takes the old one's name. A
    failure at any point leaves the old table with its rows.
    Rows are sorted within each written file by the table's sort column, if
    it has one (a local sort: no shuffle). Returns the number of rows now
    stored, or None with ``count=False`` (which saves a pass over them).
    ``before_switch`` is told the new folder once it is complete, before the
    table moves to it.
    """
    name = qualified(table, database)
    location = _version_dir(root, table)
    sort_col = SORT_WITHIN_FILES.get(table)
    if sort_col in rows.columns:
        rows = rows.sortWithinPartitions(sort_col)
    rows.write.mode("errorifexists").parquet(location)
    written = spark.read.parquet(location)
    if before_switch:
        before_switch(location)
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() == written.schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        _switch(spark, table, database, written.schema, location)
    spark.catalog.refreshTable(name)
    return spark.table(name).count() if count else None


def copy_tables(
    spark: SparkSession,
    tables: Iterable[str],
    database: str,
    root: str,
    source_database: str | None = None,
) -> None:
    """Copy stored tables into ``database``, each as its own external table."""
    create_database(spark, database, f"{root.rstrip('/')}/{database}.db")
    for table in tables:
        rows = read_table(spark, table, source_database)
        replace_table(spark, table, rows, root, database, count=False)


def link_tables(spark: SparkSession, tables_dir: str, tables: Iterable[str], database: str, root: str) -> None:
    """Make ``<tables_dir>/<table>.parquet`` external tables of a new database.

    For jobs that replace or read tables but never write into their files:
    nothing is copied, and dropping such a table keeps its files.
    """
    create_database(spark, database, f"{root.rstrip('/')}/{database}.db")
    for table in tables:
        location = f"{tables_dir.rstrip('/')}/{table}.parquet"
        _create_at(spark, qualified(table, database), spark.read.parquet(location).schema, location)
