"""Relational databases over JDBC: the transactional source and the warehouse.

Reads can be split into parallel range queries on a numeric column
(``partition_column`` with bounds and a partition count); without them a
table is read by a single task, which does not scale.  Filters and column
selections are pushed into the database's query.  Writes replace a whole
table, which is how every warehouse table is refreshed.  The rows go to a new
table first, which then takes the old one's place in one transaction, so a
write that fails leaves the old table as it was.

Strings are created as the database's large text type unless given a width
in ``string_columns``; give one to every string column that queries filter
on, because some databases cannot compare large text.  (A column with a
width must not receive NULLs on databases that map it to a fixed type.)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hearken.sources.catalog import SCHEMAS, SOURCE_SCHEMAS, declare


@dataclass
class JdbcStore:
    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def _props(self) -> dict[str, str]:
        props = dict(self.properties)
        if self.driver:
            props["driver"] = self.driver
        return props

    def read(self, spark: SparkSession, table: str, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None,
             num_partitions: int | None = None) -> DataFrame:
        """Load a table or view; in parallel when a partition column is given.

        Zone-less timestamps are read as ``timestamp_ntz``, so calendar months
        do not move with the session time zone.
        """
        reader = (spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
                  .option("fetchsize", str(self.fetch_size))
                  .option("preferTimestampNTZ", "true"))
        for k, v in self._props().items():
            reader = reader.option(k, v)
        if partition_column:
            if lower_bound is None or upper_bound is None or not num_partitions:
                raise ValueError("a partitioned read needs both bounds and a partition count")
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound))
                      .option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions)))
        return reader.load()

    def write(self, df: DataFrame, table: str,
              string_columns: dict[str, int] | None = None) -> None:
        """Replace ``table`` with the rows of ``df``, or leave it as it is if that fails.

        Databases that commit each change of a table by itself (MySQL, Oracle) lack the
        table for a moment between dropping the old one and renaming the new one.
        """
        spark, new = df.sparkSession, f"{table}_{uuid.uuid4().hex[:8]}"
        try:
            self._create(df, new, string_columns)
        except Exception:
            if self.exists(spark, new):
                self._execute(spark, [f"DROP TABLE {new}"])
            raise
        # Should the exchange fail, the new table stays: its rows are whole and may be all that is left.
        old = [f"DROP TABLE {table}"] if self.exists(spark, table) else []
        self._execute(spark, [*old, self._rename(new, table)])

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Whether the database lists ``table``.  A database that can't be reached raises an error."""
        schema, _, name = table.rpartition(".")
        with self._connection(spark) as connection:
            schema = schema or connection.getSchema() or connection.getCatalog() or ""
            for spelling in {name, name.upper(), name.lower()}:
                found = connection.getMetaData().getTables(None, None, spelling, None)
                while found.next():
                    # MySQL calls a schema a catalog.
                    owner = found.getString("TABLE_SCHEM") or found.getString("TABLE_CAT") or ""
                    if found.getString("TABLE_NAME") == spelling and owner.lower() == schema.lower():
                        return True
        return False

    def _rename(self, old: str, new: str) -> str:
        name, database = new.rpartition(".")[2], self.url.split(":")[1]
        if database == "derby":
            return f"RENAME TABLE {old} TO {name}"
        if database == "sqlserver":
            return f"EXEC sp_rename '{old}', '{name}'"
        return f"ALTER TABLE {old} RENAME TO {new if database in ('mysql', 'mariadb') else name}"

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        """A connection of Spark's driver, opened as Spark opens its own."""
        sql = spark.sparkContext._jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", spark.sparkContext._jvm.PythonUtils.toScalaMap(self._props()))
        connection = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run all ``statements`` in one transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _create(self, df: DataFrame, table: str, string_columns: dict[str, int] | None) -> None:
        writer = (df.write.format("jdbc").mode("errorifexists").option("url", self.url)
                  .option("dbtable", table).option("batchsize", str(self.batch_size)))
        if string_columns:
            types = ", ".join(f"{c} VARCHAR({n})" for c, n in string_columns.items())
            writer = writer.option("createTableColumnTypes", types)
        for k, v in self._props().items():
            writer = writer.option(k, v)
        writer.save()


@dataclass
class JdbcSourceTables:
    """The seven source tables read from a database under declared schemas.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)``
    for a parallel read; the call log should always have one.
    """

    spark: SparkSession
    store: JdbcStore
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)
    strict: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._cache:
            part = self.partitioning.get(name)
            raw = (self.store.read(self.spark, name, *part) if part
                   else self.store.read(self.spark, name))
            self._cache[name] = declare(raw, name, self.strict)
        return self._cache[name]

    def declared(self, name: str) -> DataFrame:
        """The table with every declared column required, not just the used ones."""
        part = self.partitioning.get(name)
        raw = (self.store.read(self.spark, name, *part) if part
               else self.store.read(self.spark, name))
        return declare(raw, name, strict=True)

    def validate(self) -> None:
        for name in SOURCE_SCHEMAS:
            self.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


class JdbcWarehouse:
    """Warehouse tables kept in a database, with the interface of ``Warehouse``.

    Every write replaces the whole table once all rows are stored, so a plan
    may read the table that it replaces.  String columns are created
    with a width so that filters on them can run in the database.
    """

    def __init__(self, spark: SparkSession, store: JdbcStore, string_width: int = 256):
        self.spark = spark
        self.store = store
        self.string_width = string_width

    def read(self, name: str) -> DataFrame:
        return self.store.read(self.spark, name)

    def exists(self, name: str) -> bool:
        return self.store.exists(self.spark, name)

    def publish(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        strings = {f.name: self.string_width for f in df.schema.fields
                   if f.dataType.typeName() == "string"}
        self.store.write(df, name, string_columns=strings)
        return self.read(name).select(*df.columns)
