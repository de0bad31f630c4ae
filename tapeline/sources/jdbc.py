"""Serving tables in a relational database: PostgreSQL 15 or later, or Derby."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, unix_seconds, when
from pyspark.sql.types import DoubleType, StructType, TimestampType

from tapeline.functions.numbers import is_finite
from tapeline.operators.quality import row_violations
from tapeline.sources.specs import TableSpec
from tapeline.workspace import cached

SETTINGS_PREFIX = "spark.tapeline.jdbc."
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}
# The range of a SQL timestamp, years 1 to 9999, in epoch seconds.
SQL_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)
DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "8"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL with Spark's JDBC options, such as ``user``, ``password`` or ``numPartitions``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the numeric or time column ``split_by`` if given."""
        options = {**DEFAULT_OPTIONS, **self.options}
        if split_by is not None:
            column = _quote_identifier(split_by)
            lower_bound, upper_bound = self._aggregate(
                table, f"MIN({column})", f"MAX({column})"
            )
            if lower_bound is not None:
                options.update(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return self.spark.read.jdbc(
            self.url, _quote_identifier(table), properties=options
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows from the executors, over a limited number of connections."""
        df.write.jdbc(
            self.url,
            _quote_identifier(table),
            "append",
            {**DEFAULT_OPTIONS, **self.options},
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self._aggregate(table, "COUNT(*)")[0])

    def execute(self, statement: str) -> None:
        """Execute one statement in its own transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as cursor:
            cursor.execute(statement)

    def has_table(self, table: str) -> bool:
        """Return whether the connection's schema has a table with exactly this name."""
        with self._connection() as connection:
            pattern = table.replace(
                "_", connection.getMetaData().getSearchStringEscape() + "_"
            )
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), pattern, None
            )
            with closing(result_set):
                return result_set.next()

    def _aggregate(self, table: str, *aggregates: str) -> list[str | None]:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {_quote_identifier(table)}"
            )
            result_set.next()
            return [result_set.getString(index + 1) for index in range(len(aggregates))]

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


class JdbcTable:
    """A database table with a ``TableSpec``'s primary key and length limits, created if missing.

    Derby ignores trailing spaces when comparing text and measures length in UTF-16 code units. On
    Derby, each text column therefore gets an extra column holding its true length, which has a
    CHECK constraint and, for key columns, is part of the primary key.
    """

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._is_derby = database.url.startswith("jdbc:derby:")
        self._lengths = {
            name: f"{name}_length" for name in spec.max_lengths if self._is_derby
        }
        self._columns = [*self.schema.names, *self._lengths.values()]
        self._key = [
            *spec.keys,
            *(self._lengths[k] for k in spec.keys if k in self._lengths),
        ]
        if not database.has_table(spec.name):
            self._create()

    def read(self) -> DataFrame:
        """Read all rows, including ``created_at``, the time each key was first inserted."""
        df = self.database.read(self.spec.name, split_by=self.spec.dated_by)
        return df.drop(*self._lengths.values())

    def violations(self) -> Column:
        """Return a column of labels for the row-level database constraints that a row violates."""
        range_checks = {
            column.name: unix_seconds(column.name).between(*SQL_EPOCH_SECONDS)
            for column in self.schema
            if column.dataType == TimestampType()
        }
        if self._is_derby:
            double_columns = (
                column.name for column in self.schema if column.dataType == DoubleType()
            )
            range_checks.update({name: is_finite(name) for name in double_columns})
        range_violations = (
            when(~in_range, f"out_of_range_{name}")
            for name, in_range in range_checks.items()
        )
        required_columns = (*self.spec.keys, *self.spec.required)
        return row_violations(
            required_columns, self.spec.max_lengths, *range_violations
        )

    def append(self, df: DataFrame) -> int:
        """Insert all rows atomically. Fails without inserting any if a key already exists."""
        return self._load(df, self._insert_statement)

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows by key in a single transaction."""
        return self._load(df, self._merge_statement)

    def _load(self, df: DataFrame, build_statement: Callable[[str], str]) -> int:
        """Write to a new staging table from the executors, then load it with a single statement."""
        length_columns = (
            length(name).alias(length_column)
            for name, length_column in self._lengths.items()
        )
        with ExitStack() as stack:
            df = stack.enter_context(
                cached(df.select(*self.schema.names, *length_columns))
            )
            staging_table, row_count = (
                stack.enter_context(self._new_stage()),
                df.count(),
            )
            self.database.insert(staging_table, df)
            if self.database.count(staging_table) > row_count:
                # Deduplicate: a task failed after writing its rows, and its retry wrote them again.
                table_with_duplicates, staging_table = (
                    staging_table,
                    stack.enter_context(self._new_stage()),
                )
                self.database.execute(
                    f"INSERT INTO {_quote_identifier(staging_table)} SELECT DISTINCT * FROM {_quote_identifier(table_with_duplicates)}"
                )
            self.database.execute(build_statement(staging_table))
        return row_count

    @contextmanager
    def _new_stage(self) -> Iterator[str]:
        staging_table = f"{self.spec.name}_{uuid.uuid4().hex[:12]}"
        column_defs = (
            f"{_quote_identifier(name)} {self._sql_type(name)}"
            for name in self._columns
        )
        self.database.execute(
            f"CREATE TABLE {_quote_identifier(staging_table)} ({', '.join(column_defs)})"
        )
        try:
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _insert_statement(self, staging_table: str) -> str:
        table = _quote_identifier(self.spec.name)
        columns = ", ".join(map(_quote_identifier, self._columns))
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {_quote_identifier(staging_table)}"

    def _merge_statement(self, staging_table: str) -> str:
        columns = [_quote_identifier(name) for name in self._columns]
        update_columns = [
            _quote_identifier(name) for name in self._columns if name not in self._key
        ]
        return (
            f"MERGE INTO {_quote_identifier(self.spec.name)} t USING {_quote_identifier(staging_table)} s "
            f"ON {self._same_key()} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_columns)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}, {_quote_identifier('created_at')}) "
            f"VALUES ({', '.join(f's.{name}' for name in columns)}, CURRENT_TIMESTAMP)"
        )

    def _same_key(self) -> str:
        return " AND ".join(
            f"t.{_quote_identifier(name)} = s.{_quote_identifier(name)}"
            for name in self._key
        )

    def _create(self) -> None:
        definitions = [
            *map(self._definition, self._columns),
            '"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP',
            f"PRIMARY KEY ({', '.join(map(_quote_identifier, self._key))})",
            *(
                f"CHECK ({_quote_identifier(length_column)} <= {self.spec.max_lengths[name]})"
                for name, length_column in self._lengths.items()
            ),
        ]
        self.database.execute(
            f"CREATE TABLE {_quote_identifier(self.spec.name)} ({', '.join(definitions)})"
        )

    def _definition(self, name: str) -> str:
        parts = [_quote_identifier(name), self._sql_type(name)]
        if name in self.spec.defaults:
            parts.append(f"DEFAULT {self.spec.defaults[name]}")
        if name in (*self._key, *self.spec.required):
            parts.append("NOT NULL")
        return " ".join(parts)

    def _sql_type(self, name: str) -> str:
        if name in self._lengths.values():
            return SQL_TYPES["int"]
        if name in self.spec.max_lengths:
            units_per_character = 2 if name in self._lengths else 1
            return f"VARCHAR({self.spec.max_lengths[name] * units_per_character})"
        return SQL_TYPES[self.schema[name].dataType.simpleString()]


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database at ``spark.tapeline.jdbc.url``, if set. Its sibling settings are the options."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(spark, options.pop("url"), options) if "url" in options else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    It runs inside the driver JVM, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
