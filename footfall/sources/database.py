"""JDBC access to the relational database behind the analysts' front end."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.results import TaskTable
from footfall.sources.staging import checkpoint

SETTINGS_PREFIX = "spark.footfall.jdbc."
MAX_CONNECTIONS = 10
MAX_TEXT_LENGTH = 255

QUARANTINE = TaskTable(
    "set_aside",
    {"task_id": "bigint", "table_name": "string", "reason": "string", "row": "string"},
)


def split_oversized_rows(
    table: TaskTable, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows within the string length limit, and the rest as ``QUARANTINE`` rows (full JSON plus a reason)."""
    checks = (
        f"IF(length(`{name}`) > {MAX_TEXT_LENGTH}, '{name}', NULL)"
        for name in _text_columns(table)
    )
    checked_df = table.shape(df).selectExpr(
        "*", f"concat_ws(', ', {', '.join(['NULL', *checks])}) AS too_long"
    )
    quarantined_df = checked_df.filter("too_long <> ''").selectExpr(
        "task_id",
        f"'{table.name}' AS table_name",
        f"concat('more than {MAX_TEXT_LENGTH} characters in ', too_long) AS reason",
        "to_json(struct(* EXCEPT (too_long))) AS row",
    )
    return checked_df.filter("too_long = ''").drop("too_long"), quarantined_df


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL and connection properties."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Configure from ``spark.footfall.jdbc.url``, using other ``spark.footfall.jdbc.*`` settings as properties.

        Without a URL, a local-mode session gets a new in-memory Derby database, visible only to its own process.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(spark, settings.pop("url"), settings)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:footfall_{uuid.uuid4().hex};create=true")

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not already exist."""
        self._write(df, table, "ignore")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table with predicate pushdown, optionally in parallel ranges of the integer column ``split_by``."""
        reader = self.spark.read.format("jdbc").options(url=self.url, **self.properties)
        if split_by:
            column = self._quoted(split_by)
            bounds_query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) bounds"
            lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
            if lower_bound is not None:
                reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
                reader.option("numPartitions", MAX_CONNECTIONS // 2)
        return reader.load(dbtable=table)

    def append(
        self, results: Mapping[TaskTable, DataFrame], task_ids: Sequence[int]
    ) -> None:
        """Atomically write the tasks' rows to all tables, replacing rows from earlier runs of the same tasks.

        Executors write in parallel to staging tables, where a retried Spark task may leave duplicates. A single
        transaction then copies the rows to the target tables, deduplicated by row id. Database errors propagate.
        """
        task_ids_sql = ", ".join(f"{task_id:d}" for task_id in task_ids)
        staging_tables, statements = [], []
        try:
            for table, df in results.items():
                numbered_df, staging_table = (
                    self._numbered(table, df),
                    f"landing_{uuid.uuid4().hex}",
                )
                self._create_result_table(table, df)
                self._write(
                    numbered_df.limit(0), staging_table, "error", _text_columns(table)
                )
                staging_tables.append(staging_table)
                self._write(numbered_df, staging_table, "append")
                has_duplicates = self._count(staging_table) > numbered_df.count()
                statements += [
                    f"DELETE FROM {table.name} WHERE {self._quoted('task_id')} IN ({task_ids_sql})",
                    self._move(
                        table,
                        (
                            f"(SELECT DISTINCT * FROM {staging_table}) once"
                            if has_duplicates
                            else staging_table
                        ),
                    ),
                ]
            self._execute(statements)
        finally:
            self._execute(
                [f"DROP TABLE {staging_table}" for staging_table in staging_tables]
            )

    def _create_result_table(self, table: TaskTable, df: DataFrame) -> None:
        """Create the table if missing, indexed on ``task_id`` so that per-task reads and deletes avoid a full scan."""
        if not self._has(table.name):
            self._write(
                table.shape(df).limit(0), table.name, "error", _text_columns(table)
            )
            self._execute(
                [
                    f"CREATE INDEX {table.name}_by_task ON {table.name} ({self._quoted('task_id')})"
                ]
            )

    def _has(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()

    @staticmethod
    def _numbered(table: TaskTable, df: DataFrame) -> DataFrame:
        """Add a stable row id. Null strings are encoded as flags, since Derby rejects Spark's nulls in a VARCHAR."""
        text_cols = _text_columns(table)
        values = (
            f"coalesce(`{name}`, '') AS `{name}`" if name in text_cols else f"`{name}`"
            for name in table.columns
        )
        null_flags = (
            f"CAST(`{name}` IS NULL AS INT) AS `{name}_is_null`" for name in text_cols
        )
        return checkpoint(
            df.selectExpr(
                "monotonically_increasing_id() AS row_no", *values, *null_flags
            )
        )

    def _move(self, table: TaskTable, source: str) -> str:
        values = {name: self._quoted(name) for name in table.columns}
        target = f"{table.name} ({', '.join(values.values())})"
        for name in _text_columns(table):
            values[name] = (
                f"CASE WHEN {self._quoted(f'{name}_is_null')} = 0 THEN {values[name]} END"
            )
        return f"INSERT INTO {target} SELECT {', '.join(values.values())} FROM {source}"

    def _count(self, table: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT count(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _write(
        self, df: DataFrame, table: str, mode: str, varchar_cols: Sequence[str] = ()
    ) -> None:
        # Spark holds one connection of its own while the executors write.
        writer = df.write.options(numPartitions=MAX_CONNECTIONS - 1, batchsize=10_000)
        if varchar_cols:
            # Derby measures string length in UTF-16 code units, and a character may take two.
            width = MAX_TEXT_LENGTH * (2 if self.url.startswith("jdbc:derby") else 1)
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"`{name}` VARCHAR({width})" for name in varchar_cols),
            )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _execute(self, statements: Sequence[str]) -> None:
        with self._transaction() as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    def _quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self._transaction() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _text_columns(table: TaskTable) -> list[str]:
    return [name for name, data_type in table.columns.items() if data_type == "string"]
