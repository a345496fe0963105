"""JDBC source and sink for SQL databases."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import RowCountError
from tripmart.operators.columns import TypeOverride
from tripmart.sources.base import TableSource
from tripmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

INSERT_BATCH_ROWS = 10_000
# Audit table of completed appends, and the column that links appended rows to their audit record.
DELIVERY_TABLE = "deliveries"
DELIVERY_ID = "delivery_id"
_WRITE_ATTEMPTS = 3
# SQLSTATE codes for an unknown table or schema: PostgreSQL, MySQL and H2, Derby (two), DB2.
_NO_SUCH_TABLE = {"42P01", "42S02", "42X05", "42Y07", "42704"}


class Database(TableSource):
    """A JDBC database, accessed with at most ``connections`` concurrent connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``split_columns``
    maps each large table to an integer column used to range-partition parallel reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = 8,
        split_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "fetchsize": str(INSERT_BATCH_ROWS),
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(connections),
            **(options or {}),
        }
        self._schema = schema
        self._prefix = f"{schema}." if schema else ""
        self._split_columns = split_columns or {}

    def __str__(self) -> str:
        # Omit the JDBC URL because it may contain a password.
        return "the SQL database"

    def exists(self, name: str) -> bool:
        """Return whether the table exists. Raises if the database cannot be queried."""
        try:
            return bool(self._scan(self._prefix + name).columns)
        except Py4JJavaError as error:
            if self._sql_states(error) & _NO_SUCH_TABLE:
                return False
            raise

    def read_if_exists(self, name: str) -> DataFrame | None:
        if not self.exists(name):
            return None
        if name not in self._split_columns:
            logger.warning(
                "table %s has no split column, so one task reads all of it", name
            )
        return self._scan(self._prefix + name, self._split_columns.get(name))

    def query(self, sql: str, split_column: str | None = None) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._scan(f"({sql}) query_result", split_column)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with lowercase column names, creating the table if it does not exist."""
        self._writer(name, df).mode("append").save()

    def append_once(self, name: str, df: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping a label already recorded as delivered to this table.

        Tasks commit independently, so each row is tagged with a delivery ID. Rows left by a partial
        write are deleted first, and the delivery is recorded only after its row count is verified.
        """
        digest = hashlib.sha256(f"{name} {label}".encode()).digest()
        delivery_id = int.from_bytes(digest[:8]) >> 1
        id_filter = f'"{DELIVERY_ID}" = {delivery_id}'
        id_col = F.lit(delivery_id).cast("long").alias(DELIVERY_ID)
        if self._count(DELIVERY_TABLE, id_filter):
            return
        expected = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            if self._count(name, id_filter):
                self._execute(f"DELETE FROM {self._prefix}{name} WHERE {id_filter}")
            self.append(name, df.select("*", id_col))
            if (actual := self._count(name, id_filter)) == expected:
                audit_values = F.lit(name), F.lit(label), F.lit(actual).cast("long")
                audit_df = self.spark.range(0, 1, 1, 1).select(id_col, *audit_values)
                columns = DELIVERY_ID, "table_name", "label", "row_count"
                self.append(DELIVERY_TABLE, audit_df.toDF(*columns))
                return
        raise RowCountError(
            f"table {name} got {actual} rows of {label} instead of {expected}"
        )

    def replace(self, name: str, df: DataFrame, keep_definition: bool = False) -> None:
        """Overwrite the table, dropping and recreating it if it exists.

        ``keep_definition`` truncates the table instead, which preserves its grants. Losing an
        executor just after it commits inserts duplicates, so the row count is verified and the
        write is retried on a mismatch. ``df`` should therefore be cheap to recompute.
        """
        expected = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._writer(name, df).option("truncate", keep_definition).mode(
                "overwrite"
            ).save()
            if (actual := self._count(name)) == expected:
                return
        raise RowCountError(f"table {name} holds {actual} rows instead of {expected}")

    def _count(self, name: str, condition: str = "1 = 1") -> int:
        sql = f"SELECT COUNT(*) AS n FROM {self._prefix}{name} WHERE {condition}"
        return self.query(sql).first()[0] if self.exists(name) else 0

    def _connect(self):
        """Open a connection via Spark's JDBC factory, for statements Spark has no API for."""
        jvm, url = self.spark._jvm, self._options["url"]
        scala_options = jvm.PythonUtils.toScalaMap(self._options)
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            url, DELIVERY_TABLE, scala_options
        )
        return closing(
            sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
        )

    def _execute(self, sql: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _create_schema_if_absent(self) -> None:
        with self._connect() as connection, closing(
            connection.getMetaData().getSchemas()
        ) as schemas:
            while schemas.next():
                if schemas.getString(1).lower() == self._schema.strip('"').lower():
                    return
        self._execute(f"CREATE SCHEMA {self._schema}")

    def _scan(self, relation: str, split_column: str | None = None) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self._options, dbtable=relation
        )
        if split_column:
            bounds_sql = (
                f'SELECT MIN("{split_column}") AS low, MAX("{split_column}") AS high'
            )
            low, high = self.query(f"{bounds_sql} FROM {relation}").first()
            if low is not None:
                reader.options(
                    partitionColumn=split_column, lowerBound=low, upperBound=high
                )
        return reader.load()

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        if self._schema and not self.exists(name):
            self._create_schema_if_absent()
        output_df = df.toDF(*[column.lower() for column in df.columns])
        return output_df.write.format("jdbc").options(
            **self._options, dbtable=self._prefix + name
        )

    def _sql_states(self, error: Py4JJavaError) -> set[str]:
        states, cause = set(), error.java_exception
        while cause is not None:
            if is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                states.add(cause.getSQLState())
            cause = cause.getCause()
        return states


class CopyReport(NamedTuple):
    rows_copied: int
    values_unreadable: int


def copy_query(
    source: Database,
    sql: str,
    target: Database,
    table: str,
    override: TypeOverride | None = None,
    split_column: str | None = None,
) -> CopyReport:
    """Overwrite a table in ``target`` with the result of a query on ``source``.

    The result is staged in shared storage first, so a source failure leaves the existing table
    intact and a retried insert does not query the source again.
    """
    df = source.query(sql, split_column)
    df = df.withColumn(
        "_unreadable", override.loses_value() if override else F.lit(False)
    )
    staged = materialize(override.apply(df) if override else df, count_if="_unreadable")
    target.replace(table, staged.rows.drop("_unreadable"))
    report = CopyReport(staged.row_count, staged.matching)
    logger.info("table %s replaced: %s", table, report)
    return report
