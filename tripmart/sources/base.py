"""Base class for table sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.errors import MissingTableError
from tripmart.functions.dates import parse_date_param
from tripmart.operators.columns import require_columns


class TableSource(ABC):
    """A data source that reads tables by name."""

    spark: SparkSession

    @abstractmethod
    def read_if_exists(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist. Other read errors still propagate."""

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, raising ``MissingTableError`` if it does not exist."""
        df = self.read_if_exists(name)
        if df is None:
            raise MissingTableError(f"table {name} does not exist in {self}")
        return df

    def read_checked(self, name: str) -> DataFrame:
        """Read an input table's declared columns, validating their names and types."""
        return require_columns(self.read(name), schemas.TABLES[name], name)

    def read_checked_if_exists(self, name: str) -> DataFrame | None:
        """Like ``read_checked``, but return None if the table does not exist."""
        df = self.read_if_exists(name)
        return None if df is None else require_columns(df, schemas.TABLES[name], name)

    def spark_sql(self, sql: str) -> DataFrame:
        """Run Spark SQL that references this source's tables as placeholders, e.g. ``{rota}``."""
        tables = {
            name: self.read(name) for _, name, _, _ in Formatter().parse(sql) if name
        }
        return self.spark.sql(sql, **tables)

    def read_trip_date(
        self, name: str, day: date | str | None = None, column: str = "datacorrida"
    ) -> DataFrame | None:
        """Read a table, optionally filtered by trip date, or return None if it does not exist."""
        date_filter = (
            F.lit(True) if day is None else F.col(column) == parse_date_param(day)
        )
        df = self.read_if_exists(name)
        return None if df is None else df.filter(date_filter)
