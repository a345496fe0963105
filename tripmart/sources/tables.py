"""Read named tables from a directory of Parquet files or from Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.sources.base import TableSource
from tripmart.sources.paths import SharedPath
from tripmart.sources.warehouse import Warehouse


class ParquetTables(TableSource):
    """A directory containing one ``<name>.parquet`` file or subdirectory per table.

    If the directory is also a warehouse, reads fall back to the tables that jobs have written there.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = SharedPath(spark, data_dir)

    def __str__(self) -> str:
        return self._folder.uri

    def path(self, name: str) -> SharedPath:
        return self._folder / f"{name}.parquet"

    def read_if_exists(self, name: str) -> DataFrame | None:
        path = self.path(name)
        if path.exists():
            return self.spark.read.parquet(path.uri)
        return Warehouse(self.spark, self._folder.uri).read_if_exists(name)


class CatalogTables(TableSource):
    """The tables of one schema in the session's catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self._schema = schema

    def __str__(self) -> str:
        return f"catalog schema {self._schema}"

    def read_if_exists(self, name: str) -> DataFrame | None:
        qualified = f"{self._schema}.{name}"
        return (
            self.spark.table(qualified)
            if self.spark.catalog.tableExists(qualified)
            else None
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        df.write.saveAsTable(f"{self._schema}.{name}", mode="append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        df.write.saveAsTable(f"{self._schema}.{name}", mode="overwrite")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's declared columns. Raises on a missing column or type mismatch."""
    return ParquetTables(spark, data_dir).read_checked(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and new files using its declared schema.

    Existing files are validated against the schema first.
    """
    existing_files = ParquetTables(spark, data_dir).path(name).names()
    if any(not file.startswith(("_", ".")) for file in existing_files):
        read_table(spark, data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
