"""Table-level read, write and transformation steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import parse_double
from tripmart.operators import columns
from tripmart.plans import defaults
from tripmart.plans.ingest import records, stages
from tripmart.plans.ingest.answers import earliest_responses
from tripmart.plans.mart.jobs import MART_TABLE
from tripmart.plans.mart.rows import AMOUNT_AS_FLOAT, distinct_notifications
from tripmart.sources.tables import ParquetTables, read_table
from tripmart.sources.warehouse import Warehouse

_DISPUTED_PAYMENTS_SQL = """
    SELECT DISTINCT ord_id, pay_created_at, amount_disputed, dispute_created_at
    FROM {tickets_all} JOIN {dispute_hooks} ON ord_id = order_id
"""


def scan_table(
    spark: SparkSession, data_dir: str, name: str = stages.TICKET_TABLE
) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return ParquetTables(spark, data_dir).read_checked(name)


def scan_if_exists(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (stages.TICKET_TABLE, stages.DEPARTURE_TABLE, MART_TABLE),
) -> DataFrame:
    """Return each table's row count, or null if the table does not exist."""

    def count_rows(name: str) -> DataFrame:
        df = ParquetTables(spark, data_dir).read_if_exists(name)
        count_df = (
            spark.sql("SELECT bigint(NULL)") if df is None else df.groupBy().count()
        )
        return count_df.toDF("row_count").select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return columns.union_all(map(count_rows, names))


def scan_query(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    as_float: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL query on the tables. The default query selects disputed payments and amounts.

    ``as_float`` optionally names a string column to parse as a double, followed by its new name.
    """
    df = ParquetTables(spark, data_dir).spark_sql(sql or _DISPUTED_PAYMENTS_SQL)
    if as_float:
        return columns.TypeOverride(*as_float, parse_double).apply(df)
    return df if sql else AMOUNT_AS_FLOAT.apply(df)


def filter_date_optional(
    spark: SparkSession,
    data_dir: str,
    trip_date: str | None = str(defaults.TRIP_DAYS.first),
) -> DataFrame | None:
    """Read the logged ticket responses for ``trip_date``, or for all dates if it is None."""
    return ParquetTables(spark, data_dir).read_trip_date(
        "ticket_responses", trip_date, "trip_date"
    )


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a trial table from the stored tickets, append the fetched ones, and read it back."""
    table = Warehouse.for_trial(spark).table(stages.TICKET_TABLE)
    responses_df = earliest_responses(read_table(spark, data_dir, "ticket_responses"))
    table.append(read_table(spark, data_dir, stages.TICKET_TABLE))
    table.append(stages.deduplicate_tickets(responses_df))
    return table.read()


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a trial table of notifications with its deduplicated rows and read it back."""
    table = Warehouse.for_trial(spark).table("notifications")
    table.replace(read_table(spark, data_dir, "dispute_hooks"))
    table.replace(distinct_notifications(table.read()))
    return table.read()


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and fetched departures. ``fetched_at`` is null for the stored rows."""
    validated_df = records.validate_lookup_responses(
        read_table(spark, data_dir, "availability_responses")
    )
    fetched_df = records.departure_records(validated_df, keep=["fetched_at"]).drop(
        "record_pos"
    )
    return columns.union_all(
        [read_table(spark, data_dir, stages.DEPARTURE_TABLE), fetched_df]
    )


def cast_all_string(
    spark: SparkSession, data_dir: str, null_text: str | None = None
) -> DataFrame:
    """Cast every column of the stored tickets to string."""
    return columns.cast_all_to_string(
        read_table(spark, data_dir, stages.TICKET_TABLE), null_text
    )


def inf_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored departure's prices and distance, replacing non-finite values with null."""
    departures_df = read_table(spark, data_dir, stages.DEPARTURE_TABLE)
    return columns.non_finite_to_null(
        departures_df.select("servico", "saida", "preco", "precooriginal", "km")
    )
