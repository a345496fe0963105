"""Corpus operator helpers for input preparation, Arrow UDFs and intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tripmart.operators.dedup import keep_first
from tripmart.session import setting
from tripmart.sources.scratch import temporary_scratch

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 10_000


class ColumnIsolator:
    """Temporarily renames columns outside an operator's ``input_cols`` to avoid name collisions."""

    def __init__(self, table: DataFrame, *input_cols: str):
        self._names = {
            name.lower() if name.lower() in input_cols else f"_carried{index}": name
            for index, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def restore(self, result_df: DataFrame, **columns: Column) -> DataFrame:
        """Restore the original columns and add ``columns``, replacing any with the same name."""
        original_cols = [
            columns.pop(name.lower(), F.col(temp_name)).alias(name)
            for temp_name, name in self._names.items()
        ]
        return result_df.select(
            *original_cols, *[value.alias(name) for name, value in columns.items()]
        )


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, preserving its name and treating null as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias(text_col)


def valid_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).alias(text_col)


def deduplicate_by_doc_id(docs: DataFrame, *tiebreakers: str) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the longest text per ``doc_id``."""
    order_by = [F.octet_length("text").desc(), F.xxhash64("text"), *tiebreakers]
    return keep_first(docs.where("doc_id IS NOT NULL"), ["doc_id"], order_by)


def sample_by_hash(
    df: DataFrame, key: str, row_count: int, limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``limit`` of ``row_count`` rows, ordered by a hash of their unique key.

    Each task filters out nearly all other rows locally, so few reach the final sort.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(max(row_count, 1)))
    return df.where(bucket < 2 * limit + 32).orderBy(bucket, key).limit(limit)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Processing a batch uses many times its size in memory, and Spark's default assumes narrow rows.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``temporary_scratch`` that deletes shuffle files once their result is written."""
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), temporary_scratch(
        spark
    ) as persist_result:
        yield persist_result


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Parse a DDL string into an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def iter_tuples(columns: Iterable[pa.Array | pa.ChunkedArray]) -> Iterator[tuple]:
    """Yield row tuples from Arrow columns, with lists as NumPy arrays. Numbers must not be null."""
    return zip(*[column.to_numpy(zero_copy_only=False).tolist() for column in columns])


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_batches(_to_arrow_batches(iter(rows), schema), schema)


def _to_arrow_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows), schema.types)), schema=schema
        )


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    extract_args: Callable[
        [pa.RecordBatch], Iterable[tuple]
    ] = lambda batch: iter_tuples(batch.columns),
) -> DataFrame:
    """Flat-map ``func`` over the row tuples that ``extract_args`` yields for each Arrow batch."""
    limit_arrow_batch_bytes(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = chain.from_iterable(starmap(func, extract_args(batch)))
            yield from _to_arrow_batches(output_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_batch_result(
    df: DataFrame,
    func: Callable[..., pa.Array],
    result_type: str,
    *input_cols: Column | str,
    chained: bool = False,
) -> DataFrame:
    """Add a ``result`` column by applying ``func`` to Arrow arrays of ``input_cols``.

    With ``chained``, the result stays in the Python worker if it is used only as the sole argument
    of another chained UDF.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    udf = F.arrow_udf(lambda *columns: func(*columns), result_type)
    # Spark only chains deterministic UDFs, but also duplicates them in each filter on their result.
    return df.withColumn(
        "result", (udf if chained else udf.asNondeterministic())(*input_cols)
    )


def with_result(
    df: DataFrame, func: Callable, result_type: str, *input_cols: Column | str
) -> DataFrame:
    """Add a ``result`` column by applying ``func`` to ``input_cols`` row by row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(starmap(func, iter_tuples(columns))), arrow_type)

    return with_batch_result(df, process_batch, result_type, *input_cols)
