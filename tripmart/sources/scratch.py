"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.session import is_local_mode
from tripmart.sources.paths import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs_by_application: dict[str, SharedPath] = {}
_current_scratch_dir: ContextVar[SharedPath | None] = ContextVar(
    "scratch", default=None
)


class MaterializedResult(NamedTuple):
    """A materialized DataFrame, its row count, and the number of rows matching a condition."""

    rows: DataFrame
    row_count: int
    matching: int


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a local temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not is_local_mode(spark):
        raise ParameterError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return SharedPath(spark, context.getCheckpointDir())


def write_parquet_with_counts(
    rows: DataFrame,
    path: SharedPath,
    partition_by: str | None = None,
    count_if: str = "false",
) -> tuple[int, int]:
    """Write Parquet to a directory that must not exist yet.

    Returns the number of rows written and the number matching the SQL condition ``count_if``. Both
    are observed metrics of the write itself, so a retried task is counted only once.
    """
    if partition_by:
        # Rebalance to avoid small files while still splitting partitions too large for one task.
        rows = rows.hint("rebalance", partition_by)
    observation = Observation()
    counts = F.expr("count(*) AS written"), F.expr(
        f"count(if({count_if}, 1, NULL)) AS matching"
    )
    rows.observe(observation, *counts).write.parquet(path.uri, partitionBy=partition_by)
    metrics = observation.get
    return metrics["written"], metrics["matching"]


def materialize(
    rows: DataFrame, partition_by: str | None = None, count_if: str = "false"
) -> MaterializedResult:
    """Eagerly write the DataFrame to the scratch directory and read it back.

    This truncates lineage, gives every later read the same data, and lets Spark plan joins from the
    actual size. The files are kept until the enclosing ``temporary_scratch`` exits or, without one,
    until Spark exits.
    """
    return _write_and_reload(
        rows, _get_scratch_dir(rows.sparkSession), partition_by, count_if
    )


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside this context when it exits.

    Yields a function that materializes a DataFrame in the parent scope so it outlives the context.
    """
    parent_dir = _get_scratch_dir(spark)
    with parent_dir.short_lived_child() as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield lambda rows: _write_and_reload(rows, parent_dir).rows
        finally:
            _current_scratch_dir.reset(token)


def _get_scratch_dir(spark: SparkSession) -> SharedPath:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs_by_application:
        _scratch_dirs_by_application[app_id] = get_checkpoint_dir(
            spark
        ).temporary_child("scratch")
    return _current_scratch_dir.get() or _scratch_dirs_by_application[app_id]


def _write_and_reload(
    rows: DataFrame,
    parent_dir: SharedPath,
    partition_by: str | None = None,
    count_if: str = "false",
) -> MaterializedResult:
    path = parent_dir / uuid4().hex
    counts = write_parquet_with_counts(rows, path, partition_by, count_if)
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path.uri), *counts
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across writes, and unpersist it when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
