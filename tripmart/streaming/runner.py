"""Write streams to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.session import is_local_mode
from tripmart.sources.scratch import temporary_scratch
from tripmart.sources.tables import read_stream
from tripmart.sources.warehouse import Commit, Table, Warehouse

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class Streams:
    """Manage a job's streaming queries that write to a warehouse.

    Each query stores its checkpoint alongside the tables, and each commit is labeled with its
    batch ID. Writes are idempotent: a micro-batch replayed after a restart reuses its commit.

    ``every`` sets the trigger interval, such as ``"1 minute"``, and the queries run until
    stopped. If it is unset, they process the available data and terminate.
    """

    warehouse: Warehouse
    every: str | None = None
    files_per_batch: int | None = None
    running: list[StreamingQuery] = field(default_factory=list)

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Streams:
        return cls(Warehouse.for_trial(spark))

    def source(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table from ``data_dir`` as a stream."""
        return read_stream(
            self.warehouse.spark, data_dir, table_name, self.files_per_batch
        )

    def append(
        self,
        stream: DataFrame,
        table_name: str,
        then: Callable[[Commit], None] | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append each micro-batch's new rows to a table.

        ``then`` is called with each batch's commit to build derived tables. It may receive the
        last commit again after a restart, so it should write with that commit's label to stay
        idempotent. Its intermediate results are released after each batch.
        """
        self._start(
            stream,
            table_name,
            partial(Table.append, partition_by=partition_by),
            then=then,
        )

    def upsert(
        self, stream: DataFrame, table_name: str, key_columns: Sequence[str]
    ) -> None:
        """Upsert each micro-batch's updated aggregates into a table."""

        def upsert_batch(target: Table, batch_df: DataFrame, label: str) -> Commit:
            return target.upsert(batch_df, key_columns, label)

        self._start(stream, table_name, upsert_batch, mode="update")

    def set_aside(self, stream: DataFrame, table_name: str, id_column: str) -> None:
        """Upsert rejected rows into a quarantine table, deduplicated by ``id_column``."""

        def quarantine_batch(target: Table, batch_df: DataFrame, label: str) -> Commit:
            return target.upsert(
                batch_df.dropDuplicates([id_column]), [id_column], label
            )

        self._start(stream, table_name, quarantine_batch)

    def wait(self) -> Warehouse:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while self.running:
                self.running = [
                    query for query in self.running if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.warehouse

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints when restarted."""
        while self.running:
            self.running.pop().stop()

    def _start(
        self,
        stream: DataFrame,
        table_name: str,
        write_batch: Callable[[Table, DataFrame, str], Commit],
        mode: str = "append",
        then: Callable[[Commit], None] | None = None,
    ) -> None:
        target = self.warehouse.table(table_name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"stream batch {batch_id}"
            if commit := target.find(label):
                # Already committed, but the batch must still be computed to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                commit = write_batch(target, batch_df, label)
            if then:
                with temporary_scratch(self.warehouse.spark):
                    then(commit)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        checkpoint_dir = self.warehouse.folder / "_streams" / table_name
        with _apply_state_defaults(stream.sparkSession):
            self.running.append(writer.start(checkpointLocation=checkpoint_dir.uri))


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; queries copy them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
