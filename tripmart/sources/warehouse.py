"""Job output tables, stored as Parquet directories with atomic commits.

Spark stages each write in a new directory under its table. A small manifest in the table's
``_loads`` commit log then publishes it, and readers only read data listed in manifests. This atomic
step guarantees that partial writes are never visible, overwrites take effect all at once, and a
commit's label durably tells a restarted job that a stage has completed. Files are never overwritten
or deleted, so readers get snapshot isolation.

The latest manifest lists the live commits, and small commits are compacted as they accumulate, so
opening a table costs about the same after a million commits as after a hundred.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ConcurrentWriteError, MissingTableError, SchemaError
from tripmart.operators.joins import skew_join
from tripmart.sources.base import TableSource
from tripmart.sources.paths import SharedPath
from tripmart.sources.scratch import get_checkpoint_dir, write_parquet_with_counts

# Compact the table after this many upserts, once they total at least as many rows as the base.
_UPSERTS_BEFORE_COMPACTION = 16
_LOADS_PER_FOLD = 32
_LOAD_ID, _PART = "load_id", "part"


@dataclass(frozen=True)
class Commit:
    """Metadata for one write to a table, as stored in its manifest."""

    number: int
    load_id: str
    columns: Mapping[str, str]
    row_count: int
    # A column name, or a SQL expression that computes each row's partition number.
    partition_by: str | None = None
    label: str | None = None
    report: Mapping[str, float | None] = field(default_factory=dict)
    # Which existing rows the commit supersedes; an append supersedes none.
    replaces_table: bool = False
    replaces_partitions: Sequence[str] = ()
    replaces_key: Sequence[str] = ()
    # The earlier commits that are still live, and this commit's compaction level.
    builds_on: Sequence[int] = ()
    folds: int = 0

    @property
    def partition_column(self) -> str | None:
        return (
            self.partition_by if self.partition_by in (None, *self.columns) else _PART
        )


class Table:
    """A warehouse table with optimistic concurrency: the later of two concurrent writes fails."""

    def __init__(self, spark: SparkSession, folder: SharedPath):
        self._spark = spark
        self._folder = folder
        self._load = lru_cache(1024)(self._read_note)
        self._last_seen = 0

    def latest(self) -> Commit | None:
        """Return the latest commit, using exponential search over the gapless commit numbers."""
        number, stride = self._last_seen, 1
        while stride:
            if self._note(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = number
        return self._load(number) if number else None

    def loads(self) -> list[Commit]:
        """Return the full commit history, oldest first. Only this method reads every manifest."""
        latest = self.latest()
        return (
            [self._load(number + 1) for number in range(latest.number)]
            if latest
            else []
        )

    def live_loads(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        latest = self.latest()
        return [*map(self._load, latest.builds_on), latest] if latest else []

    def exists(self) -> bool:
        return self._note(1).exists()

    def find(self, label: str | None) -> Commit | None:
        """Return the published commit with this label, if any."""
        index_entries = self._claims(label).names() if label else []
        numbers = [int(name) for name in index_entries if name.isdigit()]
        candidates = (
            self._load(number) for number in numbers if self._note(number).exists()
        )
        return next((commit for commit in candidates if commit.label == label), None)

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        return self._current(self._required_loads())

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions of an expression-partitioned table, pruning all others."""
        in_list = ", ".join(map(str, sorted(partitions))) or "NULL"
        return self._current(self._required_loads(), f"{_PART} IN ({in_list})")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that rows in ``df`` map to, or the whole table if unpartitioned."""
        partition_expr = self._required_loads()[-1].partition_by
        if partition_expr is None:
            return self.read()
        partitions = (
            df.selectExpr(f"{partition_expr} AS part").dropna().distinct().collect()
        )
        return self.read_parts([row.part for row in partitions])

    def read_load(self, *commits: Commit) -> DataFrame:
        """Read the rows written by one or more commits, whether published or only staged."""
        return self._scan(commits).selectExpr(*_quote_identifiers(commits[-1].columns))

    def next_number(self) -> int:
        """Return the number that the next commit must use."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def stage(self, df: DataFrame, partition_by: str | None = None) -> Commit:
        """Write rows with lowercase column names, without making them visible to readers."""
        number = self.next_number()
        df = df.toDF(*[name.lower() for name in df.columns])
        commit = Commit(
            number, f"{number:08d}-{uuid4().hex[:12]}", dict(df.dtypes), 0, partition_by
        )
        if commit.partition_column != partition_by:
            df = df.withColumn(_PART, F.expr(partition_by))
        row_count, _ = write_parquet_with_counts(
            df, self._data(commit.load_id), commit.partition_column
        )
        return dataclasses.replace(commit, row_count=row_count)

    def publish(self, staged: Commit, **metadata) -> Commit:
        """Make a staged commit visible. ``metadata`` sets additional fields in its manifest."""
        commit = dataclasses.replace(staged, **metadata)
        live = [] if commit.replaces_table else self.live_loads()
        if live and (commit.columns, commit.partition_by) != (
            live[-1].columns,
            live[-1].partition_by,
        ):
            raise SchemaError(
                f"the new rows do not have the layout of {self._folder.uri}"
            )
        commit = self._write_note(commit, live)
        self._fold([*live, commit])
        return commit

    def layout(self, default: str | None = None) -> str | None:
        """Return the partitioning that appends must match, or ``default`` for a new table."""
        latest = self.latest()
        return latest.partition_by if latest else default

    def append(
        self, df: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> Commit:
        """Append rows, creating the table if needed. No-op if the label is already committed."""
        if existing := self.find(label):
            return existing
        return self.publish(self.stage(df, self.layout(partition_by)), label=label)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> Commit:
        """Overwrite the table's data and schema."""
        return self.publish(self.stage(df, partition_by), replaces_table=True)

    def replace_days(self, df: DataFrame, column: str, days: Sequence[date]) -> Commit:
        """Overwrite only the given date partitions, clearing any that have no rows in ``df``."""
        staged = self.stage(df.filter(F.col(column).isin(*days)), column)
        return self.publish(staged, replaces_partitions=[str(day) for day in days])

    def upsert(
        self, df: DataFrame, key: Sequence[str], label: str | None = None, **metadata
    ) -> Commit:
        """Upsert rows by key. No-op if the label is already committed.

        Upserts are merge-on-read: only new rows are written, so small ones are cheap on large tables.
        """
        if existing := self.find(label):
            return existing
        partition_by = self.layout()
        commit = self.publish(
            self.stage(df, partition_by), label=label, replaces_key=key, **metadata
        )
        base, *deltas = self.live_loads()
        reached_base_size = sum(delta.row_count for delta in deltas) >= base.row_count
        if len(deltas) >= _UPSERTS_BEFORE_COMPACTION and reached_base_size:
            self.replace(self.read(), partition_by)
        return commit

    def _required_loads(self) -> list[Commit]:
        if not (commits := self.live_loads()):
            raise MissingTableError(f"table {self._folder.uri} does not exist")
        return commits

    def _current(self, commits: Sequence[Commit], condition: str = "true") -> DataFrame:
        """Merge the given commits, dropping rows superseded by a later one."""
        df = self._scan(commits).filter(condition)
        latest = commits[-1]
        overwrites = {
            value: commit.load_id
            for commit in commits
            for value in commit.replaces_partitions
        }
        if overwrites:
            overwrite_map = F.from_json(
                F.lit(json.dumps(overwrites)), "map<string, string>"
            )
            min_load_id = F.try_element_at(
                overwrite_map, F.col(latest.partition_column).cast("string")
            )
            df = df.filter(min_load_id.isNull() | (F.col(_LOAD_ID) >= min_load_id))
        for key in {
            tuple(commit.replaces_key) for commit in commits[1:] if commit.replaces_key
        }:
            # Aggregate only the upserted keys. While they are few, the base is not shuffled.
            upserts = self._scan(
                [commit for commit in commits[1:] if tuple(commit.replaces_key) == key]
            )
            upserted_keys = upserts.groupBy(*key).agg(F.max(_LOAD_ID).alias("_since"))
            df = skew_join(df, upserted_keys, key, "left")
            df = df.filter(f"_since IS NULL OR {_LOAD_ID} >= _since").drop("_since")
        return df.selectExpr(*_quote_identifiers(latest.columns))

    def _fold(self, commits: list[Commit]) -> None:
        """Compact the most recent commits into one once enough share a compaction level."""
        retained, to_compact = commits[:-_LOADS_PER_FOLD], commits[-_LOADS_PER_FOLD:]
        if (
            len(to_compact) < _LOADS_PER_FOLD
            or to_compact[0].folds != to_compact[-1].folds
        ):
            return
        if len({tuple(commit.replaces_key) for commit in to_compact}) > 1:
            # A commit can have only one upsert key, so mixed keys require a full compaction.
            retained, to_compact = [], commits
        compacted = dataclasses.replace(
            self.stage(self._current(to_compact), to_compact[-1].partition_by),
            replaces_key=to_compact[-1].replaces_key,
            replaces_partitions=sorted(
                {p for commit in to_compact for p in commit.replaces_partitions}
            ),
            folds=to_compact[0].folds + 1,
            report=to_compact[-1].report,
        )
        self._fold([*retained, self._write_note(compacted, retained)])

    def _write_note(self, commit: Commit, builds_on: Sequence[Commit]) -> Commit:
        commit = dataclasses.replace(
            commit, builds_on=[parent.number for parent in builds_on]
        )
        if commit.label:
            # A label index entry is only a lookup hint, so one without a manifest is harmless.
            (self._claims(commit.label) / f"{commit.number:08d}").create_text("")
        if not self._note(commit.number).create_text(
            json.dumps(dataclasses.asdict(commit))
        ):
            raise ConcurrentWriteError(
                f"another run wrote to {self._folder.uri} meanwhile"
            )
        return commit

    def _read_note(self, number: int) -> Commit:
        return Commit(**json.loads(self._note(number).read_text()))

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        columns = {**commits[-1].columns, _LOAD_ID: "string"}
        if commits[-1].partition_column == _PART:
            columns.setdefault(_PART, "bigint")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        return reader.parquet(*[self._data(commit.load_id).uri for commit in commits])

    def _data(self, load_id: str) -> SharedPath:
        return self._folder / f"{_LOAD_ID}={load_id}"

    def _note(self, number: int) -> SharedPath:
        return self._folder / "_loads" / f"{number:08d}.json"

    def _claims(self, label: str) -> SharedPath:
        return self._folder / "_labels" / hashlib.sha256(label.encode()).hexdigest()


def _quote_identifiers(names: Collection[str]) -> list[str]:
    return [f"`{name}`" for name in names]


class Warehouse(TableSource):
    """A directory of tables on shared cluster storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._tables: dict[str, Table] = {}

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for dry runs. It is deleted when Spark exits."""
        return cls(spark, get_checkpoint_dir(spark).temporary_child("warehouse").uri)

    def __str__(self) -> str:
        return self.folder.uri

    def table(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, self.folder / name))

    def read_if_exists(self, name: str) -> DataFrame | None:
        table = self.table(name)
        return table.read() if table.exists() else None
