"""Tests for streaming queries with out-of-order data, duplicates, restarts and crashes."""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rough_data import write_dirty_copy
from tests.support import create_arrow_table, assert_matches_sql, unreadable, values
from tripmart.plain_sql import plain_sql
from tripmart.plans.mart.rows import ORDERS_PER_PART_SETTING
from tripmart.sources.scratch import get_checkpoint_dir
from tripmart.sources.warehouse import Table, Warehouse
from tripmart.streaming import cards, disputes, queries, responses
from tripmart.streaming.runner import Streams

# Maps each query to its streaming source tables and its sink table.
STREAMS = {
    "stream_ticket_ingest": (["ticket_responses"], responses.LIVE_TICKETS),
    "stream_availability_latest": (
        ["availability_responses"],
        responses.LIVE_DEPARTURES,
    ),
    "stream_api_health": (["ticket_responses"], responses.API_HEALTH),
    "stream_chargeback_mart": (["dispute_hooks"], disputes.LIVE_MART),
    "stream_dispute_state": (["dispute_hooks"], disputes.LIVE_DISPUTES),
    "stream_early_disputes": (
        ["tickets_all", "dispute_hooks"],
        disputes.EARLY_DISPUTES,
    ),
    "stream_card_bursts": (["tickets_all"], cards.CARD_BURSTS),
}
QUARANTINE_CASES = {
    "stream_ticket_ingest": (
        responses.LIVE_TICKET_REJECTS,
        f"SELECT response_id FROM ({plain_sql('parsed_ticket_responses')}) WHERE records IS NULL",
    ),
    "stream_availability_latest": (
        responses.LIVE_LOOKUP_QUARANTINE,
        f"""SELECT response_id FROM ({plain_sql('availability_response_validation')})
            WHERE verdict NOT IN ('ok', 'empty')""",
    ),
    "stream_chargeback_mart": (
        disputes.LIVE_MART_QUARANTINE,
        f"""SELECT hook_id FROM dispute_hooks SEMI JOIN tickets_all ON ord_id = order_id
            EXCEPT SELECT hook_id FROM ({plain_sql('readable_notifications')})""",
    ),
}


def write_stream_input(input_dir: Path, table_name: str, arrow_table: pa.Table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture(scope="module")
def rough(medium_data, tmp_path_factory) -> str:
    return write_dirty_copy(medium_data, tmp_path_factory.mktemp("rough"), seed=11)


@pytest.mark.parametrize(
    "name, crash_after",
    [
        *[(name, sink_table) for name, (_, sink_table) in STREAMS.items()],
        ("stream_chargeback_mart", disputes.NEW_NOTIFICATIONS),
        ("stream_card_bursts", cards.CARD_PAYMENTS),
    ],
)
def test_stream_recovers_from_crash(
    spark, rough, tmp_path, monkeypatch, name, crash_after
):
    source_tables, sink_table = STREAMS[name]
    input_dir = tmp_path / "inbox"
    original_publish = Table.publish
    for static_table in {"tickets_all", "carrier_hosts"} - set(source_tables):
        write_stream_input(
            input_dir, static_table, pq.read_table(f"{rough}/{static_table}.parquet")
        )

    def write_input_batch(batch_index: int) -> None:
        for table_name in source_tables:
            rows = pq.read_table(f"{rough}/{table_name}.parquet")
            write_stream_input(
                input_dir, table_name, rows.take(list(range(batch_index, len(rows), 3)))
            )

    def run_stream(warehouse: Warehouse):
        return getattr(queries, name)(
            spark, str(input_dir), Streams(warehouse, files_per_batch=1)
        )

    def publish_then_crash(table, staged, **kwargs):
        load = original_publish(table, staged, **kwargs)
        if table is crashing_warehouse.table(crash_after) and load.number == 2:
            raise ConnectionError("made-up crash")
        return load

    crashing_warehouse, restarted_warehouse = (
        Warehouse(spark, str(tmp_path / "warehouse")) for _ in range(2)
    )
    write_input_batch(0)
    write_input_batch(1)
    monkeypatch.setattr(Table, "publish", publish_then_crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(crashing_warehouse)
    assert not spark.streams.active

    write_input_batch(2)
    assert_matches_sql(run_stream(restarted_warehouse), plain_sql(name), rough)
    assert len(restarted_warehouse.table(sink_table).loads()) == 3
    if name in QUARANTINE_CASES:
        table_name, expected_sql = QUARANTINE_CASES[name]
        assert_matches_sql(
            restarted_warehouse.read(table_name).select(
                restarted_warehouse.read(table_name).columns[0]
            ),
            expected_sql,
            rough,
        )


def test_late_payment_merges_two_bursts(spark, tmp_path, warehouse):
    # Synthetic card details.
    card = {
        "pay_bin": "000001",
        "pay_last_4": "0002",
        "pay_holder_birthdate": "1990-01-01",
    }

    def process_payments(*times: str) -> list[tuple]:
        rows = [
            card | {"ord_id": hash(ts), "pay_created_at": f"2024-04-01 {ts}"}
            for ts in times
        ]
        write_stream_input(
            tmp_path, "tickets_all", create_arrow_table("tickets_all", rows)
        )
        bursts_df = queries.stream_card_bursts(spark, str(tmp_path), Streams(warehouse))
        return [
            (f"{start:%H:%M}", order_count)
            for start, order_count in values(bursts_df, "burst_start", "orders")
        ]

    assert process_payments("10:00", "10:30", "11:20", "11:25", "11:55:01") == [
        ("10:00", 2),
        ("11:20", 2),
    ]
    assert process_payments("10:55", "10:00") == [("10:00", 5)]


def test_card_burst_batch_reads_only_affected_date_partitions(
    spark, tmp_path, warehouse
):
    # Synthetic card details.
    card = {
        "pay_bin": "000001",
        "pay_last_4": "0002",
        "pay_holder_birthdate": "1990-01-01",
    }

    def process_payments(half_hour_offsets) -> None:
        payment_times = {
            n: datetime(1970, 1, 1, 12) + timedelta(minutes=30 * n)
            for n in half_hour_offsets
        }
        rows = [
            card | {"ord_id": n, "pay_created_at": ts}
            for n, ts in payment_times.items()
        ]
        write_stream_input(
            tmp_path, "tickets_all", create_arrow_table("tickets_all", rows)
        )
        queries.stream_card_bursts(spark, str(tmp_path), Streams(warehouse))

    process_payments([0, 1, *range(1000, 1150), 1160, 1161])
    with unreadable(warehouse, "*/*/part=0/*.parquet"):
        process_payments([1150])
    assert values(warehouse.read(cards.CARD_BURSTS), "orders") == [2, 2, 151]


def test_later_batches_prune_order_partitions_and_clean_up_scratch_files(
    spark, tmp_path, warehouse, configure
):
    def list_scratch_files() -> set[Path]:
        return set(
            Path(get_checkpoint_dir(spark).uri.removeprefix("file:")).glob(
                "scratch-*/*"
            )
        )

    def process_disputes(*order_ids: int) -> None:
        webhooks = [
            {"hook_id": order_id, "order_id": order_id} for order_id in order_ids
        ]
        write_stream_input(
            tmp_path, "dispute_hooks", create_arrow_table("dispute_hooks", webhooks)
        )
        runner.running[0].processAllAvailable()

    configure({ORDERS_PER_PART_SETTING: 10})
    seats_df = spark.createDataFrame(
        create_arrow_table("tickets_all", [{"ord_id": n} for n in range(30)])
    )
    runner = Streams(warehouse, every="100 milliseconds")
    files_before = list_scratch_files()
    (tmp_path / "dispute_hooks.parquet").mkdir()
    disputes.start_mart(runner.source(str(tmp_path), "dispute_hooks"), seats_df, runner)
    try:
        process_disputes(11)
        process_disputes(12)
        with unreadable(warehouse, f"{disputes.SEATS_BY_ORDER}/*/part=1/*.parquet"):
            process_disputes(1, 21)
    finally:
        runner.stop()
    assert values(warehouse.read(disputes.LIVE_MART), "id_da_venda") == [1, 11, 12, 21]
    assert list_scratch_files() == files_before


def test_early_dispute_window_bounds_are_inclusive(spark, tmp_path):
    dispute_times = [
        "03-31 23:59:59",
        "04-01 00:00:00",
        "04-04 00:00:00",
        "04-04 00:00:01",
    ]
    webhooks = [
        {"hook_id": n, "order_id": 1, "dispute_created_at": f"2024-{ts}"}
        for n, ts in enumerate(dispute_times)
    ]
    seats = [{"ord_id": 1, "pay_created_at": datetime(2024, 4, 1)}] * 2
    write_stream_input(
        tmp_path, "dispute_hooks", create_arrow_table("dispute_hooks", webhooks)
    )
    write_stream_input(
        tmp_path, "tickets_all", create_arrow_table("tickets_all", seats)
    )
    result_df = queries.stream_early_disputes(spark, str(tmp_path))
    assert values(result_df, "minutes_to_dispute") == [0, 72 * 60]


def test_running_stream_publishes_each_batch(spark, tmp_path, warehouse):
    original_conf = spark.conf.getAll
    runner = Streams(warehouse, every="100 milliseconds")
    table = warehouse.table(disputes.LIVE_DISPUTES)
    (tmp_path / "dispute_hooks.parquet").mkdir()
    disputes.start_dispute_state(runner.source(str(tmp_path), "dispute_hooks"), runner)
    try:
        for order_id in (1, 2):
            webhook = {"hook_id": order_id, "order_id": order_id}
            write_stream_input(
                tmp_path,
                "dispute_hooks",
                create_arrow_table("dispute_hooks", [webhook]),
            )
            deadline = time.monotonic() + 60
            while len(table.loads()) < order_id and time.monotonic() < deadline:
                time.sleep(0.1)
            assert values(table.read_load(table.loads()[-1]), "order_id") == [order_id]
    finally:
        runner.stop()
    assert values(table.read(), "order_id") == [1, 2]
    assert spark.conf.getAll == original_conf
