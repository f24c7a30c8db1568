"""Test streams with randomly split input, a restart after each part, and a replayed micro-batch."""

import json
import os
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from indexledger import schemas
from indexledger.expected_sql import expected_statements
from indexledger.operators.change import change_history
from indexledger.operators.uploads import summarize_uploads
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import TABLE_SCHEMAS, read_history, table_location
from indexledger.sources.upload_store import UploadStore
from indexledger.streaming import ingest, monitors, queries
from indexledger.streaming.last_known import LastKnownHoldings, start_last_known
from indexledger.streaming.refresh import start_refresh
from indexledger.streaming.reruns import start_rerun_upserts
from indexledger.streaming.runner import StreamSettings
from indexledger.streaming.upload_trigger import (
    TRIGGERED_ROWS_SCHEMA,
    start_upload_trigger,
)
from tests import brute_force, golden
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_history_df,
    read_parquet,
    uploaded,
    write_loose_file,
    write_parquet,
)

STATEMENTS = expected_statements()
PARTS = 3


class CrashingSettings(StreamSettings):
    """Fails a stream after a micro-batch is processed but before its checkpoint commit."""

    def start(self, stream_df, batch_handler, output_mode="append"):
        def handle_then_crash(batch):
            batch_handler(batch)
            raise InterruptedError("crash made for the test")

        return super().start(stream_df, handle_then_crash, output_mode)


class StreamFeeder:
    """Randomly splits tables into parts and feeds them to a stream one at a time."""

    def __init__(self, data_dir: str, work_dir: Path) -> None:
        self.data_dir, self.folder = data_dir, work_dir
        self.parts: dict[str, list[list[dict]]] = {}

    def inbox(self, name: str, group_by: str | None = None) -> str:
        rng, part_by_key = random.Random(name), {}
        self.parts[name] = [[] for _ in range(PARTS)]
        for row_index, row in enumerate(read_parquet(self.data_dir, name)):
            group_key = row[group_by] if group_by else row_index
            self.parts[name][
                part_by_key.setdefault(group_key, rng.randrange(PARTS))
            ].append(row)
        return str(self.folder / name)

    def run(self, start_stream: Callable[[StreamSettings], object]) -> None:
        state_dir = str(self.folder / "state")
        for part in range(PARTS):
            for name, parts in self.parts.items():
                file = self.folder / name / f"folder {part}" / "rows.parquet"
                write_parquet(file, parts[part], TABLE_SCHEMAS[name])
            if part == 1:
                with pytest.raises(
                    StreamingQueryException, match="crash made for the test"
                ):
                    start_stream(CrashingSettings(state_dir)).awaitTermination()
            else:
                start_stream(StreamSettings(state_dir)).awaitTermination()

    def check(self, result_df, query_name: str) -> None:
        assert_matches_sql(result_df, self.data_dir, STATEMENTS[query_name])


@pytest.fixture
def deliveries(odd_dir, tmp_path):
    return StreamFeeder(odd_dir, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_page_ingest(spark, deliveries, output, odd_dir):
    pages_dir = deliveries.inbox("index_pages")
    store = SnapshotStore(spark, output)
    deliveries.run(
        lambda settings: ingest.start_page_ingest(spark, pages_dir, store, settings)
    )
    assert_rows(
        store.read(), brute_force.snapshots(read_parquet(odd_dir, "index_pages"))
    )


def test_page_ingest_of_full_table(spark, sample_dir):
    expected_rows = brute_force.snapshots(read_parquet(sample_dir, "index_pages"))
    assert_rows(queries.stream_ingest_pages(spark, sample_dir), expected_rows)


def test_upload_trigger(spark, deliveries, table, odd_dir):
    events_dir = deliveries.inbox("upload_events")
    uploads_path = table_location(odd_dir, "snapshot_rows")
    deliveries.run(
        lambda settings: start_upload_trigger(
            spark, events_dir, uploads_path, table, settings
        )
    )
    deliveries.check(
        table.read().select(TRIGGERED_ROWS_SCHEMA.names),
        "stream_refine_on_upload_event",
    )


def test_rerun_upserts(spark, deliveries, output, odd_dir):
    reruns_dir = deliveries.inbox("rerun_rows")
    store = UploadStore(spark, output)
    store.load(read_history(spark, odd_dir))
    deliveries.run(
        lambda settings: start_rerun_upserts(spark, reruns_dir, store, settings)
    )
    deliveries.check(
        summarize_uploads(store.read(), ["from_rerun"]), "stream_apply_reruns"
    )

    replay_settings = StreamSettings(f"{output}-new-state", max_files_per_batch=2)
    start_rerun_upserts(spark, reruns_dir, store, replay_settings).awaitTermination()
    deliveries.check(
        summarize_uploads(store.read(), ["from_rerun"]), "stream_apply_reruns"
    )


def test_last_known_holdings(spark, deliveries, output):
    uploads_dir = deliveries.inbox("snapshot_rows")
    lookup = LastKnownHoldings(spark, output)
    deliveries.run(
        lambda settings: start_last_known(spark, uploads_dir, lookup, settings)
    )
    deliveries.check(lookup.read(), "stream_last_known_holdings")


def test_upload_counts(spark, deliveries, output):
    events_dir = deliveries.inbox("upload_events")
    deliveries.run(
        lambda settings: monitors.start_upload_counts(
            spark, events_dir, output, settings
        )
    )
    deliveries.check(monitors.read_upload_counts(spark, output), "stream_upload_counts")


def test_capture_runs(spark, deliveries, output):
    pages_dir = deliveries.inbox("index_pages")
    deliveries.run(
        lambda settings: monitors.start_capture_runs(spark, pages_dir, output, settings)
    )
    deliveries.check(monitors.read_capture_runs(spark, output), "stream_capture_runs")


def test_late_arriving_date_rewrites_only_next_session_partition(
    spark, table, tmp_path
):
    def write_and_refresh(name, rows):
        write_parquet(tmp_path / "inbox" / name, rows, schemas.UPLOADED_ROWS)
        settings = StreamSettings(str(tmp_path / "state"))
        query = start_refresh(spark, str(tmp_path / "inbox"), table, settings)
        query.awaitTermination()
        changes_df = table.read().filter(
            f"company = 'GAMA' AND session_date = '{golden.MONDAY}'"
        )
        return changes_df.first().quantity_change, json.loads(query.lastProgress.json)

    late_rows = [row for row in golden.HISTORY if row["date_text"] == "31-01-2025"]
    on_time_rows = [row for row in golden.HISTORY if row not in late_rows] + [
        uploaded("04-02-2025")
    ]
    assert write_and_refresh("on-time.parquet", on_time_rows)[0] == 15
    files_before = list_data_files(table.location)
    quantity_change, progress = write_and_refresh("late.parquet", late_rows)
    assert (quantity_change, progress["numInputRows"]) == (0, len(late_rows))
    unchanged_partitions = {
        file.split("/")[0] for file in files_before & list_data_files(table.location)
    }
    assert unchanged_partitions == {
        "session_date=2025-01-30",
        "session_date=2025-02-04",
    }


def test_processing_time_trigger_picks_up_new_files(spark, output, tmp_path):
    lookup = LastKnownHoldings(spark, output)
    settings = StreamSettings(str(tmp_path / "state"), interval="100 milliseconds")
    query = start_last_known(spark, str(tmp_path / "inbox"), lookup, settings)
    try:
        write_parquet(
            tmp_path / "staged" / "a.parquet", golden.HISTORY[:2], schemas.UPLOADED_ROWS
        )
        (tmp_path / "staged").rename(tmp_path / "inbox")
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and lookup.read().count() == 2
    finally:
        query.stop()


def write_upload_event(
    base_dir: Path, event_id: int, day: int, name: str = "created"
) -> str:
    event = {
        "event_id": event_id,
        "event_time": datetime(2025, 3, day, 23),
        "event_name": name,
    }
    write_parquet(
        base_dir / "events" / f"{event_id}.parquet", [event], schemas.UPLOAD_EVENTS
    )
    return str(base_dir / "events")


def test_upload_trigger_skips_files_for_unrelated_dates(spark, table, tmp_path):
    def write_upload(day, quantity):
        row = uploaded(
            f"0{day}-03-2025", quantity=quantity, landed_at=datetime(2025, 3, day)
        )
        write_parquet(
            tmp_path / "uploads" / f"[{day}].parquet", [row], schemas.UPLOADED_ROWS
        )

    def run_trigger(events_dir):
        uploads_dir = str(tmp_path / "uploads")
        settings = StreamSettings(str(tmp_path / "state"))
        start_upload_trigger(
            spark, events_dir, uploads_dir, table, settings
        ).awaitTermination()
        return table.read().selectExpr("day(session_date)", "quantity_change")

    write_upload(1, 10)
    write_upload(2, 11)
    assert_rows(run_trigger(write_upload_event(tmp_path, 1, day=2)), [(2, 1)])

    # Corrupt the file so that rereading it would fail, preserving its size and mtime.
    oldest_file = tmp_path / "uploads" / "[1].parquet"
    original_stat = oldest_file.stat()
    oldest_file.write_bytes(bytes(original_stat.st_size))
    os.utime(oldest_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_upload(2, 20)
    write_upload(3, 25)
    assert_rows(
        run_trigger(write_upload_event(tmp_path, 2, day=3, name="test")), [(2, 1)]
    )
    assert_rows(run_trigger(write_upload_event(tmp_path, 3, day=3)), [(2, 1), (3, 5)])


def test_lookup_defers_compaction_until_deltas_accumulate(spark, output):
    lookup = LastKnownHoldings(spark, output)
    lookup.absorb(
        make_history_df(spark, [uploaded("01-02-2025", ticker) for ticker in "AB"])
    )
    base_files = list_data_files(output)
    for day in range(2, 6):
        assert base_files <= list_data_files(output)
        rows = [uploaded(f"0{day}-02-2025", ticker, quantity=day) for ticker in "BC"]
        lookup.absorb(make_history_df(spark, rows))
    lookup.absorb(make_history_df(spark, [uploaded("03-02-2025", "B")]))
    assert not base_files & list_data_files(output)
    assert spark.read.parquet(output).count() == 3
    result_df = lookup.read().selectExpr(
        "ticker", "day(first_date)", "quantity", "is_member"
    )
    assert_rows(result_df, [("A", 1, 1, False), ("B", 1, 5, True), ("C", 2, 5, True)])


def test_monitor_uses_rocksdb_state_store_and_preserves_session_config(
    spark, output, tmp_path
):
    settings = StreamSettings(str(tmp_path / "state"))
    query = monitors.start_upload_counts(
        spark, write_upload_event(tmp_path, 1, day=1), output, settings
    )
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_refresh_reads_labelled_files(spark, table, tmp_path):
    write_loose_file(tmp_path / "loose" / "day.parquet", golden.HISTORY)
    settings = StreamSettings(str(tmp_path / "state"))
    start_refresh(
        spark, str(tmp_path / "loose"), table, settings, labelled=True
    ).awaitTermination()
    expected_df = change_history(make_history_df(spark, golden.HISTORY))
    assert_rows(table.read().select(schemas.REFINED.names), expected_df)


def test_upload_trigger_reads_labelled_files(spark, table, tmp_path):
    write_loose_file(tmp_path / "loose" / "landed.parquet", golden.HISTORY)
    write_loose_file(tmp_path / "loose" / "later.parquet", [uploaded("04-02-2025")])
    os.utime(
        tmp_path / "loose" / "landed.parquet", (0, datetime(2025, 3, 1).timestamp())
    )
    events_dir = write_upload_event(tmp_path, 1, day=2)
    settings = StreamSettings(str(tmp_path / "state"))
    loose_dir = str(tmp_path / "loose")
    start_upload_trigger(
        spark, events_dir, loose_dir, table, settings, labelled=True
    ).awaitTermination()
    assert_rows(table.read().select(schemas.REFINED.names), golden.REFINED_MONDAY)


def test_schema_mismatch_prevents_stream_start(spark, table, tmp_path):
    write_loose_file(tmp_path / "inbox" / "day.parquet", golden.HISTORY)
    settings = StreamSettings(str(tmp_path / "state"))
    with pytest.raises(schemas.SchemaError, match="'date_text' is missing"):
        start_refresh(spark, str(tmp_path / "inbox"), table, settings)
    assert not (tmp_path / "state").exists() and not table.exists()


def test_schema_mismatch_in_later_file_fails_batch(spark, table, tmp_path):
    def run_refresh():
        settings = StreamSettings(str(tmp_path / "state"))
        start_refresh(
            spark, str(tmp_path / "inbox"), table, settings
        ).awaitTermination()

    write_parquet(
        tmp_path / "inbox" / "a.parquet", golden.HISTORY[:2], schemas.UPLOADED_ROWS
    )
    run_refresh()
    write_loose_file(tmp_path / "inbox" / "b.parquet", golden.HISTORY[2:])
    with pytest.raises(
        StreamingQueryException, match="b.parquet lacks one of the columns"
    ):
        run_refresh()
    write_parquet(
        tmp_path / "inbox" / "b.parquet", golden.HISTORY[2:], schemas.UPLOADED_ROWS
    )
    run_refresh()
    assert table.dates() == [golden.THURSDAY, golden.FRIDAY, golden.MONDAY]
