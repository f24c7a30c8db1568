"""Test collector runs and the stream that processes new and overwritten collector files."""

import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from indexledger import cli, schemas
from indexledger.plans.collection import deliver_collection
from indexledger.sources.loose_files import FILE_LABELS, read_loose_files
from indexledger.sources.published_table import BY_DATE_AND_COMPANY, reopen_table
from indexledger.streaming.collector_files import (
    PublishedFileManifest,
    start_collector_refresh,
)
from indexledger.streaming.runner import StreamSettings
from tests import golden
from tests.golden import FRIDAY, THURSDAY
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    holding_row,
    march,
    write_loose_file,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "collected"


@pytest.fixture
def catch_up(spark, root, table, tmp_path):
    """Restart the stream, process all pending changes, and return (day, total, change) rows."""

    def run_stream() -> list[tuple]:
        settings = StreamSettings(str(tmp_path / "state"))
        start_collector_refresh(spark, str(root), table, settings).awaitTermination()
        result_df = table.read().selectExpr(
            "day(session_date)", "total_quantity", "quantity_change"
        )
        return sorted(map(tuple, result_df.collect()))

    return run_stream


def test_collector_writes_latest_pages_per_index_and_overwrites_only_run_date(
    spark, root
):
    def run_collector(pages, run_date):
        return deliver_collection(
            make_df(spark, pages, schemas.PAGES), str(root), run_date
        )

    pages = (
        golden.pages("A") + golden.pages("A", FRIDAY) + golden.pages("B", THURSDAY) * 2
    )
    assert run_collector(pages, march(1)) == "01-03-2025.parquet"
    start_date = date.today()
    today = run_collector(pages, None).removesuffix(".parquet")
    assert today in {f"{day:%d-%m-%Y}" for day in (start_date, date.today())}
    run_collector(golden.pages("C"), march(1))

    counts_df = (
        read_loose_files(spark, str(root)).groupBy("date_text", "index_code").count()
    )
    assert_rows(counts_df, [("01-03-2025", "C", 2), (today, "A", 2), (today, "B", 8)])
    labels = pq.read_table(root / "01-03-2025.parquet").column_names
    assert labels == ["index_code", *FILE_LABELS.values()]


def test_overwritten_and_late_files_refresh_affected_and_next_sessions(
    root, table, catch_up
):
    for day in (3, 5, 6, 7):
        write_loose_file(
            root / f"a [1]/{day}/%{day}+.parquet", [holding_row(day, quantity=day)]
        )
    write_loose_file(
        root / "undated.parquet", [holding_row(3) | {"date_text": "31-02-2025"}]
    )
    assert catch_up() == [(3, 3, 0), (5, 5, 2), (6, 6, 1), (7, 7, 1)]
    last_partition_files = list_data_files(f"{table.location}/session_date={march(7)}")

    # Overwrite the only March 3 file with March 4 data, and add a late-arriving file for March 5.
    write_loose_file(root / "a [1]/3/%3+.parquet", [holding_row(4, quantity=9)])
    write_loose_file(root / "late.parquet", [holding_row(5, quantity=10)])
    expected = [(4, 9, 0), (5, 15, 6), (6, 6, -9), (7, 7, 1)]
    assert catch_up() == expected
    assert (
        list_data_files(f"{table.location}/session_date={march(7)}")
        == last_partition_files
    )

    files = list_data_files(table.location)
    assert catch_up() == expected
    assert list_data_files(table.location) == files


def test_missing_column_fails_stream_until_file_is_fixed(root, table, catch_up):
    write_loose_file(root / "good.parquet", [holding_row(3)])
    write_loose_file(root / "bad.parquet", [holding_row(4)], without="quantity")
    with pytest.raises(
        StreamingQueryException, match="bad.parquet: 'Qtde. Teórica' is missing"
    ):
        catch_up()
    assert not table.exists()
    write_loose_file(root / "bad.parquet", [holding_row(4, quantity=5)])
    assert catch_up() == [(3, 1, 0), (4, 5, 4)]


def test_file_overwrite_removes_date_published_before_failed_commit(
    root, catch_up, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped")

    write_loose_file(root / "one.parquet", [holding_row(3)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(PublishedFileManifest, "commit", fail_commit)
        catch_up()
    write_loose_file(root / "one.parquet", [holding_row(4, quantity=2)])
    assert catch_up() == [(4, 2, 0)]


def test_running_stream_detects_overwritten_file(spark, root, table, tmp_path):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 60
        while not (tmp_path / f"state/files/commits/{batch_id}").exists():
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    write_loose_file(root / "one.parquet", [holding_row(3)])
    settings = StreamSettings(str(tmp_path / "state"), "1 second")
    query = start_collector_refresh(spark, str(root), table, settings)
    try:
        wait_for_commit(1)
        write_loose_file(tmp_path / "next.parquet", [holding_row(3, quantity=2)])
        (tmp_path / "next.parquet").replace(root / "one.parquet")
        wait_for_commit(2)
    finally:
        query.stop()
    assert_rows(table.read().select("total_quantity"), [(2,)])


def test_collector_runs_publish_to_table_partitioned_by_company(
    spark, root, table_name, tmp_path
):
    pages_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("pages", "refined", "state")
    )
    make_df(spark, golden.pages(), schemas.PAGES).write.parquet(pages_dir)
    for _ in range(2):
        cli.main(["collect", pages_dir, str(root), "--date", "2025-03-01"], spark)
        stream_args = [
            "stream-collector",
            str(root),
            output_dir,
            table_name,
            checkpoint_dir,
        ]
        cli.main([*stream_args, "--once", "--by-company"], spark)
    table = reopen_table(spark, table_name, output_dir)
    assert table.partition_by == BY_DATE_AND_COMPANY
    assert_rows(
        table.read().select("session_date", "total_quantity"),
        [(march(1), 4_395_245_879)],
    )
