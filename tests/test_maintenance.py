"""Tests for raw store compaction, repair of skipped pages and reopening published tables."""

from datetime import date

import pytest

from indexledger import cli
from indexledger.operators.calendar import with_valid_session_date
from indexledger.operators.change import change_history
from indexledger.plans.questions import query_published_companies
from indexledger.plans.refine import backfill
from indexledger.plans.repair import repair
from indexledger.sources.month_manifest import MonthManifest
from indexledger.sources.paths import ScratchFolder
from indexledger.sources.published_table import (
    BY_DATE,
    BY_DATE_AND_COMPANY,
    PublishedTable,
    reopen_table,
)
from indexledger.sources.snapshot_store import SnapshotStore
from tests.support import (
    assert_rows,
    list_data_files,
    holding_row,
    make_history_df,
    march,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
# 31 January, 27 February, 28 February twice, and two days of March.
DAYS = (-28, -1, 0, 0, 1, 4)


def snapshots(spark, days, **overrides):
    return with_valid_session_date(
        make_history_df(spark, [holding_row(day, **overrides) for day in days])
    )


@pytest.fixture
def scratch(spark):
    return ScratchFolder(spark, "test")


@pytest.fixture
def store(spark, scratch):
    snapshot_store = SnapshotStore(spark, scratch.location)
    snapshot_store.replace_all(snapshots(spark, DAYS))
    return snapshot_store


def test_compaction_preserves_history(store, scratch):
    rows = store.read().collect()
    refined_rows = change_history(store.read()).collect()
    dates = store.dates()
    daily_files = list_data_files(store.root)
    assert store.compact() == [JANUARY, FEBRUARY]
    files = list_data_files(store.root)
    assert daily_files < files and len(files - daily_files) == 2
    assert store.compact() == [] and list_data_files(store.root) == files

    assert len(store.superseded_folders()) == 3
    for folder in store.superseded_folders():
        assert_rows(store.read(), rows)
        scratch.remove(folder)
    assert len(list_data_files(store.root)) == 4 and store.dates() == dates
    assert_rows(change_history(store.read()), refined_rows)
    assert store.read([march(0), march(1)]).count() == 3
    assert_rows(
        store.describe_datasets(),
        [
            (JANUARY, "month", 1, 1, 1, 1),
            (FEBRUARY, "month", 2, 3, 1, 3),
            (march(1), "day", 1, 1, 1, 1),
            (march(4), "day", 1, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize("days", [(-28,), (-1, 0, 40)])
def test_compaction_skips_month_of_second_latest_date(answer, days):
    datasets_df = answer("compact_closed_months", [holding_row(day) for day in days])
    assert_rows(
        datasets_df.select("period_start", "period"),
        [(march(day), "day") for day in days],
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, store, monkeypatch, capsys
):
    def fail_commit(*_):
        raise OSError("stopped")

    rows = store.read().collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(MonthManifest, "commit", fail_commit)
        store.compact()
    assert store.superseded_folders() == []
    assert_rows(store.read(), rows)
    cli.main(["compact", store.root], spark)
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert_rows(store.read(), rows)


def test_late_arriving_snapshot_is_merged_into_compacted_month(spark, store):
    store.compact()
    late_df = snapshots(spark, [0], index_code="LATE", quantity=50).select(
        store.schema.names
    )
    expected = store.read().collect() + late_df.collect()
    store.replace_snapshots(late_df)
    assert len(store.superseded_folders()) == 2
    assert_rows(store.read(), expected)
    assert store.compact() == [FEBRUARY]
    assert_rows(store.read(), expected)


def test_scratch_folder_rejects_removal_of_external_paths(scratch, tmp_path):
    for location in (
        str(tmp_path),
        f"{scratch.location}/../other",
        f"{scratch.location}x",
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            scratch.remove(location)


def test_repair_fills_missing_holdings_present_in_both_complete_neighbours(
    spark, tmp_path
):
    weights = {
        1: {"A": 50.0},
        2: {"A": 50.0, "B": 30.0, "LEFT": 19.9, "NO WEIGHT": None},
        3: {"A": 99.899},
        4: {"A": 100.5, "B": float("nan")},
        5: {"A": 40.0, "B": 30.0, "JOINED": 30.0, "NO WEIGHT": None},
        6: {"A": 50.0},
    }
    rows = [
        holding_row(day, ticker, weight_pct=weight, quantity=day)
        for day, snapshot in weights.items()
        for ticker, weight in snapshot.items()
    ]
    output_path = str(tmp_path / "repaired")
    repair(make_history_df(spark, [holding_row(20)]), output_path)
    repaired_df = repair(
        make_history_df(spark, [*rows, *rows, holding_row(3, None, weight_pct=50.0)]),
        output_path,
    )
    filled_df = repaired_df.filter("source_date <> session_date")
    assert_rows(
        filled_df.select(
            "session_date", "ticker", "quantity", "weight_pct", "source_date"
        ),
        [
            (march(3), "B", 2, 30.0, march(2)),
            (march(3), "NO WEIGHT", 2, None, march(2)),
            (march(4), "NO WEIGHT", 2, None, march(2)),
        ],
    )
    assert repaired_df.count() == len(rows) + 3


@pytest.mark.parametrize("layout", [BY_DATE, BY_DATE_AND_COMPANY])
def test_reopen_table_preserves_company_names(spark, table_name, tmp_path, layout):
    names = ["007", "7", "a/b=c%20", "Alfa", "ALFA", "ALFA ", "É", "É", "Ç" * 124]
    rows = [
        holding_row(day, company=name, quantity=day) for name in names for day in (3, 5)
    ]
    rows += [holding_row(3, company=""), holding_row(5, company=None, quantity=None)]
    table = PublishedTable(spark, table_name, str(tmp_path / "refined"), layout)
    backfill(make_history_df(spark, rows), table)
    files = list_data_files(table.location)
    table.detach()

    for _ in range(2):
        reopened = reopen_table(spark, f"{table_name}_again", table.location)
    assert reopened.partition_by == layout and list_data_files(table.location) == files
    assert_rows(
        query_published_companies(spark, reopened.name),
        [(name, march(3), march(5), 2, 2, 5, 2) for name in names]
        + [(None, march(3), march(5), 2, 2, None, 0)],
    )
    backfill(make_history_df(spark, [holding_row(5)]), reopened)
    assert_rows(reopened.read().select("session_date", "company"), [(march(5), "ALFA")])


def test_reopen_table_raises_when_location_has_no_table(spark, table_name, tmp_path):
    with pytest.raises(FileNotFoundError):
        reopen_table(spark, table_name, str(tmp_path))
