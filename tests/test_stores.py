import shutil
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from indexledger import schemas
from indexledger.operators import calendar
from indexledger.plans import cleanup
from indexledger.plans.versions import HoldingVersions
from indexledger.sources.landing import describe_landed, land_snapshots
from indexledger.sources.loose_files import FILE_LABELS, read_loose_files
from indexledger.sources.partitioned import PartitionedDataset, UnfinishedMergeError
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import read_history
from indexledger.sources.upload_store import UploadStore
from tests import golden
from tests.golden import FRIDAY, MONDAY, THURSDAY
from tests.support import (
    assert_rows,
    list_data_files,
    make_history_df,
    uploaded,
    write_loose_file,
)

EARLY, NOON, LATE = (datetime(2025, 3, 1, hour) for hour in (9, 12, 18))


@contextmanager
def stopped_in_the_swap():
    """Simulate a crash after an old partition is deleted but before its replacement is in place."""

    def delete_partition_and_fail(dataset, df, counts):
        partition_value = min(dataset.partitions_of(df), key=str)
        partition_dir = (
            Path(dataset.root) / f"{dataset.partition_by[0]}={partition_value}"
        )
        dir_to_delete = (
            partition_dir
            if partition_dir.exists()
            else next(Path(dataset.root).glob("*=__*"))
        )
        shutil.rmtree(dir_to_delete)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedDataset, "replace_partitions", delete_partition_and_fail
        )
        yield


def test_failed_partition_overwrite_leaves_dataset_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.replace_all(
        calendar.with_valid_session_date(make_history_df(spark, golden.HISTORY))
    )
    files_before = list_data_files(tmp_path)
    failing_expr = expr("if(ticker = 'NOVA3', raise_error('lost'), ticker)")
    with pytest.raises(PySparkException, match="lost"):
        store.replace_partitions(store.read().withColumn("ticker", failing_expr))
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("occupied", ["good", "bad"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, occupied):
    unrelated_file = tmp_path / occupied / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    history_df = make_history_df(spark, golden.HISTORY)
    with pytest.raises(FileExistsError, match="notes.txt"):
        cleanup.validate(history_df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert unrelated_file.exists()


def test_read_newest_prunes_other_date_partitions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.replace_all(
        calendar.with_valid_session_date(make_history_df(spark, golden.HISTORY))
    )
    assert calendar.list_sessions(store.read_newest(2)) == [FRIDAY, MONDAY]
    (input_file,) = store.read_newest(2, as_of=THURSDAY).inputFiles()
    assert f"/session_date={THURSDAY}/" in input_file


def test_reruns_keep_only_latest_upload_per_name(spark, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    days = ["27-01-2025", "28-01-2025", "29-01-2025", "30-01-2025"]
    store.load(
        make_history_df(
            spark, [uploaded(day, f"OLD{n}") for day in days for n in (1, 2)]
        )
    )
    unaffected_files = list_data_files(tmp_path / "name_date=2025-01-30")
    reruns = [
        uploaded(days[0], "OLDER", landed_at=EARLY),
        uploaded(days[1], "TIED", landed_at=NOON),
        uploaded(days[2], "BEATEN", landed_at=NOON),
        *[uploaded(days[2], "NEWEST", landed_at=LATE)] * 2,
        uploaded("NaT", "UNDATED"),
    ]
    retained_rows = [("OLD1", False), ("OLD2", False)] * 2
    upserted_rows = [
        (ticker, True) for ticker in ("TIED", "NEWEST", "NEWEST", "UNDATED")
    ]
    with stopped_in_the_swap():
        store.apply_reruns(make_history_df(spark, reruns))
    with pytest.raises(UnfinishedMergeError):
        store.read()
    for _ in range(2):
        store.apply_reruns(make_history_df(spark, reruns))
        assert_rows(
            store.read().select("ticker", "from_rerun"), retained_rows + upserted_rows
        )
    assert list_data_files(tmp_path / "name_date=2025-01-30") == unaffected_files


def test_migration_reads_loose_files_recursively(spark, tmp_path):
    write_loose_file(tmp_path / "loose" / "a.parquet", golden.HISTORY[:9])
    write_loose_file(tmp_path / "loose" / "x=1" / "y" / "b.parquet", golden.HISTORY[9:])
    store = SnapshotStore(spark, str(tmp_path / "raw"))
    quarantine_dir = str(tmp_path / "set aside")
    expected_df = schemas.conform(
        calendar.with_valid_session_date(make_history_df(spark, golden.HISTORY)),
        schemas.SNAPSHOTS,
    )
    for _ in range(2):
        cleanup.migrate(
            spark, str(tmp_path / "loose"), store, quarantine_dir, index_code="IDX"
        )
        assert_rows(store.read(), expected_df)
        assert_rows(
            spark.read.parquet(quarantine_dir).select("date_text"), [("31-02-2025",)]
        )


@pytest.mark.parametrize("column", ["company", "quantity", "sector_cum_weight_pct"])
def test_read_fails_if_any_loose_file_is_missing_a_column(spark, tmp_path, column):
    write_loose_file(tmp_path / "a.parquet", golden.HISTORY)
    write_loose_file(tmp_path / "b c" / "short.parquet", golden.HISTORY, without=column)
    with pytest.raises(schemas.SchemaError) as exc_info:
        read_loose_files(spark, str(tmp_path), index_code="IDX")
    assert str(exc_info.value).endswith(
        f"b c/short.parquet: {FILE_LABELS[column]!r} is missing"
    )


def test_validation_accepts_or_quarantines_every_row(spark, odd_dir, tmp_path):
    history_df = read_history(spark, odd_dir)
    quarantine_df = cleanup.validate(
        history_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    accepted_df = PartitionedDataset(
        spark, str(tmp_path / "good"), cleanup.ACCEPTED_ROWS_SCHEMA
    ).read()
    assert_rows(
        accepted_df.drop("session_date").union(quarantine_df.drop("reason")), history_df
    )


def test_validation_checks_columns_and_types(spark, tmp_path):
    history_df = (
        make_history_df(spark, golden.HISTORY)
        .drop("sector")
        .withColumn("quantity", lit("1"))
    )
    with pytest.raises(
        schemas.SchemaError, match="'quantity' is string.*'sector' is missing"
    ):
        cleanup.validate(history_df, str(tmp_path / "good"), str(tmp_path / "bad"))


def test_landing_overwrites_only_matching_names(spark, tmp_path):
    history_df = make_history_df(spark, golden.HISTORY)
    root = str(tmp_path)
    names = ["03-02-2025.parquet", "30-01-2025.parquet", "31-01-2025.parquet"]
    assert land_snapshots(history_df, root) == names
    assert land_snapshots(history_df.filter("ticker = 'NOVA3'"), root) == names[:1]
    assert {file.split("/")[0] for file in list_data_files(tmp_path)} == set(names)
    assert_rows(
        spark.read.parquet(f"{root}/{names[0]}"), history_df.filter("ticker = 'NOVA3'")
    )
    assert_rows(
        spark.read.parquet(f"{root}/{names[2]}"),
        calendar.filter_sessions(history_df, [FRIDAY]),
    )


def test_landing_with_custom_prefix_and_name(spark, tmp_path):
    history_df = make_history_df(spark, golden.HISTORY[:2])
    root = str(tmp_path / "a+b")
    locations = land_snapshots(
        history_df, root, prefix="raw data/ação/", name="it's 100%"
    )
    landed_df = describe_landed(spark, root, locations, history_df.schema)
    assert_rows(landed_df, [("raw data/ação/it's 100%", THURSDAY, 2, 1, 100)])


@pytest.mark.parametrize("place", [{"prefix": "../up"}, {"name": ""}, {"name": "."}])
def test_landing_requires_path_below_root(spark, tmp_path, place):
    with pytest.raises(ValueError, match="below the root"):
        land_snapshots(make_history_df(spark, golden.HISTORY), str(tmp_path), **place)


@pytest.fixture
def rebuilt_versions(spark, odd_dir, tmp_path):
    versions = HoldingVersions(spark, str(tmp_path / "rebuilt"))
    versions.rebuild(read_history(spark, odd_dir))
    return versions.read()


def test_incremental_merge_matches_full_rebuild(
    spark, odd_dir, tmp_path, rebuilt_versions
):
    history_df = read_history(spark, odd_dir)
    versions = HoldingVersions(spark, str(tmp_path / "v"))
    days = calendar.list_sessions(history_df)[-4:]
    versions.rebuild(calendar.filter_before_session(history_df, days[0]))
    for day in [*days, days[-1], days[1]]:
        versions.merge(history_df, day)
    assert_rows(versions.read(), rebuilt_versions)


def test_interrupted_merge_resumes_on_retry(spark, odd_dir, tmp_path, rebuilt_versions):
    history_df = read_history(spark, odd_dir)
    versions = HoldingVersions(spark, str(tmp_path / "v"))
    latest_date = calendar.list_sessions(history_df)[-1]
    versions.rebuild(calendar.filter_before_session(history_df, latest_date))
    with stopped_in_the_swap():
        versions.merge(history_df, latest_date)
    versions.merge(history_df, latest_date)
    assert_rows(versions.read(), rebuilt_versions)
