import logging
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from indexledger import schemas
from indexledger.operators import calendar, change
from indexledger.operators.quality import REFINED_RULES, QualityRule
from indexledger.plans import queries, refine
from indexledger.plans.daily_run import daily_run
from indexledger.plans.quality import QualityCheck, observations_table
from indexledger.plans.questions import query_sector_activity
from indexledger.session import session_setting
from indexledger.sources.published_table import (
    BY_DATE,
    BY_DATE_AND_COMPANY,
    PublishedTable,
)
from indexledger.sources.snapshot_store import SnapshotStore
from tests import brute_force, golden
from tests.golden import FRIDAY, MONDAY, THURSDAY
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    make_history_df,
    count_spark_jobs,
    read_parquet,
    uploaded,
)


@pytest.fixture
def history(spark):
    return make_history_df(spark, golden.HISTORY)


@pytest.fixture(params=[BY_DATE, BY_DATE_AND_COMPANY], ids=["by date", "by company"])
def any_table(spark, table_name, tmp_path, request):
    """Yield a table per layout, with special characters in its path and dynamic overwrite on."""
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        yield PublishedTable(
            spark, table_name, str(tmp_path / "the table's 100%"), request.param
        )


def read_published(table):
    return table.read().select(schemas.REFINED.names)


def reopen_in_new_catalog(table):
    table.spark.sql(f"DROP TABLE {table.name}")
    return PublishedTable(table.spark, table.name, table.location)


def list_partition_files(table, day):
    return list_data_files(f"{table.location}/session_date={day}")


def test_refine_writes_snappy_partitioned_by_date_and_company(
    spark, history, table_name, tmp_path
):
    table = PublishedTable(spark, table_name, str(tmp_path), BY_DATE_AND_COMPANY)
    assert refine.refine_latest(history, table) == [MONDAY]
    assert_rows(read_published(table), golden.REFINED_MONDAY)
    files = list_partition_files(table, MONDAY)
    assert len(files) == spark.sql(f"SHOW PARTITIONS {table_name}").count() == 7
    assert all(
        file.startswith("company=") and file.endswith(".snappy.parquet")
        for file in files
    )


def test_rerun_overwrites_entire_date_partition_and_preserves_others(
    history, any_table
):
    refine.refine_latest(history, any_table, as_of=FRIDAY)
    friday_files = list_partition_files(any_table, FRIDAY)
    refine.refine_latest(history, any_table)
    corrected_df = history.filter("company <> 'NOVA'")
    refine.refine_latest(corrected_df, any_table)
    expected_df = calendar.filter_sessions(
        change.change_history(corrected_df), [FRIDAY, MONDAY]
    )
    assert_rows(read_published(any_table), expected_df)
    assert list_partition_files(any_table, FRIDAY) == friday_files
    assert not any("NOVA" in file for file in list_partition_files(any_table, MONDAY))


def test_edge_case_company_names_round_trip_as_partition_values(
    spark, table_name, tmp_path
):
    names = [
        "007",
        "7",
        "A/B",
        "100%",
        "%41",
        "D'Á",
        "É",
        "É",
        "a ",
        "A",
        "a",
        "..",
        "{x}",
    ]
    names += [
        "Ç" * 124,
        "Ç" * 124 + "'\\",
        "/" * 83,
        "x" * 247,
        "x" * 248,
        "null",
        None,
    ]
    names += ["${env:HOME}", "a=b", "~sha256-0"]
    table = PublishedTable(spark, table_name, str(tmp_path), BY_DATE_AND_COMPANY)
    for batch_names in (names, names, names[:3]):
        rows = [uploaded("03-02-2025", company=name) for name in batch_names]
        refine.refine_latest(make_history_df(spark, rows), table)
        assert_rows(table.read().select("company"), [(name,) for name in batch_names])
        assert len(list_data_files(tmp_path)) == len(batch_names)


def test_backfill_overwrites_entire_table(history, any_table):
    refine.backfill(history, any_table)
    without_friday_df = history.filter("date_text <> '31-01-2025'")
    refine.backfill(without_friday_df, any_table)
    assert_rows(read_published(any_table), change.change_history(without_friday_df))
    assert any_table.dates() == [THURSDAY, MONDAY]
    assert list_partition_files(any_table, FRIDAY) == set()


def test_backfill_in_new_catalog_drops_stale_partitions(history, any_table):
    refine.backfill(history, any_table)
    without_friday_df = history.filter("date_text <> '31-01-2025'")
    refine.backfill(without_friday_df, reopen_in_new_catalog(any_table))
    assert_rows(
        read_published(reopen_in_new_catalog(any_table)),
        change.change_history(without_friday_df),
    )
    assert reopen_in_new_catalog(any_table).dates() == [THURSDAY, MONDAY]


def test_long_names_are_preserved_across_new_catalog_and_schema_evolution(
    spark, table_name, tmp_path
):
    names = ["Ç" * 124, "Ç" * 125, "short"]
    days = ["30-01-2025", "31-01-2025"]
    history = make_history_df(
        spark, [uploaded(day, company=name) for day in days for name in names]
    )
    table = PublishedTable(
        spark, table_name, str(tmp_path / "a b"), BY_DATE_AND_COMPANY
    )
    legacy_df = refine.to_legacy_schema(change.latest_change(history, THURSDAY))
    table.replace_dates(legacy_df, [THURSDAY])
    refine.refine_latest(history, reopen_in_new_catalog(table))
    assert_rows(read_published(table), change.change_history(history))
    assert_rows(
        read_published(reopen_in_new_catalog(table)), change.change_history(history)
    )


def test_backfill_by_company_job_count_is_independent_of_date_count(
    spark, table_name, tmp_path
):
    def count_backfill_jobs(date_count):
        days = [f"{day + 1:02}-01-2025" for day in range(date_count)]
        history = make_history_df(
            spark, [uploaded(day, company=c) for day in days for c in "AB"]
        )
        folder = tmp_path / str(date_count)
        table = PublishedTable(
            spark, f"{table_name}_{date_count}", str(folder), BY_DATE_AND_COMPANY
        )
        initial_jobs = count_spark_jobs(spark, lambda: refine.backfill(history, table))
        rerun_jobs = count_spark_jobs(
            spark, lambda: refine.backfill(history.filter("company = 'A'"), table)
        )
        assert_rows(table.read().select("company"), [("A",)] * date_count)
        assert len(list_data_files(folder)) == date_count
        return initial_jobs, rerun_jobs

    assert count_backfill_jobs(3) == count_backfill_jobs(30)


def test_failed_schema_evolution_restores_catalog_entry(history, table, monkeypatch):
    table.replace_dates(
        refine.to_legacy_schema(change.latest_change(history)), [MONDAY]
    )
    original_register = table._register

    def fail_on_evolved_schema(types):
        if "previous_quantity" in types:
            raise InterruptedError
        original_register(types)

    monkeypatch.setattr(table, "_register", fail_on_evolved_schema)
    with pytest.raises(InterruptedError):
        refine.refine_latest(history, table)
    assert table.spark.table(table.name).count() == len(golden.REFINED_MONDAY)


def test_refresh_drops_date_with_no_remaining_rows(history, any_table):
    refine.backfill(history, any_table)
    without_friday_df = history.filter("date_text <> '31-01-2025'")
    refine.refresh_dates(without_friday_df, [THURSDAY, MONDAY], [FRIDAY], any_table)
    assert_rows(read_published(any_table), change.change_history(without_friday_df))


def test_failed_backfill_leaves_table_unchanged(history, any_table):
    refine.backfill(history, any_table)
    overflow_df = history.withColumn("quantity", lit(2**63 - 1))
    with pytest.raises(PySparkException, match="overflow"):
        refine.backfill(overflow_df, any_table)
    assert_rows(read_published(any_table), change.change_history(history))


def test_republish_rewrites_only_changed_dates_and_their_successors(
    spark, history, table
):
    refine.backfill(history, table)
    monday_files = list_partition_files(table, MONDAY)
    updated_row = uploaded(
        "30-01-2025", company="ALFA S/A", quantity=7, landed_at=datetime(2025, 4, 1)
    )
    stale_row = uploaded("03-02-2025", landed_at=datetime(2025, 1, 1))
    corrected_rows = [
        updated_row,
        *(row for row in golden.HISTORY if row["date_text"] != "30-01-2025"),
    ]
    for _ in range(2):
        dates = refine.republish(
            history, make_history_df(spark, [updated_row, stale_row]), table
        )
        assert dates == [THURSDAY, FRIDAY]
        assert_rows(
            read_published(table),
            change.change_history(make_history_df(spark, corrected_rows)),
        )
    assert list_partition_files(table, MONDAY) == monday_files


def test_schema_evolution_adds_columns_and_widens_types(history, any_table):
    legacy_df = refine.to_legacy_schema(change.latest_change(history, THURSDAY))
    any_table.replace_dates(legacy_df, [THURSDAY])
    assert len(any_table.read().columns) == 5
    assert dict(any_table.read().dtypes)["quantity_change"] == "int"
    thursday_files = list_partition_files(any_table, THURSDAY)

    refine.refine_latest(history, any_table, as_of=FRIDAY)
    assert dict(any_table.read().dtypes)["quantity_change"] == "bigint"
    any_table.replace_dates(
        change.latest_change(history).withColumn("note", lit("x")), [MONDAY]
    )
    assert_rows(read_published(any_table), change.change_history(history))
    assert any_table.read().filter("note IS NOT NULL").count() == len(
        golden.REFINED_MONDAY
    )
    assert list_partition_files(any_table, THURSDAY) == thursday_files


def test_incompatible_tables_are_rejected(spark, history, table, tmp_path):
    refine.backfill(history, table)
    with pytest.raises(schemas.SchemaError, match="sector"):
        table.replace_dates(
            read_published(table).withColumn("sector", lit(1)), [MONDAY]
        )
    with pytest.raises(schemas.SchemaError, match="is stored at"):
        PublishedTable(spark, table.name, str(tmp_path / "elsewhere"))
    spark.sql(f"CREATE TABLE {table.name}_managed (x INT) USING parquet")
    with pytest.raises(schemas.SchemaError, match="not an external table"):
        PublishedTable(spark, f"{table.name}_managed", str(tmp_path))


def test_location_with_unrelated_data_is_not_overwritten(spark, history, table):
    store = SnapshotStore(spark, table.location)
    store.replace_all(calendar.with_valid_session_date(history))
    original_files = list_data_files(table.location)
    with pytest.raises(schemas.SchemaError, match="holds other data"):
        refine.backfill(store.read(), table)
    assert list_data_files(table.location) == original_files


def test_existing_table_keeps_its_partitioning(spark, history, any_table):
    refine.refine_latest(history, any_table, as_of=FRIDAY)
    reopened = PublishedTable(spark, any_table.name, any_table.location)
    assert reopened.partition_by == any_table.partition_by


def test_new_catalog_recovers_existing_partitions(spark, history, any_table):
    refine.backfill(history.filter("date_text <> '03-02-2025'"), any_table)
    spark.sql(f"DROP TABLE {any_table.name}")
    reopened = PublishedTable(spark, any_table.name, any_table.location)
    refine.refine_latest(history, reopened)
    assert_rows(read_published(reopened), change.change_history(history))


def test_query_prunes_partitions_outside_date_range(spark, history, table, tmp_path):
    refine.backfill(history, table)
    for file in list_partition_files(table, THURSDAY):
        # Corrupt this partition so the query fails unless it is pruned.
        (tmp_path / "refined" / f"session_date={THURSDAY}" / file).write_text(
            "not Parquet"
        )
    result_df = query_sector_activity(spark, table.name, FRIDAY, MONDAY).filter(
        "sector = 'Energia'"
    )
    assert_rows(result_df, [("Energia", 3, 2, 2, 0, 90)])


def test_failed_quality_rules_are_reported_without_blocking_publish(
    spark, history, table, tmp_path, caplog
):
    results_path = str(tmp_path / "results")
    refine.refine_latest(
        history, table, QualityCheck("nightly", REFINED_RULES, results_path)
    )
    assert_rows(read_published(table), golden.REFINED_MONDAY)
    assert_rows(
        spark.read.parquet(results_path).drop("checked_at"),
        [
            ("nightly", "column_count", 6, True),
            ("nightly", "row_count", 7, True),
            ("nightly", "null_keys", 1, False),
            ("nightly", "bad_totals", 1, False),
        ],
    )
    assert "nightly: rule null_keys failed" in caplog.text


@pytest.mark.parametrize(
    "broken", ["rules", "results_location", "observations_location"]
)
def test_quality_report_error_is_logged_without_blocking_publish(
    history, table, tmp_path, caplog, broken
):
    (tmp_path / "file").touch()
    invalid_rule = QualityRule(
        "typo", lambda df: F.max("no_such_column"), lambda value: value > 0
    )
    invalid_setting = (
        [invalid_rule] if broken == "rules" else str(tmp_path / "file" / "below")
    )
    with caplog.at_level(logging.ERROR):
        refine.refine_latest(history, table, QualityCheck(**{broken: invalid_setting}))
    assert "could not report" in caplog.text
    assert_rows(read_published(table), golden.REFINED_MONDAY)


def test_observations_for_other_contexts_and_dates_are_preserved(
    spark, history, table, tmp_path
):
    location = str(tmp_path / "observed")
    for context in ("a/1", "007"):
        refine.backfill(
            history, table, QualityCheck(context, observations_location=location)
        )
    filtered_df = history.filter("company <> 'NOVA'")
    refine.refine_latest(
        filtered_df, table, QualityCheck("007", observations_location=location)
    )
    observations_df = (
        observations_table(spark, location).read().filter("column_name = 'company'")
    )
    assert_rows(
        observations_df.select("context_name", "session_date", "row_count"),
        [
            *[("a/1", THURSDAY, 2), ("a/1", FRIDAY, 6), ("a/1", MONDAY, 7)],
            *[("007", THURSDAY, 2), ("007", FRIDAY, 6), ("007", MONDAY, 6)],
        ],
    )


def test_daily_run_resumes_when_interrupted_after_ingest(
    spark, history, table, tmp_path, monkeypatch
):
    store = SnapshotStore(spark, str(tmp_path / "raw"))
    store.replace_all(calendar.with_valid_session_date(history))
    tuesday = date(2025, 2, 4)
    pages_df = make_df(spark, golden.pages(day=tuesday), schemas.PAGES)

    def fail_publish(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace_dates", fail_publish)
        daily_run(pages_df, store, table)
    assert store.dates()[-1] == tuesday
    expected = [(tuesday, "ALFA S/A", "Energia", 4395245879, 180, 4395245699)]
    for _ in range(2):
        daily_run(pages_df, store, table)
        assert_rows(read_published(table), expected)


def test_daily_run_matches_brute_force(spark, data_dir):
    new_rows = brute_force.snapshots(read_parquet(data_dir, "index_pages"))
    replaced_keys = {row[:2] for row in new_rows}
    dates = {row[1] for row in new_rows}
    rows = [(row[1], row[3], row[7], row[5]) for row in new_rows]
    for row in read_parquet(data_dir, "snapshot_rows"):
        day = brute_force.day(row["date_text"])
        if day and (row["index_code"], day) not in replaced_keys:
            rows.append((day, row["company"], row["sector"], row["quantity"]))
    expected = [row for row in brute_force.refined(rows) if row[0] in dates]
    assert_rows(queries.daily_run_end_to_end(spark, data_dir), expected)


def test_writes_one_file_per_company_partition(spark, history, table_name, tmp_path):
    table = PublishedTable(spark, table_name, str(tmp_path), BY_DATE_AND_COMPANY)
    refine.refine_latest(history, table)
    partition_dirs = list(tmp_path.glob("session_date=*/company=*"))
    assert [len(list(path.iterdir())) for path in partition_dirs] == [1] * 7
    assert_rows(table.read_whole(schemas.REFINED.names), change.latest_change(history))
