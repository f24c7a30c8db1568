import pytest

from indexledger import schemas
from indexledger.cli import main
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import table_location
from tests import golden
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    make_history_df,
    uploaded,
    write_loose_file,
)


@pytest.fixture
def run(spark, tmp_path, odd_dir, table_name):
    """Run a CLI command, expanding `@name` to an input table path and `~name` to a temp path."""

    def resolve_arg(arg):
        if arg.startswith("@"):
            return table_location(odd_dir, arg[1:])
        return str(tmp_path / arg[1:]) if arg.startswith("~") else arg

    return lambda line: main(
        [resolve_arg(arg) for arg in line.replace("TABLE", table_name).split()], spark
    )


def test_ingest_then_refine(spark, run, tmp_path, table_name):
    pages_df = make_df(
        spark, golden.pages(day=golden.FRIDAY) + golden.pages(), schemas.PAGES
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    run("ingest ~pages ~raw --strict")
    run(
        "refine ~raw ~refined TABLE --all-rules --context nightly --quality-results ~quality"
    )
    assert SnapshotStore(spark, str(tmp_path / "raw")).dates() == [
        golden.FRIDAY,
        golden.MONDAY,
    ]
    assert_rows(
        spark.table(table_name).select(schemas.REFINED.names),
        [(golden.MONDAY, "ALFA S/A", "Energia", 4395245879, 4395245879, 0)],
    )
    quality_df = spark.read.parquet(str(tmp_path / "quality")).select(
        "context_name", "passed"
    )
    assert_rows(quality_df, [("nightly", True)] * 4)


def test_apply_reruns_updates_store_and_table(spark, run, tmp_path, table_name):
    make_history_df(spark, golden.HISTORY).write.parquet(str(tmp_path / "uploads"))
    make_history_df(spark, [uploaded("03-02-2025", quantity=7)]).write.parquet(
        str(tmp_path / "reruns")
    )
    run("load-uploads ~uploads ~store")
    run("backfill ~store ~refined TABLE --layout uploads")
    run("apply-reruns ~reruns ~store --republish TABLE ~refined")
    monday_df = spark.table(table_name).filter(f"session_date = '{golden.MONDAY}'")
    assert_rows(monday_df.select("company", "total_quantity"), [("ALFA", 7)])


def test_sql_queries_published_data_without_catalog_entry(
    spark, run, tmp_path, table_name, capsys
):
    make_history_df(spark, golden.HISTORY).write.parquet(str(tmp_path / "uploads"))
    run("backfill ~uploads ~refined TABLE --layout uploads --by-company")
    assert all("/company=" in file for file in list_data_files(tmp_path / "refined"))
    spark.sql(f"DROP TABLE {table_name}")
    view = f"{table_name}_labelled"
    statement = f"SELECT sum(diff_quantidade) FROM {view} WHERE empresa = 'BETA'"
    main(
        [
            "sql",
            str(tmp_path / "refined"),
            table_name,
            statement,
            "--labelled-view",
            view,
        ],
        spark,
    )
    assert "-1000" in capsys.readouterr().out


def test_layout_mismatch_does_not_truncate_table(spark, run, tmp_path, table_name):
    write_loose_file(tmp_path / "loose" / "day.parquet", golden.HISTORY)
    run("backfill ~loose ~refined TABLE --layout loose --index-code IDX")
    with pytest.raises(schemas.SchemaError, match="'date_text' is missing"):
        run("backfill ~loose ~refined TABLE --layout uploads")
    assert spark.table(table_name).count() == 15


def test_missing_history_path_raises(run):
    with pytest.raises(FileNotFoundError):
        run("backfill ~mistyped ~refined TABLE")


@pytest.mark.parametrize(
    "line", ["backfill ~raw ~raw TABLE", "migrate ~all/loose ~all ~bad"]
)
def test_rejects_output_path_containing_input(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "must not lie at or below" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "ingest-cells @ticker_cells @sector_cells ~out",
        "daily-run @index_pages ~raw ~out TABLE",
        "land @rerun_rows ~out --layout uploads --prefix raw_data",
        "validate @rerun_rows ~out ~quarantine",
        "dedupe @rerun_rows ~out",
        "versions @rerun_rows ~out --layout uploads --merge 2024-01-29",
        "stream-ingest @index_pages ~out ~state --once",
        "stream-join @ticker_cells @sector_cells ~out ~state --once",
        "stream-refresh @rerun_rows ~out TABLE ~state --once",
        "stream-trigger @upload_events @rerun_rows ~out TABLE ~state --once",
        "stream-reruns @rerun_rows ~out ~state --once",
        "stream-last-known @rerun_rows ~out ~state --once",
        "stream-upload-counts @upload_events ~out ~state --once",
        "stream-capture-runs @index_pages ~out ~state --once",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(run, tmp_path, line):
    run(line)
    assert list_data_files(tmp_path / "out")


def test_query_command_prints_result(spark, odd_dir, capsys):
    main(["query", "session_calendar", odd_dir], spark)
    assert "gap_days" in capsys.readouterr().out


def test_stream_ingest_defaults_to_daily_trigger(capsys):
    with pytest.raises(SystemExit):
        main(["stream-ingest", "--help"])
    assert "default 24 hours" in " ".join(capsys.readouterr().out.split())
