"""Entry points that run the batch jobs on the tables in a data directory.

Each function takes a Spark session and the directory. Jobs that write output use shared scratch
space and return the data read back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit

from indexledger import schemas
from indexledger.operators import calendar, change, views
from indexledger.operators.aggregate import aggregate
from indexledger.operators.quality import REFINED_RULES, evaluate_rules
from indexledger.plans import cleanup, ingest, refine
from indexledger.plans.collection import deliver_collection
from indexledger.plans.daily_run import daily_run
from indexledger.plans.quality import QualityCheck, observations_table
from indexledger.plans.questions import (
    create_labelled_view,
    query_published_companies,
    query_sector_activity,
)
from indexledger.plans.repair import repair
from indexledger.plans.scratch import create_scratch_store, create_scratch_table
from indexledger.plans.versions import HoldingVersions
from indexledger.session import new_scratch_path
from indexledger.sources import landing, pages
from indexledger.sources.loose_files import read_loose_files
from indexledger.sources.paths import ScratchFolder
from indexledger.sources.published_table import BY_DATE_AND_COMPANY, reopen_table
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import read_history, read_table, table_location
from indexledger.sources.upload_store import UploadStore


def extract_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every cell of each stored page's first table, with its column label."""
    return pages.page_cells(read_table(spark, data_dir, "index_pages"))


def ticker_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ticker view pages into typed, dated constituent rows."""
    index_pages = read_table(spark, data_dir, "index_pages")
    return views.ticker_rows(pages.page_body_rows(index_pages, ["ticker"]))


def sector_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored sector view pages into typed, dated sector rows."""
    index_pages = read_table(spark, data_dir, "index_pages")
    return views.sector_rows(pages.page_body_rows(index_pages, ["sector"]))


def ingest_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored pages and return the resulting snapshots."""
    store = create_scratch_store(spark)
    ingest.ingest_pages(read_table(spark, data_dir, "index_pages"), store)
    return store.read()


def snapshots_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dates available only as raw cell text and return the resulting snapshots."""
    store = create_scratch_store(spark)
    ticker_cells = read_table(spark, data_dir, "ticker_cells")
    ingest.ingest_cells(
        ticker_cells, read_table(spark, data_dir, "sector_cells"), store
    )
    return store.read()


def land_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date to `raw_data/<year>/<dd-MM-yyyy>.parquet` and summarize the landed files."""
    root = new_scratch_path(spark, "landing")
    prefix = date_format("session_date", "'raw_data/'yyyy")
    locations = landing.land_snapshots(read_history(spark, data_dir), root, prefix)
    return landing.describe_landed(spark, root, locations, schemas.UPLOADED_ROWS)


def stamp_collection_run(
    spark: SparkSession, data_dir: str, collection_date: date = date(2024, 4, 13)
) -> DataFrame:
    """Write each index's latest pages, dated `collection_date`, and return the stored rows."""
    root = new_scratch_path(spark, "collected")
    name = deliver_collection(
        read_table(spark, data_dir, "index_pages"), root, collection_date
    )
    return read_loose_files(spark, f"{root}/{name}").select(
        lit(name).alias("location"), "*"
    )


def compact_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by date, compact closed months, and summarize the remaining datasets."""
    scratch = ScratchFolder(spark, "snapshots")
    store = SnapshotStore(spark, scratch.location)
    store.replace_all(calendar.with_valid_session_date(read_history(spark, data_dir)))
    store.compact()
    for folder in store.superseded_folders():
        scratch.remove(folder)
    return store.describe_datasets()


def repair_skipped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the holdings, imputing and marking those missing due to skipped pages."""
    return repair(read_history(spark, data_dir), new_scratch_path(spark, "repaired"))


def replace_rerun_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw store, upsert the reruns into it, and return its rows."""
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    store.load(read_history(spark, data_dir))
    store.apply_reruns(read_table(spark, data_dir, "rerun_rows"))
    return store.read()


def refine_latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish company totals and changes for the latest date, partitioned by date and company."""
    table = create_scratch_table(spark, BY_DATE_AND_COMPANY)
    check = QualityCheck(
        "refine_latest", results_location=new_scratch_path(spark, "quality")
    )
    refine.refine_latest(read_history(spark, data_dir), table, check)
    return table.read_whole(schemas.REFINED.names)


def refine_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 3)
) -> DataFrame:
    """Return the refined rows for the latest session on or before `as_of`."""
    return change.latest_change(read_history(spark, data_dir), as_of)


def refine_each_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each index separately by comparing its own two latest dates."""
    return change.latest_change_per_index(read_history(spark, data_dir))


def backfill_refined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refined table for all dates and return its rows."""
    table = create_scratch_table(spark)
    refine.backfill(read_history(spark, data_dir), table)
    return table.read_whole(schemas.REFINED.names)


def republish_after_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table, overwrite the dates affected by reruns, and return its rows."""
    history = read_history(spark, data_dir)
    table = create_scratch_table(spark)
    refine.backfill(history, table)
    refine.republish(history, read_table(spark, data_dir, "rerun_rows"), table)
    return table.read_whole(schemas.REFINED.names)


def evolve_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earliest date with the legacy schema, then the next with the full schema."""
    history = read_history(spark, data_dir)
    table = create_scratch_table(spark)
    sessions = calendar.list_sessions(history)
    first, second = sessions[:1], sessions[1:2]
    table.replace_dates(
        refine.to_legacy_schema(change.change_between(history, first)), first
    )
    table.replace_dates(change.change_on_dates(history, second, sessions), second)
    return table.read_whole(schemas.REFINED.names)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run the daily pipeline, and return refined rows for the ingested dates."""
    store = create_scratch_store(spark)
    table = create_scratch_table(spark)
    store.replace_all(calendar.with_valid_session_date(read_history(spark, data_dir)))
    report = daily_run(read_table(spark, data_dir, "index_pages"), store, table)
    return calendar.filter_sessions(
        table.read_whole(schemas.REFINED.names), report.dates
    )


def query_refined_table(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Backfill the table, then query sector activity over a date range with SQL."""
    table = create_scratch_table(spark)
    refine.backfill(read_history(spark, data_dir), table)
    return query_sector_activity(spark, table.name, first, last)


def reopen_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table, re-register it from its location, and summarize its companies."""
    table = create_scratch_table(spark)
    refine.backfill(read_history(spark, data_dir), table)
    table.detach()
    return query_published_companies(
        spark, reopen_table(spark, table.name, table.location).name
    )


def labelled_refined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest date and read it through the view with Portuguese column names."""
    table = create_scratch_table(spark)
    refine.refine_latest(read_history(spark, data_dir), table)
    create_labelled_view(spark, table.name, f"{table.name}_labelled")
    return spark.table(f"{table.name}_labelled")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data quality rules against each date's refined rows."""
    refined = change.change_history(read_history(spark, data_dir))
    return evaluate_rules(refined, REFINED_RULES, by=["session_date"])


def quality_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with column profiling, and return the stored row, null and distinct counts."""
    location = new_scratch_path(spark, "observations")
    check = QualityCheck("refined_history", observations_location=location)
    refine.backfill(read_history(spark, data_dir), create_scratch_table(spark), check)
    return observations_table(spark, location).read()


def validate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into accepted and quarantined rows, and return the quarantined rows."""
    # Infer the schema from the files, because the schema itself is being validated.
    uploads = spark.read.parquet(table_location(data_dir, "snapshot_rows"))
    root = new_scratch_path(spark, "validated")
    return cleanup.validate(uploads, f"{root}/accepted", f"{root}/quarantine").select(
        "object_key",
        "index_code",
        "date_text",
        "ticker",
        "company",
        "sector",
        "quantity",
        "weight_pct",
        "reason",
    )


def dedupe_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history deduplicated by index, date and ticker."""
    return cleanup.deduplicate(
        read_history(spark, data_dir), new_scratch_path(spark, "deduplicated")
    )


def holding_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table without the latest date, merge that date, and return the table."""
    history = read_history(spark, data_dir)
    versions = HoldingVersions(spark, new_scratch_path(spark, "versions"))
    for latest_date in calendar.latest_sessions(history, 1):
        versions.rebuild(calendar.filter_before_session(history, latest_date))
        versions.merge(history, latest_date)
    return versions.read()


def aggregate_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity statistics grouped by the raw `date_text` and `sector` values."""
    statistics = ["count", "sum", "min", "max", "avg", "median", "stddev"]
    return aggregate(
        read_history(spark, data_dir),
        ["date_text", "sector"],
        [
            *(("quantity", name) for name in statistics),
            ("ticker", "count_distinct", "distinct_tickers"),
        ],
    )


def aggregate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single row of summary statistics over the full history."""
    return aggregate(
        read_history(spark, data_dir),
        [],
        [
            ("*", "count", "row_count"),
            ("quantity", "count"),
            ("quantity", "exact_sum", "sum_quantity"),
            ("quantity", "min"),
            ("quantity", "max"),
            ("quantity", "avg"),
            ("index_code", "count_distinct", "distinct_indexes"),
            ("ticker", "count_distinct", "distinct_tickers"),
            ("company", "count_distinct", "distinct_companies"),
        ],
    )
