"""Command-line interface with one subcommand per job. Locations may be any URI Spark can access."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators.quality import DEFAULT_RULES, REFINED_RULES
from indexledger.plans import cleanup, ingest, refine
from indexledger.plans.collection import deliver_collection
from indexledger.plans.daily_run import daily_run
from indexledger.plans.quality import QualityCheck
from indexledger.plans.questions import create_labelled_view
from indexledger.plans.repair import repair
from indexledger.plans.versions import HoldingVersions
from indexledger.registry import discover_queries
from indexledger.session import build_session
from indexledger.sources.checked_files import read_checked
from indexledger.sources.landing import land_snapshots
from indexledger.sources.loose_files import read_loose_files
from indexledger.sources.pages import read_html_files, read_pages
from indexledger.sources.paths import qualify_path
from indexledger.sources.published_table import (
    BY_DATE,
    BY_DATE_AND_COMPANY,
    PublishedTable,
    reopen_table,
)
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.sources.tables import read_uploads
from indexledger.sources.upload_store import UploadStore
from indexledger.streaming import monitors
from indexledger.streaming.collector_files import start_collector_refresh
from indexledger.streaming.ingest import (
    DEFAULT_INTERVAL,
    start_page_ingest,
    start_view_join,
)
from indexledger.streaming.last_known import LastKnownHoldings, start_last_known
from indexledger.streaming.refresh import start_refresh
from indexledger.streaming.reruns import start_rerun_upserts
from indexledger.streaming.runner import StreamSettings
from indexledger.streaming.upload_trigger import start_upload_trigger

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]

_LOCATION_HELP = {
    "pages": "stored pages",
    "ticker_cells": "cell texts of the ticker view",
    "sector_cells": "cell texts of the sector view",
    "history": "root of the snapshot history; see --layout",
    "uploads": "uploaded snapshot rows",
    "reruns": "re-collected snapshot rows",
    "events": "storage notifications",
    "loose_root": "root of loose files with the source's column labels",
    "store": "root of the typed snapshot store",
    "upload_store": "root of the store of uploaded files",
    "output": "root to write to",
    "quarantine": "where rejected rows are written",
    "state": "folder on shared storage where this stream keeps its progress",
}
_ARGUMENTS = {
    **{name: {"help": help_text} for name, help_text in _LOCATION_HELP.items()},
    "table": {"help": "catalog name of the refined table"},
    "query": {
        "help": "one of: %(choices)s",
        "choices": list(discover_queries()),
        "metavar": "query",
    },
    "statement": {"help": "a SQL query"},
    "data_dir": {"help": "folder that holds the input tables"},
    "--layout": {
        "help": "a typed store (the default), uploaded rows, or loose labelled files",
        "choices": ["store", "uploads", "loose"],
        "default": "store",
    },
    "--index-code": {"help": "the index of loose files that do not name theirs"},
    "--html-files": {
        "help": "the pages are files named <index_code>/<view_name>/<page_no>.html",
        "action": "store_true",
    },
    "--date": {
        "help": "the date of collection; default today",
        "type": date.fromisoformat,
    },
    "--as-of": {
        "help": "ignore everything dated after this day",
        "type": date.fromisoformat,
    },
    "--merge": {
        "help": "merge only this day instead of rebuilding",
        "type": date.fromisoformat,
    },
    "--strict": {
        "help": "fail before writing if a number is unreadable",
        "action": "store_true",
    },
    "--by-date-only": {
        "help": "do not partition a new table by company",
        "action": "store_true",
    },
    "--by-company": {
        "help": "partition a new table by company as well",
        "action": "store_true",
    },
    "--labelled": {
        "help": "the uploads have the source's column labels",
        "action": "store_true",
    },
    "--labelled-view": {
        "help": "also create a view of this name with Portuguese column names"
    },
    "--context": {
        "help": "name under which quality is reported; default the command's"
    },
    "--all-rules": {"help": "also check rows, keys and totals", "action": "store_true"},
    "--quality-results": {"help": "dataset to which rule outcomes are appended"},
    "--quality-observations": {"help": "table in which column counts are stored"},
    "--republish": {
        "help": "refined table to update",
        "nargs": 2,
        "metavar": ("TABLE", "ROOT"),
    },
    "--prefix": {"help": "folder below the root"},
    "--name": {"help": "name of the dataset; default dd-MM-yyyy.parquet"},
    "--once": {"help": "work off the waiting files, then end", "action": "store_true"},
    "--interval": {
        "help": "time between batches; default %(default)s",
        "default": "1 minute",
    },
    "--max-files": {"help": "most files per batch", "type": int},
    "--save": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}
_PAGES_ARGS = "pages --html-files --date --strict"
_HISTORY_ARGS = "history --layout --index-code"
_TABLE_ARGS = (
    "output table --context --all-rules --quality-results --quality-observations"
)
_STREAM_ARGS = "state --once --interval --max-files"

_parser = ArgumentParser(prog="indexledger", description=__doc__)
_subcommands = _parser.add_subparsers(dest="command", required=True, metavar="command")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits non-zero on failure."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("indexledger").setLevel(logging.INFO)
    spark = spark or build_session()
    _require_separate_locations(spark, args)
    streaming_query = args.run(spark, args)
    if streaming_query is not None:
        streaming_query.awaitTermination()


def _require_separate_locations(spark: SparkSession, args: Namespace) -> None:
    """Reject identical or nested locations, since overwriting an output could delete other data."""
    paths = {
        name: qualify_path(spark, getattr(args, name))
        for name in _LOCATION_HELP
        if name in args
    }
    for inner, outer in permutations(paths, 2):
        if f"{paths[inner]}/".startswith(f"{paths[outer].rstrip('/')}/"):
            _parser.error(f"{inner} must not lie at or below {outer}")


def _command(
    name: str, arguments: str, **defaults: str | None
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand that takes the named `_ARGUMENTS`."""

    def register(handler: Command) -> Command:
        parser = _subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            parser.add_argument(argument, **_ARGUMENTS[argument])
        parser.set_defaults(run=handler, **defaults)
        return handler

    return register


def _load_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.html_files:
        return read_html_files(spark, args.pages, args.date)
    return read_pages(spark, args.pages)


def _load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.layout == "loose":
        return read_loose_files(spark, args.history, args.index_code)
    if args.layout == "uploads":
        return read_uploads(spark, args.history)
    return _require_nonempty_store(spark, args.history).read()


def _require_nonempty_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the store, raising if empty so a backfill from a mistyped root cannot wipe the table."""
    store = SnapshotStore(spark, root)
    if not store.dates():
        raise FileNotFoundError(f"no snapshots are stored at {root}")
    return store


def _build_quality_check(args: Namespace) -> QualityCheck:
    return QualityCheck(
        args.context or args.command,
        REFINED_RULES if args.all_rules else DEFAULT_RULES,
        args.quality_results,
        args.quality_observations,
    )


def _build_published_table(spark: SparkSession, args: Namespace) -> PublishedTable:
    partition_by = BY_DATE_AND_COMPANY if args.by_company else BY_DATE
    return PublishedTable(spark, args.table, args.output, partition_by)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.state, None if args.once else args.interval, args.max_files
    )


@_command("ingest", f"{_PAGES_ARGS} store")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse stored pages into dated snapshots."""
    ingest.ingest_pages(
        _load_pages(spark, args), SnapshotStore(spark, args.store), args.strict
    )


@_command("ingest-cells", "ticker_cells sector_cells store --strict")
def _ingest_cells(spark: SparkSession, args: Namespace) -> None:
    """Parse tables of raw cell text into dated snapshots."""
    ticker_cells = read_checked(
        spark, schemas.TICKER_CELLS, args.ticker_cells, recursive=False
    )
    sector_cells = read_checked(
        spark, schemas.SECTOR_CELLS, args.sector_cells, recursive=False
    )
    ingest.ingest_cells(
        ticker_cells, sector_cells, SnapshotStore(spark, args.store), args.strict
    )


@_command("collect", f"{_PAGES_ARGS} output")
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Write each index's latest pages to output/dd-MM-yyyy.parquet with source column labels."""
    deliver_collection(_load_pages(spark, args), args.output, args.date, args.strict)


@_command(
    "refine", f"{_HISTORY_ARGS} {_TABLE_ARGS} --as-of --by-date-only --labelled-view"
)
def _refine(spark: SparkSession, args: Namespace) -> None:
    """Publish the company totals for the latest date, with their changes."""
    if args.layout == "store":
        history = _require_nonempty_store(spark, args.history).read_newest(
            2, args.as_of
        )
    else:
        history = _load_history(spark, args)
    partition_by = BY_DATE if args.by_date_only else BY_DATE_AND_COMPANY
    table = PublishedTable(spark, args.table, args.output, partition_by)
    refine.refine_latest(history, table, _build_quality_check(args), args.as_of)
    if args.labelled_view:
        create_labelled_view(spark, args.table, args.labelled_view)


@_command("backfill", f"{_HISTORY_ARGS} {_TABLE_ARGS} --by-company")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the refined table from the full history."""
    refine.backfill(
        _load_history(spark, args),
        _build_published_table(spark, args),
        _build_quality_check(args),
    )


@_command("daily-run", f"{_PAGES_ARGS} store {_TABLE_ARGS} --by-company")
def _daily_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending pages, then refine and publish their dates."""
    store = SnapshotStore(spark, args.store)
    daily_run(
        _load_pages(spark, args),
        store,
        _build_published_table(spark, args),
        _build_quality_check(args),
        args.strict,
    )


@_command("sql", "output table statement --labelled-view --save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query a refined table previously published at the output location."""
    reopen_table(spark, args.table, args.output)
    if args.labelled_view:
        create_labelled_view(spark, args.table, args.labelled_view)
    _save_or_show(spark.sql(args.statement), args)


@_command("land", f"{_HISTORY_ARGS} output --prefix --name")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Write each day's snapshot as a dataset at output/prefix/name."""
    land_snapshots(_load_history(spark, args), args.output, args.prefix, args.name)


@_command("migrate", "loose_root store quarantine --index-code")
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate loose snapshot files with source column labels to a typed store."""
    store = SnapshotStore(spark, args.store)
    cleanup.migrate(spark, args.loose_root, store, args.quarantine, args.index_code)


@_command("validate", "uploads output quarantine")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid uploaded rows to output and quarantine the rest with rejection reasons."""
    uploads = spark.read.parquet(args.uploads, recursiveFileLookup=True)
    cleanup.validate(uploads, args.output, args.quarantine)


@_command("dedupe", "uploads output")
def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate uploads, writing one row per index, date and ticker."""
    cleanup.deduplicate(read_uploads(spark, args.uploads), args.output)


@_command("repair", f"{_HISTORY_ARGS} output")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired history that restores holdings missing due to skipped pages."""
    repair(_load_history(spark, args), args.output)


@_command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's closed months and print the superseded daily directories."""
    store = _require_nonempty_store(spark, args.store)
    store.compact()
    for folder in store.superseded_folders():
        print(folder)


@_command("versions", f"{_HISTORY_ARGS} output --merge")
def _versions(spark: SparkSession, args: Namespace) -> None:
    """Build the versioned holdings table, or merge one day into it."""
    versions = HoldingVersions(spark, args.output)
    if args.merge:
        versions.merge(_load_history(spark, args), args.merge)
    else:
        versions.rebuild(_load_history(spark, args))


@_command("load-uploads", "uploads upload_store")
def _load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Run the initial load of an upload store."""
    UploadStore(spark, args.upload_store).load(read_uploads(spark, args.uploads))


@_command("apply-reruns", "reruns upload_store --republish")
def _apply_reruns(spark: SparkSession, args: Namespace) -> None:
    """Upsert re-collected files, optionally republishing the affected refined dates first."""
    store = UploadStore(spark, args.upload_store)
    reruns = read_uploads(spark, args.reruns)
    if args.republish:
        store.finish_merge()
        refine.republish(store.read(), reruns, PublishedTable(spark, *args.republish))
    store.apply_reruns(reruns)


@_command(
    "stream-ingest", f"pages store {_STREAM_ARGS} --strict", interval=DEFAULT_INTERVAL
)
def _stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest pages as they are stored."""
    store = SnapshotStore(spark, args.store)
    return start_page_ingest(
        spark, args.pages, store, _build_stream_settings(args), args.strict
    )


@_command("stream-join", f"ticker_cells sector_cells output {_STREAM_ARGS}")
def _stream_join(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join the ticker and sector view cells as they arrive."""
    cell_paths = args.ticker_cells, args.sector_cells
    return start_view_join(
        spark, *cell_paths, args.output, _build_stream_settings(args)
    )


@_command(
    "stream-refresh", f"uploads {_TABLE_ARGS} {_STREAM_ARGS} --by-company --labelled"
)
def _stream_refresh(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Refresh the refined table as files land, including late arrivals."""
    publish_args = (
        _build_published_table(spark, args),
        _build_stream_settings(args),
        _build_quality_check(args),
    )
    return start_refresh(spark, args.uploads, *publish_args, args.labelled)


@_command(
    "stream-collector",
    f"loose_root {_TABLE_ARGS} state --once --interval --by-company",
    max_files=None,
)
def _stream_collector(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the refined table in sync with a collector's labelled files, including overwrites."""
    publish_args = (
        _build_published_table(spark, args),
        _build_stream_settings(args),
        _build_quality_check(args),
    )
    return start_collector_refresh(spark, args.loose_root, *publish_args)


@_command(
    "stream-trigger",
    f"events uploads {_TABLE_ARGS} {_STREAM_ARGS} --by-company --labelled",
)
def _stream_trigger(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Refine the latest stored date on every upload notification."""
    publish_args = (
        _build_published_table(spark, args),
        _build_stream_settings(args),
        _build_quality_check(args),
    )
    return start_upload_trigger(
        spark, args.events, args.uploads, *publish_args, args.labelled
    )


@_command("stream-reruns", f"reruns upload_store {_STREAM_ARGS}")
def _stream_reruns(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert re-collected files as they arrive."""
    store = UploadStore(spark, args.upload_store)
    return start_rerun_upserts(spark, args.reruns, store, _build_stream_settings(args))


@_command("stream-last-known", f"uploads output {_STREAM_ARGS}")
def _stream_last_known(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the lookup table of last known holdings up to date."""
    lookup = LastKnownHoldings(spark, args.output)
    return start_last_known(spark, args.uploads, lookup, _build_stream_settings(args))


@_command("stream-upload-counts", f"events output {_STREAM_ARGS}")
def _stream_upload_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count storage notifications per hour."""
    return monitors.start_upload_counts(
        spark, args.events, args.output, _build_stream_settings(args)
    )


@_command("stream-capture-runs", f"pages output {_STREAM_ARGS}")
def _stream_capture_runs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the collection runs of each index."""
    return monitors.start_capture_runs(
        spark, args.pages, args.output, _build_stream_settings(args)
    )


@_command("query", "query data_dir --save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, report, model or trial job on the tables in a data directory."""
    _save_or_show(discover_queries()[args.query](spark, args.data_dir), args)
