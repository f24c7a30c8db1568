"""Keep the refined table in sync with collector files, which may be overwritten in place.

Spark's file source tracks files by path and never reprocesses them. This stream instead uses a rate
source to poll: each batch compares file sizes and modification times with the published versions.
"""

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators.calendar import list_sessions, filter_sessions, session_dates
from indexledger.plans.quality import DEFAULT_CHECK, QualityCheck
from indexledger.plans.refine import get_refresh_input_dates, refresh_dates
from indexledger.session import persisted, create_small_df
from indexledger.sources import paths
from indexledger.sources.checked_files import read_checked
from indexledger.sources.file_versions import (
    FILE_VERSION_SCHEMA,
    file_patterns,
    list_versions,
)
from indexledger.sources.loose_files import FILE_LABELS, labelled_schema
from indexledger.sources.partitioned import batched_listing
from indexledger.sources.published_table import PublishedTable
from indexledger.streaming.runner import StreamSettings

_ENTRIES_SCHEMA = schemas.build_schema(*FILE_VERSION_SCHEMA, session_date=schemas.DATE)
_FILE_ROWS_SCHEMA = schemas.build_schema(
    *(schemas.UPLOADED_ROWS[name] for name in FILE_LABELS), file=schemas.TEXT
)


class PublishedFileManifest:
    """Tracks the published version of each file and the dates it contains.

    Writes alternate between two folders, and each is committed with a numbered marker file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def read(self) -> DataFrame:
        """Return one row per file and date. A file with no valid date has one null-date row."""
        if not (commit_id := self._committed()):
            return create_small_df(self._spark, [], _ENTRIES_SCHEMA)
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
            self._entries(commit_id)
        )

    def begin(self, dates: Iterable[date]) -> set[date]:
        """Record `dates` in the write-ahead log and return them plus any `unfinished` dates."""
        pending_dates = self.unfinished()
        if new_dates := set(dates) - pending_dates:
            path = f"{self._notes()}/{len(pending_dates)}"
            paths.write_text(
                self._spark, f"{path}.draft", json.dumps(sorted(map(str, new_dates)))
            )
            paths.rename(self._spark, f"{path}.draft", f"{path}.json")
        return pending_dates | new_dates

    def unfinished(self) -> set[date]:
        """Return dates an interrupted batch may have published, possibly from now-deleted files."""
        folder = self._notes()
        log_files = [
            name
            for name in paths.list_child_names(self._spark, folder)
            if name.endswith(".json")
        ]
        texts = (paths.read_text(self._spark, f"{folder}/{name}") for name in log_files)
        return {date.fromisoformat(day) for text in texts for day in json.loads(text)}

    def commit(self, entries: DataFrame) -> None:
        """Commit `entries` as the complete set of published file versions."""
        commit_id = self._committed() + 1
        entries.hint("rebalance").write.parquet(
            self._entries(commit_id), mode="overwrite"
        )
        paths.write_text(self._spark, f"{self._root}/commits/{commit_id}", "")

    def _committed(self) -> int:
        return max(
            map(int, paths.list_child_names(self._spark, f"{self._root}/commits")),
            default=0,
        )

    def _entries(self, commit_id: int) -> str:
        return f"{self._root}/entries-{commit_id % 2}"

    def _notes(self) -> str:
        return f"{self._root}/begun/{self._committed() + 1}"


def start_collector_refresh(
    spark: SparkSession,
    root: str,
    table: PublishedTable,
    settings: StreamSettings,
    check: QualityCheck = DEFAULT_CHECK,
) -> StreamingQuery:
    """Poll the labelled files under `root` and refresh the table whenever they change."""
    manifest = PublishedFileManifest(spark, f"{settings.state}/files")
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return settings.start(
        rate_stream, lambda _: refresh_changed_files(root, manifest, table, check)
    )


def refresh_changed_files(
    root: str,
    manifest: PublishedFileManifest,
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
) -> None:
    """Refresh the dates affected by new, overwritten or deleted files, and the date after each.

    All files are listed, but only changed files and those for the compared dates are read. A
    missing column label raises a `SchemaError` before anything is published or recorded. A missing
    root leaves the data unchanged, since it is more likely unreachable than deliberately emptied.
    """
    spark = table.spark
    join_keys = FILE_VERSION_SCHEMA.names
    if not paths.exists(spark, root):
        table.prepare(schemas.REFINED)
        return
    published_files = manifest.read()
    with persisted(list_versions(spark, root)) as current_files:
        new_files = current_files.join(published_files, join_keys, "left_anti")
        file_dates = session_dates(_read_files(new_files), ["file"]).select(
            "file", "session_date"
        )
        with persisted(new_files.join(file_dates, "file", "left")) as new_entries:
            changes = new_entries.unionByName(
                published_files.join(current_files, join_keys, "left_anti")
            )
            changed_dates = {
                day for (day,) in changes.select("session_date").distinct().collect()
            }
            table.prepare(schemas.REFINED)
            pending_dates = manifest.begin(changed_dates - {None})
            if not changed_dates and not pending_dates:
                return
            entries = new_entries.unionByName(
                published_files.join(current_files, join_keys, "left_semi")
            )
            sessions = list_sessions(entries)
            history = _read_files(
                filter_sessions(
                    entries, get_refresh_input_dates(sessions, pending_dates)
                )
            )
            refresh_dates(history, sessions, pending_dates, table, check)
            manifest.commit(entries)


def _read_files(files: DataFrame) -> DataFrame:
    """Read the listed files, map their labels to snapshot column names and add a `file` column."""
    spark = files.sparkSession
    patterns = file_patterns(files)
    if not patterns:
        return create_small_df(spark, [], _FILE_ROWS_SCHEMA)
    with batched_listing(spark):
        df = read_checked(spark, labelled_schema(FILE_LABELS), *patterns)
    return df.select("*", paths.source_file()).toDF(*_FILE_ROWS_SCHEMA.names)
