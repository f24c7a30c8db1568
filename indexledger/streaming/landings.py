"""An index of the dates in each uploaded file and their earliest landing times."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis

from indexledger import schemas
from indexledger.operators.calendar import filter_sessions
from indexledger.sources.checked_files import fail_on_sentinels, with_sentinel_defaults
from indexledger.sources.file_versions import (
    FILE_VERSION_SCHEMA,
    file_patterns,
    file_version_columns,
    list_versions,
)
from indexledger.sources.loose_files import FILE_LABELS, labelled_schema
from indexledger.sources.paths import exists

_REQUIRED_COLUMNS = ["date_text", "company", "sector", "quantity"]
_VERSION_COLUMNS = FILE_VERSION_SCHEMA.names
_ENTRIES_SCHEMA = schemas.build_schema(
    *FILE_VERSION_SCHEMA, date_text=schemas.TEXT, landed_at=schemas.TIME
)


class LandingIndex:
    """Tracks landed files incrementally so that a stream does not have to rescan all uploads.

    Each update still lists the uploads, since a file can appear without a notification. Files are
    reread if their size or modification time changes, and deleted files are excluded. `labelled`
    files use the collector's column labels, and their modification time serves as `landed_at`.
    """

    def __init__(
        self, spark: SparkSession, uploads: str, root: str, labelled: bool
    ) -> None:
        self._spark = spark
        self._uploads = uploads
        self._root = root
        self._labelled = labelled
        if labelled:
            self._schema = labelled_schema(
                {name: FILE_LABELS[name] for name in _REQUIRED_COLUMNS}
            )
        else:
            self._schema = labelled_schema(
                {name: name for name in (*_REQUIRED_COLUMNS, "landed_at")}
            )

    def update(self) -> DataFrame:
        """Index new files and return the first `landed_at` per existing `file` and `date_text`."""
        current_files = list_versions(self._spark, self._uploads)
        unindexed_paths = [self._uploads]
        if exists(self._spark, self._root):
            unindexed_paths = file_patterns(
                current_files.join(self._entries(), _VERSION_COLUMNS, "left_anti")
            )
        if unindexed_paths:
            df = self._read(unindexed_paths)
            new_entries = df.groupBy(*_VERSION_COLUMNS, "date_text").agg(
                F.min("landed_at").alias("landed_at")
            )
            new_entries.write.parquet(self._root, mode="append")
        return self._entries().join(current_files, _VERSION_COLUMNS, "left_semi")

    def read_dates(self, landings: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Read the refine input for `dates`, scanning only the files `update` returned for them."""
        return filter_sessions(
            self._read(file_patterns(filter_sessions(landings, dates))), dates
        )

    def _entries(self) -> DataFrame:
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(self._root)

    def _read(self, files: list[str]) -> DataFrame:
        reader = self._spark.read.schema(with_sentinel_defaults(self._schema))
        raw_df = reader.parquet(*files, recursiveFileLookup=True)
        df = fail_on_sentinels(raw_df, self._schema).select(
            "*", *file_version_columns()
        )
        if not self._labelled:
            return df
        modified_at = timestamp_millis("modified_at").cast(schemas.TIME)
        return df.toDF(*_REQUIRED_COLUMNS, *_VERSION_COLUMNS).withColumn(
            "landed_at", modified_at
        )
