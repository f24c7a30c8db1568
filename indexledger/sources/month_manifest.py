"""Track which daily files of a snapshot store have been compacted into monthly datasets.

Each compaction writes its datasets to a versioned folder, then commits a manifest for that version
with a single rename. The latest manifest covers all months; folders without a manifest are ignored.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from indexledger.sources import paths


@dataclass(frozen=True)
class MergedMonth:
    """A monthly dataset's `folder`, relative to the store, and its source file names by date."""

    folder: str
    files: dict[str, list[str]]


class MonthManifest:
    """Manifest of the compacted months under `root`, keyed by each month's ISO start date."""

    FOLDER = "_months"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def read(self) -> dict[str, MergedMonth]:
        """Return the latest committed manifest, or an empty dict before the first compaction."""
        manifest_files = [name for name in self._names() if name.endswith(".json")]
        if not manifest_files:
            return {}
        text = paths.read_text(
            self._spark, f"{self._root}/{self.FOLDER}/{max(manifest_files)}"
        )
        return {
            month: MergedMonth(**entry) for month, entry in json.loads(text).items()
        }

    def next_folder(self) -> str:
        """Return the next version's relative folder, skipping any used by failed compactions."""
        versions = [name.partition(".")[0] for name in self._names()]
        return f"{self.FOLDER}/{max(map(int, filter(str.isdigit, versions)), default=0) + 1:08}"

    def commit(self, folder: str, months: dict[str, MergedMonth]) -> None:
        """Commit `months` as the current manifest. Call only after `folder` has been written."""
        text = json.dumps({month: asdict(entry) for month, entry in months.items()})
        paths.write_text(self._spark, f"{self._root}/{folder}.draft", text)
        paths.rename(
            self._spark, f"{self._root}/{folder}.draft", f"{self._root}/{folder}.json"
        )

    def _names(self) -> list[str]:
        return paths.list_child_names(self._spark, f"{self._root}/{self.FOLDER}")
