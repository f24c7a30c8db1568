"""Path and file utilities for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from indexledger.session import new_scratch_path


class ScratchFolder:
    """A new temporary folder owned by the current run, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self.location = qualify_path(spark, new_scratch_path(spark, purpose))

    def remove(self, location: str) -> None:
        """Remove a file or folder inside this folder. Any other location raises a `ValueError`."""
        if not qualify_path(self._spark, location).startswith(f"{self.location}/"):
            raise ValueError(f"{location} was not made by this run")
        file_system, path = _resolve(self._spark, location)
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme; the catalog resolves relative paths differently."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", location)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising an `OSError` on failure."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def require_replaceable(spark: SparkSession, folder: str, prefix: str) -> None:
    """Guard an overwrite: raise a `FileExistsError` if a non-hidden entry lacks `prefix`."""
    for name in list_child_names(spark, folder):
        if not name.startswith((prefix, "_", ".")):
            raise FileExistsError(f"{folder} holds other data, such as {name!r}")


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    file_system, path = _resolve(spark, file)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, path = _resolve(spark, file)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def set_flag(spark: SparkSession, file: str, value: bool) -> None:
    """Persist a boolean flag as a marker file: one byte for true, empty for false."""
    write_text(spark, file, "1" if value else "")


def is_flag_set(spark: SparkSession, file: str) -> bool:
    """Return the value last written by `set_flag`, or false if the flag was never written."""
    file_system, path = _resolve(spark, file)
    return file_system.exists(path) and file_system.getFileStatus(path).getLen() > 0


def source_file(uri: str = "_metadata.file_path") -> Column:
    """Return the fully qualified, URL-decoded path of each row's source file."""
    return expr(f"url_decode(replace({uri}, '+', '%2B'))")


def _resolve(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
