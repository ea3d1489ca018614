"""Directory operations using the Hadoop FileSystem API, which supports any path Spark can read."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_PREFIX = "_work-"

_MAX_PARALLEL_MOVES = 16


def _get_filesystem(spark: SparkSession, path: str):
    """Return Hadoop's ``Path`` constructor and the file system for ``path``."""
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return to_path, to_path(path).getFileSystem(hadoop_conf)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    to_path, fs = _get_filesystem(spark, path)
    return fs.makeQualified(to_path(path)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    to_path, fs = _get_filesystem(spark, path)
    return fs.exists(to_path(path))


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return set()
    to_path, fs = _get_filesystem(spark, paths[0])
    return {path for path in paths if fs.exists(to_path(path))}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    to_path, fs = _get_filesystem(spark, folder)
    statuses = fs.globStatus(to_path(f"{escape_glob(folder)}/{pattern}")) or []
    return sorted(status.getPath().toString() for status in statuses)


def list_paths_at_depth(
    spark: SparkSession, folders: Sequence[str], levels: int = 1
) -> list[str]:
    """List the paths at depth ``levels`` under ``folders``, plus any files at shallower depths.

    Hidden paths are included. Each level takes one listing call, regardless of its size.
    """
    if not folders:
        return []
    string_utils, hadoop_string_utils, file_util, array_iterator = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "commons.lang3.StringUtils",
            "hadoop.util.StringUtils",
            "hadoop.fs.FileUtil",
            "commons.collections4.iterators.ArrayIterator",
        )
    )
    _, fs = _get_filesystem(spark, folders[0])
    paths = hadoop_string_utils.stringToPath(
        string_utils.split("\0".join(folders), "\0")
    )
    for _ in range(levels):
        paths = file_util.stat2Paths(fs.listStatus(paths))
    return sorted(
        filter(None, string_utils.join(array_iterator(paths), "\0").split("\0"))
    )


def make_folder(spark: SparkSession, path: str) -> None:
    to_path, fs = _get_filesystem(spark, path)
    fs.mkdirs(to_path(path))


def move_all(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move each path to its destination on the same file system, without overwriting."""
    if not destinations:
        return
    to_path, fs = _get_filesystem(spark, next(iter(destinations)))

    def move(source: str) -> None:
        destination = to_path(destinations[source])
        if fs.exists(destination):
            raise FileExistsError(destinations[source])
        fs.mkdirs(destination.getParent())
        if not fs.rename(to_path(source), destination):
            raise OSError(f"Could not move {source} to {destinations[source]}")
        # If the destination folder was created concurrently, Hadoop nests the source inside it.
        nested_path = to_path(f"{destinations[source]}/{posixpath.basename(source)}")
        if fs.exists(nested_path):
            fs.rename(nested_path, to_path(source))
            raise FileExistsError(destinations[source])

    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(move, destinations))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder that table readers ignore, and delete it on exit.

    This is the only place where the library deletes files, and only from the folder created here.
    """
    to_path, fs = _get_filesystem(spark, parent)
    folder = f"{parent}/{WORK_PREFIX}{uuid.uuid4().hex}"
    fs.mkdirs(to_path(folder))
    try:
        yield folder
    finally:
        fs.delete(to_path(folder), True)
