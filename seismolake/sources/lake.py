"""Read and write the data lake: JSON Lines files in non-Hive-style year/month/day/hour folders."""

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake.functions.times import hour_partition_path
from seismolake.schemas import PARTITION_COLUMNS
from seismolake.session import session_settings
from seismolake.sources import filesystem
from seismolake.sources.journal import find_committed_write, write_once

# AQE splits a skewed hourly partition across tasks. It must not coalesce small partitions into one
# task, because their cost is dominated by file creation rather than data size.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
_DELIVERIES_DIR = "_deliveries"


def append_by_arrival(
    lines: DataFrame, lake_path: str, delivery_id: str | None = None
) -> None:
    """Append each ``line`` to the partition for the UTC hour of its ``arrival_ts``."""
    append_lines(with_arrival_folder(lines), lake_path, delivery_id)


def with_arrival_folder(lines: DataFrame) -> DataFrame:
    return lines.withColumn("folder", hour_partition_path(F.col("arrival_ts")))


def append_lines(
    lines: DataFrame, lake_path: str, delivery_id: str | None = None
) -> None:
    """Write each ``line`` verbatim to a new file in its ``folder``, leaving existing files intact.

    Files are staged next to the partitions and moved in once all are complete. Calls with the same
    ``delivery_id`` are idempotent: a retry only completes any interrupted moves.
    """
    spark = lines.sparkSession
    if delivery_id is not None:
        stage_delivery(lines, lake_path, delivery_id)
        commit_delivery(spark, lake_path, delivery_id)
        return
    with filesystem.temporary_folder(spark, lake_path) as temp_dir:
        _move_staged_files(
            spark, _write(_rebalance_by_folder(lines), temp_dir), lake_path
        )


def append_files(lines: DataFrame, lake_path: str) -> None:
    """Like :func:`append_lines`, but write one new file per ``file_name``, in ``line_no`` order."""
    spark = lines.sparkSession
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    # A task writes one file per folder, so files in the same folder need different tasks.
    file_index = (
        F.row_number().over(Window.partitionBy("folder").orderBy("file_name")) - 1
    )
    task_id = file_index * parallelism + F.pmod(F.hash("folder"), F.lit(parallelism))
    files = lines.select("folder", "file_name").distinct().withColumn("task", task_id)
    num_tasks = files.agg(F.zeroifnull(F.max("task")) + 1).first()[0]
    partitioned_lines = lines.join(files, ["folder", "file_name"]).repartitionById(
        num_tasks, "task"
    )
    with filesystem.temporary_folder(spark, lake_path) as temp_dir:
        _move_staged_files(
            spark,
            _write(
                partitioned_lines.sortWithinPartitions("folder", "line_no"), temp_dir
            ),
            lake_path,
        )


def stage_delivery(lines: DataFrame, lake_path: str, delivery_id: str) -> None:
    """Write a delivery to a staging folder hidden from readers, unless it is already staged."""
    _write(_rebalance_by_folder(lines), f"{lake_path}/{_DELIVERIES_DIR}/{delivery_id}")


def commit_delivery(spark: SparkSession, lake_path: str, delivery_id: str) -> None:
    """Move a delivery's remaining staged files into the lake."""
    if staging_dir := find_committed_write(
        spark, f"{lake_path}/{_DELIVERIES_DIR}/{delivery_id}"
    ):
        _move_staged_files(spark, staging_dir, lake_path)


def _rebalance_by_folder(lines: DataFrame) -> DataFrame:
    return lines.select("folder", "line").hint("rebalance", "folder")


def _write(lines: DataFrame, path: str) -> str:
    writer = lines.select("folder", "line").write.partitionBy("folder").format("text")
    with session_settings(lines.sparkSession, _WRITE_SETTINGS):
        return write_once(lines.sparkSession, writer, path)


def _move_staged_files(spark: SparkSession, staging_dir: str, lake_path: str) -> None:
    """Move new partitions into the lake as whole folders, and add to existing ones file by file."""
    folders = filesystem.glob_paths(spark, staging_dir, "folder=*")
    target_paths = {folder: f"{lake_path}/{_folder_name(folder)}" for folder in folders}
    existing_paths = filesystem.filter_existing_paths(
        spark, list(target_paths.values())
    )
    moves = {
        folder: target
        for folder, target in target_paths.items()
        if target not in existing_paths
    }
    for path in filesystem.list_paths_at_depth(
        spark, [path for path in folders if path not in moves]
    ):
        folder, file_name = posixpath.split(path)
        moves[path] = f"{target_paths[folder]}/{file_name}"
    try:
        filesystem.move_all(spark, moves)
    except FileExistsError as exc:
        if exc.args[0] not in target_paths.values():
            raise
        _move_staged_files(
            spark, staging_dir, lake_path
        )  # A concurrent writer created the partition.


def _folder_name(staged_folder: str) -> str:
    folder = unquote(posixpath.basename(staged_folder).removeprefix("folder="))
    parts = folder.split("/")
    if (
        len(parts) != len(PARTITION_COLUMNS)
        or {"", ".", ".."} & {*parts}
        or _is_staging_folder(parts[0])
    ):
        raise ValueError(
            f"{folder!r} is not four folder levels that a reader would find"
        )
    return folder


def _is_staging_folder(folder_name: str) -> bool:
    """Return whether a top-level lake folder is used for staged, uncommitted files."""
    return folder_name == _DELIVERIES_DIR or folder_name.startswith(
        filesystem.WORK_PREFIX
    )


def _list_scan_roots(spark: SparkSession, lake_path: str) -> list[str]:
    """Return the lake root plus any partition folders that Spark would skip as hidden."""
    top_level_paths = filesystem.list_paths_at_depth(spark, [lake_path])
    year_paths = [
        path
        for path in top_level_paths
        if not _is_staging_folder(posixpath.basename(path))
    ]
    roots = [lake_path]
    for path in filesystem.list_paths_at_depth(
        spark, year_paths, len(PARTITION_COLUMNS) - 1
    ):
        parts = path.split("/")[year_paths[0].count("/") :]
        if len(parts) == len(PARTITION_COLUMNS) and any(
            part[0] in "._" for part in parts
        ):
            roots.append(filesystem.escape_glob(path))
    return roots


def read_lines(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read every ``line`` in the lake with its ``folder``. Filtering on the folder prunes files."""
    return _scan_lake(spark, lake_path).select("folder", "line")


def read_numbered_lines(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read every ``line`` with its ``folder``, ``file_name`` and 1-based ``line_no``.

    Large files are split into blocks read by separate tasks. Lines are numbered within each block,
    then offset by the line count of the preceding blocks.
    """
    file_key = ["folder", "file_name"]
    row_id = F.col("serial")
    line_count = F.col("size")
    lines = _scan_lake(spark, lake_path).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    blocks = (
        lines.groupBy(*file_key, "block")
        .agg(F.min(row_id).alias("first"), F.count("*").alias("size"))
        .withColumn(
            "before",
            F.sum(line_count).over(Window.partitionBy(*file_key).orderBy("block"))
            - line_count,
        )
    )
    line_no = (F.col("before") + row_id - F.col("first") + 1).alias("line_no")
    return lines.join(blocks, [*file_key, "block"]).select(*file_key, line_no, "line")


def _scan_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    return (
        spark.read.text(_list_scan_roots(spark, lake_path), recursiveFileLookup=True)
        .where(_is_lake_file(spark, lake_path, path))
        .select(
            _extract_folder(_decode_uri(path)),
            _decode_uri(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
    )


def list_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """List ``folder``, ``file_name``, ``n_bytes`` and ``modified_ts`` without opening any file."""
    path = F.col("path")
    return (
        spark.read.load(
            _list_scan_roots(spark, lake_path),
            format="binaryFile",
            recursiveFileLookup=True,
        )
        .where(_is_lake_file(spark, lake_path, path))
        .select(
            _extract_folder(path),
            F.substring_index(path, "/", -1).alias("file_name"),
            F.col("length").alias("n_bytes"),
            F.col("modificationTime").alias("modified_ts"),
        )
    )


def _is_lake_file(spark: SparkSession, lake_path: str, path: Column) -> Column:
    """Check that a file is exactly four folders deep. Other files belong to no partition."""
    root_depth = sum(
        1 for part in filesystem.qualify_path(spark, lake_path).split("/") if part
    )
    return (
        F.size(F.array_remove(F.split(path, "/"), ""))
        == root_depth + len(PARTITION_COLUMNS) + 1
    )


def _extract_folder(path: Column) -> Column:
    depth = len(PARTITION_COLUMNS)
    return F.substring_index(
        F.substring_index(path, "/", -depth - 1), "/", depth
    ).alias("folder")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
