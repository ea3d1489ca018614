"""Spark session setup and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seismolake.sources.filesystem import qualify_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHREDDING_SETTING = "spark.sql.variant.writeShredding.enabled"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session that cleans up unreferenced checkpoints.

    The jobs also run in any caller-provided session.
    """
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # JSON is small on disk but expensive to parse, so even small row groups justify a task.
        "spark.sql.files.openCostInBytes": "512k",
    }
    builder = SparkSession.builder.appName("seismolake").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for actions run in the block and restore previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir and current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seismolake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Shuffle files are not needed after the write, so Spark may clean them up immediately.
    """
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage a large DataFrame as a Parquet table in shared storage and delete it on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        yield write_and_read(rows, f"{temp_dir}/rows", *partition_by)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage that persists after the job."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes intermediate results to shared tables, deleted on exit."""
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda rows: write_and_read(rows, f"{temp_dir}/{uuid.uuid4().hex}")
