"""Replay historical data through a streaming job to rebuild its table or to test it."""

import math
import posixpath

from pyspark.sql import DataFrame

from seismolake.sources import filesystem
from seismolake.streaming.job import FileSourceJob, Pace


def replay(job: FileSourceJob, df: DataFrame, batches: int = 2) -> DataFrame:
    """Replay ``df`` through a new job as files, in arbitrary order, and return the job's result.

    The input is split into about ``batches`` micro-batches. The job stops after the first, then
    resumes from its checkpoint once the remaining files have been added.
    """
    spark, input_dir = job.spark, f"{job.home}/inbox"
    num_partitions = max(
        batches, len(df.inputFiles()), spark.sparkContext.defaultParallelism
    )
    with filesystem.temporary_folder(spark, job.home) as staging_dir:
        df.repartition(num_partitions).write.parquet(f"{staging_dir}/rows")
        files = filesystem.glob_paths(spark, f"{staging_dir}/rows", "part-*")
        files_per_batch = math.ceil(len(files) / batches)
        for new_files in (files[:files_per_batch], files[files_per_batch:]):
            moves = {
                path: f"{input_dir}/{posixpath.basename(path)}" for path in new_files
            }
            filesystem.move_all(spark, moves)
            job.start(
                input_dir, Pace(interval=None, files_per_batch=files_per_batch)
            ).awaitTermination()
    return job.result()
