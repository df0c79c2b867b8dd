"""Replay stored messages through a streaming job to simulate its behavior over time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.timeline import with_even_slices
from kickstand.sources import files
from kickstand.sources.scratch import create_scratch_dir
from kickstand.streaming.runner import StreamJob

IMMEDIATE_TRIGGER = "0 seconds"


def replay(
    messages: DataFrame, num_batches: int, start_job: Callable[[DataFrame], StreamJob]
) -> StreamJob:
    """Replay all messages through one job, in offset order and in about `num_batches` batches.

    `start_job` receives the stream and must start a job that keeps running, for example with
    `IMMEDIATE_TRIGGER`. The job is stopped before it is returned.
    """
    spark = messages.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    sliced_df = with_even_slices(messages, "msg_offset", num_batches)
    sliced_df = sliced_df.withColumn("slice", F.col("slice").cast("int"))
    sliced_df.write.partitionBy("slice").parquet(f"{scratch_dir}/waiting")
    files.make_dirs(spark, f"{scratch_dir}/arrived")
    reader = spark.readStream.schema(messages.schema).option(
        "recursiveFileLookup", True
    )
    job = start_job(reader.parquet(f"{scratch_dir}/arrived"))
    try:
        for slice_id in range(num_batches + 1):
            if files.exists(spark, f"{scratch_dir}/waiting/slice={slice_id}"):
                files.rename(
                    spark,
                    f"{scratch_dir}/waiting/slice={slice_id}",
                    f"{scratch_dir}/arrived/{slice_id}",
                )
                job.catch_up()
    finally:
        job.stop()
    return job
