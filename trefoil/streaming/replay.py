"""Backfill a streaming job by replaying a stored table in batches.

The job starts for each batch and stops once it has processed the available input, as it would
under a scheduler, so every batch after the first restarts it from the checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx, when

from trefoil.arguments import require_positive
from trefoil.runtime import folders
from trefoil.sources.datasets import FILE_KEY, stream_line_files, write_line_files
from trefoil.streaming.job import StreamJob, stream_events

DEFAULT_NUM_BATCHES = 3


def replay_events(
    job: StreamJob, events_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay events through a job in arrival order and return its result."""
    inbox = _create_inbox(job)
    for batch_df in split_by_arrival_time(events_df, deliveries):
        batch_df.write.mode("append").parquet(inbox)
        job.catch_up(stream_events(job.spark, inbox))
    return job.result()


def replay_files(
    job: StreamJob, lines_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a table of lines through a job as whole text files and return its result."""
    inbox = _create_inbox(job)
    for batch_df in _split_into_ranges(lines_df, F.hash(*FILE_KEY), deliveries):
        write_line_files(batch_df, inbox)
        job.catch_up(stream_line_files(job.spark, inbox))
    return job.result()


def split_by_arrival_time(
    events_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split events into consecutive `received_at` ranges with similar row counts."""
    epoch_seconds = expr(
        "bigint(cast(received_at - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND))"
    )
    return _split_into_ranges(events_df, epoch_seconds, deliveries)


def _create_inbox(job: StreamJob) -> str:
    inbox = f"{job.folder}/inbox"
    if folders.exists(job.spark, inbox):
        raise FileExistsError(
            f"{inbox} holds an earlier replay, whose rows would arrive twice"
        )
    return inbox


def _split_into_ranges(
    df: DataFrame, key: Column, num_ranges: int
) -> Iterator[DataFrame]:
    """Split all rows into `num_ranges` ascending ranges at approximate quantiles of `key`."""
    require_positive(deliveries=num_ranges)
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = df.select(percentile_approx(key, fractions, 100)).first()[0] or []
    range_index = sum(
        (when(key > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
    )
    for i in range(num_ranges):
        yield df.where(range_index == i)
