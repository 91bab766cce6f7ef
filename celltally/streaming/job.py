"""Start, resume and monitor streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from celltally.session import is_single_process, session_settings

_POLL_SECONDS = 2

# Hadoop's native library is rarely available in local mode. Without it, the default checkpoint
# file manager spawns several subprocesses for every checkpoint file.
_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamJob:
    """A checkpointed streaming query with a `read` callable that returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    on_progress: Callable[[StreamingQueryProgress], None] | None = None

    def start(self, interval: int | None = None) -> StreamingQuery:
        """Start the query from its checkpoint.

        Triggers every `interval` seconds, or uses the `availableNow` trigger if `interval` is None.
        """
        if interval is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(processingTime=f"{interval} seconds")
        settings = dict(self.settings)
        if is_single_process(self.spark) and not self.spark.conf.get(
            _FILE_MANAGER_SETTING, None
        ):
            settings[_FILE_MANAGER_SETTING] = _PLAIN_FILE_MANAGER
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return the full output."""
        run_concurrently([self])
        return self.read()


def append_job(df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each finalized row to a Parquet sink exactly once."""
    spark = df.sparkSession
    output_path = f"{folder}/output"
    writer = df.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_path).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(output_path)
    )


def foreach_batch_writer(
    df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch.

    The last micro-batch is replayed after an unclean shutdown.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables AQE, but the downstream batch operations can still use it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(process_batch_with_aqe)


def run_concurrently(
    jobs: Sequence[StreamJob],
    interval: int | None = None,
    until: Callable[[], bool] = lambda: False,
) -> bool:
    """Run the jobs concurrently. Return True if all finished, or False if `until` stopped them.

    If a job fails, the others are stopped and its error is raised. `until` never interrupts a job's
    first micro-batch, so even a long-running micro-batch completes by the next run at the latest.
    """
    active_queries: dict[StreamingQuery, StreamJob] = {}
    last_reported_batch: dict[StreamingQuery, int] = {}
    try:
        for job in jobs:
            active_queries[job.start(interval)] = job
        while active_queries and not (
            until() and all(query.lastProgress for query in active_queries)
        ):
            for query, job in list(active_queries.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del active_queries[query]
                if job.on_progress:
                    for progress in _batches_after(
                        query, last_reported_batch.get(query, -1)
                    ):
                        last_reported_batch[query] = progress.batchId
                        job.on_progress(progress)
    finally:
        for query in active_queries:
            query.stop()
    return not active_queries


def _batches_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress reports for micro-batches after `batch_id`, excluding idle triggers."""
    reports = query.recentProgress
    return [
        report
        for report in reports
        if report.batchId > batch_id and "addBatch" in report.durationMs
    ]
