"""Replay of a stored topic, one arrival day at a time."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from celltally import schemas
from celltally.functions.time import DAY, slot
from celltally.storage.files import FileSystem
from celltally.storage.workspace import new_folder


class DailyReplay:
    """Replays stored messages into `stream` in one batch per UTC arrival day, oldest first."""

    def __init__(self, messages: DataFrame):
        spark = messages.sparkSession
        replay_dir = new_folder(spark, "replay")
        self._files = FileSystem(spark, replay_dir)
        self._queued = f"{replay_dir}/queued"
        self._delivered = f"{replay_dir}/delivered"
        messages_with_day = messages.withColumn("day", slot("arrived_at", DAY))
        messages_with_day.write.partitionBy("day").parquet(self._queued)
        self._files.make_folder(self._delivered)
        self.stream = spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(
            f"{self._delivered}/*"
        )

    def deliveries(self) -> Iterator[datetime]:
        """Release one day of messages to the stream per iteration and yield that day's start."""
        queued_paths = self._files.glob(f"{self._queued}/day=*")
        for day in sorted(int(path.rpartition("=")[2]) for path in queued_paths):
            self._files.move(f"{self._queued}/day={day}", f"{self._delivered}/{day}")
            yield datetime.fromtimestamp(day * DAY, UTC)
