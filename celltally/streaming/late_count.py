"""Count late records that reach the live totals after their window has closed."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from celltally.functions.time import add_seconds
from celltally.operators.totals import EVENT_TIME_LEAD, live_window_end
from celltally.storage.files import FileSystem

log = logging.getLogger(__name__)

_METRIC = "late_records"


class LateRecordCount:
    """Count the input records dropped by the watermark.

    Spark's `numRowsDroppedByWatermark` counts partial aggregates rather than input records.

    A micro-batch drops late records using the previous micro-batch's watermark, which is not
    available as a column expression. It is therefore copied from the query's checkpoint into a
    single-row table that each micro-batch reads.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.total = 0
        self._spark = spark
        self._checkpoint = checkpoint
        self._files = FileSystem(spark, checkpoint)
        self._path = f"{checkpoint}_watermark"
        self._view = f"watermark_{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex}"

    def observe(self, df: DataFrame) -> DataFrame:
        """Attach an observed metric that counts the late records in each micro-batch."""
        commit_paths = self._files.glob(f"{self._checkpoint}/commits/[0-9]*")
        self._store(
            max((int(path.rpartition("/")[2]) for path in commit_paths), default=None)
        )
        watermark_df = self._spark.read.schema("millis long").csv(self._path)
        watermark_df.createOrReplaceTempView(self._view)
        window_end_ms = F.unix_millis(add_seconds(live_window_end(), EVENT_TIME_LEAD))
        flagged_df = df.withColumn("is_late", window_end_ms <= watermark_df.scalar())
        return flagged_df.observe(_METRIC, F.count_if("is_late").alias("records")).drop(
            "is_late"
        )

    def follow(self, batch_id: int) -> None:
        """Set the watermark of `batch_id` as the lateness cutoff for the next micro-batch."""
        self._store(batch_id)
        self._spark.catalog.refreshTable(self._view)

    def __call__(self, progress: StreamingQueryProgress) -> None:
        metrics = progress.observedMetrics.get(_METRIC)
        if metrics and (late_count := metrics["records"]):
            self.total += late_count
            log.warning(
                "micro-batch %d dropped %d late records", progress.batchId, late_count
            )

    def _store(self, batch_id: int | None) -> None:
        watermark_ms = 0
        if batch_id is not None:
            offset_log = self._files.read_text(f"{self._checkpoint}/offsets/{batch_id}")
            watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
        self._files.write_text(f"{self._path}/watermark.csv", str(watermark_ms))
