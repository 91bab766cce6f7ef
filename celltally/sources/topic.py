"""Kafka source for device usage messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.storage.workspace import materialize


@dataclass(frozen=True)
class Topic:
    """A topic and its brokers. `options` go to Spark's Kafka source, e.g. for authentication."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            # Offsets that expired during an outage are unrecoverable, so keep live totals running.
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return as_messages(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def download(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic and materialize it so that every action sees the same messages."""
        kafka_df = spark.read.format("kafka").options(**self.source_options()).load()
        return materialize(as_messages(kafka_df))


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns so that arrival time isn't mistaken for event time."""
    return kafka_df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )
