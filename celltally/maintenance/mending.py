"""Repair and replay of quarantined messages to recover their traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions.columns import all_not_null
from celltally.functions.payload import integer_part
from celltally.functions.time import MINUTE, add_seconds, slot
from celltally.operators.joins import join_lookup
from celltally.operators.parsing import parse_messages, with_fields
from celltally.schemas import MESSAGE_KEY, RECORD_SCHEMA
from celltally.sources.snapshot import stream_messages
from celltally.storage.quarantine import Quarantine
from celltally.storage.workspace import materialize, new_folder
from celltally.streaming.intake import quarantine_job


def replay_quarantine(
    quarantine: Quarantine, lookback_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return all rejected messages with repairs applied, and release the fully `recovered` ones.

    A missing timestamp defaults to the arrival time, and a decimal or quoted byte count is reduced
    to its integer part. A missing antenna is filled from the user's latest originally valid message
    in the preceding `lookback_seconds`. The stream writing to the quarantine must not be running.
    """
    quarantine.recover()
    key_cols = list(MESSAGE_KEY)
    # Deduplicate: a stream replaying its last micro-batch after a release rejects messages again.
    rejected = quarantine.rejected.read().dropDuplicates(key_cols)
    with_raw_fields = with_fields(rejected).withColumnRenamed("fields", "sent")
    parsed = parse_messages(with_raw_fields, *key_cols, "arrived_at", "sent")
    repairs = {
        "timestamp": F.coalesce(
            "timestamp", F.when(all_not_null("sent"), F.col("arrived_at"))
        ),
        "bytes": F.coalesce("bytes", integer_part(F.col("sent")["bytes"])),
    }
    records = materialize(
        parsed.withColumns(repairs).select(*key_cols, *RECORD_SCHEMA.names)
    )
    imputed = _with_last_antenna(
        records, quarantine.valid.read("batch >= 0"), lookback_seconds
    )
    repaired = materialize(
        imputed.withColumn("recovered", all_not_null(*RECORD_SCHEMA.names))
    )

    recovered = repaired.filter("recovered")
    if not recovered.isEmpty():
        unreleased = recovered.join(
            quarantine.valid.read("batch < 0"), key_cols, "left_anti"
        )
        quarantine.release(unreleased, rejected.join(recovered, key_cols, "left_anti"))
    return repaired


def _with_last_antenna(
    records: DataFrame, valid_records: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Forward-fill missing antennas from each user's latest valid record within the lookback.

    Each valid record goes into its own time bucket and the next, so buckets sort independently.
    """
    time_bucket = slot("timestamp", lookback_seconds)
    needs_antenna = all_not_null("id", "timestamp") & ~all_not_null("antenna_id")
    missing_antenna = records.filter(needs_antenna).withColumn("period", time_bucket)
    observations = valid_records.select(
        "id",
        "timestamp",
        F.struct("timestamp", "antenna_id").alias("seen"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
    )
    lookup_keys = missing_antenna.select("id", "period").distinct()
    candidates = join_lookup(
        observations, lookup_keys, lookup_keys.columns, "left_semi"
    ).distinct()
    running_window = Window.partitionBy(*lookup_keys.columns).orderBy("timestamp")
    is_recent = F.col("timestamp") <= add_seconds("last.timestamp", lookback_seconds)
    return (
        missing_antenna.unionByName(candidates, allowMissingColumns=True)
        .withColumn("last", F.max("seen").over(running_window))
        .filter(~all_not_null("seen"))
        .withColumn("antenna_id", F.when(is_recent, F.col("last.antenna_id")))
        .select(*records.columns)
        .union(records.filter(~needs_antenna))
    )


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the topic snapshot and return its rejected messages, repaired where possible."""
    quarantine_dir = new_folder(spark, "quarantine")
    quarantine_job(stream_messages(spark, snapshot), quarantine_dir).catch_up()
    return replay_quarantine(Quarantine(spark, quarantine_dir))
