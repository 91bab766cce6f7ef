"""Schemas of all datasets that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A Kafka message: partition, offset, broker arrival time and payload.
MESSAGE_SCHEMA = schema_of(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    arrived_at=TimestampType(),
    value=BinaryType(),
)
MESSAGE_KEY = ("msg_partition", "msg_offset")

# A usage record: the bytes transferred by a user for a given app and antenna.
RECORD_SCHEMA = schema_of(
    timestamp=TimestampType(),
    id=StringType(),
    antenna_id=StringType(),
    bytes=LongType(),
    app=StringType(),
)

# The partition columns of hour-partitioned tables.
FOLDER = schema_of(
    year=IntegerType(), month=IntegerType(), day=IntegerType(), hour=IntegerType()
)

ARCHIVED_RECORD_SCHEMA = StructType(RECORD_SCHEMA.fields + FOLDER.fields)

# A user; the quota is in bytes per hour, and null means no limit.
USER_SCHEMA = schema_of(
    id=StringType(), name=StringType(), email=StringType(), quota=LongType()
)

USER_CHANGE_SCHEMA = StructType(
    schema_of(change_id=LongType(), changed_at=TimestampType(), op=StringType()).fields
    + USER_SCHEMA.fields
)

# Total bytes for one antenna, user or app in the window that starts at `timestamp`.
TOTAL_SCHEMA = schema_of(
    timestamp=TimestampType(), id=StringType(), value=LongType(), type=StringType()
)

# An hour in which a user exceeded the quota.
QUOTA_ALERT_SCHEMA = schema_of(
    email=StringType(), usage=LongType(), quota=LongType(), timestamp=TimestampType()
)
