"""Storage for validated messages that separates valid records from rejected payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from celltally.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, RECORD_SCHEMA
from celltally.storage.batch_log import BatchLog
from celltally.storage.files import FileSystem
from celltally.storage.journal import Details, Journal

_VALID_SCHEMA = StructType(
    [*(MESSAGE_SCHEMA[name] for name in MESSAGE_KEY), *RECORD_SCHEMA]
)
_REJECTED_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("reason", StringType())])


class Quarantine:
    """Valid and rejected batch logs. Streams use batch IDs from 0; releases use negative IDs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.valid = BatchLog(spark, f"{folder}/valid", _VALID_SCHEMA)
        self.rejected = BatchLog(spark, f"{folder}/quarantine", _REJECTED_SCHEMA)
        self._files = FileSystem(spark, folder)
        self._journal = Journal(spark, f"{folder}/journal", self._publish)

    def recover(self) -> None:
        self._journal.recover()

    def release(self, recovered_df: DataFrame, remaining_df: DataFrame) -> None:
        """In one commit, append `recovered_df` as valid and leave only `remaining_df` rejected."""

        def stage_release(staging_path: str) -> Details:
            recovered_df.select(*_VALID_SCHEMA.names).write.parquet(
                f"{staging_path}/recovered"
            )
            remaining_df.select(*_REJECTED_SCHEMA.names).write.parquet(
                f"{staging_path}/remaining"
            )
            return {"batch": -1 - len(self._files.glob(f"{self.valid.path}/batch=-*"))}

        self._journal.commit(stage_release)

    def _publish(self, staging_path: str, details: Details) -> None:
        self.valid.move_in(f"{staging_path}/recovered", details["batch"])
        backup_path = f"{self.rejected.path}_replaced/{-details['batch']}"
        if not self._files.exists(backup_path):
            self._files.move(self.rejected.path, backup_path)
        self.rejected.move_in(f"{staging_path}/remaining", details["batch"])
