"""Write-ahead journal for multi-write changes that must complete once started."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from celltally.storage.files import FileSystem, StagingFolder

log = logging.getLogger(__name__)

# JSON metadata needed to apply a change, in addition to its staged files.
Details = dict[str, Any]

_DETAILS = "_details.json"
_READY = "_READY"
_APPLIED = "_APPLIED"


class Journal:
    """Fully stages each change in its own directory before `apply` modifies the target.

    `apply` must be idempotent. If it is interrupted, `recover` replays it from the staged files,
    which are independent of the partially updated target.
    """

    def __init__(
        self, spark: SparkSession, path: str, apply: Callable[[str, Details], None]
    ):
        self._spark = spark
        self._path = path
        self._apply = apply
        self._files = FileSystem(spark, path)

    def commit(self, stage: Callable[[str], Details]) -> None:
        """Stage a change in a new directory and apply it. If `stage` raises, nothing is applied."""
        staging = StagingFolder(self._spark, self._path)
        try:
            self._files.write_text(
                f"{staging.path}/{_DETAILS}", json.dumps(stage(staging.path))
            )
        except Exception:
            staging.discard()
            raise
        self._files.write_text(f"{staging.path}/{_READY}")
        self._finish(staging.path)
        staging.discard()

    def unfinished(self) -> list[str]:
        """Return the staging paths of changes that are marked ready but not fully applied."""
        markers = self._files.glob(f"{self._path}/*/{_READY}")
        ready_paths = (marker.rpartition("/")[0] for marker in markers)
        return [
            path for path in ready_paths if not self._files.exists(f"{path}/{_APPLIED}")
        ]

    def details(self, staging_path: str) -> Details:
        return json.loads(self._files.read_text(f"{staging_path}/{_DETAILS}"))

    def recover(self) -> None:
        """Complete any change left partially applied by a previous run."""
        for staging_path in self.unfinished():
            self._finish(staging_path)
            log.warning(
                "finished an interrupted change; %s is no longer needed", staging_path
            )

    def _finish(self, staging_path: str) -> None:
        self._apply(staging_path, self.details(staging_path))
        self._files.write_text(f"{staging_path}/{_APPLIED}")
