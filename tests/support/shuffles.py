"""Measure input and shuffle row counts from Spark's event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from tests.support.session import shared_session


@dataclass
class ShuffleMetrics:
    rows: int = 0
    most_in_one_task: int = 0
    input_rows: int = 0
    # Rows written by tasks that used execution memory to sort, join or aggregate.
    buffered_output_rows: int = 0


@contextmanager
def count_shuffled() -> Iterator[ShuffleMetrics]:
    """Yield metrics for the jobs run in the `with` block. They are populated on exit."""
    sc = shared_session().sparkContext
    metrics = ShuffleMetrics()
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    conf = scala_sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            scala_sc.hadoopConfiguration(),
        )
        listener.start()
        scala_sc.listenerBus().waitUntilEmpty(60_000)
        scala_sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            scala_sc.listenerBus().waitUntilEmpty(60_000)
            scala_sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                rows_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                metrics.rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.most_in_one_task = max(metrics.most_in_one_task, rows_read)
                metrics.input_rows += task_metrics["Input Metrics"]["Records Read"]
                if task_metrics["Peak Execution Memory"]:
                    metrics.buffered_output_rows += task_metrics["Output Metrics"][
                        "Records Written"
                    ]
