"""Collect task metrics from the Spark event log to measure scan size, shuffle size and skew."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# These events contain full query plans, which would make up most of the log.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def event_log_settings(folder: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
    }


@dataclass
class JobMetrics:
    """Input records read, shuffle bytes written, and per-task shuffle records read by stage."""

    scanned: int = 0
    shuffled_bytes: int = 0
    stages: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    @property
    def shuffled(self) -> int:
        return sum(map(sum, self.stages.values()))


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Yield metrics for the tasks run in the block, populated only after the block exits."""
    (log_path,) = (path for path in folder.iterdir() if not path.name.startswith("."))
    job_metrics = JobMetrics()
    _flush_event_log(spark)
    start_offset = log_path.stat().st_size
    yield job_metrics
    _flush_event_log(spark)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                task_metrics = event.get("Task Metrics", {})
                shuffle_read = task_metrics.get("Shuffle Read Metrics", {})
                shuffle_write = task_metrics.get("Shuffle Write Metrics", {})
                job_metrics.shuffled_bytes += shuffle_write.get(
                    "Shuffle Bytes Written", 0
                )
                job_metrics.scanned += task_metrics.get("Input Metrics", {}).get(
                    "Records Read", 0
                )
                job_metrics.stages[event["Stage ID"]].append(
                    shuffle_read.get("Total Records Read", 0)
                )


def _flush_event_log(spark: SparkSession) -> None:
    """Run a trivial job and drain the listener bus, since Spark flushes the log when a job ends."""
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
