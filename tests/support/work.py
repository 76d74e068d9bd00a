"""Helpers for collecting scan and shuffle metrics from the Spark event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class JobMetrics:
    """Final physical plans and SQL metric values for a set of Spark jobs."""

    def __init__(self) -> None:
        self._plans: dict[int, dict] = {}
        self._values: Counter = Counter()

    def note(self, event: dict) -> None:
        """Record the plan and metric updates from one event log entry."""
        if "sparkPlanInfo" in event:
            self._plans[event["executionId"]] = event["sparkPlanInfo"]
        self._values.update(dict(event.get("accumUpdates", ())))
        for metric in event.get("Task Info", {}).get("Accumulables", ()):
            if metric.get("Metadata") == "sql":
                self._values[metric["ID"]] += int(metric["Update"])

    def nodes(self, prefix: str) -> list[dict]:
        """Return the plan nodes whose name starts with ``prefix``."""
        return [
            node
            for plan in self._plans.values()
            for node in find_plan_nodes(plan, prefix)
        ]

    def scans(self, column: str = "") -> list[dict]:
        """Return the Parquet scans that read the given column."""
        return [
            scan for scan in self.nodes("Scan parquet") if reads_column(scan, column)
        ]

    def rows_read(self, column: str = "") -> int:
        """Return the total output row count of the Parquet scans that read the given column."""
        return self._total(self.scans(column), "number of output rows")

    def files_read(self) -> int:
        """Return the number of files read by all Parquet scans."""
        return self._total(self.scans(), "number of files read")

    def rows_reaching(self, node: dict) -> int:
        """Return a node's input row count, taken from its nearest descendant with a nonzero count."""
        child = node["children"][0]
        return self._total([child], "number of output rows") or self.rows_reaching(
            child
        )

    def rows_shuffled(self) -> int:
        """Return the number of rows written by all shuffles."""
        return self._total(self.nodes("Exchange"), "shuffle records written")

    def bytes_shuffled(self) -> int:
        """Return the uncompressed size of all shuffled rows, in bytes."""
        return self._total(self.nodes("Exchange"), "data size")

    def _total(self, nodes: list[dict], metric_name: str) -> int:
        metrics = (metric for node in nodes for metric in node["metrics"])
        ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == metric_name
        }
        return sum(self._values[accumulator_id] for accumulator_id in ids)


def find_plan_nodes(node: dict, prefix: str) -> Iterator[dict]:
    """Yield the plan nodes whose name starts with ``prefix``."""
    if node["nodeName"].startswith(prefix):
        yield node
    for child in node["children"]:
        yield from find_plan_nodes(child, prefix)


def reads_column(scan: dict, column: str) -> bool:
    """Return whether a scan reads the given column."""
    return f"{column}:" in scan["metadata"]["ReadSchema"]


@contextmanager
def capture_job_metrics(spark: SparkSession) -> Iterator[JobMetrics]:
    """Capture metrics for the jobs run in this block. They are available only after it exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = JobMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with open(f"{log_dir}/work", encoding="utf-8") as events:
            for line in events:
                metrics.note(json.loads(line))
