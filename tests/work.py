"""Collect I/O and shuffle metrics from an event log for all Spark jobs in a block of code."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_METRICS = {
    "internal.metrics.input.recordsRead": "rows_read",
    "internal.metrics.shuffle.write.recordsWritten": "rows_shuffled",
    "internal.metrics.shuffle.write.bytesWritten": "bytes_shuffled",
    "internal.metrics.output.bytesWritten": "bytes_written",
}


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the ``_METRICS`` totals when the block exits.

    It also holds ``task_rows``, the maximum number of input plus shuffle rows read by one task.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if event["Event"] == "SparkListenerStageCompleted":
                for metric in event["Stage Info"]["Accumulables"]:
                    if metric["Name"] in _METRICS:
                        totals[_METRICS[metric["Name"]]] += metric["Value"]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                task_metrics = event["Task Metrics"]
                rows_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                rows_read += task_metrics["Input Metrics"]["Records Read"]
                totals["task_rows"] = max(totals["task_rows"], rows_read)
