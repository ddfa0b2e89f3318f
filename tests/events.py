"""Helpers for capturing and inspecting the Spark event log of a block of test code."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))


def max_task_shuffle_rows(events: list[dict]) -> int:
    """Return the maximum number of shuffle records read by a single task."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def max_task_memory_bytes(events: list[dict]) -> int:
    """Return the highest peak on-heap execution memory of any task, in bytes."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics)


def get_planned_writes(events: list[dict]) -> list[tuple[str, bool]]:
    """Return the output path of each planned write and whether its plan includes a sort."""
    writes = []
    for plan in (
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ):
        for node in _iter_plan_nodes(plan):
            if node["nodeName"] == "Execute InsertIntoHadoopFsRelationCommand":
                output_path = node["simpleString"].split()[2].rstrip(",")
                writes.append(
                    (
                        output_path,
                        any(
                            descendant["nodeName"] == "Sort"
                            for descendant in _iter_plan_nodes(node)
                        ),
                    )
                )
    return writes


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
