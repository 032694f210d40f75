"""Helpers for reading scan and shuffle row counts from the metrics of executed Spark plans."""

from collections.abc import Iterator
from typing import Self

from pyspark.sql import DataFrame, SparkSession


def _iter_plan_nodes(plan) -> Iterator[tuple[str, object]]:
    """Yield (node type, node) for each node of a physical plan. Reused nodes are yielded only once."""
    node_type = plan.getClass().getSimpleName()
    yield node_type, plan
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(plan.plan())
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_plan_nodes(children.apply(i))


def _counts(plan, step: str, metric: str) -> list[int]:
    return [
        node.metrics().apply(metric).value()
        for node_type, node in _iter_plan_nodes(plan)
        if node_type == step
    ]


def _execute_and_get_plan(df: DataFrame):
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan()


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each file scan after data skipping."""
    return _counts(_execute_and_get_plan(df), "FileSourceScanExec", "numOutputRows")


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written to each shuffle."""
    return _counts(
        _execute_and_get_plan(df), "ShuffleExchangeExec", "shuffleRecordsWritten"
    )


class ScanCounter:
    """Count the ``rows`` read from files by all queries in a ``with`` block. A streaming query must have run first."""

    class Java:
        implements = ["org.apache.spark.sql.util.QueryExecutionListener"]

    def __init__(self, spark: SparkSession):
        self._listeners = spark._jsparkSession.listenerManager()
        self._events = spark._jsc.sc().listenerBus()
        self._plans = []

    def __enter__(self) -> Self:
        self._events.waitUntilEmpty()
        self._listeners.register(self)
        return self

    def __exit__(self, *_) -> None:
        self._events.waitUntilEmpty()
        self._listeners.clear()
        self.rows = sum(
            sum(_counts(plan, "FileSourceScanExec", "numOutputRows"))
            for plan in self._plans
        )

    def onSuccess(self, action, execution, duration_ns) -> None:
        self._plans.append(execution.executedPlan())

    def onFailure(self, action, execution, error) -> None:
        pass
