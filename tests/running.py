"""Helpers for running Spark jobs in tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

# Disable broadcast joins and partition coalescing so small inputs get the same plans as large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.shareshift.broadcastBytes": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""
    plans, job_description = [], uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    matching_executions = [
        execution
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == job_description
    ]
    plans += [execution.physicalPlanDescription() for execution in matching_executions]


class ConcurrentCaseRunner:
    """Run the cases of a parametrized test concurrently, each in its own Spark session.

    On small tables, runtime is dominated by query planning, which is single-threaded. The first case
    submits all selected cases to a thread pool, and each case then reports its own result.
    """

    def __init__(self, spark: SparkSession, max_workers: int = 5) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers)
        self._outcomes: dict[str, Future] = {}

    def run(
        self,
        request: pytest.FixtureRequest,
        check: Callable,
        spark_conf: Mapping[str, str] | None = None,
    ) -> None:
        """Run ``check(session, **params)`` for the current test case and wait for it to finish."""
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in self._outcomes:
                session = self._spark.newSession()
                for key, value in (spark_conf or {}).items():
                    session.conf.set(key, value)
                self._outcomes[case.nodeid] = self._pool.submit(
                    check, session, **case.callspec.params
                )
        self._outcomes[request.node.nodeid].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)
