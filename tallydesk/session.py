"""Spark session helpers. The library itself works with any caller-provided session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def session_builder(app_name: str = "tallydesk") -> SparkSession.Builder:
    """Return a builder with the recommended job config; resource sizing is left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        # Optimize skewed joins even at the cost of an extra shuffle, since hot keys are common.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # One job generates more classes than the default codegen cache holds, so a streaming
        # query would recompile them for every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording a call site for every column expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``conf_overrides`` without affecting the original session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    # Wrap each action separately so that threads do not share a copy of Spark's local properties.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
