"""What all batch jobs have in common."""

import logging
from collections.abc import Callable
from functools import wraps
from typing import Any, Concatenate, ParamSpec

from pyspark.sql import SparkSession

from tallydesk.sources.scratch import scratch_scope

Metrics = dict[str, Any]

_Arguments = ParamSpec("_Arguments")
_Job = Callable[Concatenate[SparkSession, _Arguments], Metrics]


def batch_job(job: _Job[_Arguments]) -> _Job[_Arguments]:
    """Log the figures that a job returns, and free its scratch space however it ends."""

    @wraps(job)
    def run(
        spark: SparkSession, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> Metrics:
        with scratch_scope(spark):
            summary = job(spark, *args, **kwargs)
        logging.getLogger(job.__module__).info("%s finished: %s", job.__name__, summary)
        return summary

    return run
