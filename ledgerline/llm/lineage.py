"""Disk space of jobs that run in several checkpointed steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let Spark delete the shuffle files of each step as soon as its checkpoint is written.

    The session's own setting comes back before the result, which is still to run, is returned.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(CLEANUP, None)
        conf.set(CLEANUP, "true")
        try:
            return operator(docs, *args, **options)
        finally:
            if before is None:
                conf.unset(CLEANUP)
            else:
                conf.set(CLEANUP, before)

    return run
