"""Retry operations after transient failures, such as a temporarily unreachable source."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Job-level retry policy, for failures that Spark's own task retries do not resolve."""

    tries: int = 3
    backoff_seconds: float = 10.0

    def run(self, operation: Callable[[], Result]) -> Result:
        """Run ``operation``, retrying Spark errors with linear backoff. The last error propagates."""
        for attempt in range(1, self.tries):
            try:
                return operation()
            except (PySparkException, Py4JJavaError) as error:
                logger.warning("try %d of %d failed: %s", attempt, self.tries, error)
                sleep(self.backoff_seconds * attempt)
        return operation()
