"""Retries with exponential backoff for database and search service outages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from time import sleep
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class ExponentialBackoff:
    """Retry policy whose delay starts at ``first`` seconds and is multiplied by ``factor``, capped at ``longest``.

    If ``attempts`` is None, transient errors are retried indefinitely.
    """

    first: float = 0.1
    factor: float = 2.0
    longest: float = 10.0
    attempts: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.first <= self.longest or self.factor < 1:
            raise ValueError(
                "waits must start between zero and the longest wait, and must not shrink"
            )
        if self.attempts is not None and self.attempts < 1:
            raise ValueError("there must be at least one attempt")

    def waits(self) -> Iterator[float]:
        """Yield the delays between attempts, in seconds."""
        delay = self.first
        for _ in count() if self.attempts is None else range(self.attempts - 1):
            yield delay
            delay = min(delay * self.factor, self.longest)

    def call(
        self, action: Callable[[], Result], is_transient: Callable[[Exception], bool]
    ) -> Result:
        """Call ``action``, retrying on transient errors. Any other error is raised immediately."""
        for delay in self.waits():
            try:
                return action()
            except Exception as error:
                if not is_transient(error):
                    raise
                log.warning(
                    "trying again in %.1f s after %s", delay, type(error).__name__
                )
                sleep(delay)
        return action()
