"""Enforce a service's per-minute rate limits across a whole job.

Tasks can't coordinate with each other, so each enforces a fixed share of the limits. The shares add up to the
limits, so the job stays within them regardless of which tasks run concurrently.
"""

from __future__ import annotations

import math
import threading
import time
from bisect import bisect_right
from collections import deque
from dataclasses import dataclass, field
from typing import Protocol

MINUTE = 60.0

# Each share fits at least this many maximum-size requests, so little of its capacity is lost to rounding.
_REQUESTS_PER_SHARE = 16


class Clock(Protocol):
    """A time source in seconds, consistent across the driver and executors. Each task gets a pickled copy."""

    def now(self) -> float: ...

    def sleep_until(self, timestamp: float) -> None: ...


class SystemClock:
    def now(self) -> float:
        return time.time()

    def sleep_until(self, timestamp: float) -> None:
        time.sleep(max(timestamp - self.now(), 0))


@dataclass
class SimulatedClock:
    """A clock that advances only on ``sleep_until``, used to estimate a run's duration without waiting."""

    seconds: float = 0.0

    def now(self) -> float:
        return self.seconds

    def sleep_until(self, timestamp: float) -> None:
        self.seconds = max(self.seconds, timestamp)


@dataclass(frozen=True)
class RateLimits:
    """The maximum number of ``requests`` and reserved ``tokens`` in any 60-second window."""

    requests: int
    tokens: int

    def __post_init__(self) -> None:
        if min(self.requests, self.tokens) < 1:
            raise ValueError("The limits per minute must be at least 1.")

    def most_shares(self, max_request_tokens: int) -> int:
        """Return the maximum number of tasks that can share the limits. A very large request forces a single task."""
        return max(
            min(self.requests, self.tokens // max_request_tokens)
            // _REQUESTS_PER_SHARE,
            1,
        )

    def share(self, num_tasks: int) -> RateLimits:
        return RateLimits(self.requests // num_tasks, self.tokens // num_tasks)


@dataclass
class TokenBucket:
    """A per-task rate limiter. Reserved capacity is released after one minute. Without limits it never throttles."""

    limits: RateLimits | None
    clock: Clock
    _taken: deque[tuple[float, int]] = field(default_factory=deque)
    _tokens_out: int = 0
    _turn: threading.Lock = field(default_factory=lambda: threading.Lock())

    def take(self, pending: list[tuple[int, int]]) -> tuple[int, float] | None:
        """Block until a request fits the limits, pop the largest that does, and return its key and the current time.

        ``pending`` holds sorted (tokens, key) pairs. Large requests go first and small ones use the remaining capacity.
        """
        with self._turn:
            while pending:
                now = self.clock.now()
                while self._taken and self._taken[0][0] <= now:
                    self._tokens_out -= self._taken.popleft()[1]
                if num_eligible := bisect_right(
                    pending, (self._tokens_left(), math.inf)
                ):
                    tokens, key = pending.pop(num_eligible - 1)
                    self._taken.append((now + MINUTE, tokens))
                    self._tokens_out += tokens
                    return key, now
                self.clock.sleep_until(self._taken[0][0])
        return None

    def _tokens_left(self) -> float:
        if self.limits is None:
            return math.inf
        return (
            self.limits.tokens - self._tokens_out
            if len(self._taken) < self.limits.requests
            else -1
        )
