"""Injectable clocks for long-running jobs."""

import time
from datetime import datetime, timedelta
from typing import Protocol


class Clock(Protocol):
    """A source of strictly increasing local timestamps that also supports sleeping."""

    def __call__(self) -> datetime:
        """Return the current time."""

    def sleep(self, seconds: float) -> None:
        """Block until the clock has advanced by `seconds`."""


class OffsetClock:
    """A clock that starts at a given timestamp and advances in real time."""

    def __init__(self, start: datetime):
        self._start = start
        self._started = time.monotonic()

    def __call__(self) -> datetime:
        return self._start + timedelta(seconds=time.monotonic() - self._started)

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class FakeClock:
    """A clock for reproducible runs: each call advances one microsecond and `sleep` never blocks."""

    def __init__(self, start: datetime):
        self._now = start

    def __call__(self) -> datetime:
        self._now += timedelta(microseconds=1)
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += timedelta(seconds=seconds)
