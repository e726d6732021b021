"""Retry or resume failed runs, and inject failures to test recovery."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from time import sleep
from typing import NamedTuple

from feedsieve.plans.runner import DataflowError, DataflowReport, WriteResult
from feedsieve.plans.spec import Dataflow
from feedsieve.sources.endpoints import Sink

log = logging.getLogger(__name__)

DEFAULT_RETRIES = 2
DEFAULT_DELAY_SECONDS = 300.0


class RetryResult(NamedTuple):
    """The reports from the successful attempt and the total number of attempts."""

    reports: list[DataflowReport]
    made: int


def run_with_retries(
    run: Callable[[], list[DataflowReport]],
    *,
    retries: int = DEFAULT_RETRIES,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
) -> RetryResult:
    """Call ``run``, retrying up to ``retries`` times before raising the last error.

    Restarting from the beginning is safe only for sinks in overwrite mode. For other modes, create
    ``run`` with :func:`make_resumable_runner`. An invalid spec is not retried.
    """
    for attempt in range(1, retries + 1):
        try:
            return RetryResult(run(), attempt)
        except DataflowError as error:
            log.warning(
                "Attempt %d failed, next in %.0f s: %s", attempt, delay_seconds, error
            )
            sleep(delay_seconds)
    return RetryResult(run(), retries + 1)


def make_resumable_runner(
    run: Callable[[Sequence[Dataflow]], list[DataflowReport]],
    dataflows: Sequence[Dataflow],
) -> Callable[[], list[DataflowReport]]:
    """Return a function that runs the dataflows and resumes from the point of failure on retry.

    It skips successful dataflows and completed writes that appended or had to create their path.
    Only paths that the failed dataflow overwrote are rewritten, from the current input.
    """
    remaining, reports = list(dataflows), []

    def run_remaining() -> list[DataflowReport]:
        try:
            return [*reports, *run(remaining)]
        except DataflowError as error:
            reports.extend(error.completed)
            del remaining[: len(error.completed)]
            remaining[0] = _skip_completed_writes(remaining[0], error.finished)
            raise

    return run_remaining


def _skip_completed_writes(
    dataflow: Dataflow, completed: Sequence[WriteResult]
) -> Dataflow:
    overwritten = tuple(
        f"{w.path.rstrip('/')}/" for w in completed if w.save_mode == "overwrite"
    )
    writes_to_skip = Counter(
        w[:3] for w in completed if not f"{w.path}/".startswith(overwritten)
    )

    def is_pending(sink: Sink, path: str) -> bool:
        writes_to_skip[sink.name, path, sink.save_mode] -= 1
        return writes_to_skip[sink.name, path, sink.save_mode] < 0

    sinks = (
        replace(s, paths=tuple(p for p in s.paths if is_pending(s, p)))
        for s in dataflow.sinks
    )
    return replace(dataflow, sinks=tuple(sinks))


class RunStopped(RuntimeError):
    """Raised when a run is stopped intentionally."""


class StopOnce:
    """A write listener for recovery testing that raises once, after the first completed write."""

    def __init__(self) -> None:
        self._stopped = False

    def __call__(self, write: WriteResult) -> None:
        if not self._stopped:
            self._stopped = True
            raise RunStopped(f"stopped for a drill after sink '{write.sink}'")
