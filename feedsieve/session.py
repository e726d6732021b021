"""Spark session helpers. The library itself works with any caller-provided session."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

#: Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods above
#: this size. Long lists of checks hit the limit; this setting makes Spark split the code instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SESSION_DEFAULTS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building checks several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 8

# Number of active default_settings contexts, across all threads, using each session default.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and shared directories are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("feedsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def active_or_own_session() -> Iterator[SparkSession]:
    """Yield the active session and leave it running, or create one and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
    else:
        with build_session() as new_session:
            yield new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of the context."""
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session on the same cluster, overriding its configuration with ``settings``."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if cloned_session.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
