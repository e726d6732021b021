"""Field functions: the named expressions that an ``add_fields`` step can append to records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    current_timezone,
    lit,
    substring_index,
)

from feedsieve.functions.times import to_utc_timestamp_ntz


@dataclass(frozen=True)
class Clock:
    """Source of the current time for a run.

    If ``instant`` is not set, the time is re-evaluated for each Spark action or micro-batch.
    ``time_zone`` defaults to the session time zone.
    """

    instant: datetime | None = None
    time_zone: str | None = None

    @classmethod
    def stopped(cls, time_zone: str | None = None) -> Clock:
        """Return a clock frozen at the current time, so all sinks in a run share one timestamp."""
        return cls(datetime.now(timezone.utc), time_zone)

    def local_time(self) -> Column:
        """Return the time in this clock's time zone as a ``timestamp_ntz``."""
        instant = lit(self.instant) if self.instant else current_timestamp()
        time_zone = lit(self.time_zone) if self.time_zone else current_timezone()
        return convert_timezone(lit("UTC"), time_zone, to_utc_timestamp_ntz(instant))


FieldFunction = Callable[[Clock], Column]


def load_time(clock: Clock) -> Column:
    """Return the clock's local time as a ``yyyy-MM-dd HH:mm:ss`` string."""
    return substring_index(clock.local_time().cast("string"), ".", 1)


def load_date(clock: Clock) -> Column:
    """Return the clock's local date."""
    return clock.local_time().cast("date")


BUILT_IN_FIELD_FUNCTIONS: Mapping[str, FieldFunction] = MappingProxyType(
    {"current_timestamp": load_time, "current_date": load_date}
)
