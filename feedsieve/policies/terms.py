"""Column expressions derived from policy fields. Dates are assumed to have passed validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, try_subtract, year


def has_finite_price() -> Column:
    """Check that the price is finite. NaN and infinity pass the price rule but break arithmetic."""
    return F.abs("price") < math.inf


def cover_start() -> Column:
    """Return the coverage start timestamp."""
    return col("policy_start_date").try_cast("timestamp_ntz")


def cover_end() -> Column:
    """Return the coverage end timestamp (exclusive)."""
    return col("policy_end_date").try_cast("timestamp_ntz")


def start_day() -> Column:
    """Return the coverage start date."""
    return col("policy_start_date").try_cast("date")


def term_days() -> Column:
    """Return the policy term in calendar days, ignoring time of day."""
    return datediff(col("policy_end_date").try_cast("date"), start_day())


def vehicle_age() -> Column:
    """Return the coverage start year minus the vehicle's year of manufacture."""
    return try_subtract(year(start_day()), "vehicle_year")
