"""Driver, vehicle, term and product features of accepted records, used as model inputs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, trim

from feedsieve.operators.sizing import repartition_if_small
from feedsieve.policies.terms import start_day, term_days, vehicle_age

PRODUCT_FIELDS = ("coverage_type", "variant", "deductible")


def extract_features(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the model features along with any ``passthrough_columns``."""
    return repartition_if_small(records, "record_id").select(
        *passthrough_columns,
        "record_id",
        "received_at",
        "driver_age",
        lower(trim("vehicle_make")).alias("make"),
        vehicle_age().alias("vehicle_age"),
        term_days().alias("term_days"),
        start_day().alias("start_day"),
        *(col(name).cast("string") for name in PRODUCT_FIELDS),
        "price",
    )


def bucketize(column: str, boundaries: tuple[int, ...]) -> Column:
    """Map an integer column to bucket labels such as '25-29'. ``boundaries`` must be ascending."""
    labels = [
        f"under {boundaries[0]}",
        *(f"{start}-{end - 1}" for start, end in pairwise(boundaries)),
    ]
    cases = " ".join(
        f"WHEN {column} < {end} THEN '{label}'"
        for end, label in zip(boundaries, labels)
    )
    return expr(f"CASE {cases} ELSE '{boundaries[-1]}+' END")
