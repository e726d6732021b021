"""Custom rules and computed fields, added using only the registry."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from feedsieve.functions.fields import Clock
from feedsieve.functions.rules import Field, matches, number_satisfies
from feedsieve.operators.validation import ERRORS_COLUMN, validations_for
from feedsieve.plans import compose
from feedsieve.plans.runner import open_dataflow
from feedsieve.policies import terms
from feedsieve.policies.flows import table_source
from feedsieve.policies.standard import STANDARD_VALIDATIONS
from feedsieve.registry import BUILT_IN


def built_before_start(year: Field) -> Column:
    """Check that the build year is not after the policy start year; null without a start date."""
    return year.number <= F.year(year.sibling("policy_start_date").time)


def daily_price(_clock: Clock) -> Column:
    """Compute the price per day of coverage. Requires ``term_days`` to be added first."""
    return when(terms.has_finite_price(), try_divide("price", "term_days"))


POLICY_REGISTRY = BUILT_IN.with_rules(
    digitsOnly=matches(r"^[0-9]+\z"),
    builtBeforeStart=built_before_start,
    maxPriceMillion=number_satisfies(lambda price: price <= 1_000_000),
).with_field_functions(
    term_days=lambda _clock: terms.term_days(),
    daily_price=daily_price,
    vehicle_age=lambda _clock: terms.vehicle_age(),
)

PLAUSIBILITY_VALIDATIONS = validations_for(
    {
        "policy_number": ("notEmpty", "digitsOnly"),
        "vehicle_year": ("builtBeforeStart",),
        "price": ("validPrice", "maxPriceMillion"),
    }
)


def apply_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom and built-in plausibility checks, returning one row per failed check."""
    step = compose.validate("plausible", "feed", PLAUSIBILITY_VALIDATIONS)
    rejected_df = _build_step_frames(spark, data_dir, step)["plausible_ko"]
    return rejected_df.select(
        "record_id", explode(ERRORS_COLUMN).alias("check_key", "message")
    )


def apply_custom_field_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term in days, daily price and vehicle age for each accepted record."""
    field_names = ("term_days", "daily_price", "vehicle_age")
    steps = (
        compose.validate("checked", "feed", STANDARD_VALIDATIONS),
        compose.add_fields("rated", "checked_ok", {name: name for name in field_names}),
    )
    return _build_step_frames(spark, data_dir, *steps)["rated"].select(
        "record_id", *field_names
    )


def add_audit_fields(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Belgrade"
) -> DataFrame:
    """Add the same load timestamp and date to every record, in the given time zone.

    Column names are case-insensitive, so ``RECEIVED_AT`` replaces ``received_at`` in place and
    ``column_count`` exceeds the input's column count by only two.
    """
    audit_fields = {
        "ingestion_dt": "current_timestamp",
        "load_date": "current_date",
        "RECEIVED_AT": "current_date",
    }
    step = compose.add_fields("stamped", "feed", audit_fields)
    enriched_df = _build_step_frames(spark, data_dir, step, time_zone=time_zone)[
        "stamped"
    ]
    return enriched_df.select(
        "record_id",
        "policy_number",
        col("RECEIVED_AT").alias("received_at"),
        "ingestion_dt",
        "load_date",
        lit(len(enriched_df.columns)).alias("column_count"),
    )


def _build_step_frames(
    spark: SparkSession,
    data_dir: str,
    *steps: compose.SpecFragment,
    time_zone: str | None = None,
) -> Mapping[str, DataFrame]:
    flow = compose.dataflow("extended", [table_source(data_dir)], steps)
    return open_dataflow(
        spark, flow, registry=POLICY_REGISTRY, time_zone=time_zone
    ).frames
