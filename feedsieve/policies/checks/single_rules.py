"""Report per-check validation results for each category of rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from feedsieve.operators.validation import (
    Validator,
    concat_matching_labels,
    validations_for,
)
from feedsieve.policies.landing import read_csv_cells
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records

PRESENCE_VALIDATOR = Validator(
    validations_for({field: ("notNull", "notEmpty") for field in FIELDS})
)

_BOUND_CHECKS = {
    "age_positive": "driver_age.positive",
    "age_min": "driver_age.minAge18",
    "age_max": "driver_age.maxAge100",
    "year_valid": "vehicle_year.validYear",
    "price_valid": "price.validPrice",
}
_PATTERN_CHECKS = {
    "plate_valid": "plate_number.validPlate",
    "make_valid": "vehicle_make.validMake",
}
_CODE_RULES = {
    "coverage_type": "validCoverage",
    "variant": "validVariant",
    "deductible": "validDeductible",
}


def check_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete records, listing their null fields and their null-or-blank fields."""
    df = policy_records(spark, data_dir)
    checks = PRESENCE_VALIDATOR.on(df)
    missing_fields = {
        column: concat_matching_labels(
            {field: ~checks.passes(f"{field}.{rule}") for field in FIELDS}
        )
        for column, rule in (("null_fields", "notNull"), ("empty_fields", "notEmpty"))
    }
    return df.filter(~checks.accepted).select(
        "record_id", *(fields.alias(name) for name, fields in missing_fields.items())
    )


def check_numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's driver age, vehicle year and price are within bounds."""
    return _passes(policy_records(spark, data_dir), _BOUND_CHECKS)


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's plate number and vehicle make match the expected patterns."""
    return _passes(policy_records(spark, data_dir), _PATTERN_CHECKS)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per product code, including null, and flag whether each code is allowed."""
    combinations_df = policy_records(spark, data_dir).groupBy(*_CODE_RULES).count()
    validator = Validator(
        validations_for({field: [rule] for field, rule in _CODE_RULES.items()})
    )
    passes = validator.on(combinations_df).passes
    code_structs = (
        struct(
            lit(check.field).alias("field_name"),
            col(check.field).cast("string").alias("field_value"),
            passes(check.key).alias("allowed"),
        )
        for check in validator.checks
    )
    return (
        combinations_df.select("count", inline(array(*code_structs)))
        .groupBy("field_name", "field_value", "allowed")
        .agg(F.sum("count").alias("records"))
    )


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's policy dates are valid and the start precedes the end.

    If a date cannot be parsed, the order is 'undecided' and is not reported as a separate error.
    """
    df = policy_records(spark, data_dir)
    checks = STANDARD_VALIDATOR.on(df)
    return df.select(
        "record_id",
        checks.passes("policy_start_date.validDateFormat").alias("start_valid"),
        checks.passes("policy_end_date.validDateFormat").alias("end_valid"),
        checks.result("policy_start_date.startBeforeEnd").alias("date_order"),
    ).withColumn("order_error", col("date_order") == "fail")


def check_numeric_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the numeric rules to CSV strings, reporting 'pass', 'fail' or 'undecided' per line."""
    csv_df = read_csv_cells(spark, data_dir)
    checks = STANDARD_VALIDATOR.on(csv_df)
    checks_by_column = {
        **_BOUND_CHECKS,
        "deductible_valid": "deductible.validDeductible",
    }
    result_cols = (
        checks.result(key).alias(name) for name, key in checks_by_column.items()
    )
    return csv_df.select("line_id", *result_cols)


def _passes(df: DataFrame, checks_by_column: Mapping[str, str]) -> DataFrame:
    checks = STANDARD_VALIDATOR.on(df)
    return df.select(
        "record_id",
        *(checks.passes(key).alias(name) for name, key in checks_by_column.items()),
    )
