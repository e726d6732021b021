"""Validate flat and nested feeds, in one or more stages, in lenient or strict mode."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, posexplode

from feedsieve.operators.summary import union_all
from feedsieve.operators.validation import (
    ERRORS_COLUMN,
    Validator,
    error_keys,
    union_outcomes,
    validations_for,
)
from feedsieve.plans import compose
from feedsieve.plans.chains import run_chain
from feedsieve.plans.runner import open_dataflow, run_spec
from feedsieve.plans.spec import load_spec, parse_step
from feedsieve.policies.flows import (
    INGESTION_AUDIT_FIELDS,
    read_routed,
    build_routing_flow,
    table_source,
)
from feedsieve.policies.landing import read_csv_cells
from feedsieve.policies.standard import (
    FIELDS,
    STANDARD_VALIDATOR,
    STANDARD_VALIDATIONS,
    standard_checks_on,
    standard_checks_without,
)
from feedsieve.policies.tables import policy_records, read_table, read_rejected_records
from feedsieve.storage import create_scratch_folder

#: Fields validated by each team's stage, in execution order.
FIELDS_BY_STAGE = {"identity": FIELDS[:2], "risk": FIELDS[2:5], "terms": FIELDS[5:]}

RELAXED_CHECKS = (
    "vehicle_make.validMake",
    "variant.validVariant",
    "driver_age.maxAge100",
)

EVENT_VALIDATOR = Validator(
    validations_for(
        {
            "driver.driver_age": ("notNull", "minAge18"),
            "vehicle": ("notNull",),
            "vehicle.plate_number": ("validPlate",),
            "vehicle.vehicle_year": ("validYear",),
            "cover.price": ("validPrice",),
            "cover.deductible": ("validDeductible",),
            "policy_start_date": ("validDateFormat", "startBeforeEnd"),
            "policy_end_date": ("validDateFormat",),
        }
    )
)

ORDER_LINE_VALIDATIONS = validations_for(
    {
        "l_partkey": ("notNull",),
        "l_quantity": ("positive",),
        "l_extendedprice": ("validPrice",),
        "l_tax": ("positive",),
        "l_returnflag": ("notEmpty",),
        "l_shipdate": ("validDateFormat",),
    }
)


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks on the typed feed, returning ``outcome`` and ``error_keys``."""
    splits = STANDARD_VALIDATOR.split(policy_records(spark, data_dir))
    return union_outcomes(*splits).select("record_id", "outcome", "error_keys")


def validation_errors_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error, numbered in check order, for filtering and joins."""
    exploded_errors = posexplode(ERRORS_COLUMN).alias(
        "position", "check_key", "message"
    )
    return (
        read_rejected_records(spark, data_dir)
        .select("record_id", exploded_errors)
        .select(
            "record_id", "check_key", (col("position") + 1).alias("error_no"), "message"
        )
    )


def validate_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the nested feed using dotted field paths, including decimal and date columns."""
    splits = EVENT_VALIDATOR.split(read_table(spark, data_dir, "policy_events"))
    return union_outcomes(*splits).select("event_id", "outcome", "error_keys")


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV line's validation outcome with and without ``"strict": true``.

    ``undecided_keys`` lists checks that could not parse their value, such as a range check on
    '12,50'. They pass by default and fail in strict mode. Both modes are evaluated in one pass.
    """
    steps = [
        compose.validate("default", "feed", STANDARD_VALIDATIONS),
        compose.validate("strict", "feed", STANDARD_VALIDATIONS, strict=True),
    ]
    csv_df = read_csv_cells(spark, data_dir)
    default_checks, strict_checks = (
        parse_step(step).validator().on(csv_df) for step in steps
    )
    return csv_df.select(
        "line_id",
        default_checks.outcome.alias("default_outcome"),
        strict_checks.outcome.alias("strict_outcome"),
        default_checks.undecided_keys.alias("undecided_keys"),
    )


def validate_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output counts and columns for the two ways to disable a validation step.

    Both accept all records. If the entries have no rules, the rejected output keeps its
    ``validation_errors`` column, preserving the schema for consumers. With no entries, the column
    is omitted.
    """
    steps = {
        "no_entries": [],
        "no_rules": [{"field": "policy_number", "validations": []}, {"field": "price"}],
    }
    flow = compose.dataflow(
        "unchecked",
        [table_source(data_dir)],
        [
            compose.validate(name, "feed", validations)
            for name, validations in steps.items()
        ],
    )
    frames = open_dataflow(spark, flow).frames

    def summarize_step(step_name: str) -> DataFrame:
        accepted_df = frames[f"{step_name}_ok"]
        rejected_df = frames[f"{step_name}_ko"]
        df = accepted_df.select(lit(True).alias("passed")).union(
            rejected_df.select(lit(False))
        )
        return df.agg(
            lit(step_name).alias("step_name"),
            count_if("passed").alias("accepted"),
            count_if(~col("passed")).alias("rejected"),
            lit(",".join(accepted_df.columns)).alias("accepted_columns"),
            lit(",".join(rejected_df.columns)).alias("rejected_columns"),
        )

    return union_all(map(summarize_step, steps))


def validate_in_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate in stages, writing each team's rejected records to a separate directory.

    Each stage validates the records accepted by the previous stage, and all four directories are
    written in one pass. Returns each record's final ``route``, with that stage's error keys if it
    was rejected or its ingestion timestamp if it was accepted.
    """
    output_dir = output_dir or create_scratch_folder(spark, "stages")
    steps, input_name = [], "feed"
    for stage, fields in FIELDS_BY_STAGE.items():
        steps.append(compose.validate(stage, input_name, standard_checks_on(fields)))
        input_name = f"{stage}_ok"
    steps.append(compose.add_fields(input_name, input_name, INGESTION_AUDIT_FIELDS))
    (flow,) = load_spec(
        compose.spec(compose.dataflow("stages", [table_source(data_dir)], steps))
    )
    routed_df = run_chain(spark, flow, output_dir)
    return routed_df.select(
        "record_id", "route", error_keys().alias("error_keys"), "ingestion_dt"
    )


def revalidate_discards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waived: Iterable[str] = RELAXED_CHECKS,
) -> DataFrame:
    """Revalidate rejected records without the ``waived`` checks, accepting those that now pass.

    Previous validation errors are replaced, not merged, and accepted records have none.
    """
    output_dir = output_dir or create_scratch_folder(spark, "replay")
    discards_dir = f"{output_dir}/discards"
    replay_dir = f"{output_dir}/replay"
    discard_flow = compose.dataflow(
        "discard",
        [table_source(data_dir)],
        [compose.validate("checked", "feed", STANDARD_VALIDATIONS)],
        [compose.sink("checked_ko", discards_dir, "PARQUET")],
    )
    replay_flow = build_routing_flow(
        "replay",
        compose.source("discards", discards_dir, "PARQUET"),
        replay_dir,
        validations=standard_checks_without(waived),
    )
    run_spec(spark, compose.spec(discard_flow, replay_flow))
    splits = (
        df.withColumn("has_error_column", lit(ERRORS_COLUMN in df.columns))
        for df in read_routed(spark, replay_dir)
    )
    return union_outcomes(*splits).select(
        "record_id", "outcome", "error_keys", "has_error_column"
    )


def validate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and route order lines using only a spec, and return the rejected lines."""
    output_dir = output_dir or create_scratch_folder(spark, "order-lines")
    source = table_source(data_dir, "lineitem")
    flow = build_routing_flow(
        "order-lines", source, output_dir, validations=ORDER_LINE_VALIDATIONS
    )
    run_spec(spark, compose.spec(flow))
    rejected_df = read_routed(spark, output_dir).rejected
    return rejected_df.select(
        "l_orderkey", "l_linenumber", error_keys().alias("error_keys")
    )
