"""Handle rejected records: quarantine, repair, manual correction and resolution tracking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_arrays,
    map_from_entries,
    max_by,
    regexp_replace,
    size,
    struct,
    try_element_at,
    upper,
    when,
)

from feedsieve.functions.parsing import (
    normalize_name,
    has_text,
    to_integer,
    parse_local_timestamp,
    to_plain_decimal,
)
from feedsieve.functions.rules import COVERAGE_TYPES, VARIANTS
from feedsieve.functions.times import seconds_between
from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.routing import write_routes, write_validated
from feedsieve.operators.timeline import MIN_SLICE_ROWS, NearestNonNull, Timeline
from feedsieve.operators.validation import ERRORS_COLUMN
from feedsieve.policies.standard import FIELD_TYPES, FIELDS, STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records, read_table
from feedsieve.storage import materialize, create_scratch_folder

_ALLOWED_CODES = {"coverage_type": COVERAGE_TYPES, "variant": VARIANTS}
_DATE_FIELDS = ("policy_start_date", "policy_end_date")
_LENIENT_PLATE_PATTERN = r"^ *([A-Za-z]{2,3})[- ]?([0-9]{3}) *\z"
# Regex replacements that convert senders' nonstandard date formats to the standard one.
_DATE_REPLACEMENTS = {
    r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)\z": "$1 $2",
    r"^(\d\d)-(\d\d)-(\d{4}) (\d\d:\d\d:\d\d)\z": "$3-$2-$1 $4",
    r"^(\d{4}-\d\d-\d\d)\z": "$1 00:00:00",
}
_CORRECTION_PARSERS = {
    "string": lambda text: text,
    "bigint": to_integer,
    "double": to_plain_decimal,
}


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_reject_share: float = 0.5,
) -> DataFrame:
    """Quarantine whole files whose rejection rate is too high, rather than publish them partially.

    Each record is written to one of the partitions ``route=published``, ``route=discards`` and
    ``route=held``. Returns one row per file with its ``held`` flag and output record counts.
    """
    records = policy_records(spark, data_dir)
    checks = STANDARD_VALIDATOR.on(records)
    quarantined_files = (
        records.groupBy("file_id")
        .agg((count_if(~checks.accepted) > count("*") * max_reject_share).alias("held"))
        .filter("held")
    )
    is_rejected = isnotnull(ERRORS_COLUMN)
    route = (
        when(col("held"), "held").when(is_rejected, "discards").otherwise("published")
    )
    quarantined_files = materialize(quarantined_files, "held-files").frame
    flagged_df = join_lookup(
        records, quarantined_files, "file_id", spread_by="record_id"
    )
    routed_df = STANDARD_VALIDATOR.annotate(flagged_df).select(
        *records.columns, ERRORS_COLUMN, route.alias("route")
    )
    output_dir = output_dir or create_scratch_folder(spark, "gate")
    output_df = write_routes(
        routed_df, "route", ("published", "discards", "held"), output_dir
    )
    return output_df.groupBy("file_id").agg(
        count("*").alias("records"),
        count_if(is_rejected).alias("rejected"),
        bool_or(col("route") == "held").alias("held"),
        count_if(col("route") == "published").alias("published"),
        count_if(col("route") == "discards").alias("discarded"),
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Normalize date formats and the case and whitespace of plate numbers and product codes.

    Values that match no known error pattern are left unchanged, so the repair is idempotent.
    """
    plate = col("plate_number")
    normalized_plate = upper(regexp_replace(plate, _LENIENT_PLATE_PATTERN, "$1-$2"))
    repaired_columns = {
        "plate_number": when(plate.rlike(_LENIENT_PLATE_PATTERN), normalized_plate),
        **{
            field: _normalize_code(field, allowed)
            for field, allowed in _ALLOWED_CODES.items()
        },
        **{
            field: parse_local_timestamp(col(f"_{field}")).cast("string")
            for field in _DATE_FIELDS
        },
    }
    return (
        records.withColumns(
            {f"_{field}": _normalize_date(col(field)) for field in _DATE_FIELDS}
        )
        .withColumns(
            {field: coalesce(value, field) for field, value in repaired_columns.items()}
        )
        .select(*records.columns)
    )


def _normalize_code(field: str, allowed: Sequence[str]) -> Column:
    lowercase_codes = lit([code.lower() for code in allowed])
    return try_element_at(
        map_from_arrays(lowercase_codes, lit(list(allowed))), normalize_name(field)
    )


def _normalize_date(text: Column) -> Column:
    for pattern, replacement in _DATE_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def repair_discards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and revalidate rejected records, then write them partitioned by their new outcome."""
    records = policy_records(spark, data_dir)
    rejected_df = records.filter(~STANDARD_VALIDATOR.on(records).accepted)
    output_dir = output_dir or create_scratch_folder(spark, "repaired")
    output_df = write_validated(
        repair_records(rejected_df), STANDARD_VALIDATOR, output_dir
    )
    return output_df.select(
        "record_id",
        "plate_number",
        *_ALLOWED_CODES,
        *_DATE_FIELDS,
        "outcome",
        "error_keys",
    )


def merge_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all records with each field's latest correction applied, plus ``fields_corrected``.

    A corrected record keeps its original values in the ``uncorrected`` struct.
    A null correction sets the field to null, as does an unparseable value for a numeric field.
    Corrections are reduced to one row per record first, so the join has unique keys on both sides.
    """
    latest_value = max_by("new_value", struct("corrected_at", "correction_id"))
    latest_corrections = (
        corrections.filter(isnotnull("record_id") & col("field_name").isin(*FIELDS))
        .groupBy("record_id", "field_name")
        .agg(latest_value.alias("new_value"))
        .groupBy("record_id")
        # The collected list is bounded: at most one entry per policy field.
        .agg(
            map_from_entries(collect_list(struct("field_name", "new_value"))).alias(
                "edits"
            )
        )
    )
    corrected_columns = {
        field: when(
            map_contains_key("edits", field),
            _CORRECTION_PARSERS[data_type](col("edits")[field]),
        ).otherwise(col(field))
        for field, data_type in FIELD_TYPES.items()
    }
    is_corrected = isnotnull("edits")
    audit_columns = {
        "fields_corrected": when(is_corrected, size("edits")).otherwise(0),
        "uncorrected": when(is_corrected, struct(*FIELDS)),
    }
    joined_df = records.join(latest_corrections, "record_id", "left")
    return joined_df.withColumns({**corrected_columns, **audit_columns}).drop("edits")


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply back-office corrections, then revalidate and write all records.

    Returns the corrected records, with their outcome before and after correction.
    """
    merged_df = merge_corrections(
        policy_records(spark, data_dir),
        read_table(spark, data_dir, "policy_corrections"),
    )
    output_df = write_validated(
        merged_df,
        STANDARD_VALIDATOR,
        output_dir or create_scratch_folder(spark, "corrected"),
    )
    original_df = output_df.filter(col("fields_corrected") > 0).select(
        "record_id",
        "uncorrected.*",
        struct(*FIELDS).alias("corrected"),
        "fields_corrected",
        "outcome",
        "error_keys",
    )
    old_outcome = STANDARD_VALIDATOR.on(original_df).outcome.alias("old_outcome")
    return original_df.select(
        "record_id",
        "corrected.*",
        "fields_corrected",
        old_outcome,
        "outcome",
        "error_keys",
    )


def discard_resolution(
    spark: SparkSession, data_dir: str, slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """For each rejected record, find its policy's next valid record and the time to resolution.

    ``status`` is 'resolved', 'open', or 'untraceable' if the record has no policy number. A
    policy with more than ``slice_rows`` records is scanned in slices.
    """
    records = policy_records(spark, data_dir)
    # Records without a policy number share the empty key, which never has an accepted record.
    policy_key = when(has_text("policy_number"), col("policy_number")).otherwise("")
    events = records.select(
        policy_key.alias("policy"),
        "received_at",
        (~STANDARD_VALIDATOR.on(records).accepted).alias("rejected"),
        "record_id",
    )
    events = materialize(events, "outcomes")
    # Accepted records sort first on timestamp ties, so only strictly later ones resolve a rejection.
    sort_columns = ["received_at", "rejected", "record_id"]
    timeline = Timeline(events, "policy", sort_columns, min_slice_rows=slice_rows)
    valid_record = when(~col("rejected"), struct("received_at", "record_id"))
    status = (
        when(col("policy") == "", "untraceable")
        .when(isnull("follow_up"), "open")
        .otherwise("resolved")
    )
    return (
        timeline.scan(events.frame, follow_up=NearestNonNull(valid_record, later=True))
        .filter("rejected")
        .select(
            "record_id",
            status.alias("status"),
            col("follow_up.record_id").alias("resolved_by"),
            seconds_between("received_at", "follow_up.received_at").alias(
                "wait_seconds"
            ),
        )
    )
