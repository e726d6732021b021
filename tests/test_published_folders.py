"""Test the output files that the policy jobs write in addition to their returned results."""

import gzip
import json

from feedsieve.operators.validation import ERRORS_COLUMN
from feedsieve.policies.checks.validation import revalidate_discards, validate_in_stages
from feedsieve.policies.curation.discards import (
    apply_corrections,
    delivery_quality_gate,
    repair_records,
)
from feedsieve.policies.ingest.json_feed import ingest_policies
from feedsieve.policies.ingest.readers import (
    convert_feed_format,
    read_json_declared_schema,
)
from feedsieve.policies.tables import policy_records, read_table, read_rejected_records
from tests.support import (
    assert_same_rows,
    counting_rows_read,
    lines,
    policy,
    read_json_folder,
    record,
    write_tables,
)

# The last line is intentionally truncated.
JSON_LINES = [
    json.dumps(policy(addons=["glass"])),
    json.dumps(policy(variant=None, vehicle_year=2017.5)),
    '{"price": 1',
]


def read_record_ids(spark, folder):
    return sorted(row.record_id for row in spark.read.parquet(str(folder)).collect())


def test_ingest_preserves_extra_fields_and_corrupt_records_but_omits_nulls(
    spark, tmp_path
):
    feeds = write_tables(tmp_path, policy_json_lines=lines(JSON_LINES))
    ingest_policies(spark, feeds, str(tmp_path / "out"))
    (accepted,) = read_json_folder(tmp_path / "out" / "accepted")
    corrupt, incomplete = sorted(
        read_json_folder(tmp_path / "out" / "discards"), key=len
    )
    assert accepted["addons"] == ["glass"] and ERRORS_COLUMN not in accepted
    assert not {"variant", "ingestion_dt"} & set(incomplete)
    assert corrupt["_corrupt_record"] == JSON_LINES[2]


def test_mistyped_and_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    feeds = write_tables(tmp_path, policy_json_lines=lines(JSON_LINES))
    read_json_declared_schema(spark, feeds, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "route=quarantine"))
    lines_by_state = dict(quarantine_df.select("line_state", "raw_line").collect())
    assert lines_by_state == {"mistyped": JSON_LINES[1], "malformed": JSON_LINES[2]}


def test_quality_gate_holds_file_only_if_over_half_its_records_are_invalid(
    spark, tmp_path
):
    half_invalid = [record(1), record(2, price=0.0)]
    mostly_invalid = [
        record(3, file_id=2),
        *(record(n, file_id=2, price=0.0) for n in (4, 5)),
    ]
    feeds = write_tables(tmp_path, policy_records=half_invalid + mostly_invalid)
    delivery_quality_gate(spark, feeds, str(tmp_path / "out"))
    folders = (
        tmp_path / "out" / f"route={name}" for name in ("published", "discards", "held")
    )
    assert [read_record_ids(spark, folder) for folder in folders] == [
        [1],
        [2],
        [3, 4, 5],
    ]


def test_staged_validation_scans_once_and_writes_stage_specific_columns(
    spark, tmp_path
):
    records = [
        record(1),
        record(2, plate_number="", driver_age=9),
        record(3, price=0.0),
    ]
    feeds = write_tables(tmp_path, policy_records=records)
    with counting_rows_read(spark) as rows_read:
        validate_in_stages(spark, feeds, str(tmp_path / "out"))
    assert rows_read() == len(records)
    added_columns = {
        folder.name: [set(row) - set(records[0]) for row in read_json_folder(folder)]
        for folder in (tmp_path / "out").glob("route=*")
    }
    assert added_columns == {
        "route=identity_ko": [{ERRORS_COLUMN}],
        "route=risk_ko": [],
        "route=terms_ko": [{ERRORS_COLUMN}],
        "route=terms_ok": [{"ingestion_dt"}],
    }


def test_uncorrected_records_are_also_published(spark, awkward_feeds, tmp_path):
    apply_corrections(spark, awkward_feeds, str(tmp_path))
    assert read_record_ids(spark, tmp_path) == read_record_ids(
        spark, f"{awkward_feeds}/policy_records.parquet"
    )


def test_repair_records_is_idempotent(spark, awkward_feeds):
    repaired_df = repair_records(policy_records(spark, awkward_feeds))
    assert_same_rows(repair_records(repaired_df), repaired_df)


def test_revalidation_does_not_modify_input_discards(spark, awkward_feeds, tmp_path):
    revalidate_discards(spark, awkward_feeds, str(tmp_path))
    discards_df = spark.read.parquet(str(tmp_path / "discards"))
    assert_same_rows(discards_df, read_rejected_records(spark, awkward_feeds))


def test_gzipped_json_round_trip_preserves_schema_and_rows(
    spark, awkward_feeds, tmp_path
):
    convert_feed_format(spark, awkward_feeds, str(tmp_path))
    events_df = read_table(spark, awkward_feeds, "policy_events")
    converted_df = spark.read.parquet(str(tmp_path / "parquet"))
    file_contents = (
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("json/part-*.json.gz")
    )
    assert sum(content.count(b"\n") for content in file_contents) == events_df.count()
    assert converted_df.schema == events_df.schema
    assert_same_rows(converted_df, events_df)
