"""Spec fragments shared by the policy jobs."""

import json
from typing import Any

from pyspark.sql import SparkSession

from feedsieve.operators.validation import ValidationSplit, Validations
from feedsieve.plans import compose
from feedsieve.policies.landing import CSV_DIALECT
from feedsieve.policies.standard import STANDARD_VALIDATIONS, TYPED_SCHEMA
from feedsieve.policies.tables import table_path
from feedsieve.storage import StoragePath, create_scratch_folder

#: Audit columns added to accepted records, as ``{column: field function}``.
INGESTION_AUDIT_FIELDS = {"ingestion_dt": "current_timestamp"}


def table_source(
    data_dir: str, table: str = "policy_records", name: str = "feed"
) -> compose.SpecFragment:
    """Build a source spec for one of the Parquet input tables."""
    return compose.source(name, table_path(data_dir, table), "PARQUET")


def json_source(landing_dir: str, name: str = "feed") -> compose.SpecFragment:
    """Build a source spec for a folder of JSON policy records.

    The schema is inferred, so extra keys from senders are preserved and malformed lines are
    captured in ``_corrupt_record``. A policy field missing from every line becomes a null column.
    """
    return compose.source(name, landing_dir, "JSON", expectedFields=TYPED_SCHEMA)


def typed_json_source(landing_dir: str) -> compose.SpecFragment:
    """Build a JSON source spec with the eleven typed policy fields and each line's parse status."""
    return compose.source("feed", landing_dir, "JSON", schema=TYPED_SCHEMA, strict=True)


def csv_source(landing_dir: str, name: str = "feed") -> compose.SpecFragment:
    """Build a source spec for a folder of CSV policy records, reading all fields as strings."""
    return compose.source(name, landing_dir, "CSV", options=CSV_DIALECT)


def build_routing_flow(
    name: str,
    source: compose.SpecFragment,
    output_dir: str,
    *,
    validations: Validations = STANDARD_VALIDATIONS,
    stamp: bool = False,
    accepted_format: str = "PARQUET",
    discards_format: str = "PARQUET",
    accepted_options: dict[str, Any] | None = None,
    save_mode: str = "OVERWRITE",
    parallel_sinks: bool = True,
) -> compose.SpecFragment:
    """Build a dataflow that validates a source and writes ``accepted`` and ``discards`` subfolders."""
    steps = [
        compose.validate("checked", source["name"], validations),
        compose.add_fields(
            "accepted", "checked_ok", INGESTION_AUDIT_FIELDS if stamp else {}
        ),
    ]
    sinks = [
        compose.sink(
            "accepted",
            f"{output_dir}/accepted",
            accepted_format,
            saveMode=save_mode,
            options=accepted_options,
        ),
        compose.sink(
            "checked_ko", f"{output_dir}/discards", discards_format, saveMode=save_mode
        ),
    ]
    return compose.dataflow(name, [source], steps, sinks, parallel_sinks=parallel_sinks)


def read_routed(
    spark: SparkSession, output_dir: str, schema: str | None = None
) -> ValidationSplit:
    """Read both Parquet outputs of :func:`build_routing_flow`, optionally with a DDL ``schema``."""
    folders = (f"{output_dir}/{subfolder}" for subfolder in ("accepted", "discards"))
    return ValidationSplit(
        *(spark.read.load(folder, "parquet", schema) for folder in folders)
    )


def save_spec(
    spark: SparkSession, spec: compose.SpecFragment, folder: str | None = None
) -> str:
    """Write a spec to ``spec.json`` in ``folder`` (default: a scratch folder) and return its path."""
    path = f"{folder or create_scratch_folder(spark, 'spec')}/spec.json"
    StoragePath(spark, path).write_text(json.dumps(spec, indent=2), replace=True)
    return path
