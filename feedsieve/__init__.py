"""Spec-driven ingestion on Spark: read feeds, validate records and route valid and invalid rows."""

from feedsieve.functions.fields import Clock
from feedsieve.functions.rules import Field, Verdict
from feedsieve.operators.add_fields import add_fields
from feedsieve.operators.validation import Validator, validations_for
from feedsieve.plans.retry import run_with_retries
from feedsieve.plans.runner import (
    DataflowError,
    DataflowReport,
    open_dataflow,
    run_spec,
)
from feedsieve.plans.spec import SpecError, load_spec
from feedsieve.registry import BUILT_IN, Registry
from feedsieve.streaming.dataflow import run_on_new_files, start_dataflow

__all__ = [
    "BUILT_IN",
    "Clock",
    "DataflowError",
    "DataflowReport",
    "Field",
    "Registry",
    "SpecError",
    "Validator",
    "Verdict",
    "add_fields",
    "load_spec",
    "open_dataflow",
    "run_on_new_files",
    "run_spec",
    "run_with_retries",
    "start_dataflow",
    "validations_for",
]
