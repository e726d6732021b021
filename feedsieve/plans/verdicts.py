"""Validate specs stored in a DataFrame column."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from feedsieve.plans import faults
from feedsieve.plans.spec import get_vocabulary
from feedsieve.registry import BUILT_IN, Registry

# Pickle the validation module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(faults)


def spec_verdict(spec_text: Column, registry: Registry = BUILT_IN) -> Column:
    """Return ``'ok'`` for a valid spec, or its distinct issue codes, sorted and comma-separated."""
    allowed_names = get_vocabulary(registry)

    def validate_spec(text: str) -> str:
        issues = faults.find_spec_issues(faults.parse_document(text), allowed_names)
        return ",".join(sorted({issue.code for issue in issues})) or "ok"

    @arrow_udf("string")
    def validate_specs_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [validate_spec(text or "") for text in texts.to_pylist()], pa.string()
        )

    return validate_specs_udf(spec_text)
