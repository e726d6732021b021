"""Add computed columns defined in a spec."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedsieve.functions.fields import BUILT_IN_FIELD_FUNCTIONS, Clock, FieldFunction


def add_fields(
    df: DataFrame,
    fields: Sequence[Mapping[str, str]],
    *,
    functions: Mapping[str, FieldFunction] = BUILT_IN_FIELD_FUNCTIONS,
    clock: Clock = Clock(),
) -> DataFrame:
    """Add a column for each ``{"name": column, "function": function name}`` entry, in order.

    Later fields can reference earlier ones. A name matching an existing column (case-insensitive)
    replaces that column in the same position. Raises ``ValueError`` for an unknown function.
    """
    unknown = [
        field["function"] for field in fields if field["function"] not in functions
    ]
    if unknown:
        raise ValueError(
            f"Unknown field function '{unknown[0]}'; choose from {', '.join(sorted(functions))}"
        )
    for field in fields:
        df = df.withColumn(field["name"], functions[field["function"]](clock))
    return df
