"""Route rows to partition directories in a single write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import map_keys

from feedsieve.operators.validation import (
    ACCEPTED,
    ERRORS_COLUMN,
    REJECTED,
    Validator,
    with_outcome,
)
from feedsieve.storage import (
    StoragePath,
    write_with_metrics,
    write_parquet,
    partitioned_write_context,
)

#: Spark's JSON writer truncates timestamps to milliseconds by default.
JSON_MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def write_routes(
    df: DataFrame, partition_col: str, routes: Sequence[str], path: str
) -> DataFrame:
    """Overwrite ``path`` with Parquet partitions ``<partition_col>=<route>`` and read them back.

    Unlike with one sink per route, the input and its joins are computed once and all routes are
    committed together. A route with no rows gets an empty directory.
    """
    write_parquet(df, path, partition_col)
    return _reader(df, partition_col, routes, path).parquet(path)


def write_json_routes(
    df: DataFrame, partition_col: str, routes: Sequence[str], path: str
) -> DataFrame:
    """Write JSON partitions and read them back, like :func:`write_routes`.

    Null fields are omitted, so columns specific to one route do not appear in another's files.
    """

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.options(
            partitionOverwriteMode="static", **JSON_MICROSECONDS
        )
        with partitioned_write_context(output_df.sparkSession, [partition_col]):
            writer.partitionBy(partition_col).json(
                path, "overwrite", ignoreNullFields=True
            )

    write_with_metrics(df, write)
    return _reader(df, partition_col, routes, path).json(path, **JSON_MICROSECONDS)


def _reader(
    df: DataFrame, partition_col: str, routes: Sequence[str], path: str
) -> DataFrameReader:
    for route in routes:
        StoragePath(df.sparkSession, f"{path}/{partition_col}={route}").make_folder()
    return df.sparkSession.read.schema(df.schema)


def write_validated(df: DataFrame, validator: Validator, path: str) -> DataFrame:
    """Validate ``df``, write the partitions ``outcome=ok`` and ``outcome=ko``, and read them back.

    Adds ``error_keys`` to all records; ``validation_errors`` is null for accepted records.
    """
    validated_df = with_outcome(validator.annotate(df), map_keys(ERRORS_COLUMN))
    return write_routes(validated_df, "outcome", (ACCEPTED, REJECTED), path)
