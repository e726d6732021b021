"""Helpers for building summary reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, size
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedsieve.operators.validation import (
    ACCEPTED,
    ERRORS_COLUMN,
    REJECTED,
    ValidationSplit,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def summarize_by_outcome(split: ValidationSplit, *measures: Column) -> DataFrame:
    """Aggregate ``records``, ``failures`` and the measures per ``outcome``, even an empty one."""
    failures = coalesce(F.sum(size(ERRORS_COLUMN)), lit(0))
    return union_all(
        df.agg(
            lit(outcome).alias("outcome"),
            count("*").alias("records"),
            failure_count.cast("bigint").alias("failures"),
            *measures,
        )
        for df, outcome, failure_count in (
            (split.accepted, ACCEPTED, lit(0)),
            (split.rejected, REJECTED, failures),
        )
    )
