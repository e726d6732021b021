"""Write the text feeds from their line tables to landing directories in their original format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    monotonically_increasing_id,
    when,
)

from feedsieve.functions.parsing import has_text
from feedsieve.operators.sizing import repartition_if_small
from feedsieve.policies.standard import FIELDS, TEXT_SCHEMA
from feedsieve.policies.tables import read_table
from feedsieve.storage import StoragePath, create_scratch_folder

#: Semicolon-delimited, with embedded quotes escaped by doubling. Backslashes are literal.
CSV_DIALECT = {"sep": ";", "escape": '"'}
CSV_HEADER = CSV_DIALECT["sep"].join(FIELDS)
#: Null marker that some senders use instead of an empty value.
CSV_NULL = "NULL"
#: Reader options that parse both the null marker and empty values as null, quoted or not.
TYPED_CSV_OPTIONS = {**CSV_DIALECT, "nullValue": CSV_NULL, "emptyValue": CSV_NULL}

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a line table, ensuring that it has multiple partitions."""
    return repartition_if_small(read_table(spark, data_dir, table), "line_id")


def land_json_lines(lines: DataFrame, folder: str) -> None:
    """Append each ``line_text`` to a directory of JSON Lines files."""
    lines.select("line_text").write.mode("append").text(folder)


def land_json_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> str:
    """Write the full JSON feed to ``folder`` (default: a scratch directory) and return the path."""
    folder = folder or create_scratch_folder(spark, "landing")
    land_json_lines(read_lines(spark, data_dir, "policy_json_lines"), folder)
    return folder


def land_csv_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Write the full CSV feed to ``folder`` (default: a scratch directory) and return the path.

    Spark's CSV writer would re-quote the lines, so they are written as text, one file per
    partition, with the header prepended to each partition's first line.
    """
    folder = folder or create_scratch_folder(spark, "landing")
    line = col("line_text")
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    text = when(is_first_row, concat(lit(CSV_HEADER + "\n"), line)).otherwise(line)
    lines = read_lines(spark, data_dir, "policy_csv_lines").select(text)
    lines.write.mode("append").option("maxRecordsPerFile", 0).text(folder)
    # A header-only file preserves the column names even if the feed is empty.
    StoragePath(spark, f"{folder}/header.csv").write_text(CSV_HEADER + "\n")
    return folder


def read_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank CSV line with its fields parsed into eleven untrimmed string columns.

    Empty and missing fields are null, and extra fields are dropped.
    """
    lines = read_lines(spark, data_dir, "policy_csv_lines").filter(
        has_text("line_text")
    )
    parsed = from_csv("line_text", TEXT_SCHEMA, CSV_DIALECT)
    return lines.withColumn("cells", parsed).select(*lines.columns, "cells.*")
