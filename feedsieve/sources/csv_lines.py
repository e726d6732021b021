"""CSV helpers for strictly typed reads and lossless round trips."""

import operator
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from feedsieve.functions.parsing import has_text, is_integer, is_number, quoted
from feedsieve.sources.json_lines import CORRUPT_RECORD

#: Writer options that stop Spark from trimming values.
KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Writer options for files that :func:`read_lossless_csv` reads back unchanged.
LOSSLESS_WRITE_OPTIONS = {**KEEP_WHITESPACE_OPTIONS, "escape": '"', "lineSep": "\n"}

_PERMISSIVE_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "columnPruning": "false",
}

Reader = DataFrameReader | DataStreamReader


def read_lossless_csv(
    spark: SparkSession, path: str, schema: str, separator: str
) -> DataFrame:
    """Read CSV files written with ``LOSSLESS_WRITE_OPTIONS``.

    An unquoted empty cell is read as null, and ``""`` as an empty string.
    """
    # Spark reads both as null unless nullValue is a string that does not occur in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(**LOSSLESS_WRITE_OPTIONS, header=True, multiLine=True)
    return reader.csv(path, schema, sep=separator, nullValue=null_sentinel)


def read_csv_lines(
    reader: Reader,
    path: str,
    schema: StructType | str | None,
    options: Mapping[str, Any],
) -> DataFrame:
    """Read CSV files with a configured ``reader``, skipping only empty or all-space lines.

    Spark also skips lines made up of tabs and other control characters, which are complete records
    in a tab-separated file. A second scan recovers them, parsing only those lines.
    """
    records = reader.load(path, schema=schema)
    csv_options = {name.lower(): str(value) for name, value in options.items()}
    charset = csv_options.get("encoding", csv_options.get("charset", "")).upper()
    if csv_options.get("multiline", "").lower() == "true" or charset.startswith(
        ("UTF-16", "UTF-32")
    ):
        return records
    spark, line = records.sparkSession, col("value")
    lines = (
        (spark.readStream if records.isStreaming else spark.read)
        .options(**options)
        .text(path)
    )
    is_skipped = (
        (F.ascii(line) <= 0x20) & line.rlike(r"^[\x00-\x20]+\z") & has_text(line)
    )
    partition_columns = lines.columns[1:]
    data_schema = StructType(
        [field for field in records.schema if field.name not in partition_columns]
    )
    corrupt_column = csv_options.get("columnnameofcorruptrecord", CORRUPT_RECORD)
    mode = csv_options.get("mode", "")
    drop_malformed = mode.upper() == "DROPMALFORMED"
    parse_schema = (
        data_schema
        if corrupt_column in data_schema.names
        else StructType([*data_schema]).add(corrupt_column, "string")
    )
    csv_options |= {"mode": "PERMISSIVE"} if drop_malformed else {}
    parsed = from_csv(line, parse_schema.toDDL(), csv_options)
    recovered_records = lines.filter(is_skipped).withColumn("value", parsed)
    if drop_malformed:
        recovered_records = recovered_records.filter(line[corrupt_column].isNull())
    cells = (line[name].alias(name) for name in data_schema.names)
    return records.unionByName(
        recovered_records.select(*cells, *map(quoted, partition_columns))
    )


def read_strict_csv(
    reader: Reader, path: str, schema: str, options: Mapping[str, Any]
) -> DataFrame:
    """Read only the CSV lines whose cell count and types match the schema.

    Spark's own conversion accepts ``'5d'``, ``'NaN'`` and non-ASCII digits as numbers, so cells are
    read as strings and cast here. Column pruning is disabled because it would hide extra or missing
    cells from a query that selects only some columns.
    """
    target_schema = StructType.fromDDL(schema)
    options = {**options, **_PERMISSIVE_READ_OPTIONS}
    raw_records = read_csv_lines(
        reader.options(**_PERMISSIVE_READ_OPTIONS),
        path,
        _to_string_schema(target_schema),
        options,
    )
    values, matches_schema = _parse_cells(lambda name: col(quoted(name)), target_schema)
    return raw_records.filter(matches_schema).select(
        *(value.alias(name) for name, value in values.items())
    )


def parse_csv_lines(
    lines: DataFrame, text_column: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Replace a CSV text column with its parsed fields, skipping blank lines.

    Lines that :func:`read_strict_csv` would drop are kept, with all parsed fields set to null.
    """
    target_schema = StructType.fromDDL(schema)
    cells = from_csv(
        text_column,
        _to_string_schema(target_schema).toDDL(),
        {**options, **_PERMISSIVE_READ_OPTIONS},
    )
    values, matches_schema = _parse_cells(col("_cells").getField, target_schema)
    return (
        lines.filter(has_text(text_column))
        .withColumn("_cells", cells)
        .withColumn("_fits", matches_schema)
        .select(
            *(quoted(name) for name in lines.columns if name != text_column),
            *(when(col("_fits"), value).alias(name) for name, value in values.items()),
        )
    )


def _to_string_schema(schema: StructType) -> StructType:
    names = (*schema.names, CORRUPT_RECORD)
    return StructType([StructField(name, StringType()) for name in names])


def _parse_cells(
    get_cell: Callable[[str], Column], schema: StructType
) -> tuple[dict[str, Column], Column]:
    """Return each field's typed value and whether the cell count and types match the schema."""
    values = {
        field.name: _cast_cell(get_cell(field.name), field.dataType) for field in schema
    }
    cast_checks = (
        get_cell(name).isNull() | value.isNotNull() for name, value in values.items()
    )
    return values, reduce(operator.and_, cast_checks, get_cell(CORRUPT_RECORD).isNull())


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    value = cell.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(is_integer(cell), value)
    if isinstance(data_type, NumericType):
        return when(is_number(cell), value)
    return value
