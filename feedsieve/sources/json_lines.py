"""Read JSON Lines as exactly one row per non-blank line.

Spark's built-in reader explodes top-level arrays, drops trailing content after an object, matches
keys case-insensitively and reformats numbers read as strings. This module reads lines as text and
validates each independently. That takes one pass, plus an initial pass if the schema is inferred.
"""

import uuid
from collections.abc import Mapping
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    decode,
    explode,
    from_json,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from feedsieve.functions.json_text import (
    STRICT_JSON_OPTIONS,
    preserve_number_format,
    fill_empty_values,
    is_single_json_object,
)
from feedsieve.functions.parsing import has_text, quoted
from feedsieve.session import clone_session

CORRUPT_RECORD = "_corrupt_record"
CLEAN = "clean"
MISTYPED = "mistyped"
MALFORMED = "malformed"

_MALFORMED_TEXT_METADATA_KEY = "feedsieve.malformedText"
# An internal field name and an empty-string placeholder, randomized to avoid colliding with data.
_OWN_KEY, _FOR_EMPTY = (f"_{uuid.uuid4().hex}" for _ in range(2))
_CHARSET_KEYS = ("encoding", "charset")
_JSON_READ_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    # Match Spark's file readers: support any charset and tolerate invalid bytes.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

Options = Mapping[str, Any]


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a cloned session in which column names are case-sensitive, like JSON keys."""
    return clone_session(spark, _JSON_READ_SETTINGS)


def decode_lines(lines_df: DataFrame, options: Options) -> DataFrame:
    """Decode lines with the charset in ``options``, since Spark's text source assumes UTF-8."""
    charset = next(
        (value for key, value in options.items() if key.lower() in _CHARSET_KEYS), None
    )
    if charset is None:
        return lines_df
    return lines_df.withColumn("value", decode(col("value").cast("binary"), charset))


def parse_json_lines(
    lines_df: DataFrame, text_column: str, schema: str, options: Options | None = None
) -> DataFrame:
    """Replace a JSON string column with the declared fields, ``line_state`` and ``raw_line``.

    Blank lines are skipped; every other line produces exactly one row, in one of three states:

    * ``clean``: a single object that matches the schema. Undeclared keys are ignored.
    * ``mistyped``: a single object with a type mismatch. That field is null; the rest are kept.
    * ``malformed``: anything else. All fields are null.

    String fields receive non-string values as JSON text, with number formatting preserved.
    ``raw_line`` holds the text of lines that are not clean. Supports batch and streaming input.

    Args:
        options: Spark JSON reader options. Set ``mode`` to drop or fail on invalid lines.
    """
    parsed = _ParsedLines(
        lines_df, text_column, StructType.fromDDL(schema), _normalize_options(options)
    )
    return parsed.select(
        parsed.state.alias("line_state"), parsed.raw_line.alias("raw_line")
    )


def read_json_lines(
    lines_df: DataFrame, schema: str | None, options: Options
) -> DataFrame:
    """Parse text lines into records with the same column layout as Spark's JSON reader.

    Without a schema, each key becomes a column, sorted by name. Keys with mixed value types are
    inferred as strings, and empty strings count as strings. For malformed lines, only the raw text
    is kept, in ``_corrupt_record``; if the data already has that key, underscores are appended
    until the name is unique. With a schema, the raw text is kept only if that column is declared.
    """
    json_options = _normalize_options(options)
    corrupt_column = json_options.get("columnnameofcorruptrecord", CORRUPT_RECORD)
    if schema:
        # Spark writes NaN as a string, which should round-trip into a declared numeric column.
        json_options = _normalize_options({"allowNonNumericNumbers": True, **options})
        full_schema = StructType.fromDDL(schema)
    else:
        full_schema = _infer_schema(lines_df, json_options)
        while corrupt_column in full_schema.names:
            corrupt_column += "_"
        if _OWN_KEY in full_schema.names:
            full_schema = StructType(
                [StructField(corrupt_column, StringType()), *full_schema]
            )
    data_schema = StructType(
        [field for field in full_schema if field.name not in (corrupt_column, _OWN_KEY)]
    )
    parsed = _ParsedLines(lines_df, "value", data_schema, json_options)
    if corrupt_column not in full_schema.names:
        return parsed.select()
    records_df = parsed.select(
        parsed.raw_line.alias(
            corrupt_column, metadata={_MALFORMED_TEXT_METADATA_KEY: True}
        )
    )
    ordered_columns = (
        full_schema.names if schema else sorted([corrupt_column, *data_schema.names])
    )
    return records_df.select(
        *map(quoted, dict.fromkeys([*ordered_columns, *records_df.columns]))
    )


def find_malformed_text_column(df: DataFrame) -> str | None:
    """Return the name of the corrupt record column, or None if there is none."""
    return next(
        (f.name for f in df.schema if _MALFORMED_TEXT_METADATA_KEY in f.metadata), None
    )


class _ParsedLines:
    """Parses each line once and exposes its ``state`` and, if it is not clean, its ``raw_line``."""

    def __init__(
        self,
        lines_df: DataFrame,
        text_column: str,
        schema: StructType,
        options: dict[str, str],
    ):
        self._others = [name for name in lines_df.columns if name != text_column]
        self._keys = schema
        self._parsing = {
            **options,
            "mode": "PERMISSIVE",
            "columnnameofcorruptrecord": _OWN_KEY,
        }
        self._line = line = col(_OWN_KEY)
        self.state = line["state"]
        self.raw_line = when(self.state != CLEAN, line["text"])

        text = col(quoted(text_column))
        parsed = col(_OWN_KEY)
        parse_schema = StructType([*schema, StructField(_OWN_KEY, StringType())])
        state = (
            when(~is_single_json_object(text), MALFORMED)
            .when(parsed[_OWN_KEY].isNull(), CLEAN)
            .when(
                from_json(text, "map<string, string>", self._parsing).isNotNull(),
                MISTYPED,
            )
            .otherwise(MALFORMED)
        )
        parse_result = struct(
            text.alias("text"), parsed.alias("parsed"), state.alias("state")
        )
        self._frame = (
            lines_df.filter(has_text(text))
            .withColumn(_OWN_KEY, from_json(text, parse_schema, self._parsing))
            # Explode a single-element array so downstream filters do not re-parse for every field.
            .withColumn(_OWN_KEY, explode(array(parse_result)))
            .filter(self._admitted(options.get("mode", "").upper()))
        )

    def select(self, *extra_columns: Column) -> DataFrame:
        """Select the schema fields, the remaining input columns, then ``extra_columns``.

        An input column overrides a parsed field with the same name.
        """
        passthrough_columns = [
            quoted(name) for name in self._others if name not in self._keys.names
        ]
        data_columns = (self._value(field).alias(field.name) for field in self._keys)
        return self._frame.select(*data_columns, *passthrough_columns, *extra_columns)

    def _admitted(self, mode: str) -> Column:
        if mode == "FAILFAST":
            error_message = concat(lit("Malformed JSON line: "), self._line["text"])
            return assert_true(self.state == CLEAN, error_message).isNull()
        return self.state == CLEAN if mode == "DROPMALFORMED" else lit(True)

    def _value(self, field: StructField) -> Column:
        if field.name in self._others:
            return col(quoted(field.name)).try_cast(field.dataType)
        value = self._line["parsed"][field.name]
        if isinstance(field.dataType, StringType):
            value = preserve_number_format(
                value, self._line["text"], field.name, self._parsing
            )
        return when(self.state != MALFORMED, value)


def _normalize_options(options: Options | None) -> dict[str, str]:
    """Merge options over the strict JSON defaults, lowercase the keys and drop charset options."""
    option_items = [*STRICT_JSON_OPTIONS.items(), *(options or {}).items()]
    return {
        name.lower(): str(value)
        for name, value in option_items
        if name.lower() not in _CHARSET_KEYS
    }


def _infer_schema(lines_df: DataFrame, options: dict[str, str]) -> StructType:
    """Infer the schema, including an ``_OWN_KEY`` field if any line is malformed."""
    spark = lines_df.sparkSession
    text = col("value")
    normalized_json = when(
        is_single_json_object(text), fill_empty_values(text, _FOR_EMPTY, _OWN_KEY)
    ).otherwise("{")
    string_encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = getattr(
        lines_df.filter(has_text(text)).select(normalized_json)._jdf, "as"
    )(string_encoder)
    reader = spark.read.options(**options)
    reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_OWN_KEY)
    inferred_schema = DataFrame(reader._jreader.json(dataset), spark).schema
    return _deduplicate_fields(
        inferred_schema, options.get("prefersdecimal", "").lower() == "true"
    )


def _deduplicate_fields(schema: StructType, keep_decimals: bool) -> StructType:
    """Merge the duplicate fields that Spark infers when an object repeats a key."""
    fields = []
    for name, group in groupby(sorted(schema, key=lambda f: f.name), lambda f: f.name):
        first_type, *other_types = {
            _normalize_type(field.dataType, keep_decimals) for field in group
        }
        all_numeric = all(
            isinstance(dtype, NumericType) for dtype in (first_type, *other_types)
        )
        common_type = DoubleType() if all_numeric else StringType()
        fields.append(
            StructField(
                name.replace(_FOR_EMPTY, ""), common_type if other_types else first_type
            )
        )
    return StructType(fields)


def _normalize_type(dtype: DataType, keep_decimals: bool) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_normalize_type(dtype.elementType, keep_decimals))
    if isinstance(dtype, StructType):
        data_schema = StructType([field for field in dtype if field.name != _OWN_KEY])
        # No format can store an empty struct, but all can store an empty map.
        fallback_type = MapType(StringType(), StringType())
        return (
            _deduplicate_fields(data_schema, keep_decimals)
            if data_schema.names
            else fallback_type
        )
    return (
        DoubleType() if isinstance(dtype, DecimalType) and not keep_decimals else dtype
    )
