"""Column expressions for inspecting raw JSON lines without a schema."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Disables the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_SHORT_NUMBER = r"(?:0|[1-9]\d{0,17}+)(?:(?<point>\.)\d++)?(?![\d.eE])"
# Starting where the last match ended: any punctuation, keywords and keys, then a string or number.
_NEXT_VALUE = (
    rf'\G(?<kept>(?:[^"\d]++|"{_STRING_BODY}"\s*+:)*+)'
    rf'(?:(?<quote>"){_STRING_BODY}"|{_SHORT_NUMBER})'
)
_NUMBER = r"(?<![\w.+-])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\w.])"
# Matches a number, array or object that Spark re-serialized when reading it into a string field.
_NORMALIZED_VALUE = r'^(?:-?\d++\.\d|0\z|"-?Infinity"|[\[{])'
# Matches every number whose text does not round-trip through a double, with some false positives.
_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0(?![.\d])|-?(?:[\d.]++[eE]|\d++\.\d++(?<=\d0)|\d{8,}+\.|0\.00|[\d.]{17}))"
_NUMBER_MARKER = uuid.uuid4().hex


def is_single_json_object(line: Column) -> Column:
    """Return whether the line starts with a JSON object and has no trailing content.

    Spark's JSON parsers stop after the first value and silently ignore the rest. A line whose only
    closing brace is its last character cannot have trailing content. Any other line is embedded at
    the start of an array, which has the expected length only if the line is exactly one value.
    """
    before_brace = substring_index(line, "}", 1)
    ends_at_first_brace = octet_length(before_brace) == octet_length(line) - 1
    array_length = json_array_length(concat(lit("["), line, lit(",0,0]")))
    starts_with_object = line.startswith("{") | line.rlike(r"^[ \t\r\n]+\{")
    return starts_with_object & (ends_at_first_brace | array_length.eqNullSafe(3))


def members(line: Column) -> Column:
    """Parse the first object's top-level members into a string map; null if parsing fails."""
    return from_json(line, "map<string, string>", STRICT_JSON_OPTIONS)


def parse_members_with_quotes(line: Column) -> Column:
    """Like :func:`members`, but keep opening quotes on keys and strings to tell "1" from 1."""
    return members(regexp_replace(line, f'"({_STRING_BODY})"', r'"\\"$1"'))


def normalize_json_values(line: Column) -> Column:
    """Replace values with ``"10"``, ``10`` or ``1.0`` so lines can be deduplicated by structure.

    Keys, types and well-formedness are preserved. Replacement stops at the first value that is
    malformed, has an exponent or might overflow 64 bits; the rest of the line is left unchanged.
    """
    return regexp_replace(line, _NEXT_VALUE, "${kept}${quote}1${point}0${quote}")


def fill_empty_values(
    line: Column, placeholder_text: str, placeholder_key: str
) -> Column:
    """Fill empty strings with ``placeholder_text`` and empty nested objects with ``placeholder_key``.

    Spark's schema inference ignores both, so they would otherwise be lost.
    """
    strings_filled = _replace_outside_strings(line, '""', f'"{placeholder_text}"')
    objects_filled = _replace_outside_strings(
        strings_filled, r"\{\s*\}(?!\s*\z)", f'{{"{placeholder_key}":0}}'
    )
    return when(line.contains('""') | line.rlike(r"\{\s*\}"), objects_filled).otherwise(
        line
    )


def preserve_number_format(
    value: Column, line: Column, key: str, options: Mapping[str, str]
) -> Column:
    """Restore the original number formatting in ``value``, the string Spark parsed for ``key``.

    Spark turns ``12E3`` into ``12000.0`` and ``1.50`` into ``1.5``. The few lines that may be
    affected are reparsed with their numbers quoted and wrapped in markers.
    """
    marked_line = _replace_outside_strings(
        line, _NUMBER, f'"{_NUMBER_MARKER}${{token}}{_NUMBER_MARKER}"'
    )
    field_schema = StructType([StructField(key, StringType())])
    reparsed_value = from_json(marked_line, field_schema, dict(options))[key]
    restored_value = regexp_replace(
        reparsed_value, f'"?{_NUMBER_MARKER}(.+?){_NUMBER_MARKER}"?', "$1"
    )
    needs_reparse = value.rlike(_NORMALIZED_VALUE) & line.rlike(_LOSSY_NUMBER)
    return when(needs_reparse, restored_value).otherwise(value)


def _replace_outside_strings(
    line: Column, token_pattern: str, replacement: str
) -> Column:
    skip_pattern = rf'(?:(?!{token_pattern})(?:"(?:[^"\\]++|\\.)*+"|[^"]))*+'
    pattern = rf"\G(?<kept>{skip_pattern})(?<token>{token_pattern})"
    return regexp_replace(line, pattern, "${kept}" + replacement)
