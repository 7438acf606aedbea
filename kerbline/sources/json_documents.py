"""Strict JSON parsing. `from_json` is too permissive to reliably detect malformed documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.projection import with_computed_once

# Resumes after the previous match, skips strings and punctuation, and captures the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches values that may be numbers, excluding short, plain ones that round-trip unchanged.
_NON_CANONICAL_NUMBER_PATTERN = (
    r"[:,\[]\s*+(?=[\d-])(?!(?:0|-?[1-9]\d{0,6}(?:\.0|\.\d{0,6}[1-9])?)[\s,\]}])"
    r"[\d.eE+-]++[\s,\]}]"
)
# Prefix for numbers escaped as strings. Randomly generated to avoid collisions with input data.
_NUMBER_MARKER = uuid.uuid4().hex[:16]


def escape_numbers(json_text: Column) -> Column:
    """Escape JSON numbers as prefixed strings if `from_json` would reformat any, e.g. 12.50."""
    escaped = F.regexp_replace(
        json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.when(json_text.rlike(_NON_CANONICAL_NUMBER_PATTERN), escaped).otherwise(
        json_text
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in a string extracted from escaped JSON."""
    pattern = f'"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}'
    return F.when(
        text.contains(_NUMBER_MARKER), F.regexp_replace(text, pattern, "$1")
    ).otherwise(text)


def with_variant_column(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse `json_col` into the variant `output_col`; null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The hash is parsed as the
    second element only if the text is a single complete value.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "string") == sentinel
    document = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    return (
        with_computed_once(df, "_sealed", wrapped)
        .withColumn(output_col, document)
        .drop("_sealed")
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: "string", "number", "boolean", "array", "object" or "null"."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(type_name)
        )
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )
