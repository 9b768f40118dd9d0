"""Strict JSON parsing on top of Spark's VARIANT type.

``from_json`` coerces numbers to strings and returns partial results for truncated input. A variant
preserves each value's original JSON type, so fields with the wrong type can be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
)

from macropanel.functions.dates import iso_date

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Spark parser limits: document size in bytes, field name and number length in characters, and nesting depth.
_MAX_BYTES = 16 << 20
_MAX_NAME = 50_000
_MAX_NUMBER = 1000
_MAX_DEPTH = 1000


def configure_json_parsing(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys for the whole session, keeping the last value. Return ``df`` unchanged."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_document(text: Column) -> Column:
    """Parse ``text`` for ``get_root_value`` and ``get_field``; null unless it is one complete JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array with its own hash as a sentinel, which is the second element only if there
    is no trailing content. Input that looks complete but exceeds the parser's size or depth limits
    raises an error, so it is never mistaken for malformed JSON.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    error = F.raise_error(
        F.concat(
            F.lit("JSON beyond the parser's size or depth limits: "),
            F.left(text, F.lit(80)),
        )
    )

    def is_complete(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(parsed.isNotNull(), has_sentinel).when(
            _exceeds_parser_limits(text), error
        )

    # Filtering a one-element array binds the value to a lambda variable, so the text is parsed only once.
    return F.get(F.filter(F.array(wrapped), is_complete), 0)


def _exceeds_parser_limits(text: Column) -> Column:
    """Check whether ``text`` has balanced brackets and exceeds a parser limit."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).when(
            bracket.isin("]", "}"), -1
        ).otherwise(0)
        return F.array(depth, F.greatest(depth, acc[1]))

    has_long_token = text.rlike(
        rf'[{{,]\s*+"[^"]{{{_MAX_NAME},}}+"\s*+:|(?<![0-9.])[0-9.]{{{_MAX_NUMBER}}}'
    )
    too_large = (F.octet_length(text) >= _MAX_BYTES) | has_long_token
    brackets = F.split(F.regexp_replace(text, rf'{_STRING}|[^\[\]{{}}"]++', ""), "")
    return F.aggregate(
        brackets,
        F.lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & ((acc[1] >= _MAX_DEPTH) | too_large),
    )


def truncate_long_numbers(text: Column) -> Column:
    """Truncate unquoted digit runs to 18 digits, the limit up to which a variant preserves a number's type."""
    truncated = F.regexp_replace(text, rf"({_STRING})|([0-9]{{18}})[0-9]++", "$1$2")
    return F.when(text.rlike("[0-9]{19}"), truncated).otherwise(text)


def parse_object(text: Column) -> Column:
    """Parse ``text`` with ``parse_document``, returning null unless it is a JSON object."""
    return F.when(F.btrim(text, F.lit(" \t\r\n")).startswith("{"), parse_document(text))


def get_root_value(document: Column, data_type: str = "variant") -> Column:
    """Return the document's root value, or null if it cannot be cast to ``data_type``."""
    return F.try_variant_get(document, "$[0]", data_type)


def get_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted, case-sensitive ``path``; null if missing or not castable to ``data_type``."""
    return F.try_variant_get(document, f"$[0].{path}", data_type)


def array_length(document: Column, path: str) -> Column:
    """Return the length of the array at ``path``, or 0 if there is no array."""
    # The element type does not affect the count, and a failed cast to boolean materializes no value.
    return F.coalesce(
        F.array_size(get_field(document, path, "array<boolean>")), F.lit(0)
    )


def _get_if_type(value: Column, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == data_type,
        F.try_variant_get(value, "$", data_type),
    )


def _cast_quoted_value(value: Column, pattern: str, data_type: str) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return F.when(as_string(value).rlike(pattern), text.try_cast(data_type))


def as_string(value: Column) -> Column:
    return _get_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    return _get_if_type(value, "BOOLEAN")


def as_bare_integer(value: Column) -> Column:
    """Extract an unquoted integer with no fraction or exponent."""
    return _get_if_type(value, "BIGINT")


def as_integer(value: Column) -> Column:
    """Extract a quoted or unquoted integer."""
    return F.coalesce(
        as_bare_integer(value), _cast_quoted_value(value, _INTEGER_TEXT, "bigint")
    )


def as_number(value: Column) -> Column:
    """Extract a double from any JSON number, or from a string containing only a decimal number."""
    is_numeric = F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    number = F.try_variant_get(value, "$", "double")
    return F.when(is_numeric, number).otherwise(
        _cast_quoted_value(value, _DECIMAL_TEXT, "double")
    )


def as_date(value: Column) -> Column:
    """Extract a date from a strict yyyy-MM-dd string. No other JSON type can match that format."""
    return iso_date(F.try_variant_get(value, "$", "string"))


_READERS = {
    StringType(): as_string,
    BooleanType(): as_boolean,
    LongType(): as_integer,
    DoubleType(): as_number,
    DateType(): as_date,
}


def as_field(value: Column, field: StructField) -> Column:
    """Return ``value`` with the name and type of ``field``, or null on a type mismatch."""
    if field.dataType not in _READERS:
        raise ValueError(
            f"cannot read {field.name} from JSON as {field.dataType.simpleString()}"
        )
    return _READERS[field.dataType](value).alias(field.name)


def value_kind(value: Column) -> Column:
    """Infer the type as 'boolean', 'bigint', 'double', 'date', 'string' or 'json'; null for a JSON null."""
    variant_type = F.schema_of_variant(value)
    # Whole numbers beyond 64 bits are assumed to be integers; ``truncate_long_numbers`` disambiguates from the text.
    is_large_integer = variant_type.endswith(",0)") & (
        F.abs(as_number(value)) >= 2.0**63
    )
    return (
        F.when(variant_type == "VOID", None)
        .when(variant_type == "BOOLEAN", "boolean")
        .when(
            variant_type == "STRING",
            F.when(as_date(value).isNull(), "string").otherwise("date"),
        )
        .when((variant_type == "BIGINT") | is_large_integer, "bigint")
        .when((variant_type == "DOUBLE") | variant_type.startswith("DECIMAL"), "double")
        .otherwise("json")
    )
