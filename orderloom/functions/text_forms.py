"""Strict conversions between strings and typed values.

Spark's casts are too lenient for ingestion: they trim whitespace, accept exponents and partial dates, and
truncate fractions. Here a value that does not match the exact format, or does not fit its type, becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    NumericType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    BooleanType: r"(?i:true|false)",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_cast_to_type(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, rounding numbers half away from zero. Returns null if the value does not fit."""
    if isinstance(data_type, IntegralType):
        value = value.try_cast("decimal(19,0)")
    return value.try_cast(data_type)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a plain number, ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, or a case-insensitive true or false."""
    if isinstance(data_type, StringType):
        return text
    pattern = next(
        regex
        for type_class, regex in _TYPE_PATTERNS.items()
        if isinstance(data_type, type_class)
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), try_cast_to_type(text, data_type))


def format_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string at full precision. Timestamps always have six fractional digits."""
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
        return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
    return text


def parse_json_object(text: Column) -> Column:
    """Parse a string into a map, or return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To verify that the whole input was consumed,
    it is parsed as the first element of an array that ends in a sentinel, which the input itself cannot contain.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    objects = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.get(objects, 1)["seal"] == sentinel, F.get(objects, 0))
