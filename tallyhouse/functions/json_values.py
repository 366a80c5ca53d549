"""Expressions for parsing request bodies, where any field may be missing or have any JSON type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import extract_integer_digits


def parse_body(body: Column) -> Column:
    """Parse a body into the variant array `[value, byte length]`, or null if parsing fails.

    Spark stops parsing after the first JSON value. Wrapping the body in an array with its length as
    a sentinel forces Spark to read all of it, so trailing text is rejected just like truncated input.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            body,
            F.lit(","),
            F.octet_length(body).cast("string"),
            F.lit("]"),
        )
    )


def extract_object_fields(
    parsed: Column, body: Column, fields: Sequence[str]
) -> Column:
    """Extract `fields` from a `parse_body` result as a struct of variants.

    Return null unless the body is exactly one complete JSON object.
    """
    fields_ddl = ", ".join(f"{field}: variant" for field in fields)
    has_sentinel = F.try_variant_get(parsed, "$[1]", "int") == F.octet_length(body)
    is_single_value = (
        has_sentinel & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    )
    return F.when(
        is_single_value, F.try_variant_get(parsed, "$[0]", f"struct<{fields_ddl}>")
    )


def json_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or null if it is absent or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_array(value: Column) -> Column:
    """Return a JSON array's elements as variants, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def json_text(value: Column) -> Column:
    """Return a non-empty JSON string as a string column, or null for any other value."""
    return F.when(_is_string(value) & ~is_missing(value), value.try_cast("string"))


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or an empty string. A JSON null counts as present."""
    return value.isNull() | value.try_cast("string").eqNullSafe("")


def json_integer(value: Column) -> Column:
    """Cast a value to a 64-bit integer, or return null if it cannot be converted.

    Numbers are truncated toward zero and booleans become 1 or 0. Strings must be integer literals.
    """
    parsed_integer = extract_integer_digits(value.try_cast("string")).try_cast("bigint")
    return F.when(_is_string(value), parsed_integer).otherwise(value.try_cast("bigint"))


def is_positive_overflow(value: Column) -> Column:
    """Given a value that `json_integer` rejected, check whether it is a positive integer that overflows 64 bits."""
    is_positive_string = ~extract_integer_digits(value.try_cast("string")).startswith(
        "-"
    )
    return (
        F.when(_is_string(value), is_positive_string)
        .otherwise(value.try_cast("double") > 0)
        .eqNullSafe(True)
    )
