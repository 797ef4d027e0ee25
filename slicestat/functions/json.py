"""Column functions for JSON payloads held as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number.
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_MARKER = "end of payload"


def wrap_json(value: Column) -> Column:
    """Binary or string payload -> variant array with the payload's value at ``$[0]``.

    The parser stops after the first value. Inside an array with a marker behind it, the text
    must be exactly one value for the marker to be the second and last element, which
    ``holds_one_value`` checks.
    """
    text = F.try_validate_utf8(value.cast("string"))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')))


def holds_one_value(wrapped: Column) -> Column:
    """True when the payload behind ``wrap_json`` is one JSON value; else false or null."""
    return (F.try_variant_get(wrapped, "$[1]", "string") == _MARKER) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def decode_json(value: Column) -> Column:
    """Binary or string payload -> variant, or null when it is not one JSON value.

    Invalid UTF-8 and malformed JSON (including bare NaN and Infinity) give null.
    Repeated object keys keep the last value when the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (see ``slicestat.config``).
    """
    wrapped = wrap_json(value)
    return F.when(holds_one_value(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def text_kind(text: Column) -> Column:
    """JSON kind of a payload already known to parse, read from its first character."""
    head = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(head == "{", F.lit("object"))
        .when(head == "[", F.lit("array"))
        .when(head == '"', F.lit("string"))
        .when(head.isin("t", "f"), F.lit("boolean"))
        .when(head == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def kind_of_schema(schema: Column) -> Column:
    """Map a ``schema_of_variant`` string to object, array, string, number, boolean or null."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isin(*NUMBER_TYPES) | schema.startswith("DECIMAL"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    return kind_of_schema(F.schema_of_variant(v))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (checked without walking its contents)."""
    return F.try_variant_get(v, "$", "struct<tags:variant>").isNotNull()


def as_text(v: Column, path: str) -> Column:
    """Field at ``path`` as text: strings unchanged, numbers as their digits; null if absent or JSON null."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.is_variant_null(field), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(field, "$", "string")
    )
