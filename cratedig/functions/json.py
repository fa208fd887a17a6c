"""Strictly typed reads from parsed JSON documents.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json`` and
fields are read with ``try_variant_get``.  Spark's own casts are lenient (the
JSON string ``"5"`` casts to the integer 5, the number 5 casts to the string
``"5"``), so every read first checks the JSON type of the value through
``schema_of_variant`` and yields NULL on a mismatch.  A missing key, a JSON
null and a value of another JSON type therefore all read as NULL, while the
other fields of the same document are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace allowed around a JSON text (RFC 8259).
JSON_WHITESPACE = " \t\n\r"

# Spark type names reported by schema_of_variant for the JSON kinds we read.
_SCALAR_KINDS = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}


def parse(body: Column) -> Column:
    """Parse JSON text into a variant; invalid text gives NULL."""
    return F.try_parse_json(body)


def is_one_value(body: Column) -> Column:
    """True when the text is exactly one JSON value.

    The parser stops after the first complete value and ignores what follows, so
    the text is parsed inside an array and inside an object: whatever follows the
    value breaks one of them.
    """
    listed = parse(F.concat(F.lit("["), body, F.lit("]")))
    named = parse(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return (F.try_variant_get(listed, "$[0]", "variant").isNotNull()
            & F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull())


def node(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), NULL when absent."""
    if path == "$":
        return doc
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """Type tag of a variant: STRING, BIGINT, VOID, OBJECT<...>, ARRAY<...> ..."""
    return F.schema_of_variant(value)


def typed(doc: Column, path: str, spark_type: str) -> Column:
    """Read ``path`` as ``spark_type`` when the JSON value has that kind, else NULL.

    ``bigint`` needs a JSON integer; a number with a fraction or exponent does
    not qualify.
    """
    value = node(doc, path)
    return F.when(kind(value) == _SCALAR_KINDS[spark_type],
                  F.try_variant_get(value, "$", spark_type))


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (empty ones included).

    Casting to an empty struct succeeds only for objects and touches no field,
    which is far cheaper than building the value's schema.
    """
    return F.try_variant_get(doc, path, "struct<>").isNotNull()


def array(doc: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL for any other value."""
    return F.try_variant_get(doc, path, "array<variant>")


def first_name(doc: Column, path: str) -> Column:
    """``name`` of the first element of the array at ``path`` (NULL if none)."""
    return typed(F.get(array(doc, path), 0), "$.name", "string")


def read_fields(doc: Column, fields: list[tuple[str, str, str]]) -> list[Column]:
    """Columns for a declared document schema given as (name, json path, type)."""
    return [typed(doc, path, spark_type).alias(name) for name, path, spark_type in fields]


def trimmed(body: Column) -> Column:
    """JSON text without surrounding JSON whitespace."""
    return F.btrim(body, F.lit(JSON_WHITESPACE))
