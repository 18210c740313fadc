"""Reading a model's JSON answer with built-in variant functions.

An answer is valid when, apart from surrounding white space, it is exactly one JSON object with no
repeated key and no NaN or Infinity. ``try_parse_json`` already refuses repeated keys, non-numeric
numbers, single quotes, leading zeros, truncation and fences, but it stops reading after the first
complete value. Two parses close that gap exactly: ``[raw]`` must hold one element and
``[raw,0]`` two. Any text after the first value either breaks both parses or, if it begins with
``]``, ends the second array after one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.rubric import MISSING_TEXT

# Leading white space as JSON defines it, followed by the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"

# A JSON string holding an optional sign and ASCII digits, with surrounding white space allowed.
_PADDED_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"


def answer_object(raw: Column) -> Column:
    """The parsed answer as a VARIANT object, or NULL when ``raw`` is not one well-formed object."""
    single = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    paired = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(",0]")))
    first = F.try_variant_get(single, "$[0]", "variant")
    whole = (
        raw.rlike(_OBJECT_START)
        & first.isNotNull()
        & F.try_variant_get(single, "$[1]", "variant").isNull()
        & F.try_variant_get(paired, "$[1]", "variant").isNotNull()
    )
    return F.when(whole, first)


def field_value(obj: Column, field: str) -> Column:
    """The raw VARIANT value of one top-level key; NULL when the key is missing."""
    return F.try_variant_get(obj, f"$.{field}", "variant")


def lenient_integer(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Convert a VARIANT answer value to BIGINT by the lenient rules of the scoring job.

    Strings: 'true'/'false' in any case (unpadded) give 1/0; a sign and ASCII digits, padding
    allowed, give that integer; anything else is NULL. Booleans give 1/0, numbers are truncated
    toward zero, and null, lists, objects and out-of-range numbers are NULL. No range check.
    ``kind`` (``schema_of_variant``) and ``text`` (the value read as a string) can be passed in when
    already computed.
    """
    kind = F.schema_of_variant(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string") if text is None else text
    from_text = (
        F.when(F.lower(text) == "true", F.lit(1).cast("bigint"))
        .when(F.lower(text) == "false", F.lit(0).cast("bigint"))
        .otherwise(F.regexp_extract(text, _PADDED_INTEGER, 1).try_cast("bigint"))
    )
    scalar = ~(kind.startswith("ARRAY") | kind.startswith("OBJECT") | (kind == "VOID"))
    return (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(kind == "STRING", from_text)
        .when(scalar, F.try_variant_get(value, "$", "bigint"))
    )


def description_text(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """The free-text field: a JSON string as it is, 'N/A' when missing or null, else compact JSON."""
    kind = F.schema_of_variant(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string") if text is None else text
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(MISSING_TEXT))
        .when(kind == "STRING", text)
        .otherwise(F.to_json(value))
    )


def object_keys(obj: Column) -> Column:
    """Ascending (byte order) list of an object's top-level keys."""
    return F.sort_array(F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>")))
