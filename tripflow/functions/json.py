"""JSON payload helpers built on Spark's variant type.

A payload is parsed once into a variant.  Members are then read by path
(a binary search in the variant's sorted keys), and typed values are taken
with a check of the JSON type, so a string ``"3.04"`` is not taken for a
number and ``2.5`` is not taken for an integer.  A member that is present
with a JSON null reads as a variant null, not SQL NULL, so presence checks
stay exact.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON integers.
_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
# JSON's insignificant white space.
_JSON_BLANKS = " \t\n\r"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def utf8_text(value: Column | str) -> Column:
    """Binary payload as text, or null when it is not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


def first_char(text: Column) -> Column:
    """First non-blank character of a JSON text: ``{`` for an object, ``[`` for an array..."""
    return F.substring(F.btrim(text, F.lit(_JSON_BLANKS)), 1, 1)


def parse_document(text: Column) -> Column:
    """Parse text as one complete JSON document; null when it is not one.

    The variant parser stops at the end of the first document and ignores what follows.  Inside an array and inside an
    object, text after the document breaks the surrounding value; only text that fits both is one document.
    """
    in_array = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when((F.size(in_array) == 1) & in_object.isNotNull(), F.get(in_array, F.lit(0)))


def path(name: str) -> str:
    """Variant path of a top-level member."""
    if _IDENTIFIER.match(name):
        return f"$.{name}"
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    """Member ``name`` of an object (a variant), or SQL NULL when absent or not an object."""
    return F.try_variant_get(v, path(name), "variant")


def has_fields(v: Column, names) -> Column:
    """Whether the object has every member in ``names`` (any value, even null)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & field(v, n).isNotNull()
    return cond


def as_array(v: Column) -> Column:
    """The variant as an array of elements, or null if not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_kind(v: Column) -> Column:
    """The JSON type of a variant (``BIGINT``, ``DECIMAL(3,2)``, ``STRING``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def json_int(v: Column, kind: Column | None = None) -> Column:
    """A JSON integer that fits 32 bits, else null (floats, strings, null, big numbers).

    Here and below, ``kind`` is the value's ``json_kind`` where it is known already.
    """
    return F.when((json_kind(v) if kind is None else kind).isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "int"))


def json_number(v: Column, to: str = "double", kind: Column | None = None) -> Column:
    """Any JSON number (integer, decimal or exponent) as ``to``, else null."""
    kind = json_kind(v) if kind is None else kind
    is_number = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", to))


def json_string(v: Column, kind: Column | None = None) -> Column:
    """A JSON string, else null."""
    return F.when((json_kind(v) if kind is None else kind) == "STRING", F.try_variant_get(v, "$", "string"))
