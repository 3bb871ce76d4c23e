"""Typed access to fields of JSON text columns.

Bodies and payloads are parsed once into a ``VARIANT`` with
``try_parse_json`` (NULL for text that is not JSON), which keeps each field's
JSON type.  That lets validation tell the number 12 from the string "12"
and a boolean from the text "true", all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_DIGITS = r"^[0-9]+(\.0)?$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def parse(text: Column) -> Column:
    """The JSON text as a VARIANT, NULL when it does not parse."""
    return F.try_parse_json(text)


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field_type(doc: Column, name: str) -> Column:
    """JSON type of a field: BIGINT, DECIMAL(p,s), STRING, BOOLEAN, VOID (null), ... or NULL when absent."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def is_present(doc: Column, name: str) -> Column:
    """The field exists and is not JSON null."""
    t = field_type(doc, name)
    return t.isNotNull() & (t != "VOID")


def has_key(doc: Column, name: str) -> Column:
    """The field exists, JSON null included."""
    return field_type(doc, name).isNotNull()


def text(doc: Column, name: str) -> Column:
    """A string field's text; NULL for other JSON types."""
    return F.when(field_type(doc, name) == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def boolean(doc: Column, name: str) -> Column:
    """A JSON boolean field; NULL for other JSON types."""
    return F.when(field_type(doc, name) == "BOOLEAN", F.try_variant_get(doc, f"$.{name}", "boolean"))


def integer_like(doc: Column, name: str, dtype: str = "bigint") -> Column:
    """The field as an integer when it is integer-like, else NULL.

    Integer-like: a JSON integer, a JSON number with no fraction (12.0), or
    a string of decimal digits with an optional trailing '.0' ("12", "12.0").
    Not "12x", "", booleans or fractional numbers.
    """
    t = field_type(doc, name)
    raw = F.try_variant_get(doc, f"$.{name}", "string")
    numeric = t.isin(*_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))
    digits = (t == "STRING") & raw.rlike(_DIGITS)
    whole = F.regexp_replace(raw, r"\.0$", "")
    return F.when(numeric | digits, whole.try_cast(dtype))


def number(doc: Column, name: str) -> Column:
    """A JSON number, or text that holds a decimal number, as a double; else NULL."""
    t = field_type(doc, name)
    raw = F.try_variant_get(doc, f"$.{name}", "string")
    numeric = t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL(")
    return F.when(numeric | ((t == "STRING") & raw.rlike(_DECIMAL)), raw.try_cast("double"))


def is_integer_like(doc: Column, name: str) -> Column:
    return integer_like(doc, name).isNotNull()


# DuckDB expressions of the same rules, for reference SQL over raw JSON text.
DUCK_INTEGER_LIKE = """(CASE
  WHEN json_type({doc}, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string({doc}, '$.{f}') AS BIGINT)
  WHEN json_type({doc}, '$.{f}') = 'DOUBLE'
       AND regexp_matches(json_extract({doc}, '$.{f}')::VARCHAR, '^-?[0-9]+\\.0*$')
    THEN try_cast(regexp_replace(json_extract({doc}, '$.{f}')::VARCHAR, '\\.0*$', '') AS BIGINT)
  WHEN json_type({doc}, '$.{f}') = 'VARCHAR' AND regexp_matches(json_extract_string({doc}, '$.{f}'), '^[0-9]+(\\.0)?$')
    THEN try_cast(regexp_replace(json_extract_string({doc}, '$.{f}'), '\\.0$', '') AS BIGINT)
END)"""


def duck_integer_like(doc: str, field: str) -> str:
    return DUCK_INTEGER_LIKE.format(doc=doc, f=field)
