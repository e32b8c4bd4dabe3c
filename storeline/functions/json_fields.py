"""Typed access to fields of JSON request bodies.

Bodies are parsed into ``VARIANT`` values, which keep JSON types apart (the
number ``0`` and the string ``"0"`` differ, ``true`` is not ``1``), so the
request rules can be stated exactly and still run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOATING = ["DOUBLE", "FLOAT"]

# A whole number written as text: optional sign and ASCII digits, with
# surrounding white space allowed.
WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_body(body: Column | str) -> Column:
    """Body text to VARIANT; null unless the whole text is one JSON value.

    The parser ignores text after a value, so the body is parsed as the first of two list elements, and
    the second must follow it. That is a hash of the body, which no body can hold itself.
    """
    text = F.col(body) if isinstance(body, str) else body
    end = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == end, F.try_variant_get(pair, "$[0]", "variant"))


def field(value: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as VARIANT; null when absent or not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def element_list(value: Column, name: str) -> Column:
    """Field ``name`` as ARRAY<VARIANT>; null when absent or not a list."""
    return F.try_variant_get(value, f"$['{name}']", "array<variant>")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(value)


def is_numeric(value: Column) -> Column:
    t = json_type(value)
    return t.isin(_INTEGRAL + _FLOATING) | t.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_falsy_scalar(value: Column) -> Column:
    """Absent, JSON null, "", a zero number or false."""
    t = json_type(value)
    return (
        value.isNull()
        | F.is_variant_null(value)
        | ((t == "STRING") & (F.try_variant_get(value, "$", "string") == F.lit("")))
        | (is_numeric(value) & (F.try_variant_get(value, "$", "double") == F.lit(0.0)))
        | ((t == "BOOLEAN") & ~F.try_variant_get(value, "$", "boolean"))
    )


def is_missing(value: Column) -> Column:
    """Absent, null, "", 0, false, [] or {} -- what request rules call missing."""
    return F.coalesce(is_falsy_scalar(value) | F.to_json(value).isin("[]", "{}"), F.lit(True))


def whole_number(value: Column, sql_type: str = "bigint") -> Column:
    """The value as a whole number of ``sql_type``, or null.

    Whole means a JSON integer, a finite number truncated toward zero, true
    (1), or a string of optional sign and ASCII digits with surrounding white
    space.  Values outside ``sql_type`` give null.
    """
    t = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_numeric(value) | (t == "BOOLEAN"), F.try_variant_get(value, "$", sql_type))
        .when((t == "STRING") & text.rlike(WHOLE_TEXT),
              F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(sql_type))
    )


def positive_whole_state(value: Column, sql_type: str = "bigint") -> tuple[Column, Column]:
    """('missing' | 'invalid' | 'ok', number) for an id or quantity field."""
    number = whole_number(value, sql_type)
    state = (F.when(is_missing(value), F.lit("missing"))
             .when(number.isNotNull() & (number > 0), F.lit("ok"))
             .otherwise(F.lit("invalid")))
    return state, F.when(state == "ok", number)
