"""Column expressions that read model responses, entirely inside the JVM.

A response body is chat-completion JSON; its first choice's content holds the
model's reply, itself meant to be one JSON object. Spark's JSON readers accept
trailing text after a value, so strictness comes from parsing each text twice
as a variant: wrapped as ``[s]`` it must be an array of one element, and
wrapped as ``[s,0]`` an array of two. Only a lone JSON value passes both: any
trailing token would have to be ``]`` in the first case and ``,`` in the
second. Non-standard JSON (single quotes, NaN, unquoted names) never parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.functions.text import strip_ws

# A string confidence is usable when, after stripping, it is a finite decimal
# number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
FENCE = "```"


def lone_json_value(s: Column) -> Column:
    """The variant of ``s`` when it is exactly one JSON value, else NULL."""
    one = F.try_parse_json(F.concat(F.lit("["), s, F.lit("]")))
    two = F.try_parse_json(F.concat(F.lit("["), s, F.lit(",0]")))
    n1 = F.array_size(F.try_variant_get(one, "$", "array<variant>"))
    n2 = F.array_size(F.try_variant_get(two, "$", "array<variant>"))
    return F.when((n1 == 1) & (n2 == 2), F.variant_get(one, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    """The JSON type name of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID, a numeric type."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def first_choice_content(body_value: Column) -> Column:
    """``choices[0].message.content`` when it is a string, else NULL."""
    content = F.variant_get(body_value, "$.choices[0].message.content", "variant")
    return F.when(variant_type(content) == "STRING", F.variant_get(content, "$", "string"))


def usage_tokens(body_value: Column, field: str) -> Column:
    """``usage.<field>`` as a long, 0 when usage or the field is absent or null."""
    return F.coalesce(F.try_variant_get(body_value, f"$.usage.{field}", "bigint"), F.lit(0).cast("bigint"))


def unfence(content: Column) -> Column:
    """Strip white space; a reply fenced in backticks loses the fence and a ``json`` tag."""
    s = strip_ws(content)
    inner = strip_ws(F.regexp_replace(F.btrim(s, F.lit("`")), "^json", ""))
    return F.when(s.startswith(FENCE), inner).otherwise(s)


def confidence_value(value: Column) -> Column:
    """The ``confidence`` member of a reply object, as a variant (NULL when absent)."""
    return F.variant_get(value, "$.confidence", "variant")


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def reply_confidence(c: Column) -> Column:
    """Numeric confidence from the variant ``c``, NULL when it is unusable.

    Absent, null, empty string and false give 0; true gives 1; numbers keep
    their value; a string holding a finite decimal gives its value. Any other
    string, an object, an array or a number too large for a double is unusable.
    """
    kind = variant_type(c)
    as_text = F.try_variant_get(c, "$", "string")
    stripped = strip_ws(as_text)
    numeric_kinds = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]
    return (
        F.when(c.isNull() | (kind == "VOID"), F.lit(0.0))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(c, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(kind.isin(numeric_kinds), _finite(F.try_variant_get(c, "$", "double")))
        .when((kind == "STRING") & (as_text == ""), F.lit(0.0))
        .when((kind == "STRING") & stripped.rlike(DECIMAL_PATTERN), _finite(stripped.cast("double")))
    )


__all__ = [
    "DECIMAL_PATTERN",
    "confidence_value",
    "first_choice_content",
    "lone_json_value",
    "reply_confidence",
    "unfence",
    "usage_tokens",
    "variant_type",
]
