"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.columns import col


def parsed(text: str | Column) -> Column:
    """The text as a variant that ``whole_object`` can judge; this is the one costly step.

    JSON parsers stop at the end of the first value and ignore what follows. Inside an
    array with an end mark, anything that follows breaks the syntax or adds elements.
    """
    return F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(',"end"]')))


def whole_object(whole: Column) -> Column:
    """What ``parsed`` read, if it is one whole JSON object, else NULL."""
    value = F.try_variant_get(whole, "$[0]", "variant")
    alone = (F.try_variant_get(whole, "$[1]", "string") == "end") & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def json_object(text: str | Column) -> Column:
    """The text as a variant when it is one whole JSON object, else NULL."""
    return whole_object(parsed(text))


def json_number(obj: Column, path: str) -> Column:
    """A finite number at ``path``, written as a number or a numeric string; NULL otherwise."""
    kind = F.schema_of_variant(F.try_variant_get(obj, path, "variant"))
    number = F.try_variant_get(obj, path, "double")
    return F.when((kind != "BOOLEAN") & (F.abs(number) < float("inf")) & ~F.isnan(number), number)
