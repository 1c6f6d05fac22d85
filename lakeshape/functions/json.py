"""JSON text to typed fields with Spark's variant type.

``try_parse_json`` validates the text once; each field is then read with a check
on its JSON kind, so that a quoted number is not taken for an integer and a
number is not taken for text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER = "end of body"
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_json_object(body: Column | str) -> Column:
    """A variant for text that is one valid JSON object and nothing else, else NULL
    (arrays, scalars and text after the object included; an object that repeats a
    field name is invalid, as its value would be ambiguous).

    The parser stops at the end of the first value, so the text is parsed as the
    first element of an array whose second and last element must be the one put there."""
    body = F.col(body) if isinstance(body, str) else body
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_AFTER}"]')))
    # as a lambda's variable the pair is parsed once, though it is looked into twice
    alone = F.transform(
        F.array(pair),
        lambda v: F.when(
            (F.try_variant_get(v, "$[1]", "string") == _AFTER) & F.try_variant_get(v, "$[2]", "variant").isNull(),
            F.try_variant_get(v, "$[0]", "variant"),
        ),
    )
    return F.when(body.rlike(r"^\s*\{"), F.get(alone, 0))


def json_kind(v: Column, name: str) -> Column:
    """Variant type name of field ``name``: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``VOID`` for JSON null, ``OBJECT<...>``, ``ARRAY<...>``;
    NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def json_field(v: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed object; NULL when absent, JSON null or not of ``kind``.

    ``kind`` is ``string`` (JSON text), ``integer`` (JSON integer, as bigint) or
    ``number`` (any JSON number, as double).
    """
    t = json_kind(v, name)
    path = f"$.{name}"
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "integer":
        return F.when(t.isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))
    if kind == "number":
        is_number = t.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(is_number, F.try_variant_get(v, path, "double"))
    raise ValueError(f"unknown JSON kind {kind!r}")
