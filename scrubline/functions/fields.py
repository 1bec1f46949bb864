"""Column expressions over the raw text of an event line and its slots.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Typed checks are exact: a regular expression fixes the accepted
text, and a `try_` conversion adds range and calendar checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

INT_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def split_line(value: Column) -> Column:
    """Cut a line at every tab, keeping empty fields, also trailing ones."""
    return F.split(value, TAB, -1)


def slot_text(fields: Column, position: int) -> Column:
    """Raw text of a slot, null when the line is too short."""
    return F.get(fields, position)


def present(text: Column) -> Column:
    """The slot's text, or null when it is empty (a missing value)."""
    return F.nullif(text, F.lit(""))


def wrapped_json(text: Column) -> Column:
    """Parse a JSON field as the single element of an array.

    Spark's JSON parser stops after the first complete value and ignores what
    follows, so `{"a":1} x` would parse. Wrapping the text in brackets makes any
    trailing content an error or a second element, which `json_document_ok`
    detects. Paths into the document are prefixed with `$[0]`.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def json_document_ok(text: Column, wrapped: Column) -> Column:
    """True iff `text` is exactly one complete JSON document.

    The bracket wrapping must give a one-element array. A document followed by
    an unbalanced `]` would still close the wrapper early, so the text is also
    streamed as the member of an object, where that `]` is an error.
    """
    one_element = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(one_element & as_member, F.lit(False))


def decodes_as(text: Column, slot_type: str, wrapped: Column | None = None) -> Column:
    """True iff a non-empty slot text decodes as `slot_type`."""
    if slot_type == "string":
        return F.lit(True)
    if slot_type == "int":
        return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))
    if slot_type == "bigint":
        return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))
    if slot_type == "timestamp":
        parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
        return F.coalesce(text.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull(), F.lit(False))
    if slot_type == "json":
        return json_document_ok(text, wrapped if wrapped is not None else wrapped_json(text))
    raise ValueError(f"unknown slot type {slot_type!r}")


def typed_value(text: Column, slot_type: str) -> Column:
    """Typed value of a slot known to decode; null for an empty slot."""
    if slot_type in ("string", "json"):
        return text
    if slot_type == "int":
        return text.try_cast("int")
    if slot_type == "bigint":
        return text.try_cast("bigint")
    if slot_type == "timestamp":
        return F.when(text.rlike(TIMESTAMP_PATTERN), F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)))
    raise ValueError(f"unknown slot type {slot_type!r}")


def bind(df, **columns: Column):
    """Add computed columns that later filters cannot re-inline.

    Catalyst pushes a filter below the projection that defines its inputs and
    substitutes their definitions, so an expensive column used twice is computed
    twice. Generating the columns from a one-element array keeps them as real
    attributes; the generator is code-generated and costs one row copy.
    """
    if not columns:
        return df
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
