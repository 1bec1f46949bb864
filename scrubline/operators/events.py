"""Event lines: split, validity, typed decoding and entity rows.

`parse_events` is the single narrow projection every event-side operator starts
from. It splits each line once, parses every JSON slot once, and decides
validity; later operators read those bound columns instead of re-deriving them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import entities as E
from scrubline.functions.fields import (
    bind,
    decodes_as,
    present,
    slot_text,
    split_line,
    typed_value,
    wrapped_json,
)
from scrubline.functions.layout import Layout
from scrubline.session import configure

FIELDS = "fields"


def doc_column(field_name: str) -> str:
    """Name of the bound, bracket-wrapped variant of a JSON slot."""
    return f"json__{field_name}"


def entities_column(field_name: str) -> str:
    return f"entities__{field_name}"


def parse_events(lines: DataFrame, layout: Layout, entity_fields: Iterable[str] = (), all_bad_slots: bool = False) -> DataFrame:
    """Add `fields`, `field_count`, `is_valid`, `bad_slot` and bound JSON columns.

    With `all_bad_slots`, also `bad_slots`: every slot that does not decode, in order.

    `lines` needs a `value` column; its other columns are carried along. For
    each JSON slot a `json__<name>` variant is bound, and for each name in
    `entity_fields` an `entities__<name>` array of its entities.
    """
    configure(lines.sparkSession)
    with_fields = bind(lines, **{FIELDS: split_line(F.col("value"))})
    fields = F.col(FIELDS)
    json_slots = [s for s in layout.slots if s.type == "json"]
    with_docs = bind(
        with_fields,
        **{doc_column(s.name): wrapped_json(present(slot_text(fields, s.position))) for s in json_slots},
    )
    # Each slot's verdict is bound once: under a short-circuit AND or a CASE
    # branch Spark would not share it between is_valid and bad_slot.
    checks: dict[str, Column] = {}
    for s in layout.typed_slots:
        text = present(slot_text(fields, s.position))
        wrapped = F.col(doc_column(s.name)) if s.type == "json" else None
        checks[f"_ok_{s.position}"] = text.isNull() | decodes_as(text, s.type, wrapped)
    with_checks = bind(with_docs, **checks)
    count_ok = F.size(fields) == len(layout)
    is_valid = count_ok
    bad_slot = F.when(~count_ok, F.lit(None).cast("int"))
    for s in layout.typed_slots:
        ok = F.col(f"_ok_{s.position}")
        is_valid = is_valid & ok
        bad_slot = bad_slot.when(~ok, F.lit(s.position))
    keep = [F.col(c) for c in with_checks.columns if not c.startswith("_ok_")]
    if all_bad_slots:
        bad = [F.when(~F.col(f"_ok_{s.position}"), F.lit(s.position)) for s in layout.typed_slots]
        keep.append(F.array_compact(F.array(*bad).cast("array<int>")).alias("bad_slots"))
    parsed = with_checks.select(
        *keep,
        F.size(fields).alias("field_count"),
        is_valid.alias("is_valid"),
        bad_slot.alias("bad_slot"),
    )
    wanted = sorted(set(entity_fields))
    for name in wanted:
        if layout[name].type != "json":
            raise ValueError(f"{name!r} is not a JSON field of the event layout")
    return bind(parsed, **{entities_column(n): E.envelope_entities(F.col(doc_column(n))) for n in wanted})


def split_events(lines: DataFrame) -> DataFrame:
    """value, fields (every tab-separated field, trailing empty ones kept), field_count."""
    fields = split_line(F.col("value"))
    return lines.select("value", fields.alias("fields"), F.size(fields).alias("field_count"))


def event_validity(lines: DataFrame, layout: Layout) -> DataFrame:
    """value, field_count, is_valid, bad_slot for every line, repeats kept."""
    return parse_events(lines, layout).select("value", "field_count", "is_valid", "bad_slot")


def decode_events(lines: DataFrame, layout: Layout, columns: Iterable[str] | None = None) -> DataFrame:
    """Typed, named view of the valid lines: value plus one column per slot.

    Empty slots are null; JSON slots keep their text unchanged.
    """
    names = list(columns) if columns is not None else layout.names
    parsed = parse_events(lines, layout).where("is_valid")
    fields = F.col(FIELDS)
    cols = [F.col("value")]
    for name in names:
        s = layout[name]
        cols.append(typed_value(present(slot_text(fields, s.position)), s.type).alias(name))
    return parsed.select(*cols)


def field_text(layout: Layout, name: str) -> Column:
    """Non-empty raw text of a named slot of a parsed line, else null."""
    return present(slot_text(F.col(FIELDS), layout[name].position))


def entity_rows(lines: DataFrame, layout: Layout, fields: Iterable[str] | None = None) -> DataFrame:
    """One row per entity of each JSON slot of each valid line.

    Columns: value, field_name, position, schema (text or null), data (variant).
    """
    names = list(fields) if fields is not None else layout.json_fields
    parsed = parse_events(lines, layout, entity_fields=names).where("is_valid")
    per_field = F.array(
        *[
            F.struct(F.lit(n).alias("field_name"), F.col(entities_column(n)).alias("entities"))
            for n in names
        ]
    )
    by_field = parsed.select("value", F.inline(per_field))
    rows = by_field.select("value", "field_name", F.inline("entities"))
    return rows.select("value", "field_name", "position", "schema", "data")
