"""The positional layout of an event line.

An archive line is a fixed sequence of tab-separated slots with no header. The
layout names each slot and gives the type its text must decode as. It is
metadata: a few hundred slots at most, known before any event is read, so it is
held on the driver and turned into literal column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

SLOT_TYPES = ("string", "int", "bigint", "timestamp", "json")

# A layout larger than this is not a line layout; refuse to pull it to the driver.
MAX_SLOTS = 10_000


@dataclass(frozen=True)
class Slot:
    position: int
    name: str
    type: str


class Layout:
    """Ordered slots of an event line, addressed by position or name."""

    def __init__(self, slots: Iterable[Slot]):
        ordered = tuple(sorted(slots, key=lambda s: s.position))
        if not ordered:
            raise ValueError("a layout needs at least one slot")
        for expected, slot in enumerate(ordered):
            if slot.position != expected:
                raise ValueError(f"layout positions must run from 0 without gaps; missing {expected}")
            if slot.type not in SLOT_TYPES:
                raise ValueError(f"slot {slot.name!r} has unknown type {slot.type!r}")
        names = [s.name for s in ordered]
        if len(set(names)) != len(names):
            raise ValueError("layout field names must be unique")
        self.slots = ordered
        self._by_name = {s.name: s for s in ordered}

    def __len__(self) -> int:
        return len(self.slots)

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def __getitem__(self, name: str) -> Slot:
        try:
            return self._by_name[name]
        except KeyError:
            raise KeyError(f"{name!r} is not a field of the event layout") from None

    @property
    def names(self) -> list[str]:
        return [s.name for s in self.slots]

    @property
    def json_fields(self) -> list[str]:
        return [s.name for s in self.slots if s.type == "json"]

    @property
    def typed_slots(self) -> list[Slot]:
        """Slots whose text can fail to decode; string slots always decode."""
        return [s for s in self.slots if s.type != "string"]

    @classmethod
    def from_table(cls, table: DataFrame) -> Layout:
        """Build a layout from a (position, field_name, field_type) table."""
        rows = table.select("position", "field_name", "field_type").limit(MAX_SLOTS + 1).collect()
        if len(rows) > MAX_SLOTS:
            raise ValueError(f"layout table has more than {MAX_SLOTS} slots")
        return cls(Slot(int(r.position), r.field_name, r.field_type) for r in rows)
