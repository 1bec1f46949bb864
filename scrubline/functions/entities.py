"""Self-describing entities: envelopes, schema keys, schema criteria and paths.

A JSON slot holds an envelope `{"schema": <key>, "data": ...}` whose `data` is
one entity or an array of them; an entity is `{"schema": <key>, "data": {...}}`.
Keys look like `iglu:<vendor>/<name>/<format>/<model>-<revision>-<addition>`.
A schema criterion is a key whose version parts may be `*`.

Documents are Spark variants, so one parse serves every path that is read from
them, and JSON types are kept: the number 7 is never taken for the text "7".
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTITY_STRUCT = "struct<schema: variant, data: variant>"

# "\z" is the very end of a text; "$" would also accept a line end after the match.
KEY_PATTERN = r"^iglu:([^/]+)/([^/]+)/([^/]+)/([0-9]+)-([0-9]+)-([0-9]+)\z"
CRITERION_PATTERN = r"^iglu:([^/]+)/([^/]+)/([^/]+)/([0-9]+|\*)-([0-9]+|\*)-([0-9]+|\*)\z"
# '$' then steps: .name (letters, digits, '_'), ['text'] or [digits].
PATH_PATTERN = r"^\$(\.[\p{L}\p{N}_]+|\['[^']*'\]|\[[0-9]+\])*\z"

_CRITERION_RE = re.compile(r"iglu:([^/]+)/([^/]+)/([^/]+)/([0-9]+|\*)-([0-9]+|\*)-([0-9]+|\*)", re.S)
_KEY_RE = re.compile(KEY_PATTERN.removesuffix(r"\z"))
_STEP_RE = re.compile(r"\.([^\W]+)|\['([^']*)'\]|\[([0-9]+)\]")
_INT_MAX = 2**31 - 1


# ---------------------------------------------------------------- envelopes


def envelope_data_path(doc_prefix: str = "$[0]") -> str:
    return f"{doc_prefix}.data"


def envelope_shape(wrapped: Column, doc_prefix: str = "$[0]") -> Column:
    """'array', 'object' or 'other' for the envelope's data member."""
    path = envelope_data_path(doc_prefix)
    is_array = F.try_variant_get(wrapped, path, "array<variant>").isNotNull()
    is_object = F.try_variant_get(wrapped, path, ENTITY_STRUCT).isNotNull()
    return F.when(is_array, "array").when(is_object, "object").otherwise("other")


def json_string(v: Column) -> Column:
    """The text of a variant when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def envelope_entities(wrapped: Column, doc_prefix: str = "$[0]") -> Column:
    """array<struct<position int, schema string, data variant>> of an envelope.

    Each object element of an array `data`, or `data` itself when it is an
    object; nothing for anything else. `schema` is null unless a JSON string.
    """
    path = envelope_data_path(doc_prefix)
    elements = F.try_variant_get(wrapped, path, "array<variant>")
    single = F.try_variant_get(wrapped, path, ENTITY_STRUCT)
    from_array = F.filter(
        F.transform(
            elements,
            lambda e, i: F.struct(i.alias("position"), F.try_variant_get(e, "$", ENTITY_STRUCT).alias("ent")),
        ),
        lambda x: x["ent"].isNotNull(),
    )
    from_object = F.filter(
        F.array(F.struct(F.lit(0).alias("position"), single.alias("ent"))),
        lambda x: x["ent"].isNotNull(),
    )
    raw = F.coalesce(from_array, from_object)
    return F.transform(raw, lambda x: _entity(x["position"], json_string(x["ent"]["schema"]), x["ent"]["data"]))


def _entity(position: Column, schema: Column, data: Column) -> Column:
    """The entity struct, with its schema key parsed once for every criterion.

    `prefix` is `iglu:<vendor>/<name>/<format>/` and `version` the three
    numbers, both null unless the key is well formed.
    """
    well_formed = F.coalesce(schema.rlike(KEY_PATTERN), F.lit(False))
    numbers = F.transform(F.split(F.regexp_extract(schema, r"/([^/]*)$", 1), "-", -1), lambda x: x.try_cast("int"))
    return F.struct(
        position.alias("position"),
        schema.alias("schema"),
        data.alias("data"),
        F.when(well_formed, F.regexp_extract(schema, r"(?s)^(.*/)[^/]*\z", 1)).alias("prefix"),
        F.when(well_formed, numbers).alias("version"),
    )


# ---------------------------------------------------------------- schema keys


def schema_key_parts(schema: Column) -> Column:
    """struct(is_valid, vendor, name, format, model, revision, addition)."""
    matches = F.coalesce(schema.rlike(KEY_PATTERN), F.lit(False))
    numbers = [F.regexp_extract(schema, KEY_PATTERN, i).try_cast("int") for i in (4, 5, 6)]
    ok = matches & numbers[0].isNotNull() & numbers[1].isNotNull() & numbers[2].isNotNull()
    texts = [F.regexp_extract(schema, KEY_PATTERN, i) for i in (1, 2, 3)]
    return F.struct(
        ok.alias("is_valid"),
        F.when(ok, texts[0]).alias("vendor"),
        F.when(ok, texts[1]).alias("name"),
        F.when(ok, texts[2]).alias("format"),
        F.when(ok, numbers[0]).alias("model"),
        F.when(ok, numbers[1]).alias("revision"),
        F.when(ok, numbers[2]).alias("addition"),
    )


def criterion_parts(criterion: Column) -> Column:
    """struct(is_valid, vendor, name, format, model, revision, addition) of a criterion.

    A `*` part is null (any value fits). A number too large for 32 bits can fit
    no key and becomes -1.
    """
    ok = F.coalesce(criterion.rlike(CRITERION_PATTERN), F.lit(False))

    def number(i: int) -> Column:
        text = F.regexp_extract(criterion, CRITERION_PATTERN, i)
        return F.when(ok & (text != "*"), F.coalesce(text.try_cast("int"), F.lit(-1)))

    return F.struct(
        ok.alias("is_valid"),
        *[F.when(ok, F.regexp_extract(criterion, CRITERION_PATTERN, i)).alias(n) for i, n in ((1, "vendor"), (2, "name"), (3, "format"))],
        number(4).alias("model"),
        number(5).alias("revision"),
        number(6).alias("addition"),
    )


def key_fits_criterion(key: Column, crit: Column) -> Column:
    """Both arguments are structs from `schema_key_parts` and `criterion_parts`."""
    same = (key["vendor"] == crit["vendor"]) & (key["name"] == crit["name"]) & (key["format"] == crit["format"])
    versions = [crit[p].isNull() | (key[p] == crit[p]) for p in ("model", "revision", "addition")]
    return F.coalesce(key["is_valid"] & crit["is_valid"] & same & versions[0] & versions[1] & versions[2], F.lit(False))


@dataclass(frozen=True)
class SchemaCriterion:
    vendor: str
    name: str
    format: str
    version: tuple[int | None, int | None, int | None]  # None is a wildcard; -1 fits nothing

    @classmethod
    def parse(cls, text: str) -> SchemaCriterion:
        m = _CRITERION_RE.fullmatch(text)
        if m is None:
            raise ValueError("malformed schema criterion")
        parts = []
        for p in m.group(4, 5, 6):
            parts.append(None if p == "*" else (int(p) if int(p) <= _INT_MAX else -1))
        return cls(m.group(1), m.group(2), m.group(3), tuple(parts))

    @property
    def prefix(self) -> str:
        return f"iglu:{self.vendor}/{self.name}/{self.format}/"

    def fits_key(self, key: str) -> bool:
        """Test the text of a schema key against this criterion."""
        m = _KEY_RE.fullmatch(key)
        if m is None or m.group(1, 2, 3) != (self.vendor, self.name, self.format):
            return False
        return all(int(n) <= _INT_MAX and want in (None, int(n)) for n, want in zip(m.group(4, 5, 6), self.version, strict=True))

    def fits_entity(self, entity: Column) -> Column:
        """Test an entity struct from `envelope_entities` against this criterion."""
        if any(p == -1 for p in self.version):
            return F.lit(False)
        test = entity["prefix"] == F.lit(self.prefix)
        for i, want in enumerate(self.version):
            number = F.get(entity["version"], i)
            test = test & (number.isNotNull() if want is None else (number == F.lit(want)))
        return F.coalesce(test, F.lit(False))

    def fits(self, schema: Column) -> Column:
        """Literal test of an entity's schema text against this criterion."""
        if any(p == -1 for p in self.version):
            return F.lit(False)
        prefix = f"iglu:{self.vendor}/{self.name}/{self.format}/"
        rest = F.substring(schema, len(prefix) + 1, _INT_MAX)
        parts = F.split(rest, "-", -1)
        test = schema.startswith(prefix) & rest.rlike(r"^[0-9]+-[0-9]+-[0-9]+\z")
        for i, want in enumerate(self.version):
            number = F.get(parts, i).try_cast("int")
            test = test & (number.isNotNull() if want is None else (number == F.lit(want)))
        return F.coalesce(test, F.lit(False))


# ---------------------------------------------------------------- paths


def compile_path(path: str) -> str | None:
    """Canonical Spark variant path for a path in the accepted grammar.

    Returns None when the path can never select a value (an index beyond 32
    bits). Raises ValueError for text outside the grammar.
    """
    if not path.startswith("$"):
        raise ValueError("a path starts with '$'")
    pos, out = 1, ["$"]
    while pos < len(path):
        m = _STEP_RE.match(path, pos)
        if m is None:
            raise ValueError("unsupported path step")
        name, quoted, index = m.groups()
        if index is not None:
            if int(index) > _INT_MAX:
                return None
            out.append(f"[{int(index)}]")
        else:
            out.append("['" + (name if name is not None else quoted) + "']")
        pos = m.end()
    return "".join(out)


def path_steps(path: str) -> list[str | int]:
    """Member names and element numbers of a path in the accepted grammar."""
    steps = (m.groups() for m in _STEP_RE.finditer(path, 1))
    return [int(index) if index is not None else name if name is not None else quoted for name, quoted, index in steps]


def string_at(data: Column, spark_path: str | None) -> Column:
    """The JSON string at a compiled path of `data`, unescaped; else null."""
    if spark_path is None:
        return F.lit(None).cast("string")
    found = F.try_variant_get(data, spark_path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(data, spark_path, "string"))


def string_in(data: Column, spark_path: str | None, values: list[str]) -> Column:
    """The JSON string at a path is one of `values`; the cheap test goes first."""
    if spark_path is None or not values:
        return F.lit(False)
    as_text = F.try_variant_get(data, spark_path, "string")
    is_string = F.schema_of_variant(F.try_variant_get(data, spark_path, "variant")) == "STRING"
    return F.coalesce(as_text.isin(values) & is_string, F.lit(False))
