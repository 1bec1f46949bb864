"""Matching events against removal criteria.

Criteria are grouped by selector, `(kind, field_name, schema_criterion,
json_path)`: where to look, without the value. Selectors are few (they name
places in the event model, not people), so they are collected and compiled into
literal expressions. Values may be many, so they are handled in one of two
physical forms that give the same verdicts:

* literal form: up to `LITERAL_CAP` distinct values are inlined, one `isin`
  (a hash set once over ten values) per selector. Flagging is then a single
  narrow pass over the archive with no shuffle at all.
* join form: beyond the cap, each valid line is exploded to its candidate texts
  per selector, semi-joined to the criteria values, and the distinct hit lines
  are joined back onto the archive. A line stands there by its digest, so that
  its text isn't copied for each candidate, and only lines that a bitmap of the
  hit digests lets through are moved for that join. The values are broadcast; when they
  are too many for that, they are first reduced to those that the lines hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import entities as E
from scrubline.functions.fields import present, slot_text
from scrubline.functions.layout import Layout
from scrubline.operators.criteria import CRITERION, SELECTOR
from scrubline.operators.events import FIELDS, entities_column, parse_events
from scrubline.operators.members import id_bitmap
from scrubline.session import materialize

# Distinct criteria values inlined into the plan before switching to a join.
LITERAL_CAP = 10_000
# Selectors become one expression each; beyond this the plan itself is the problem.
MAX_SELECTORS = 5_000
# A criteria-side table is broadcast only when its row count is at most this.
BROADCAST_ROWS = 2_000_000

CANDIDATE = "struct<sel_id: int, text: string>"
# Column with a line's digest, which stands for its text in joins.
LINE_KEY = "_line_key"


def line_key(value: Column) -> Column:
    """The SHA-256 digest of a line; lines with the same text have the same one."""
    return F.unhex(F.sha2(value, 256)).alias(LINE_KEY)


def balanced(op, cols: list[Column], empty: Column) -> Column:
    """Combine predicates as a balanced tree, keeping the plan shallow."""
    if not cols:
        return empty
    while len(cols) > 1:
        cols = [op(cols[i], cols[i + 1]) if i + 1 < len(cols) else cols[i] for i in range(0, len(cols), 2)]
    return cols[0]


def any_of(cols: list[Column]) -> Column:
    return balanced(lambda a, b: a | b, cols, F.lit(False))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only after counting that it holds at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass(frozen=True)
class Selector:
    sel_id: int
    kind: str
    field_name: str
    schema_criterion: str | None
    json_path: str | None

    @property
    def criterion(self) -> E.SchemaCriterion | None:
        return E.SchemaCriterion.parse(self.schema_criterion) if self.kind == "json" else None

    @property
    def spark_path(self) -> str | None:
        return E.compile_path(self.json_path) if self.kind == "json" else None

    def can_match(self) -> bool:
        if self.kind == "field":
            return True
        crit = self.criterion
        return self.spark_path is not None and all(v != -1 for v in crit.version)


def _exists_entity(entities: Column, test) -> Column:
    return F.coalesce(F.exists(entities, test), F.lit(False))


class CompiledCriteria:
    """Decoded criteria compiled against a layout, ready to flag lines."""

    def __init__(self, decoded: DataFrame, layout: Layout, literal_cap: int = LITERAL_CAP):
        self.layout = layout
        self.spark = decoded.sparkSession
        sel_rows = (
            decoded.groupBy(*SELECTOR)
            .agg(F.approx_count_distinct("match_value").alias("n"))
            .limit(MAX_SELECTORS + 1)
            .collect()
        )
        if len(sel_rows) > MAX_SELECTORS:
            raise ValueError(f"more than {MAX_SELECTORS} distinct selectors in one criteria set")
        key = lambda r: (r.kind, r.field_name, r.schema_criterion or "", r.json_path or "")
        sel_rows = sorted(sel_rows, key=key)
        self.selectors = [
            Selector(i, r.kind, r.field_name, r.schema_criterion, r.json_path) for i, r in enumerate(sel_rows)
        ]
        sel_df = self.spark.createDataFrame(
            [(s.sel_id, s.kind, s.field_name, s.schema_criterion, s.json_path) for s in self.selectors],
            "sel_id int, kind string, field_name string, schema_criterion string, json_path string",
        )
        cond = reduce(
            lambda a, b: a & b,
            [decoded[c].eqNullSafe(sel_df[c]) for c in SELECTOR],
        )
        # Criteria lines with their selector id: (file, line_no, sel_id, <criterion>).
        self.lines = decoded.join(F.broadcast(sel_df), cond).select(
            "file", "line_no", "sel_id", *[decoded[c] for c in CRITERION]
        )
        self.values = self.lines.select("sel_id", "match_value").distinct()
        estimate = sum(int(r.n) for r in sel_rows)
        self.literal: dict[int, list[str]] | None = None
        if estimate <= literal_cap * 2:
            # One bounded collect decides the form: more than the cap means a join.
            rows = self.values.limit(literal_cap + 1).collect()
            if len(rows) <= literal_cap:
                grouped: dict[int, list[str]] = {s.sel_id: [] for s in self.selectors}
                for r in rows:
                    grouped[r.sel_id].append(r.match_value)
                self.literal = {k: sorted(v) for k, v in grouped.items()}

    @property
    def is_literal(self) -> bool:
        return self.literal is not None

    @property
    def entity_fields(self) -> list[str]:
        return sorted({s.field_name for s in self.selectors if s.kind == "json"})

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_events(lines, self.layout, entity_fields=self.entity_fields)

    # ------------------------------------------------------------ literal form

    def selector_predicate(self, s: Selector, values: list[str]) -> Column:
        """A parsed line is hit by selector `s` with one of `values`."""
        if not values or not s.can_match():
            return F.lit(False)
        if s.kind == "field":
            text = present(slot_text(F.col(FIELDS), self.layout[s.field_name].position))  # an empty slot matches nothing
            return F.coalesce(text.isin(values), F.lit(False))
        crit, path = s.criterion, s.spark_path
        return _exists_entity(
            F.col(entities_column(s.field_name)),
            lambda e: crit.fits_entity(e) & E.string_in(e["data"], path, values),
        )

    @cached_property
    def hit_predicate(self) -> Column:
        """Some criterion hits a parsed line. Built once, since thousands of inlined values take seconds."""
        assert self.literal is not None
        return any_of([self.selector_predicate(s, self.literal[s.sel_id]) for s in self.selectors])

    # ------------------------------------------------------------ join form

    def selector_candidates(self, s: Selector) -> Column:
        """array<struct<sel_id, text>> of what selector `s` compares on a line."""
        sel = F.lit(s.sel_id)
        if not s.can_match():
            return F.array().cast(f"array<{CANDIDATE}>")
        if s.kind == "field":
            text = present(slot_text(F.col(FIELDS), self.layout[s.field_name].position))
            return F.array(F.struct(sel.alias("sel_id"), text.alias("text")))
        crit, path = s.criterion, s.spark_path
        fitting = F.filter(F.col(entities_column(s.field_name)), lambda e: crit.fits_entity(e))
        return F.transform(fitting, lambda e: F.struct(sel.alias("sel_id"), E.string_at(e["data"], path).alias("text")))

    def candidates(self) -> Column:
        """Distinct (sel_id, text) pairs a parsed line offers to the criteria."""
        parts = [self.selector_candidates(s) for s in self.selectors]
        if not parts:
            return F.array().cast(f"array<{CANDIDATE}>")
        everything = F.concat(*parts) if len(parts) > 1 else parts[0]
        return F.array_distinct(F.filter(everything, lambda c: c["text"].isNotNull()))

    def candidate_rows(self, lines: DataFrame, keep: list[str | Column] | None = None) -> DataFrame:
        """One row per valid line occurrence and distinct candidate: keep..., sel_id, text."""
        keep = keep or ["value"]
        parsed = self.parse(lines).where("is_valid")
        return parsed.select(*keep, F.inline(self.candidates()))

    @cached_property
    def broadcasts_values(self) -> bool:
        return self.values.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    def sought(self, lines: DataFrame) -> DataFrame:
        """sel_id and text of the criteria values that `lines` may hold, few enough to broadcast if possible."""
        values = self.values.withColumnRenamed("match_value", "text")
        if self.broadcasts_values:
            return F.broadcast(values)
        held = self.parse(lines.select("value")).where("is_valid").select(F.inline(self.candidates())).distinct()
        return bounded_broadcast(materialize(values.join(held, ["sel_id", "text"], "left_semi")))

    def value_hits(self, lines: DataFrame, keep: list[str | Column]) -> DataFrame:
        """sel_id, text and keep... of each candidate that is among the criteria values."""
        return self.candidate_rows(lines, keep).join(self.sought(lines), ["sel_id", "text"], "left_semi")

    # ------------------------------------------------------------ what hits a line

    def hits(self) -> Column:
        """The candidates of a parsed line that are among the inlined values."""
        assert self.literal is not None
        valued = [(s.sel_id, values) for s in self.selectors if (values := self.literal[s.sel_id])]
        return F.filter(self.candidates(), lambda c: any_of([(c["sel_id"] == i) & c["text"].isin(values) for i, values in valued]))

    def hit_lines(self, lines: DataFrame) -> DataFrame:
        """LINE_KEY, hits and occurrences of each distinct matched line.

        `hits` lists the selectors that hit it, each with the text they found there, in order.
        """
        keyed = lines.select("value", line_key(F.col("value")))
        if self.is_literal:
            hit = self.parse(keyed).where("is_valid").select(LINE_KEY, F.array_sort(self.hits()).alias("hits")).where(F.size("hits") > 0)
            return hit.groupBy(LINE_KEY, "hits").agg(F.count("*").alias("occurrences"))
        hit = self.value_hits(keyed, [LINE_KEY]).groupBy(LINE_KEY, "sel_id", "text").agg(F.count("*").alias("n"))
        found = F.array_sort(F.collect_list(F.struct("sel_id", "text")))
        return hit.groupBy(LINE_KEY).agg(found.alias("hits"), F.max("n").alias("occurrences"))

    # ------------------------------------------------------------ verdicts

    def flag(self, lines: DataFrame, keep: list[str] | None = None, with_validity: bool = True) -> DataFrame:
        """keep... (default: all columns of `lines`), is_valid, matched.

        matched is never null: a line matches iff it is valid and some
        criterion hits it.
        """
        keep = keep if keep is not None else lines.columns
        if self.is_literal:
            parsed = self.parse(lines)
            matched = F.col("is_valid") & self.hit_predicate
            cols = [*keep, "is_valid"] if with_validity else list(keep)
            return parsed.select(*cols, matched.alias("matched"))
        key = line_key(F.col("value"))
        # joins ask for keys that aren't null; asking here gives both uses of the hits the same plan, which then runs once
        hits = self.value_hits(lines.select("value", key), [LINE_KEY]).select(LINE_KEY).where(F.col(LINE_KEY).isNotNull()).distinct()
        cols = [*keep, "is_valid"] if with_validity else list(keep)
        judged = lambda rows: (parse_events(rows, self.layout) if with_validity else rows).select(*cols, LINE_KEY)
        keyed = lines.select("*", key)
        bitmap, held = id_bitmap(hits, LINE_KEY)
        near = judged(keyed.join(bitmap, held, "left_semi")).join(hits.withColumn("_hit", F.lit(True)), LINE_KEY, "left")
        far = judged(keyed.join(bitmap, held, "left_anti"))
        return near.select(*cols, F.col("_hit").isNotNull().alias("matched")).unionByName(far.select(*cols, F.lit(False).alias("matched")))

    def criterion_hits(self, lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """(keep..., file, line_no, <criterion>) per valid line occurrence and criteria line hitting it."""
        cands = self.candidate_rows(lines, keep)
        crit = bounded_broadcast(self.lines)
        joined = cands.join(crit, (cands["sel_id"] == crit["sel_id"]) & (cands["text"] == crit["match_value"]))
        return joined.select(*[cands[c] for c in (keep or ["value"])], "file", "line_no", *[crit[c] for c in CRITERION])


def compile_criteria(decoded: DataFrame, layout: Layout, literal_cap: int = LITERAL_CAP) -> CompiledCriteria:
    return CompiledCriteria(decoded, layout, literal_cap)


# ---------------------------------------------------------------- single-selector operators


def _value_literals(values) -> list[str] | None:
    if isinstance(values, DataFrame):
        n = values.limit(LITERAL_CAP + 1).count()
        if n > LITERAL_CAP:
            return None
        return sorted({r[0] for r in values.collect() if r[0] is not None})
    return sorted(set(values))


def field_match(lines: DataFrame, layout: Layout, field_name: str, values) -> DataFrame:
    """Valid lines whose named slot is non-empty and equals one of `values`.

    `values` is a list, or a one-column DataFrame of any size.
    """
    parsed = parse_events(lines, layout).where("is_valid")
    text = present(slot_text(F.col(FIELDS), layout[field_name].position))
    literal = _value_literals(values)
    if literal is not None:
        literal = [v for v in literal if v != ""]
        return parsed.where(F.coalesce(text.isin(literal), F.lit(False))).select("value")
    table = values.select(F.col(values.columns[0]).alias("_v")).distinct()
    keyed = parsed.select("value", text.alias("_t")).where(F.col("_t").isNotNull())
    return keyed.join(bounded_broadcast(table), keyed["_t"] == table["_v"], "left_semi").select("value")


def _json_selector_match(lines, layout, field_name, schema_criterion, json_path, values, shape: str) -> DataFrame:
    if layout[field_name].type != "json":
        raise ValueError(f"{field_name!r} is not a JSON field of the event layout")
    crit = E.SchemaCriterion.parse(schema_criterion)
    path = E.compile_path(json_path)
    parsed = parse_events(lines, layout, entity_fields=[field_name]).where("is_valid")
    wanted = E.envelope_shape(F.col(f"json__{field_name}")) == shape
    ents = F.col(entities_column(field_name))
    literal = _value_literals(values)
    if literal is not None:
        hit = _exists_entity(ents, lambda e: crit.fits_entity(e) & E.string_in(e["data"], path, literal))
        return parsed.where(wanted & hit).select("value")
    texts = F.array_distinct(
        F.filter(
            F.transform(F.filter(ents, lambda e: crit.fits_entity(e)), lambda e: E.string_at(e["data"], path)),
            lambda t: t.isNotNull(),
        )
    )
    # lines are numbered before their texts part, so that a line stays one line
    numbered = parsed.where(wanted).select("value", F.monotonically_increasing_id().alias("_occ"), texts.alias("_texts"))
    rows = numbered.select("value", "_occ", F.explode("_texts").alias("_t"))
    table = values.select(F.col(values.columns[0]).alias("_v")).distinct()
    hits = rows.join(bounded_broadcast(table), rows["_t"] == table["_v"], "left_semi")
    return hits.dropDuplicates(["_occ"]).select("value")


def json_object_match(lines, layout, field_name, schema_criterion, json_path, values) -> DataFrame:
    """Valid lines whose envelope holds one entity fitting the criterion with a value at the path."""
    return _json_selector_match(lines, layout, field_name, schema_criterion, json_path, values, "object")


def json_array_match(lines, layout, field_name, schema_criterion, json_path, values) -> DataFrame:
    """Valid lines where some one entity of an array envelope fits and has a value at the path."""
    return _json_selector_match(lines, layout, field_name, schema_criterion, json_path, values, "array")


def removed_lines(flagged: DataFrame) -> DataFrame:
    return flagged.where("matched").select("value")


def retained_lines(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("matched")).select("value")
