"""Reports around an erasure: dry runs, audits, archive profiles and lookups.

Each report is a DataFrame job over the whole archive. Per-criterion work goes
through the candidate rows of `CompiledCriteria`: each valid line offers, per
selector, the distinct texts a criterion with that selector would compare, and
those are joined to the criteria lines. The criteria side is broadcast only
after its size is counted, and aggregates combine map-side, so a hot value (a
monitoring address on a tenth of all lines) is reduced before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions import entities as E
from scrubline.functions.fields import TIMESTAMP_FORMAT, present, slot_text
from scrubline.functions.layout import Layout
from scrubline.operators.criteria import DECODED, SELECTOR
from scrubline.operators.events import (
    FIELDS,
    doc_column,
    entities_column,
    entity_rows,
    parse_events,
)
from scrubline.operators.matching import LITERAL_CAP, CompiledCriteria, bounded_broadcast
from scrubline.session import materialize
from scrubline.sources.archive import folder_of

#: Slices in which a sample's random keys are counted.
KEY_SLICES = 4096

# ------------------------------------------------------------------ archive side


def invalid_line_report(lines: DataFrame, layout: Layout) -> DataFrame:
    """reason, lines, distinct_lines, example for undecodable lines."""
    names = F.create_map(*[x for s in layout.typed_slots for x in (F.lit(s.position), F.lit(s.name))])
    parsed = parse_events(lines, layout).where(~F.col("is_valid"))
    reason = F.when(F.col("bad_slot").isNull(), F.lit("field_count")).otherwise(F.element_at(names, F.col("bad_slot")))
    per_line = parsed.groupBy(reason.alias("reason"), "value").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("reason").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("value").alias("example"),
    )


def archive_profile(path_lines: DataFrame, layout: Layout, collected_field: str = "collected_at") -> DataFrame:
    """Per folder: lines, distinct_lines, invalid_lines, min/max collection time of valid lines."""
    slot = layout[collected_field]
    parsed = parse_events(path_lines.select(folder_of(F.col("path")).alias("folder"), "value"), layout)
    collected = present(slot_text(F.col(FIELDS), slot.position))
    ts = F.when(F.col("is_valid"), F.to_timestamp_ntz(collected, F.lit(TIMESTAMP_FORMAT)))
    per_line = parsed.groupBy("folder", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("is_valid")).alias("bad"),
        F.min(ts).alias("lo"),
        F.max(ts).alias("hi"),
    )
    return per_line.groupBy("folder").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("bad").alias("invalid_lines"),
        F.min("lo").alias("min_collected_at"),
        F.max("hi").alias("max_collected_at"),
    )


def entity_unnest(lines: DataFrame, layout: Layout) -> DataFrame:
    """value, field_name, position, schema, data (JSON text) per entity of valid lines."""
    rows = entity_rows(lines, layout)
    return rows.select("value", "field_name", "position", "schema", F.to_json("data").alias("data"))


def envelope_shape_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """field_name, shape, lines, entities over non-empty JSON slots of valid lines."""
    names = layout.json_fields
    parsed = parse_events(lines, layout, entity_fields=names).where("is_valid")
    per_field = F.array(
        *[
            F.struct(
                F.lit(n).alias("field_name"),
                E.envelope_shape(F.col(doc_column(n))).alias("shape"),
                F.size(entities_column(n)).alias("entities"),
                F.col(doc_column(n)).isNotNull().alias("present"),
            )
            for n in names
        ]
    )
    rows = parsed.select(F.inline(per_field)).where("present")
    return rows.groupBy("field_name", "shape").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("entities").cast("bigint").alias("entities")
    )


def entity_schema_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """field_name, schema, entities, lines, well_formed.

    Each line contributes, per field and distinct schema, its entity count, so
    one pass and one small aggregation give both counts.
    """
    names = layout.json_fields
    parsed = parse_events(lines, layout, entity_fields=names).where("is_valid")

    def per_schema(n: str) -> Column:
        schemas = F.transform(entities_column(n), lambda e: e["schema"])
        return F.transform(
            F.array_distinct(schemas),
            lambda s: F.struct(
                F.lit(n).alias("field_name"),
                s.alias("schema"),
                F.size(F.filter(schemas, lambda x: x.eqNullSafe(s))).alias("n"),
            ),
        )

    rows = parsed.select(F.inline(F.concat(*[per_schema(n) for n in names])))
    counts = rows.groupBy("field_name", "schema").agg(
        F.sum("n").cast("bigint").alias("entities"), F.count(F.lit(1)).alias("lines")
    )
    return counts.select(
        "field_name", "schema", "entities", "lines", E.schema_key_parts(F.col("schema"))["is_valid"].alias("well_formed")
    )


def schema_key_parse(lines: DataFrame, layout: Layout) -> DataFrame:
    """One row per distinct entity schema text: its parts, validity and entity count."""
    counts = entity_rows(lines, layout).where(F.col("schema").isNotNull()).groupBy("schema").agg(
        F.count(F.lit(1)).alias("entities")
    )
    parts = E.schema_key_parts(F.col("schema"))
    return counts.select(
        "schema",
        parts["is_valid"].alias("is_valid"),
        parts["vendor"].alias("vendor"),
        parts["name"].alias("name"),
        parts["format"].alias("format"),
        parts["model"].alias("model"),
        parts["revision"].alias("revision"),
        parts["addition"].alias("addition"),
        "entities",
    )


def schema_match(lines: DataFrame, layout: Layout, schema_criterion: str) -> DataFrame:
    """Entity schema texts that fit a criterion, with their entity counts."""
    crit = E.SchemaCriterion.parse(schema_criterion)
    keys = schema_key_parse(lines, layout)
    return keys.where(crit.fits(F.col("schema"))).select("schema", "entities")


def json_path_extract(lines: DataFrame, layout: Layout, field_name: str, json_path: str) -> DataFrame:
    """value, position, schema, text for entities of a field with a JSON string at the path."""
    path = E.compile_path(json_path)
    rows = entity_rows(lines, layout, [field_name])
    return rows.select("value", "position", "schema", E.string_at(F.col("data"), path).alias("text")).where(
        F.col("text").isNotNull()
    )


def approx_identifier_cardinality(lines: DataFrame, layout: Layout, fields: list[str], rsd: float = 0.015) -> DataFrame:
    """field_name, approx_distinct per field: one mergeable HyperLogLog++ sketch each.

    Lines are unpivoted to (field_name, text) and sketched per field, so only
    the per-task sketches are shuffled. rsd 0.015 keeps the error within 5%
    (over three standard deviations) in well over 99% of runs.
    """
    parsed = parse_events(lines, layout).where("is_valid")
    pairs = F.array(
        *[F.struct(F.lit(n).alias("field_name"), present(slot_text(F.col(FIELDS), layout[n].position)).alias("text")) for n in fields]
    )
    sketched = parsed.select(F.inline(pairs)).groupBy("field_name").agg(F.approx_count_distinct("text", rsd).alias("n"))
    named = parsed.sparkSession.createDataFrame([(n,) for n in fields], "field_name string")
    return named.join(sketched, "field_name", "left").select(
        "field_name", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_distinct")
    )


def top_identifier_values(lines: DataFrame, layout: Layout, field_name: str, k: int = 20) -> DataFrame:
    """rank, field_value, lines, share of the k most frequent values of a slot."""
    parsed = parse_events(lines, layout)
    text = present(slot_text(F.col(FIELDS), layout[field_name].position))
    counted = parsed.select(
        F.when(F.col("is_valid"), text).alias("field_value"), F.lit(1).alias("one")
    ).groupBy("field_value").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.count()
    top = counted.where(F.col("field_value").isNotNull()).orderBy(F.desc("lines"), F.asc("field_value")).limit(k)
    order = Window.orderBy(F.desc("lines"), F.asc("field_value"))
    return top.select(
        F.row_number().over(order).alias("rank"),
        "field_value",
        "lines",
        (F.col("lines") / F.lit(float(total) if total else float("nan"))).alias("share"),
    )


def _json_strings(data: Column) -> Column:
    """Every JSON string value inside a variant, at any depth, never a member name.

    The variant is rendered as compact JSON and scanned token by token: a
    string followed by ':' is a member name. Escapes are decoded by parsing the
    token as a JSON string. The possessive repeat keeps long strings off the stack.
    """
    token = r'"((?:[^"\\]|\\.)*+)"(:?)'
    text = F.to_json(data)
    contents = F.regexp_extract_all(text, F.lit(token), 1)
    colons = F.regexp_extract_all(text, F.lit(token), 2)
    pairs = F.arrays_zip(contents.alias("s"), colons.alias("c"))
    values = F.filter(pairs, lambda p: p["c"] == "")

    def unescape(s: Column) -> Column:
        decoded = F.try_variant_get(F.try_parse_json(F.concat(F.lit('"'), s, F.lit('"'))), "$", "string")
        return F.when(F.instr(s, "\\") > 0, decoded).otherwise(s)

    return F.transform(values, lambda p: unescape(p["s"]))


def _entity_strings(field_name: str) -> Column:
    """array<struct<field_name, schema, text>> of every JSON string in a field's entities."""
    name = F.lit(field_name)
    return F.flatten(
        F.transform(
            entities_column(field_name),
            lambda e: F.transform(
                _json_strings(e["data"]),
                lambda t: F.struct(name.alias("field_name"), e["schema"].alias("schema"), t.alias("text")),
            ),
        )
    )


def subject_value_lookup(lines: DataFrame, layout: Layout, values) -> DataFrame:
    """Where searched values occur whole: value, found, field_name, schema, occurrences.

    `values` is a list or a one-column DataFrame.
    """
    plain = [s for s in layout.slots if s.type != "json"]
    parsed = parse_events(lines, layout, entity_fields=layout.json_fields).where("is_valid")
    field_hits = [
        F.struct(
            F.lit(s.name).alias("field_name"),
            F.lit(None).cast("string").alias("schema"),
            present(slot_text(F.col(FIELDS), s.position)).alias("text"),
        )
        for s in plain
    ]
    entity_hits = [_entity_strings(n) for n in layout.json_fields]
    found = F.concat(F.array(*field_hits), *entity_hits)
    literal = None
    if isinstance(values, DataFrame):
        if values.limit(LITERAL_CAP + 1).count() <= LITERAL_CAP:
            literal = sorted({r[0] for r in values.collect() if r[0] is not None})
    else:
        literal = sorted(set(values))
    if literal is not None:
        kept = F.array_distinct(F.filter(found, lambda h: h["text"].isin(literal)))
        rows = parsed.select("value", F.inline(kept))
    else:
        table = values.select(F.col(values.columns[0]).alias("_v")).distinct()
        exploded = parsed.select("value", F.monotonically_increasing_id().alias("_occ"), F.inline(F.array_distinct(found)))
        rows = exploded.join(bounded_broadcast(table), exploded["text"] == table["_v"], "left_semi").drop("_occ")
    return rows.groupBy("value", F.col("text").alias("found"), "field_name", "schema").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


# ------------------------------------------------------------------ criteria side


def criterion_hit_counts(compiled: CompiledCriteria, decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """file, line_no, hit_lines, distinct_hit_lines for every decoded criteria line."""
    hits = compiled.criterion_hits(lines).groupBy("file", "line_no").agg(
        F.count(F.lit(1)).alias("hit_lines"), F.count_distinct("value").alias("distinct_hit_lines")
    )
    return decoded.select("file", "line_no").join(hits, ["file", "line_no"], "left").select(
        "file",
        "line_no",
        F.coalesce("hit_lines", F.lit(0)).cast("bigint").alias("hit_lines"),
        F.coalesce("distinct_hit_lines", F.lit(0)).cast("bigint").alias("distinct_hit_lines"),
    )


def unmatched_criteria(compiled: CompiledCriteria, decoded: DataFrame, lines: DataFrame) -> DataFrame:
    hit = compiled.criterion_hits(lines).select("file", "line_no").distinct()
    return decoded.join(hit, ["file", "line_no"], "left_anti").select(*DECODED)


def criteria_over_limit(
    compiled: CompiledCriteria, decoded: DataFrame, lines: DataFrame, max_proportion: float
) -> DataFrame:
    """Criteria lines whose own hits reach the share limit."""
    total = lines.count()
    counts = criterion_hit_counts(compiled, decoded, lines)
    if total == 0:
        return counts.where(F.lit(False)).select("file", "line_no", "hit_lines", F.lit(0.0).alias("proportion"))
    proportion = F.col("hit_lines") / F.lit(float(total))
    return counts.select("file", "line_no", "hit_lines", proportion.alias("proportion")).where(
        F.col("proportion") >= F.lit(float(max_proportion))
    )


def removal_audit(compiled: CompiledCriteria, lines: DataFrame) -> DataFrame:
    """value, file, line_no, occurrences for each removed line and criteria line hitting it."""
    return compiled.criterion_hits(lines).groupBy("value", "file", "line_no").agg(F.count(F.lit(1)).alias("occurrences"))


def _selector_frame(compiled: CompiledCriteria) -> DataFrame:
    rows = [(s.sel_id, s.kind, s.field_name, s.schema_criterion, s.json_path) for s in compiled.selectors]
    return compiled.spark.createDataFrame(
        rows, "sel_id int, kind string, field_name string, schema_criterion string, json_path string"
    )


def selector_hit_counts(compiled: CompiledCriteria, decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """Per selector: value_count, hit_lines (each line once), hit_values."""
    hits = compiled.candidate_rows(lines).join(
        bounded_broadcast(compiled.values.withColumnRenamed("match_value", "text")), ["sel_id", "text"], "left_semi"
    )
    # Identical lines have identical candidates, so occurrences = rows / distinct texts.
    per_line = hits.groupBy("sel_id", "value").agg(
        (F.count(F.lit(1)) / F.count_distinct("text")).cast("bigint").alias("occurrences")
    )
    hit_lines = per_line.groupBy("sel_id").agg(F.sum("occurrences").alias("hit_lines"))
    hit_values = hits.groupBy("sel_id").agg(F.count_distinct("text").alias("hit_values"))
    value_count = decoded.groupBy(*SELECTOR).agg(F.count_distinct("match_value").alias("value_count"))
    sel = _selector_frame(compiled)
    named = (
        value_count.join(
            F.broadcast(sel),
            [value_count[c].eqNullSafe(sel[c]) for c in SELECTOR],
            "left",
        )
        .select(*[value_count[c] for c in SELECTOR], "value_count", "sel_id")
    )
    return (
        named.join(hit_lines, "sel_id", "left")
        .join(hit_values, "sel_id", "left")
        .select(
            *SELECTOR,
            "value_count",
            F.coalesce("hit_lines", F.lit(0)).cast("bigint").alias("hit_lines"),
            F.coalesce("hit_values", F.lit(0)).cast("bigint").alias("hit_values"),
        )
    )


def path_value_index(compiled: CompiledCriteria, lines: DataFrame) -> DataFrame:
    """Per selector and distinct candidate text: the line occurrences offering it."""
    counts = compiled.candidate_rows(lines).groupBy("sel_id", "text").agg(F.count(F.lit(1)).alias("lines"))
    sel = _selector_frame(compiled)
    return counts.join(F.broadcast(sel), "sel_id").select(*SELECTOR, F.col("text").alias("candidate"), "lines")


def _coverage_arrays(s) -> tuple[Column, Column]:
    crit, path = s.criterion, s.spark_path
    fitting = F.filter(F.col(entities_column(s.field_name)), lambda e: crit.fits_entity(e))
    strings = F.filter(fitting, lambda e: E.string_at(e["data"], path).isNotNull())
    return fitting, strings


def criteria_schema_coverage(compiled: CompiledCriteria, lines: DataFrame) -> DataFrame:
    """Per JSON selector: entities its schema criterion fits, and those with a string at its path."""
    json_sel = [s for s in compiled.selectors if s.kind == "json"]
    if not json_sel:
        return compiled.spark.createDataFrame(
            [], "field_name string, schema_criterion string, json_path string, fitting_entities bigint, string_results bigint"
        )
    parsed = compiled.parse(lines).where("is_valid")
    sums = []
    for s in json_sel:
        fitting, strings = _coverage_arrays(s)
        sums += [F.sum(F.size(fitting)).alias(f"f{s.sel_id}"), F.sum(F.size(strings)).alias(f"s{s.sel_id}")]
    totals = parsed.agg(*sums)
    stacked = F.array(
        *[
            F.struct(
                F.lit(s.field_name).alias("field_name"),
                F.lit(s.schema_criterion).alias("schema_criterion"),
                F.lit(s.json_path).alias("json_path"),
                F.coalesce(F.col(f"f{s.sel_id}"), F.lit(0)).cast("bigint").alias("fitting_entities"),
                F.coalesce(F.col(f"s{s.sel_id}"), F.lit(0)).cast("bigint").alias("string_results"),
            )
            for s in json_sel
        ]
    )
    return totals.select(F.inline(stacked))


def _norm(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def near_miss_criteria(compiled: CompiledCriteria, decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """Criteria with no exact hit whose value matches a candidate up to case and outer space.

    Candidates are joined to the criteria on the normalized text once; the same
    rows tell exact hits (to rule a criterion out) from near ones.
    """
    crit = compiled.lines.select("file", "line_no", "sel_id", "match_value", _norm(F.col("match_value")).alias("key"))
    cands = compiled.candidate_rows(lines).select("value", "sel_id", "text", _norm(F.col("text")).alias("key"))
    joined = cands.join(bounded_broadcast(crit), ["sel_id", "key"])
    # Identical lines have identical candidates, so occurrences = rows / distinct texts.
    per_line = joined.groupBy("file", "line_no", "match_value", "value").agg(
        (F.count(F.lit(1)) / F.count_distinct("text")).cast("bigint").alias("occurrences"),
        F.max(F.col("text") == F.col("match_value")).alias("exact"),
    )
    per_criterion = per_line.groupBy("file", "line_no", "match_value").agg(
        F.max("exact").alias("exact"), F.sum("occurrences").alias("near_lines")
    )
    return per_criterion.where(~F.col("exact")).select("file", "line_no", "match_value", "near_lines")


def retained_siblings_of_removed(compiled: CompiledCriteria, lines: DataFrame, event_id_position: int = 6) -> DataFrame:
    """Unmatched lines sharing an event id with a matched line: value, event_id.

    Only lines with such an event id are matched a second time, to tell the two kinds apart.
    """
    event_id = event_id_text(event_id_position).alias("event_id")
    removed_ids = compiled.flag(lines, keep=["value"], with_validity=False).where("matched").select(event_id).where("event_id IS NOT NULL").distinct()
    sharing = lines.select("value", event_id).join(removed_ids, "event_id", "left_semi")
    return compiled.flag(sharing, keep=["value", "event_id"], with_validity=False).where(~F.col("matched")).select("value", "event_id")


def event_id_text(event_id_position: int = 6) -> Column:
    """Raw event id of any line with enough fields, invalid lines included."""
    return present(F.get(F.split(F.col("value"), "\t", -1), event_id_position))


def removal_by_folder(flagged: DataFrame) -> DataFrame:
    """Per folder: lines, removed_lines, retained_lines, invalid_lines; flagged has folder."""
    return flagged.groupBy("folder").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("matched").alias("removed_lines"),
        F.count_if(~F.col("matched")).alias("retained_lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
    )


def removal_by_schema(compiled: CompiledCriteria, lines: DataFrame, layout: Layout) -> DataFrame:
    """Removed lines by event_type, schema_vendor, schema_name."""
    flagged = compiled.flag(lines, keep=["value"], with_validity=False).where("matched")
    fields = F.split(F.col("value"), "\t", -1)

    def named(name: str) -> Column:
        return present(slot_text(fields, layout[name].position))

    return flagged.select(
        named("event_type").alias("event_type"),
        named("schema_vendor").alias("schema_vendor"),
        named("schema_name").alias("schema_name"),
        named("event_id").alias("event_id"),
    ).groupBy("event_type", "schema_vendor", "schema_name").agg(
        F.count(F.lit(1)).alias("removed_lines"), F.count_distinct("event_id").alias("distinct_event_ids")
    )


def smallest_keys(keyed: DataFrame, n: int) -> DataFrame:
    """The n rows with the smallest `_k`, a random number from 0 to 1, still spread over many tasks.

    Rows are counted by slice of the key. Only the slice in which the n-th one lies is sorted.
    """
    keyed = materialize(keyed.withColumn("_slice", F.floor(F.col("_k") * KEY_SLICES)))
    before = 0
    for last, rows in sorted(tuple(r) for r in keyed.groupBy("_slice").count().collect()):
        if before + rows >= n:
            break
        before += rows
    else:
        return keyed.drop("_slice")
    rest = keyed.where(F.col("_slice") == last).orderBy("_k").limit(n - before)
    return keyed.where(F.col("_slice") < last).unionByName(rest).drop("_slice")


def guard_estimate_sampled(
    compiled: CompiledCriteria, lines: DataFrame, fraction: float = 0.01, floor: int = 100_000, seed: int | None = None
) -> DataFrame:
    """Matched share of a uniform sample without replacement, with a 95% interval.

    The sample has n = min(N, max(floor, ceil(fraction * N))) rows; when n = N
    it is the whole archive and the estimate is exact. The interval is Wilson's,
    narrowed by the finite-population correction.
    """
    total = lines.count()
    n = min(total, max(floor, math.ceil(fraction * total)))
    if n == total:
        sample = lines
    else:
        # Oversample by a safe margin, then keep the n rows with the smallest keys.
        p = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
        sample = smallest_keys(lines.sample(False, p, seed).withColumn("_k", F.rand(seed)), n).drop("_k")
    flagged = compiled.flag(sample, keep=["value"], with_validity=False)
    row = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("matched").alias("m")).first()
    size, matched = int(row["n"]), int(row["m"])
    spark = compiled.spark
    if size == 0:
        return spark.createDataFrame(
            [(0, 0, None, None, None)], "sampled_lines bigint, sampled_matched bigint, estimate double, low double, high double"
        )
    est = matched / size
    if size >= total:
        low = high = est
    else:
        z = 1.959963984540054
        fpc = math.sqrt(max(0.0, (total - size) / max(1, total - 1)))
        zz = z * fpc
        denom = 1 + zz * zz / size
        centre = (est + zz * zz / (2 * size)) / denom
        half = zz * math.sqrt(est * (1 - est) / size + zz * zz / (4 * size * size)) / denom
        low, high = max(0.0, min(est, centre - half)), min(1.0, max(est, centre + half))
    return spark.createDataFrame(
        [(size, matched, est, low, high)],
        "sampled_lines bigint, sampled_matched bigint, estimate double, low double, high double",
    )
