"""Removal criteria: validation, decoding, the all-or-nothing gate, and grouping.

A criteria line is a JSON document naming where to look and the value whose
events must go. It is either a field criterion,
`{"data": {"pojo": {"fieldName", "valueForWhichEventWillBeDeleted"}}}`, or a JSON
criterion, `{"data": {"json": {"fieldName", "schemaCriterion", "jsonPath",
"valueForWhichEventWillBeDeleted"}}}`, under a fixed criteria schema key.

Criteria stay a DataFrame from end to end: every rule is a column expression,
so a batch of any size is checked in one pass and all of its errors come back
together. Messages never quote the value to be erased.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.errors import CriteriaError
from scrubline.functions import entities as E
from scrubline.functions.fields import bind, json_document_ok, wrapped_json
from scrubline.functions.layout import Layout
from scrubline.session import configure, materialize, spread
from scrubline.sources import storage

# Schema key every criteria line must declare.
CRITERIA_SCHEMA = "iglu:com.acme.privacy/removal_criteria/jsonschema/1-0-0"

SELECTOR = ["kind", "field_name", "schema_criterion", "json_path"]
CRITERION = SELECTOR + ["match_value"]
DECODED = ["file", "line_no"] + CRITERION

VALUE_KEY = "valueForWhichEventWillBeDeleted"
KIND_KEYS = {
    "pojo": ["fieldName", VALUE_KEY],
    "json": ["fieldName", "schemaCriterion", "jsonPath", VALUE_KEY],
}

# How many bad lines the gate's message lists; a longer list is written to a folder that it names.
REPORTED_ERRORS = 1000

# Empty, or only spaces, tabs, line ends, vertical tabs or form feeds.
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*$"


def is_blank(value: Column) -> Column:
    return value.rlike(BLANK_PATTERN)


def check_criteria(lines: DataFrame, layout: Layout, criteria_schema: str | Sequence[str] = CRITERIA_SCHEMA) -> DataFrame:
    """Add `blank`, `valid`, `errors` and the decoded criterion columns.

    `lines` has file, line_no and value; each must declare `criteria_schema`, or one of them if
    there are several. Decoded columns are null unless valid.
    """
    accepted = [criteria_schema] if isinstance(criteria_schema, str) else list(criteria_schema)
    configure(lines.sparkSession)
    value = F.col("value")
    lines = bind(spread(lines), _doc=wrapped_json(value))
    doc = F.col("_doc")
    # Every member the rules look at, with its JSON type and text, is read once.
    members = {"": "_t_root", ".schema": "_t_schema", ".data": "_t_data"}
    texts = {".schema": "_s_schema"}
    for kind, keys in KIND_KEYS.items():
        members[f".data.{kind}"] = f"_t_{kind}"
        for key in keys:
            members[f".data.{kind}.{key}"] = f"_t_{kind}_{key}"
            texts[f".data.{kind}.{key}"] = f"_s_{kind}_{key}"
    lines = bind(
        lines,
        _parsed=json_document_ok(value, doc),
        **{name: F.schema_of_variant(F.try_variant_get(doc, "$[0]" + path, "variant")) for path, name in members.items()},
        **{name: F.try_variant_get(doc, "$[0]" + path, "string") for path, name in texts.items()},
    )

    def type_of(path: str) -> Column:
        return F.col(members[path])

    def is_object(path: str) -> Column:
        return F.coalesce(type_of(path).startswith("OBJECT"), F.lit(False))

    def is_string(path: str) -> Column:
        return F.coalesce(type_of(path) == "STRING", F.lit(False))

    def text(kind: str, key: str) -> Column:
        return F.col(texts[f".data.{kind}.{key}"])

    parsed = F.col("_parsed")
    line_object = parsed & is_object("")
    schema_ok = is_string(".schema") & F.coalesce(F.col("_s_schema").isin(accepted), F.lit(False))
    data_object = line_object & is_object(".data")
    has_pojo = type_of(".data.pojo").isNotNull()
    has_json = type_of(".data.json").isNotNull()
    one_kind = data_object & (has_pojo != has_json)

    errors: list[Column] = [
        F.when(~parsed, F.lit("line is not a single complete JSON document")),
        F.when(parsed & ~line_object, F.lit("line is not a JSON object")),
        F.when(line_object & ~schema_ok, F.lit(f"schema is not {' or '.join(accepted)}")),
        F.when(line_object & ~is_object(".data"), F.lit("data is not a JSON object")),
        F.when(data_object & has_pojo & has_json, F.lit("data holds both pojo and json")),
        F.when(data_object & ~has_pojo & ~has_json, F.lit("data holds neither pojo nor json")),
    ]
    usable = {}
    for kind, keys in KIND_KEYS.items():
        chosen = one_kind & (has_pojo if kind == "pojo" else has_json)
        member = f".data.{kind}"
        errors.append(F.when(chosen & ~is_object(member), F.lit(f"data.{kind} is not a JSON object")))
        usable[kind] = chosen & is_object(member)
        for key in keys:
            ok = is_string(f"{member}.{key}")
            errors.append(F.when(usable[kind] & ~ok, F.lit(f"data.{kind}.{key} is missing or not a JSON string")))

    # Field name, schema criterion and path rules, per kind.
    for kind in KIND_KEYS:
        name = text(kind, "fieldName")
        name_given = usable[kind] & is_string(f".data.{kind}.fieldName")
        known = F.coalesce(name.isin(layout.names), F.lit(False))
        errors.append(F.when(name_given & ~known, F.lit("fieldName is not a field of the event layout")))
        if kind == "json":
            json_field = F.coalesce(name.isin(layout.json_fields), F.lit(False))
            errors.append(
                F.when(name_given & known & ~json_field, F.lit("fieldName is not a JSON field of the event layout"))
            )
            crit_given = usable[kind] & is_string(".data.json.schemaCriterion")
            crit_ok = F.coalesce(text(kind, "schemaCriterion").rlike(E.CRITERION_PATTERN), F.lit(False))
            errors.append(F.when(crit_given & ~crit_ok, F.lit("schemaCriterion is not a well-formed schema criterion")))
            path_given = usable[kind] & is_string(".data.json.jsonPath")
            path_ok = F.coalesce(text(kind, "jsonPath").rlike(E.PATH_PATTERN), F.lit(False))
            errors.append(F.when(path_given & ~path_ok, F.lit("jsonPath is outside the supported path grammar")))

    checked = bind(lines, errors=F.array_compact(F.array(*errors)), _pojo=has_pojo, _json=has_json)
    checked = bind(checked, blank=is_blank(value), valid=F.size("errors") == 0)
    pojo = F.col("_pojo") & F.col("valid")
    json_kind = F.col("_json") & F.col("valid")
    keep = [c for c in checked.columns if not c.startswith("_")]
    return checked.select(
        *keep,
        F.when(pojo, "field").when(json_kind, "json").alias("kind"),
        F.when(pojo, text("pojo", "fieldName")).when(json_kind, text("json", "fieldName")).alias("field_name"),
        F.when(json_kind, text("json", "schemaCriterion")).alias("schema_criterion"),
        F.when(json_kind, text("json", "jsonPath")).alias("json_path"),
        F.when(pojo, text("pojo", VALUE_KEY)).when(json_kind, text("json", VALUE_KEY)).alias("match_value"),
    )


def validate_criteria(lines: DataFrame, layout: Layout) -> DataFrame:
    """file, line_no, valid, errors for every non-blank line."""
    return check_criteria(lines, layout).where(~F.col("blank")).select("file", "line_no", "valid", "errors")


def decode_criteria(lines: DataFrame, layout: Layout) -> DataFrame:
    """Typed criteria of the valid lines, one value per line, repeats kept."""
    return check_criteria(lines, layout).where(F.col("valid") & ~F.col("blank")).select(*DECODED)


def load_decoded(lines: DataFrame, layout: Layout) -> DataFrame:
    """`decode_criteria`, materialized once so later jobs do not re-validate."""
    return materialize(decode_criteria(lines, layout))


def criteria_errors(lines: DataFrame, layout: Layout) -> DataFrame:
    """file, line_no, errors of every non-blank invalid line."""
    return check_criteria(lines, layout).where(~F.col("valid") & ~F.col("blank")).select("file", "line_no", "errors")


def require_valid(lines: DataFrame, layout: Layout, criteria_schema: str | Sequence[str] = CRITERIA_SCHEMA) -> DataFrame:
    """The gate: decoded criteria if every non-blank line is valid, else raise.

    Runs one job over the criteria only, so a bad batch stops the caller before
    it reads any event. The exception lists every bad line; beyond
    `REPORTED_ERRORS` it names the folder that holds the full list as JSON.
    """
    checked = materialize(
        check_criteria(lines, layout, criteria_schema).where(~F.col("blank")).select("file", "line_no", "valid", "errors", *CRITERION)
    )
    bad = checked.where(~F.col("valid")).select("file", "line_no", "errors")
    stats = checked.agg(F.count_if(~F.col("valid")).alias("bad")).first()
    if stats["bad"]:
        folder = None
        if stats["bad"] > REPORTED_ERRORS:
            folder = f"{storage.scratch_root(lines.sparkSession)}/criteria-errors-{uuid.uuid4().hex}"
            bad.write.json(folder)
        shown = bad.orderBy("file", "line_no").limit(REPORTED_ERRORS).collect()
        raise CriteriaError(int(stats["bad"]), [(r.file, r.line_no, list(r.errors)) for r in shown], bad, folder)
    return checked.where("valid").select(*DECODED)


def error_summary(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per file: lines, blank, valid and invalid lines, distinct valid criteria."""
    checked = check_criteria(lines, layout)
    per_file = checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("blank") & ~F.col("valid")).alias("invalid_lines"),
    )
    distinct = (
        checked.where(~F.col("blank") & F.col("valid"))
        .select("file", *CRITERION)
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("distinct_criteria"))
    )
    return per_file.join(distinct, "file", "left").select(
        "file",
        "lines",
        "blank_lines",
        "valid_lines",
        "invalid_lines",
        F.coalesce("distinct_criteria", F.lit(0)).cast("bigint").alias("distinct_criteria"),
    )


def dedup_criteria(decoded: DataFrame) -> DataFrame:
    """Distinct criteria with how many lines carry each and the first of them."""
    return decoded.groupBy(*CRITERION).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("file", "line_no")).alias("first"),
    ).select(*CRITERION, "occurrences", F.col("first.file").alias("first_file"), F.col("first.line_no").alias("first_line_no"))


def group_selectors(decoded: DataFrame) -> DataFrame:
    """Per selector: its sorted distinct values, their number and its line count.

    Values are made distinct by a shuffle on (selector, value) first, so the
    per-selector step only gathers values that are already unique.
    """
    per_value = decoded.groupBy(*CRITERION).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(*SELECTOR).agg(
        F.array_sort(F.collect_list("match_value")).alias("match_values"),
        F.count(F.lit(1)).alias("value_count"),
        F.sum("n").alias("lines"),
    )
