"""Ready-made jobs over a folder of tables, one function per report or step.

Each function takes a SparkSession and a folder holding the tables
`event_archive` (path, value: one row per archive line), `removal_criteria`
(file, line_no, value: one row per criteria line) and `event_layout`
(position, field_name, field_type), stored as `<name>.parquet`, and returns a
DataFrame. Jobs on people also read `bulk_criteria`, which is like
`removal_criteria`, and `identity_links` (field_a, value_a, field_b, value_b). The settings each job needs are the module constants below; the
library functions they call take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.layout import Layout
from scrubline.operators import criteria as C
from scrubline.operators import events as EV
from scrubline.operators import matching as M
from scrubline.plans import exposure as X
from scrubline.plans import reports as R
from scrubline.plans.overlap import criteria_overlap as overlap
from scrubline.session import spread
from scrubline.sources.archive import folder_of
from scrubline.sources.criteria import criteria_from_table

# Criteria files an erasure runs with: the request batches whose lines all pass
# validation. Reports that work from decoded criteria read every file instead.
CRITERIA_FILES = (
    "requests/batch-000-1.jsonl",
    "requests/batch-000-2.jsonl",
    "requests/batch-000-3.jsonl",
)
# Those of the many requests that help desks file; their other files declare schemas of their own.
BULK_FILES = tuple(f"bulk/desk-000-{k}.jsonl" for k in range(1, 5))
# Largest matched share a run may remove (the documented example limit).
MAX_PROPORTION = 0.01
# Top-level fields that identify a person or device.
IDENTIFIER_FIELDS = ("user_ipaddress", "visitor_id", "network_id", "user_id")
TOP_FIELD, TOP_K = "user_ipaddress", 20
SAMPLE_FRACTION = 0.01
# Example selectors for the single-selector operators.
EXAMPLE_SCHEMA_CRITERION = "iglu:com.acme.mail/recipient_unsubscribed/jsonschema/1-0-*"
EXAMPLE_PATH_FIELD, EXAMPLE_PATH = "unstruct_event", "$.recipient"
OBJECT_SELECTOR = ("unstruct_event", "iglu:com.acme.identity/identify/jsonschema/1-*-*", "$.email")
ARRAY_SELECTOR = ("derived_contexts", "iglu:com.acme.enrich/ip_lookup/jsonschema/1-0-*", "$.ipAddress")
FIELD_SELECTOR = "user_ipaddress"
DECODED_COLUMNS = (
    "app_id platform processed_at collected_at created_at event_type event_id txn_id user_id "
    "user_ipaddress user_fingerprint session_index visitor_id network_id geo_country page_url "
    "contexts unstruct_event derived_contexts occurred_at schema_vendor schema_name schema_version"
).split()


# ------------------------------------------------------------------ inputs


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def layout(spark: SparkSession, tables_dir: str) -> Layout:
    return Layout.from_table(table(spark, tables_dir, "event_layout"))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "event_archive"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive(spark, tables_dir).select("value")


def criteria_lines(spark: SparkSession, tables_dir: str, files=CRITERIA_FILES) -> DataFrame:
    return criteria_from_table(table(spark, tables_dir, "removal_criteria"), files)


def all_criteria_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria_from_table(table(spark, tables_dir, "removal_criteria"))


def bulk_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded criteria of BULK_FILES, or the gate's failure."""
    lines = criteria_from_table(table(spark, tables_dir, "bulk_criteria"), BULK_FILES)
    return C.require_valid(lines, layout(spark, tables_dir))


def gated(spark: SparkSession, tables_dir: str) -> tuple[Layout, DataFrame, M.CompiledCriteria]:
    """Layout, decoded criteria of CRITERIA_FILES (or the gate's failure), compiled."""
    lay = layout(spark, tables_dir)
    decoded = C.require_valid(criteria_lines(spark, tables_dir), lay)
    return lay, decoded, M.compile_criteria(decoded, lay)


def decoded_all(spark: SparkSession, tables_dir: str) -> tuple[Layout, DataFrame, M.CompiledCriteria]:
    """Layout, decoded valid lines of every criteria file, compiled."""
    lay = layout(spark, tables_dir)
    decoded = C.load_decoded(all_criteria_lines(spark, tables_dir), lay)
    return lay, decoded, M.compile_criteria(decoded, lay)


def criteria_values(decoded: DataFrame) -> DataFrame:
    return decoded.select("match_value").distinct()


# ------------------------------------------------------------------ criteria


def criteria_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_criteria(all_criteria_lines(spark, tables_dir), layout(spark, tables_dir))


def criteria_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_criteria(all_criteria_lines(spark, tables_dir), layout(spark, tables_dir))


def criteria_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.criteria_errors(all_criteria_lines(spark, tables_dir), layout(spark, tables_dir))


def criteria_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.require_valid(criteria_lines(spark, tables_dir), layout(spark, tables_dir))


def criteria_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.error_summary(all_criteria_lines(spark, tables_dir), layout(spark, tables_dir))


def criteria_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_criteria(criteria_decode(spark, tables_dir))


def criteria_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.group_selectors(criteria_decode(spark, tables_dir))


# ------------------------------------------------------------------ events


def event_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.split_events(archive_lines(spark, tables_dir))


def event_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.event_validity(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.decode_events(archive_lines(spark, tables_dir), layout(spark, tables_dir), DECODED_COLUMNS)


def entity_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.entity_unnest(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def schema_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.schema_key_parse(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def schema_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.schema_match(archive_lines(spark, tables_dir), layout(spark, tables_dir), EXAMPLE_SCHEMA_CRITERION)


def json_path_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = layout(spark, tables_dir)
    return R.json_path_extract(archive_lines(spark, tables_dir), lay, EXAMPLE_PATH_FIELD, EXAMPLE_PATH)


def invalid_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invalid_line_report(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def archive_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.archive_profile(archive(spark, tables_dir), layout(spark, tables_dir))


def envelope_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.envelope_shape_counts(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def entity_schema_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.entity_schema_counts(archive_lines(spark, tables_dir), layout(spark, tables_dir))


def approx_identifier_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = layout(spark, tables_dir)
    return R.approx_identifier_cardinality(archive_lines(spark, tables_dir), lay, list(IDENTIFIER_FIELDS))


def top_identifier_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_identifier_values(archive_lines(spark, tables_dir), layout(spark, tables_dir), TOP_FIELD, TOP_K)


def subject_value_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the archive for every value named in the criteria files."""
    lay, decoded, _ = decoded_all(spark, tables_dir)
    return R.subject_value_lookup(archive_lines(spark, tables_dir), lay, criteria_values(decoded))


def field_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay, decoded, _ = decoded_all(spark, tables_dir)
    return M.field_match(archive_lines(spark, tables_dir), lay, FIELD_SELECTOR, criteria_values(decoded))


def json_object_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay, decoded, _ = decoded_all(spark, tables_dir)
    return M.json_object_match(archive_lines(spark, tables_dir), lay, *OBJECT_SELECTOR, criteria_values(decoded))


def json_array_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay, decoded, _ = decoded_all(spark, tables_dir)
    return M.json_array_match(archive_lines(spark, tables_dir), lay, *ARRAY_SELECTOR, criteria_values(decoded))


# ------------------------------------------------------------------ matching


def flag_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = gated(spark, tables_dir)
    return compiled.flag(archive_lines(spark, tables_dir), keep=["value"], with_validity=False)


def removed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.removed_lines(flag_matches(spark, tables_dir))


def retained_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.retained_lines(flag_matches(spark, tables_dir))


def removal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = gated(spark, tables_dir)
    return R.removal_audit(compiled, archive_lines(spark, tables_dir))


def retained_siblings_of_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = gated(spark, tables_dir)
    return R.retained_siblings_of_removed(compiled, archive_lines(spark, tables_dir))


def removal_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = gated(spark, tables_dir)
    lines = archive(spark, tables_dir).select(folder_of(F.col("path")).alias("folder"), "value")
    return R.removal_by_folder(compiled.flag(lines, keep=["folder", "value"]))


def removal_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay, _, compiled = gated(spark, tables_dir)
    return R.removal_by_schema(compiled, archive_lines(spark, tables_dir), lay)


def guard_estimate_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = gated(spark, tables_dir)
    return R.guard_estimate_sampled(compiled, archive_lines(spark, tables_dir), SAMPLE_FRACTION)


# ------------------------------------------------------------------ per criterion


def criterion_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, decoded, compiled = decoded_all(spark, tables_dir)
    return R.criterion_hit_counts(compiled, decoded, archive_lines(spark, tables_dir))


def unmatched_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, decoded, compiled = decoded_all(spark, tables_dir)
    return R.unmatched_criteria(compiled, decoded, archive_lines(spark, tables_dir))


def near_miss_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, decoded, compiled = decoded_all(spark, tables_dir)
    return R.near_miss_criteria(compiled, decoded, archive_lines(spark, tables_dir))


def criteria_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, decoded, compiled = decoded_all(spark, tables_dir)
    return R.criteria_over_limit(compiled, decoded, archive_lines(spark, tables_dir), MAX_PROPORTION)


def selector_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, decoded, compiled = decoded_all(spark, tables_dir)
    return R.selector_hit_counts(compiled, decoded, archive_lines(spark, tables_dir))


def path_value_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = decoded_all(spark, tables_dir)
    return R.path_value_index(compiled, archive_lines(spark, tables_dir))


def criteria_schema_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, compiled = decoded_all(spark, tables_dir)
    return R.criteria_schema_coverage(compiled, archive_lines(spark, tables_dir))


def invalid_line_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay, decoded, _ = decoded_all(spark, tables_dir)
    return X.invalid_line_exposure(decoded, archive_lines(spark, tables_dir), lay)


# ------------------------------------------------------------------ people


def criteria_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    compiled = M.compile_criteria(bulk_criteria(spark, tables_dir), layout(spark, tables_dir))
    return overlap(compiled, archive_lines(spark, tables_dir))
