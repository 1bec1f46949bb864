import json

import pytest

from helpers import CRITERIA_SCHEMA, LAYOUT, criteria_df, field_criterion, json_criterion
from scrubline.errors import CriteriaError
from scrubline.operators import criteria as C

# Made-up people and addresses, for the tests only.
EMAIL = "someone@example.org"
GOOD_JSON = json_criterion("unstruct_event", "iglu:com.acme.mail/m/jsonschema/1-0-*", "$.recipient", EMAIL)


def verdicts(spark, lines):
    rows = C.validate_criteria(criteria_df(spark, lines), LAYOUT).collect()
    return {r.line_no: (r.valid, list(r.errors)) for r in rows}


def test_good_lines_in_any_spacing_and_key_order(spark):
    spaced = '{ "data" : {"pojo": {"valueForWhichEventWillBeDeleted": "10.0.0.9", "fieldName": "user_ipaddress"}}, "schema": "%s" }' % CRITERIA_SCHEMA
    got = verdicts(spark, [field_criterion("user_ipaddress", "10.0.0.9"), GOOD_JSON, spaced])
    assert all(valid for valid, _ in got.values())
    assert all(errs == [] for _, errs in got.values())


@pytest.mark.parametrize(
    "text,message",
    [
        ('{"schema": "x", "data": ', "line is not a single complete JSON document"),
        ('["not", "an", "object"]', "line is not a JSON object"),
        (field_criterion("user_ipaddress", "v").replace("1-0-0", "2-0-0"), "schema is not"),
        (json.dumps({"schema": CRITERIA_SCHEMA, "data": []}), "data is not a JSON object"),
        (json.dumps({"schema": CRITERIA_SCHEMA, "data": {}}), "data holds neither pojo nor json"),
        (json.dumps({"schema": CRITERIA_SCHEMA, "data": {"pojo": {}, "json": {}}}), "data holds both pojo and json"),
        (json.dumps({"schema": CRITERIA_SCHEMA, "data": {"pojo": "x"}}), "data.pojo is not a JSON object"),
        (field_criterion("user_ipaddress", 7), "valueForWhichEventWillBeDeleted is missing or not a JSON string"),
        (json.dumps({"schema": CRITERIA_SCHEMA, "data": {"pojo": {"fieldName": "user_ipaddress"}}}), "missing"),
        (field_criterion("user_ip", "v"), "fieldName is not a field of the event layout"),
        (json_criterion("user_ipaddress", "iglu:a/b/c/1-0-0", "$.x", "v"), "not a JSON field"),
        (json_criterion("contexts", "iglu:a/b/c/1-0", "$.x", "v"), "schemaCriterion"),
        (json_criterion("contexts", "iglu:a/b/c/1-x-0", "$.x", "v"), "schemaCriterion"),
        (json_criterion("contexts", "iglu:a/b/c/1-0-0", "$.x[*]", "v"), "jsonPath"),
        (json_criterion("contexts", "iglu:a/b/c/1-0-0", "$..x", "v"), "jsonPath"),
    ],
)
def test_each_rule_has_its_message(spark, text, message):
    valid, errors = verdicts(spark, [text])[1]
    assert not valid
    assert any(message in e for e in errors), errors


def test_all_broken_rules_are_reported_and_values_never_quoted(spark):
    secret = "private-value-123"
    text = json_criterion("user_ip", "iglu:a/b/c/1-x-0", "$..x", secret)
    valid, errors = verdicts(spark, [text])[1]
    assert not valid and len(errors) == 3
    assert all(secret not in e for e in errors)


def test_blank_lines_are_skipped(spark):
    got = verdicts(spark, ["", "   ", "\t", field_criterion("user_ipaddress", "a")])
    assert set(got) == {4}


def test_decode_keeps_texts_exactly(spark):
    lines = [field_criterion("user_ipaddress", " A"), GOOD_JSON, field_criterion("user_ipaddress", "é\"q")]
    rows = C.decode_criteria(criteria_df(spark, lines), LAYOUT).orderBy("line_no").collect()
    assert [(r.kind, r.field_name, r.schema_criterion, r.json_path, r.match_value) for r in rows] == [
        ("field", "user_ipaddress", None, None, " A"),
        ("json", "unstruct_event", "iglu:com.acme.mail/m/jsonschema/1-0-*", "$.recipient", EMAIL),
        ("field", "user_ipaddress", None, None, "é\"q"),
    ]


def test_gate_fails_with_every_bad_line(spark):
    lines = [GOOD_JSON, "{", "", field_criterion("nope", "v"), "[1]"]
    with pytest.raises(CriteriaError) as info:
        C.require_valid(criteria_df(spark, lines), LAYOUT)
    assert info.value.count == 3
    assert [n for _, n, _ in info.value.lines] == [2, 4, 5]
    assert info.value.errors.count() == 3


def test_gate_passes_empty_and_blank_sets(spark):
    assert C.require_valid(criteria_df(spark, []), LAYOUT).count() == 0
    assert C.require_valid(criteria_df(spark, ["", "  "]), LAYOUT).count() == 0


def test_dedup_and_selectors(spark):
    lines = [
        field_criterion("user_ipaddress", "b"),
        field_criterion("user_ipaddress", "a"),
        field_criterion("user_ipaddress", "b"),
        field_criterion("user_ipaddress", "B"),
        GOOD_JSON,
    ]
    decoded = C.decode_criteria(criteria_df(spark, lines), LAYOUT)
    dedup = {r.match_value: (r.occurrences, r.first_line_no) for r in C.dedup_criteria(decoded).collect()}
    assert dedup == {"b": (2, 1), "a": (1, 2), "B": (1, 4), EMAIL: (1, 5)}
    sel = {r.field_name: (list(r.match_values), r.value_count, r.lines) for r in C.group_selectors(decoded).collect()}
    assert sel["user_ipaddress"] == (["B", "a", "b"], 3, 4)
    assert sel["unstruct_event"] == ([EMAIL], 1, 1)


def test_a_line_end_is_no_part_of_a_path_or_criterion(spark):
    good = "iglu:com.acme.mail/page/jsonschema/1-0-0"
    lines = [json_criterion("contexts", good, "$.a\n", "x"), json_criterion("contexts", good + "\n", "$.a", "x"), json_criterion("contexts", good, "$.a", "x")]
    checked = C.validate_criteria(criteria_df(spark, lines), LAYOUT).orderBy("line_no")
    assert [r.valid for r in checked.collect()] == [False, False, True]
