"""Consent, redaction and overlapping requests against plain Python, on rows made up for the tests."""

import json
import os
import random
from datetime import datetime

import pytest

from helpers import LAYOUT, criteria_df, entity, envelope, field_criterion, json_criterion, key, line, lines_df, values
from scrubline.functions.layout import Layout, Slot
from scrubline.operators.criteria import require_valid
from scrubline.operators.matching import compile_criteria
from scrubline.plans.overlap import criteria_overlap

VISITS = Layout([Slot(0, "visitor_id", "string"), Slot(1, "collected_at", "timestamp"), Slot(2, "contexts", "json")])
CHANGES = "change_id long, visitor_id string, changed_at timestamp_ntz, granted boolean"


MAIL = "reader-7@example.net"
CRITERIA = [
    field_criterion("user_ipaddress", "10.7.7.7"),
    json_criterion("contexts", "iglu:com.acme.mail/buyer/jsonschema/1-*-*", "$.to[1].mail", MAIL),
    json_criterion("contexts", "iglu:com.acme.mail/buyer/jsonschema/*-*-*", "$['to'][1].mail", MAIL),
    json_criterion("unstruct_event", key("opened"), "$", "Größe"),
    field_criterion("contexts", "[1]"),
]


def packed(*entities):
    return '{"data" :1, "data" : [ ' + " ,".join(entities) + ' ]\r}'


def buyer(mail, version="1-2-0"):
    return f'{{"data":{{"to":{{}}, "to" : [ "{MAIL}" , {{"mail":"{MAIL}", "mail" :{mail}}},3e5]}} , "schema": "{key("buyer", version)}"}}'


REDACTED = [
    (line(ip="10.7.7.7"), line(ip="")),
    (line(contexts=packed("7", buyer(f'"{MAIL}"'), '{"x":1}', buyer('"reader-7\\u0040example.net"', "2-0-0"))), line(contexts=packed("7", buyer('""'), '{"x":1}', buyer('""', "2-0-0")))),
    (line(ip="10.7.7.7", contexts=packed(buyer(f'"{MAIL}"'))), line(ip="", contexts=packed(buyer('""')))),
    (line(unstruct=f'{{"data":{{"schema":"{key("opened")}","data":"Gr\\u00f6\\u00dfe"}}}}'), line(unstruct=f'{{"data":{{"schema":"{key("opened")}","data":""}}}}')),
    (line(contexts="[1]"), line()),
    *[(x, x) for x in (line(contexts=packed(buyer("7"), buyer('"other"'))), line(ip="10.7.7.7", txn_id="x"), line(unstruct=envelope(entity("buyer", MAIL))), "", line())],
]


@pytest.mark.parametrize("cap", [0, 1000])
def test_overlapping_requests_against_all_pairs(spark, cap):
    rng = random.Random(8)
    ips, mails = ["10.0.0.1", "10.0.0.2", "10.0.0.3"], ["a@example.net", "b@example.net"]
    lines = [line(ip=rng.choice(ips), contexts=rng.choice(["", envelope([entity("m", {"to": rng.choice(mails)}) for _ in range(2)])])) for _ in range(60)] * 2
    path = "iglu:com.acme.mail/m/jsonschema/1-0-*"
    made = [(f"f{rng.randrange(4)}", i, rng.choice([("user_ipaddress", rng.choice([*ips, "10.9.9.9"])), ("contexts", rng.choice(mails))])) for i in range(14)]
    text = lambda c: field_criterion(*c) if c[0] != "contexts" else json_criterion("contexts", path, "$.to", c[1])
    asked = spark.createDataFrame([(f, i, text(c)) for f, i, c in made], "file string, line_no bigint, value string")
    found = {i: {j for j, x in enumerate(lines) if (x.split("\t")[4] == c[1] if c[0] != "contexts" else f'"{c[1]}"' in x)} for _, i, c in made}
    want = {
        (f, i, g, j, a[0] == b[0], len(found[i] & found[j]), len(found[i]), len(found[j]))
        for f, i, a in made for g, j, b in made if f < g and found[i] & found[j]
    }
    compiled = compile_criteria(require_valid(asked, LAYOUT), LAYOUT, literal_cap=cap)
    got = criteria_overlap(compiled, lines_df(spark, lines)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 10


@pytest.mark.parametrize("cap", [0, 1000])
def test_a_schema_key_may_hold_a_line_end(spark, cap):
    made = line(unstruct=json.dumps({"data": {"schema": "iglu:a\nb/c/d/1-0-0", "data": {"to": "x"}}}))
    asked = [json_criterion("unstruct_event", "iglu:a\nb/c/d/1-*-*", "$.to", "x")]
    compiled = compile_criteria(require_valid(criteria_df(spark, asked), LAYOUT), LAYOUT, literal_cap=cap)
    assert compiled.flag(lines_df(spark, [made])).first().matched
