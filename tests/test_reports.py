"""Reports without reference SQL, checked against brute force in plain Python."""

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import LAYOUT, criteria_df, entity, envelope, field_criterion, json_criterion, line, lines_df
from scrubline.operators import criteria as C
from scrubline.operators import events as EV
from scrubline.operators import matching as M
from scrubline.plans import exposure as X
from scrubline.plans import queries as Q
from scrubline.plans import reports as R

# Made-up addresses, for the tests only.
MAIL = "near@example.org"
UNSUB = "iglu:com.acme.mail/recipient_unsubscribed/jsonschema/1-0-*"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def valid_lines(spark, tables):
    df = EV.event_validity(Q.archive_lines(spark, tables), Q.layout(spark, tables))
    return [r.value for r in df.where("is_valid").collect()]


def brute_entities(value, layout):
    fields = value.split("\t")
    for slot in layout.slots:
        if slot.type != "json" or not fields[slot.position]:
            continue
        doc = json.loads(fields[slot.position])
        data = doc.get("data") if isinstance(doc, dict) else None
        items = list(enumerate(data)) if isinstance(data, list) else [(0, data)] if isinstance(data, dict) else []
        for pos, e in items:
            if isinstance(e, dict):
                schema = e.get("schema") if isinstance(e.get("schema"), str) else None
                yield slot.name, pos, schema, e.get("data")


def canonical(text):
    """JSON text in a form where equal documents compare equal (5 and 5.0 alike)."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_entity_unnest_against_python(spark, tables):
    layout = Q.layout(spark, tables)
    want = Counter()
    for value in valid_lines(spark, tables):
        for name, pos, schema, data in brute_entities(value, layout):
            want[(value, name, pos, schema, canonical(json.dumps(data)))] += 1
    got = Counter(
        (r.value, r.field_name, r.position, r.schema, canonical(r.data) if r.data else "null")
        for r in Q.entity_unnest(spark, tables).collect()
    )
    assert got == want


def strings_in(node):
    if isinstance(node, str):
        yield node
    elif isinstance(node, list):
        for x in node:
            yield from strings_in(x)
    elif isinstance(node, dict):
        for x in node.values():
            yield from strings_in(x)


def test_subject_value_lookup_against_python(spark, tables):
    layout = Q.layout(spark, tables)
    decoded = C.decode_criteria(Q.all_criteria_lines(spark, tables), layout)
    wanted = {r.match_value for r in decoded.select("match_value").distinct().collect()}
    want = Counter()
    for value in valid_lines(spark, tables):
        fields = value.split("\t")
        found = set()
        for slot in layout.slots:
            if slot.type != "json" and fields[slot.position] in wanted and fields[slot.position]:
                found.add((fields[slot.position], slot.name, None))
        for name, _, schema, data in brute_entities(value, layout):
            for s in strings_in(data):
                if s in wanted:
                    found.add((s, name, schema))
        for f, name, schema in found:
            want[(value, f, name, schema)] += 1
    got = {(r.value, r.found, r.field_name, r.schema): r.occurrences for r in Q.subject_value_lookup(spark, tables).collect()}
    assert got == dict(want)
    assert got, "the lookup should find the criteria's own values"


def test_approx_cardinality_within_five_percent(spark, tables):
    layout = Q.layout(spark, tables)
    exact = {}
    rows = valid_lines(spark, tables)
    for name in Q.IDENTIFIER_FIELDS:
        pos = layout[name].position
        exact[name] = len({v.split("\t")[pos] for v in rows} - {""})
    got = {r.field_name: r.approx_distinct for r in Q.approx_identifier_cardinality(spark, tables).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * max(n, 1), (name, got[name], n)


def compiled_for(spark, criteria):
    decoded = C.decode_criteria(criteria_df(spark, criteria), LAYOUT)
    return decoded, M.compile_criteria(decoded, LAYOUT)


def test_near_miss_ignores_case_and_outer_space(spark):
    hit = line(unstruct=envelope(entity("recipient_unsubscribed", {"recipient": " Near@Example.org "})))
    lines = lines_df(spark, [hit, hit, line()])
    decoded, compiled = compiled_for(
        spark,
        [
            json_criterion("unstruct_event", UNSUB, "$.recipient", MAIL),
            json_criterion("unstruct_event", UNSUB, "$.recipient", " Near@Example.org "),
            field_criterion("user_ipaddress", "10.0.0.1 "),
        ],
    )
    got = {(r.line_no, r.near_lines) for r in R.near_miss_criteria(compiled, decoded, lines).collect()}
    assert got == {(1, 2), (3, 3)}


def test_invalid_line_exposure_finds_substrings(spark):
    leak = line(ip="10.0.0.77", txn_id="x")
    decoded, _ = compiled_for(spark, [field_criterion("user_ipaddress", "10.0.0.7"), field_criterion("user_ipaddress", "nope")])
    rows = X.invalid_line_exposure(decoded, lines_df(spark, [leak, leak, line(ip="10.0.0.7")]), LAYOUT).collect()
    assert [(r.value, r.line_no, r.occurrences) for r in rows] == [(leak, 1, 2)]


def test_invalid_line_exposure_against_all_pairs(spark):
    rng = random.Random(4)
    made = lambda n: "".join(rng.choices("ab1.é漢", k=n))
    values = ["acct-000001", "acct-000002", "acct-000012", "a", "é漢", "", "x" * 9, *(made(rng.randrange(1, 12)) for _ in range(40))]
    broken = [line(txn_id=made(30) + rng.choice(values) + made(3)) for _ in range(40)] + ["", "a", "acct-000012"]
    decoded, _ = compiled_for(spark, [field_criterion("user_ipaddress", v) for v in values])
    rows = X.invalid_line_exposure(decoded, lines_df(spark, broken), LAYOUT).collect()
    want = {(x, i) for x in broken for i, v in enumerate(values, 1) if v and v in x}
    assert {(r.value, r.line_no) for r in rows} == want and len(rows) == len(want)


def test_smallest_keys(spark):
    rows = spark.range(5000).withColumn("_k", F.rand(1)).cache()
    keys = sorted(r._k for r in rows.collect())
    for n in (0, 1, 1700, 5000, 6000):
        assert sorted(r._k for r in R.smallest_keys(rows, n).collect()) == keys[:n]


def test_sampled_estimate_brackets_the_share(spark):
    values = [line(ip="a" if i % 4 == 0 else "b", event_id=str(i)) for i in range(400)]
    _, compiled = compiled_for(spark, [field_criterion("user_ipaddress", "a")])
    row = R.guard_estimate_sampled(compiled, lines_df(spark, values), fraction=0.5, floor=100, seed=3).first()
    assert row.sampled_lines == 200
    assert row.low <= row.estimate <= row.high
    assert row.low <= 0.25 <= row.high
    exact = R.guard_estimate_sampled(compiled, lines_df(spark, values), floor=1000).first()
    assert (exact.sampled_lines, exact.sampled_matched, exact.estimate) == (400, 100, 0.25)


def test_top_values_rank_ties_by_text(spark):
    values = [line(ip=ip, event_id=str(i)) for i, ip in enumerate(["b", "a", "a", "c", "b", "d"])] + ["bad"]
    rows = R.top_identifier_values(lines_df(spark, values), LAYOUT, "user_ipaddress", 3).collect()
    assert [(r.rank, r.field_value, r.lines) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert rows[0].share == pytest.approx(2 / 7)


def test_entity_schema_counts_counts_lines_once(spark):
    value = line(contexts=envelope([entity("x", {}), entity("x", {}), {"data": {}}]))
    rows = R.entity_schema_counts(lines_df(spark, [value, value]), LAYOUT).collect()
    got = {(r.field_name, r.schema): (r.entities, r.lines, r.well_formed) for r in rows}
    assert got == {
        ("contexts", "iglu:com.acme.mail/x/jsonschema/1-0-0"): (4, 2, True),
        ("contexts", None): (2, 2, False),
    }
