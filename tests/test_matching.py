import random

import pytest

from helpers import LAYOUT, criteria_df, entity, envelope, field_criterion, json_criterion, key, line, lines_df
from scrubline.operators import criteria as C
from scrubline.operators import matching as M

# Made-up addresses and ids, for the tests only.
IP = "10.0.0.42"
MAIL = "person@example.org"
UNSUB = "iglu:com.acme.mail/recipient_unsubscribed/jsonschema/1-0-*"


def flag(spark, lines, criteria, cap=M.LITERAL_CAP):
    decoded = C.require_valid(criteria_df(spark, criteria), LAYOUT)
    compiled = M.compile_criteria(decoded, LAYOUT, literal_cap=cap)
    rows = compiled.flag(lines_df(spark, lines), keep=["value"]).collect()
    return compiled, sorted((r.value, r.matched) for r in rows)


def both_forms(spark, lines, criteria):
    lit_c, lit = flag(spark, lines, criteria)
    join_c, joined = flag(spark, lines, criteria, cap=0)
    assert lit_c.is_literal and not join_c.is_literal
    assert lit == joined
    return {v: m for v, m in lit}


def test_field_match_is_exact(spark):
    lines = [line(ip=IP), line(ip=" " + IP), line(ip=IP.upper() + "x"), line(ip=""), line(ip=IP + " ")]
    got = both_forms(spark, lines, [field_criterion("user_ipaddress", IP), field_criterion("user_ipaddress", "")])
    assert got == {lines[0]: True, lines[1]: False, lines[2]: False, lines[3]: False, lines[4]: False}


def test_typed_slot_compares_raw_text(spark):
    lines = [line(), line(collected_at="2026-09-02 00:00:00.000")]
    got = both_forms(spark, lines, [field_criterion("collected_at", "2026-09-02 00:00:00.000")])
    assert got == {lines[0]: False, lines[1]: True}


def test_json_object_with_version_wildcard(spark):
    def u(version, value):
        return line(unstruct=envelope(entity("recipient_unsubscribed", {"recipient": value}, version)), event_id=version)

    lines = [u("1-0-0", MAIL), u("1-0-1", MAIL), u("1-1-0", MAIL), u("2-0-0", MAIL), u("1-0-0", MAIL.upper())]
    got = both_forms(spark, lines, [json_criterion("unstruct_event", UNSUB, "$.recipient", MAIL)])
    assert [got[x] for x in lines] == [True, True, False, False, False]


def test_only_json_strings_match(spark):
    def u(value):
        return line(unstruct=envelope(entity("recipient_unsubscribed", {"recipient": value})))

    lines = [u(7), u("7"), u(["7"]), u(None), u({"v": "7"}), line(unstruct=envelope(entity("recipient_unsubscribed", {})))]
    got = both_forms(spark, lines, [json_criterion("unstruct_event", UNSUB, "$.recipient", "7")])
    assert [got[x] for x in lines] == [False, True, False, False, False, False]


def test_schema_and_value_on_the_same_entity(spark):
    web = "iglu:com.acme.mail/web_page/jsonschema/1-0-0"
    same = line(contexts=envelope([entity("session", {"id": "p"}), entity("web_page", {"id": "p"})]))
    split = line(contexts=envelope([entity("session", {"id": "p"}), entity("web_page", {"id": "q"})]))
    got = both_forms(spark, [same, split], [json_criterion("contexts", web, "$.id", "p")])
    assert got == {same: True, split: False}


def test_shape_not_field_name_picks_the_branch(spark):
    web = "iglu:com.acme.mail/web_page/jsonschema/1-0-0"
    ctx_object = line(contexts=envelope(entity("web_page", {"id": "p"})))
    un_array = line(unstruct=envelope([entity("web_page", {"id": "p"})]))
    got = both_forms(
        spark, [ctx_object, un_array],
        [json_criterion("contexts", web, "$.id", "p"), json_criterion("unstruct_event", web, "$.id", "p")],
    )
    assert got == {ctx_object: True, un_array: True}


def test_envelope_schema_is_never_tested(spark):
    value = line(unstruct=envelope(entity("other", {"recipient": MAIL})))
    envelope_key = key("envelope", vendor="com.acme.tracking")
    got = both_forms(spark, [value], [json_criterion("unstruct_event", envelope_key, "$.recipient", MAIL)])
    assert got == {value: False}


def test_invalid_lines_never_match(spark):
    bad = line(ip=IP, txn_id="x")
    short = "\t".join(line(ip=IP).split("\t")[:-1])
    got = both_forms(spark, [bad, short, line(ip=IP)], [field_criterion("user_ipaddress", IP)])
    assert got == {bad: False, short: False, line(ip=IP): True}


def test_nested_paths_and_repeated_keys(spark):
    crit = "iglu:com.acme.mail/identify/jsonschema/1-*-*"
    doc = '{"schema":"%s","data":{"traits":{"phone":"old","phone":"+00 1"},"l":["a","b"],"a b":"c"}}' % key("identify")
    value = line(unstruct='{"schema":"x","data":%s}' % doc)
    got = both_forms(
        spark,
        [value],
        [
            json_criterion("unstruct_event", crit, "$.traits.phone", "+00 1"),
        ],
    )
    assert got == {value: True}
    for path, v, want in [("$.traits.phone", "old", False), ("$.l[1]", "b", True), ("$['a b']", "c", True)]:
        assert both_forms(spark, [value], [json_criterion("unstruct_event", crit, path, v)]) == {value: want}


def test_repeated_lines_and_hits_keep_multiplicity(spark):
    a = line(ip=IP, contexts=envelope([entity("web_page", {"id": IP}), entity("web_page", {"id": IP})]))
    lines = [a, a, line(ip="other")]
    criteria = [
        field_criterion("user_ipaddress", IP),
        field_criterion("user_ipaddress", IP),
        json_criterion("contexts", key("web_page"), "$.id", IP),
    ]
    decoded = C.require_valid(criteria_df(spark, criteria), LAYOUT)
    for cap in (M.LITERAL_CAP, 0):
        compiled = M.compile_criteria(decoded, LAYOUT, literal_cap=cap)
        flagged = compiled.flag(lines_df(spark, lines), keep=["value"])
        assert sorted(r.value for r in M.removed_lines(flagged).collect()) == [a, a]
        assert [r.value for r in M.retained_lines(flagged).collect()] == [line(ip="other")]


def test_no_criteria_match_nothing(spark):
    lines = [line(), line(ip=IP)]
    _, got = flag(spark, lines, [])
    assert all(not m for _, m in got)


def test_order_and_repetition_of_criteria_do_not_matter(spark):
    rng = random.Random(7)
    ips = [f"10.0.0.{i}" for i in range(12)]
    lines = [line(ip=rng.choice(ips), event_id=str(i)) for i in range(40)]
    criteria = [field_criterion("user_ipaddress", ip) for ip in ips[:5]]
    base = both_forms(spark, lines, criteria)
    shuffled = criteria * 2
    rng.shuffle(shuffled)
    assert both_forms(spark, lines, shuffled) == base


@pytest.mark.parametrize("cap", [M.LITERAL_CAP, 0])
def test_criterion_hits_count_each_occurrence(spark, cap):
    a = line(ip=IP)
    criteria = [field_criterion("user_ipaddress", IP), field_criterion("user_ipaddress", IP), field_criterion("user_ipaddress", "x")]
    decoded = C.require_valid(criteria_df(spark, criteria), LAYOUT)
    compiled = M.compile_criteria(decoded, LAYOUT, literal_cap=cap)
    hits = compiled.criterion_hits(lines_df(spark, [a, a, line(ip="y")]))
    got = sorted((r.line_no, r.value) for r in hits.collect())
    assert got == [(1, a), (1, a), (2, a), (2, a)]


def test_single_selector_operators(spark):
    obj = line(unstruct=envelope(entity("recipient_unsubscribed", {"recipient": MAIL})))
    arr = line(contexts=envelope([entity("recipient_unsubscribed", {"recipient": "x"}), entity("recipient_unsubscribed", {"recipient": MAIL})]))
    arr_in_unstruct = line(unstruct=envelope([entity("recipient_unsubscribed", {"recipient": MAIL})]))
    df = lines_df(spark, [obj, arr, arr_in_unstruct, line(ip=IP)])
    assert [r.value for r in M.json_object_match(df, LAYOUT, "unstruct_event", UNSUB, "$.recipient", [MAIL]).collect()] == [obj]
    assert [r.value for r in M.json_array_match(df, LAYOUT, "contexts", UNSUB, "$.recipient", [MAIL]).collect()] == [arr]
    assert [r.value for r in M.json_array_match(df, LAYOUT, "unstruct_event", UNSUB, "$.recipient", [MAIL]).collect()] == [arr_in_unstruct]
    assert [r.value for r in M.field_match(df, LAYOUT, "user_ipaddress", [IP, ""]).collect()] == [line(ip=IP)]
    table = spark.createDataFrame([(IP,)], "v string")
    assert [r.value for r in M.field_match(df, LAYOUT, "user_ipaddress", table).collect()] == [line(ip=IP)]


def test_a_line_counts_once_beside_very_many_values(spark):
    twice = line(contexts=envelope([entity("page", {"id": "v1"}), entity("page", {"id": "v2"})]))
    many = spark.range(20_000).selectExpr("concat('v', id) AS v")
    found = M.json_array_match(lines_df(spark, [twice]), LAYOUT, "contexts", "iglu:com.acme.mail/page/jsonschema/1-0-0", "$.id", many)
    assert found.count() == 1
