"""Physical-plan properties and randomized agreement of the two matching forms."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import LAYOUT, criteria_df, entity, envelope, field_criterion, json_criterion, key, line, lines_df
from scrubline.operators import criteria as C
from scrubline.operators import matching as M
from scrubline.plans.reports import retained_siblings_of_removed

CRITERIA = [
    field_criterion("user_ipaddress", "10.0.0.1"),
    json_criterion("contexts", key("web_page"), "$.id", "p1"),
    json_criterion("unstruct_event", "iglu:com.acme.mail/m/jsonschema/1-*-*", "$.r", "x"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compiled(spark, cap=M.LITERAL_CAP):
    decoded = C.require_valid(criteria_df(spark, CRITERIA), LAYOUT)
    return M.compile_criteria(decoded, LAYOUT, literal_cap=cap)


def test_filtering_on_the_flag_does_not_recompute_the_parse(spark):
    flagged = compiled(spark).flag(lines_df(spark, [line()]), keep=["value"])
    text = plan_text(M.removed_lines(flagged))
    assert text.count("split(value") == 1
    assert text.count("parseJson") == 2  # one per JSON slot of the layout


def test_join_form_joins_on_selector_and_text(spark):
    flagged = compiled(spark, cap=0).flag(lines_df(spark, [line()]), keep=["value"])
    text = plan_text(flagged)
    assert "LeftSemi" in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("most", [M.BROADCAST_ROWS, 0])
def test_join_form_does_not_copy_a_line_for_each_candidate(spark, monkeypatch, most):
    monkeypatch.setattr(M, "BROADCAST_ROWS", most)
    lines = [line(ip="10.0.0.1"), line(ip="10.0.0.1"), line(ip="10.0.0.2"), "x"]
    flagged = compiled(spark, cap=0).flag(lines_df(spark, lines), keep=["value"])
    # what each candidate carries along, besides itself
    carried = re.findall(r"\[([^\[\]]*)\], (?:false|true), \[sel_id#\d+, text#\d+\]", plan_text(flagged))
    assert carried and not any("value#" in columns for columns in carried)
    assert sorted((r.value, r.matched) for r in flagged.collect()) == sorted((x, "10.0.0.1" in x) for x in lines)


def test_inlined_values_are_built_once_for_all_lines(spark, monkeypatch):
    criteria, built, build = compiled(spark), [], M.CompiledCriteria.selector_predicate
    monkeypatch.setattr(M.CompiledCriteria, "selector_predicate", lambda self, s, values: built.append(s) or build(self, s, values))
    for _ in range(2):
        assert criteria.flag(lines_df(spark, [line(ip="10.0.0.1")])).first().matched
    assert len(built) == len(criteria.selectors)


def test_only_lines_that_share_an_event_id_are_matched_again(spark):
    lines = [line(ip=ip, event_id=event) for ip, event in [("10.0.0.1", "a"), ("x", "a"), ("y", "a"), ("x", "b")]]
    found = retained_siblings_of_removed(compiled(spark), lines_df(spark, lines), LAYOUT["event_id"].position)
    text = plan_text(found)
    assert text.index("Generate") < text.index("LeftSemi")
    assert sorted(r.value for r in found.collect()) == sorted(lines[1:3])


ips = st.sampled_from(["10.0.0.1", "10.0.0.2", " 10.0.0.1", "", "x"])
ids = st.sampled_from(["p1", "p2", "P1"])
versions = st.sampled_from(["1-0-0", "1-1-0", "2-0-0", "1-0"])


@st.composite
def archive_lines(draw):
    out = []
    for i in range(draw(st.integers(0, 12))):
        ctx = envelope([entity("web_page", {"id": draw(ids)}), entity("session", {"id": draw(ids)})]) if draw(st.booleans()) else ""
        un = envelope(entity("m", {"r": draw(st.sampled_from(["x", "X", 7]))}, draw(versions))) if draw(st.booleans()) else ""
        value = line(ip=draw(ips), contexts=ctx, unstruct=un, event_id=str(i))
        if draw(st.integers(0, 9)) == 0:
            value = value + "\textra"
        out.append(value)
    return out + out[: draw(st.integers(0, 2))]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(archive_lines())
def test_forms_agree_and_outputs_partition_the_input(spark, lines):
    df = lines_df(spark, lines)
    literal = sorted((r.value, r.matched) for r in compiled(spark).flag(df, keep=["value"]).collect())
    joined = sorted((r.value, r.matched) for r in compiled(spark, cap=0).flag(df, keep=["value"]).collect())
    assert literal == joined
    assert sorted(v for v, _ in literal) == sorted(lines)
    removed = [v for v, m in literal if m]
    kept = [v for v, m in literal if not m]
    assert sorted(removed + kept) == sorted(lines)


def test_join_form_keeps_lines_without_a_hit_from_being_moved(spark):
    lines = [line(ip="10.0.0.1"), *(line(ip=f"10.0.1.{i}") for i in range(200)), "x"]
    flagged = compiled(spark, cap=0).flag(lines_df(spark, lines), keep=["value"])
    left_out = [part for part in re.split(r"\n(?=:?[- ]*[+:]- )", plan_text(flagged)) if "LeftAnti" in part]
    assert left_out and all("BroadcastHashJoin" in part for part in left_out)
    got = {r.value: (r.is_valid, r.matched) for r in flagged.collect()}
    final = plan_text(flagged).split("== Initial Plan ==")[0]
    assert final.count("inline(array_distinct(") == 1  # the hits are found once, for the bitmap and for the join
    assert got == {v: (v != "x", v == lines[0]) for v in lines}
