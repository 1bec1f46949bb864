"""Jobs on whole people, on rows made up for the tests."""

import os
import random
from datetime import datetime

import pytest

from helpers import field_criterion, values, write_tree
from scrubline.functions.layout import Layout, Slot
from scrubline.operators import components as components_module
from scrubline.operators.components import connected_components
from scrubline.operators.criteria import require_valid
from scrubline.operators.matching import compile_criteria

NAMES = ("collected_at", "user_id", "user_ipaddress", "visitor_id", "network_id", "contexts")
LAYOUT = Layout(Slot(i, n, {"collected_at": "timestamp", "contexts": "json"}.get(n, "string")) for i, n in enumerate(NAMES))
LINKS = "field_a string, value_a string, field_b string, value_b string"
DAY = "2026-09-{:02} 10:00:00.000"


def event(day=1, user="", visitor="", network="", ip="10.0.0.1", contexts=""):
    return "\t".join([DAY.format(day) if day else "", user, ip, visitor, network, contexts])


def components(pairs):
    """Component of each node, by joining sets in plain Python."""
    group = {}
    for a, b in pairs:
        if a and b and a != b:
            merged = group.get(a, {a}) | group.get(b, {b})
            group |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in group.items()}


@pytest.mark.parametrize("seed", range(3))
def test_components_of_chains_stars_and_rings(spark, seed):
    rng = random.Random(seed)
    names = [f"n{i:04}" for i in range(900)]
    rng.shuffle(names)
    chain = list(zip(names[:300], names[1:300]))
    star = [(names[300], x) for x in names[301:500]]
    ring = [(names[500 + i], names[500 + (i + 1) % 50]) for i in range(50)]
    loose = [tuple(rng.sample(names[600:], 2)) for _ in range(130)]
    pairs = chain + star + ring + loose + [(b, a) for a, b in chain[:40]] + [("n0000", "n0000"), (None, "n0001"), ("alone", "alone")]
    rng.shuffle(pairs)
    got = connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.node: r.component for r in got} == components(pairs) and len(got) == len(components(pairs))
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_turns_over_links_move_numbers_instead_of_texts(spark, monkeypatch):
    moved, turn = [], components_module._turn
    monkeypatch.setattr(components_module, "_turn", lambda links: moved.append(links.dtypes) or turn(links))
    pairs = [(f"visitor_id={i}", f"visitor_id={i + 1}") for i in range(1, 30)] + [("é", "z"), ("z", "\U0001f600")]
    got = connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.node: r.component for r in got} == components(pairs)
    assert moved and all(kind == "bigint" for dtypes in moved for _, kind in dtypes)


LINES = [
    event(1, user="anna", visitor="v1"),
    event(2, visitor="v1", network="n1"),
    event(3, visitor="v2"),  # linked with v1 by the table only, over v9, which no line holds
    event(3, visitor="v2"),
    event(4, visitor="v3", ip="10.7.7.7"),
    event(5, user="v1"),  # the same text in another field is somebody else
    event(6, user="broken", visitor="v1", contexts="{"),
    event(7, ip="10.7.7.7"),
    event(20, user="ben", visitor="v=4"),
    event(2, visitor="v=4"),
    event(0, user="timeless"),
    *[event(8, visitor="monitor")] * 10,
]
TOLD = [("visitor_id", "v9", "visitor_id", "v1"), ("visitor_id", "v2", "visitor_id", "v9"), ("user_id", "", "visitor_id", "v3"), ("visitor_id", None, "visitor_id", "v3"), ("visitor_id", "v3", "visitor_id", "v3"), ("user_ipaddress", "10.7.7.7", "visitor_id", "v3")]
ANNA = {("user_id", "anna"), ("visitor_id", "v1"), ("visitor_id", "v2"), ("visitor_id", "v9"), ("network_id", "n1")}
ASKED = [field_criterion("visitor_id", "v2"), field_criterion("user_id", "anna"), field_criterion("user_id", "nobody"), field_criterion("user_ipaddress", "10.7.7.7"), field_criterion("visitor_id", "")]
OF_ANNA = LINES[:4]


@pytest.fixture
def archive(spark, workdir):
    write_tree(f"{workdir}/archive", {"run=1/a.tsv": LINES[:5], "b.tsv": LINES[5:]})
    return f"{workdir}/archive", spark.createDataFrame(TOLD, LINKS)
