import os

import pytest

from helpers import  entity, envelope, field_criterion, json_criterion, line, values, write_tree
from scrubline.sources.archive import read_archive, read_archive_with_paths
from scrubline.sources.criteria import read_criteria_files

# Made-up people, for the tests only.
HOME = "10.77.3.9"
READER = "reader-41@example.net"
SIGNUP = "iglu:com.acme.mail/newsletter_signup/jsonschema/2-0-*"
BUYER = "iglu:com.acme.mail/buyer/jsonschema/1-*-*"


def shop_lines():
    """Two weeks of a small web shop. The lines of GONE belong to the person to erase."""
    signup = lambda who, version: line(unstruct=envelope(entity("newsletter_signup", {"to": who}, version)), event_id=f"s{version}{who[:1]}")
    basket = lambda *held: line(contexts=envelope(list(held)), event_id=f"b{len(held)}")
    buyer = lambda who: entity("buyer", {"contact": {"mail": who}}, "1-2-0")
    return [
        line(ip="10.77.3.8", event_id="visit"),
        signup(READER, "2-0-1"),
        basket(entity("parcel", {"weight": 3}), buyer(READER)),
        line(ip=HOME, event_id="visit"),
        signup(READER, "1-0-0"),  # an older form that the request leaves out
        basket(entity("parcel", {"contact": {"mail": READER}})),
        line(ip=HOME, event_id="visit"),  # sent twice
        basket(buyer(READER.upper())),
        line(ip=HOME, event_id="broken", txn_id="none"),
        signup("other@example.net", "2-0-0"),
        line(event_id="visit"),
        basket(),
    ]


GONE = (1, 2, 3, 6)
CRITERIA = [
    field_criterion("user_ipaddress", HOME),
    json_criterion("unstruct_event", SIGNUP, "$.to", READER),
    json_criterion("contexts", BUYER, "$.contact.mail", READER),
]


def kept(lines, among=range(12)):
    return [lines[i] for i in among if i not in GONE]


@pytest.fixture
def archive(workdir):
    root = os.path.join(workdir, "archive")
    lines = shop_lines()
    write_tree(root, {"run=1/part-0.tsv": lines[:3], "run=2/part-0.tsv": lines[3:7], "plain/part-1.tsv": lines[7:8], "top.tsv": lines[8:]})
    return root, lines


def test_reads_every_file_at_any_depth(spark, archive):
    root, lines = archive
    assert values(read_archive(spark, root)) == sorted(lines)
    assert read_archive(spark, root).columns == ["value"]
    folders = {r.folder for r in read_archive_with_paths(spark, root).collect()}
    assert folders == {"run=1", "run=2", "plain", ""}


def test_criteria_files_are_numbered(spark, workdir):
    base = os.path.join(workdir, "crit")
    write_tree(base, {"requests/a.jsonl": ["x", "", "  ", "y"], "requests/b.jsonl": ["z"]})
    rows = read_criteria_files(spark, ["requests/a.jsonl", "requests/b.jsonl"], base).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("requests/a.jsonl", 1, "x"), ("requests/a.jsonl", 2, ""), ("requests/a.jsonl", 3, "  "),
        ("requests/a.jsonl", 4, "y"), ("requests/b.jsonl", 1, "z"),
    ]
    with pytest.raises(Exception):
        read_criteria_files(spark, ["requests/missing.jsonl"], base).collect()


def retained_by_folder(lines):
    folders = {"run=1": range(3), "run=2": range(3, 7), "plain": range(7, 8), "": range(8, 12)}
    return sorted((folder, x) for folder, own in folders.items() for x in kept(lines, own))


def test_a_carriage_return_is_part_of_its_line(spark, workdir):
    odd = line(ip="10.5.5.5", app_id="a\rb")
    write_tree(f"{workdir}/cr", {"x.tsv": [odd]})
    assert values(read_archive(spark, f"{workdir}/cr")) == [odd]
