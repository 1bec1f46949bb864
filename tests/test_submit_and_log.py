"""The command line and the log of runs."""

import os
import subprocess
import sys

import pytest

from helpers import LAYOUT, field_criterion, line, values, write_tree
from scrubline import submit
from scrubline.errors import CriteriaError, GuardTripped
from scrubline.plans import run_log as L
from scrubline.sources.sinks import read_lines

OTHER = "iglu:com.example.helpdesk/erasure_request/jsonschema/1-0-0"
ASKED = field_criterion("user_ipaddress", "10.7.7.7")
LINES = [line(ip="10.7.7.7"), line(), line(), line(txn_id="broken")]


@pytest.fixture
def inputs(spark, workdir):
    other = ASKED.replace("iglu:com.acme.privacy/removal_criteria/jsonschema/1-0-0", OTHER)
    write_tree(workdir, {"archive/run=1/a.tsv": LINES, "asked.jsonl": [ASKED, "", ASKED], "other.jsonl": [other], "bad.jsonl": ["{", " "], "none.jsonl": []})
    layout = [(s.position, s.name, s.type) for s in LAYOUT.slots]
    spark.createDataFrame(layout, "position long, field_name string, field_type string").write.parquet(f"{workdir}/layout")
    return workdir


def options(folder, files, out, limit="0.5", **more):
    given = {"removal-criteria": [f"{folder}/{f}" for f in files], "input-directory": [f"{folder}/archive"], "non-matching-output-directory": [f"{folder}/{out}"], "maximum-matching-proportion": [limit], "event-layout": [f"{folder}/layout"]}
    given |= {k.replace("_", "-"): v for k, v in more.items()}
    return [x for name, found in given.items() for x in (f"--{name}", *found)]


def test_submitted_runs(spark, inputs):
    kept = sorted(LINES[1:])
    assert submit.main(options(inputs, ["asked.jsonl"], "k1", matching_output_directory=[f"{inputs}/gone"])) == 0
    assert values(read_lines(spark, f"{inputs}/k1")) == kept and values(read_lines(spark, f"{inputs}/gone")) == LINES[:1]
    both = [submit.CRITERIA_SCHEMA, OTHER]
    assert submit.main(options(inputs, ["asked.jsonl", "other.jsonl"], "k2", criteria_schema=both)) == 0
    assert values(read_lines(spark, f"{inputs}/k2")) == kept
    assert submit.main(options(inputs, ["asked.jsonl", "other.jsonl"], "k3")) == 1
    assert submit.main(options(inputs, ["asked.jsonl"], "k3", criteria_schema=[OTHER])) == 1
    assert submit.main(options(inputs, ["asked.jsonl"], "k3", limit="0.25")) == 1
    assert submit.main(options(inputs, ["asked.jsonl"], "k1")) == 1
    assert not os.path.exists(f"{inputs}/k3")


@pytest.mark.parametrize("wrong", [dict(limit="much"), dict(limit="nan"), dict(limit="-1"), dict(input_directry=["x"]), dict(removal_criteria=[])])
def test_wrong_options_end_the_run(wrong, monkeypatch):
    monkeypatch.setattr(submit, "SparkSession", None)
    with pytest.raises(SystemExit) as ended:
        submit.main(options("nowhere", ["x"], "k", **wrong))
    assert ended.value.code == 2


def test_exit_status_of_the_script():
    run = subprocess.run([sys.executable, submit.__file__, "--input-directory", "x"], capture_output=True, text=True, timeout=120)
    assert run.returncode == 2 and "--removal-criteria" in run.stderr


def test_every_run_is_logged(spark, inputs):
    log, root = f"{inputs}/log", f"{inputs}/archive"
    run = lambda files, out, limit=0.5, **more: L.logged_erase(spark, log, files, root, f"{inputs}/{out}", limit, LAYOUT, criteria_base=inputs, **more)
    run(["asked.jsonl", "none.jsonl", "asked.jsonl"], "k1", removed_dir=f"{inputs}/gone")
    first = L.read_run_log(spark, log).collect()
    with pytest.raises(GuardTripped):
        run(["asked.jsonl"], "k2", 0.25)
    with pytest.raises(CriteriaError):
        run(["bad.jsonl", "asked.jsonl"], "k2")
    with pytest.raises(Exception):
        run(["missing.jsonl"], "k2")
    run(["none.jsonl"], "k2")
    rows = L.read_run_log(spark, log).orderBy("run_no").collect()
    assert rows[:1] == first and not any("10.7.7.7" in str(r) for r in rows)
    assert [tuple(r)[:1] + ([tuple(c) for c in r.criteria],) + tuple(r)[2:] for r in rows] == [
        (1, [("asked.jsonl", 3), ("none.jsonl", 0)], 0.5, 4, 1, 1, 0.25, True, f"{inputs}/k1", f"{inputs}/gone"),
        (2, [("asked.jsonl", 3)], 0.25, 4, 1, 1, 0.25, False, None, None),
        (3, [("asked.jsonl", 3), ("bad.jsonl", 2)], 0.5, None, None, None, None, None, None, None),
        (4, [("missing.jsonl", None)], 0.5, None, None, None, None, None, None, None),
        (5, [("none.jsonl", 0)], 0.5, 4, 1, 0, 0.0, True, f"{inputs}/k2", None),
    ]
