"""Small hand-built inputs: a compact layout, event lines and criteria lines.

All identifiers, addresses and values here are made up for the tests.
"""

from __future__ import annotations

import json
import os

from scrubline.functions.layout import Layout, Slot

LAYOUT = Layout(
    [
        Slot(0, "app_id", "string"),
        Slot(1, "collected_at", "timestamp"),
        Slot(2, "event_id", "string"),
        Slot(3, "txn_id", "int"),
        Slot(4, "user_ipaddress", "string"),
        Slot(5, "user_fingerprint", "bigint"),
        Slot(6, "contexts", "json"),
        Slot(7, "unstruct_event", "json"),
    ]
)
TS = "2026-09-01 06:13:58.160"
CRITERIA_SCHEMA = "iglu:com.acme.privacy/removal_criteria/jsonschema/1-0-0"


def key(name: str, version: str = "1-0-0", vendor: str = "com.acme.mail") -> str:
    return f"iglu:{vendor}/{name}/jsonschema/{version}"


def entity(name: str, data, version: str = "1-0-0") -> dict:
    return {"schema": key(name, version), "data": data}


def envelope(data) -> str:
    return json.dumps({"schema": key("envelope", vendor="com.acme.tracking"), "data": data})


def line(ip: str = "10.0.0.1", contexts: str = "", unstruct: str = "", event_id: str = "e-1", **over) -> str:
    slots = ["app", TS, event_id, "7", ip, "123", contexts, unstruct]
    for name, value in over.items():
        slots[LAYOUT[name].position] = value
    return "\t".join(slots)


def field_criterion(field: str, value) -> str:
    return json.dumps({"schema": CRITERIA_SCHEMA, "data": {"pojo": {"fieldName": field, "valueForWhichEventWillBeDeleted": value}}})


def json_criterion(field: str, criterion: str, path: str, value) -> str:
    return json.dumps(
        {
            "schema": CRITERIA_SCHEMA,
            "data": {
                "json": {
                    "fieldName": field,
                    "schemaCriterion": criterion,
                    "jsonPath": path,
                    "valueForWhichEventWillBeDeleted": value,
                }
            },
        }
    )


def lines_df(spark, values: list[str]):
    return spark.createDataFrame([(v,) for v in values], "value string")


def criteria_df(spark, lines: list[str], file: str = "requests/test.jsonl"):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string")


def write_tree(root: str, files: dict[str, list[str]]) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.writelines(x + "\n" for x in lines)


def values(df, col: str = "value") -> list:
    return sorted(r[col] for r in df.collect())
