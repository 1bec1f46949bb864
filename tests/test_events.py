import datetime as dt

from pyspark.sql import functions as F

from helpers import LAYOUT, TS, envelope, entity, line, lines_df
from scrubline.operators import events as EV


def validity(spark, values):
    rows = EV.event_validity(lines_df(spark, values), LAYOUT).collect()
    return {r.value: (r.field_count, r.is_valid, r.bad_slot) for r in rows}


def test_split_keeps_trailing_and_empty_fields(spark):
    rows = EV.split_events(lines_df(spark, ["a\t\tb\t\t", "", "x"])).collect()
    got = {r.value: (list(r.fields), r.field_count) for r in rows}
    assert got["a\t\tb\t\t"] == (["a", "", "b", "", ""], 5)
    assert got[""] == ([""], 1)
    assert got["x"] == (["x"], 1)
    for value, (fields, _) in got.items():
        assert "\t".join(fields) == value


def test_field_count_must_equal_layout(spark):
    good = line()
    short = "\t".join(good.split("\t")[:-1])
    long = good + "\textra"
    got = validity(spark, [good, short, long])
    assert got[good] == (8, True, None)
    assert got[short] == (7, False, None)
    assert got[long] == (9, False, None)


def test_typed_slots_decode_exactly(spark):
    cases = {
        line(txn_id="+12"): True,
        line(txn_id="2147483648"): False,
        line(txn_id="1.5"): False,
        line(txn_id=" 1"): False,
        line(user_fingerprint="9223372036854775807"): True,
        line(user_fingerprint="9223372036854775808"): False,
        line(collected_at="2024-02-29 23:59:59.999"): True,
        line(collected_at="2026-02-30 06:13:58.160"): False,
        line(collected_at="2026-09-01 25:00:00.000"): False,
        line(collected_at="2026-09-01 06:13:58.16"): False,
        line(collected_at="2026-9-01 06:13:58.160"): False,
        line(txn_id=""): True,
    }
    got = validity(spark, list(cases))
    for value, ok in cases.items():
        assert got[value][1] is ok, value


def test_json_slots_must_be_one_complete_document(spark):
    obj = envelope(entity("a", {"k": "v"}))
    cases = {
        line(unstruct=obj): True,
        line(unstruct='{"a":1,"a":2}'): True,  # repeated keys are allowed
        line(unstruct='{"a":'): False,
        line(unstruct='{"a":1} x'): False,
        line(unstruct='{"a":1}{"b":2}'): False,
        line(unstruct='{"a":1} ]'): False,
        line(unstruct="1,2"): False,
        line(unstruct="NaN"): False,
        line(unstruct='"text"'): True,
    }
    got = validity(spark, list(cases))
    for value, ok in cases.items():
        assert got[value][1] is ok, value
    assert got[line(unstruct='{"a":')][2] == 7


def test_bad_slot_is_lowest_failing_position(spark):
    value = line(collected_at="nope", txn_id="x", unstruct="{")
    assert validity(spark, [value])[value] == (8, False, 1)


def test_decode_gives_typed_named_columns(spark):
    value = line(unstruct='{"b":1}', txn_id="-3")
    rows = EV.decode_events(lines_df(spark, [value, "bad"]), LAYOUT).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.txn_id == -3 and r.user_fingerprint == 123
    assert r.collected_at == dt.datetime(2026, 9, 1, 6, 13, 58, 160000)
    assert r.contexts is None and r.unstruct_event == '{"b":1}'
    schema = dict(EV.decode_events(lines_df(spark, [value]), LAYOUT).dtypes)
    assert schema["collected_at"] == "timestamp_ntz"


def test_entity_rows_follow_envelope_shape(spark):
    arr = envelope([entity("a", {"x": "1"}), 5, {"data": {"y": 1}}, entity("b", {"x": "2"})])
    obj = envelope(entity("c", {"x": "3"}))
    other = envelope("scalar")
    value = line(contexts=arr, unstruct=obj)
    rows = EV.entity_rows(lines_df(spark, [value, line(unstruct=other)]), LAYOUT).select(
        "field_name", "position", "schema", F.to_json("data").alias("data")
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("contexts", 0, "iglu:com.acme.mail/a/jsonschema/1-0-0", '{"x":"1"}'),
        ("contexts", 2, None, '{"y":1}'),
        ("contexts", 3, "iglu:com.acme.mail/b/jsonschema/1-0-0", '{"x":"2"}'),
        ("unstruct_event", 0, "iglu:com.acme.mail/c/jsonschema/1-0-0", '{"x":"3"}'),
    ]


def test_invalid_lines_have_no_entities(spark):
    value = line(unstruct=envelope(entity("a", {"x": "1"})), txn_id="bad")
    assert EV.entity_rows(lines_df(spark, [value]), LAYOUT).count() == 0


def test_timestamp_text_is_kept_to_the_millisecond(spark):
    assert TS.endswith(".160")
