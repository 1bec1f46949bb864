import pytest
from pyspark.sql import functions as F

from scrubline.functions import entities as E


def fits(spark, keys, criterion):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    crit = E.SchemaCriterion.parse(criterion)
    literal = {r.k for r in df.where(crit.fits(F.col("k"))).collect()}
    table = {
        r.k
        for r in df.where(E.key_fits_criterion(E.schema_key_parts(F.col("k")), E.criterion_parts(F.lit(criterion)))).collect()
    }
    assert literal == table
    return literal


def test_version_wildcards(spark):
    keys = [f"iglu:com.acme/x/jsonschema/{v}" for v in ("1-0-0", "1-0-1", "1-1-0", "2-0-0")]
    assert fits(spark, keys, "iglu:com.acme/x/jsonschema/1-0-*") == set(keys[:2])
    assert fits(spark, keys, "iglu:com.acme/x/jsonschema/1-*-*") == set(keys[:3])
    assert fits(spark, keys, "iglu:com.acme/x/jsonschema/*-*-*") == set(keys)
    assert fits(spark, keys, "iglu:com.acme/x/jsonschema/1-0-0") == {keys[0]}


def test_names_match_exactly_and_bad_keys_never_fit(spark):
    keys = [
        "iglu:com.acme/X/jsonschema/1-0-0",
        "iglu:com.acme/x/jsonschema/1-0",
        "iglu:com.acme/x/jsonschema/1-0-99999999999",
        "iglu:com.acme/x/jsonschema/01-0-0",
        "com.acme/x/jsonschema/1-0-0",
    ]
    assert fits(spark, keys, "iglu:com.acme/x/jsonschema/1-0-*") == {"iglu:com.acme/x/jsonschema/01-0-0"}


def test_schema_key_parts(spark):
    df = spark.createDataFrame([("iglu:v.x/n/jsonschema/1-2-3",), ("iglu:v/n/f/1-x-3",), (None,)], "k string")
    rows = df.select(E.schema_key_parts(F.col("k")).alias("p")).collect()
    assert tuple(rows[0].p) == (True, "v.x", "n", "jsonschema", 1, 2, 3)
    assert tuple(rows[1].p) == (False, None, None, None, None, None, None)
    assert rows[2].p.is_valid is False


@pytest.mark.parametrize(
    "path,expected",
    [
        ("$", "$"),
        ("$.a.b", "$['a']['b']"),
        ("$['a b'][01]", "$['a b'][1]"),
        ("$.a[99999999999]", None),
    ],
)
def test_compile_path(path, expected):
    assert E.compile_path(path) == expected


@pytest.mark.parametrize("path", ["$.a[*]", "$..a", "$.a[-1]", "a.b", "$.a-b"])
def test_paths_outside_the_grammar(path, spark):
    df = spark.createDataFrame([(path,)], "p string")
    assert not df.select(F.col("p").rlike(E.PATH_PATTERN)).first()[0]


def test_string_at_returns_only_json_strings(spark):
    doc = '{"s":"7","n":7,"b":true,"z":null,"a":["x","y"],"o":{"k":"v"},"d":"first","d":"last","sp":{"a b":"q"}}'
    df = spark.createDataFrame([(doc,)], "j string").select(F.parse_json("j").alias("v"))
    got = {p: df.select(E.string_at(F.col("v"), E.compile_path(p))).first()[0] for p in
           ["$.s", "$.n", "$.b", "$.z", "$.a", "$.a[1]", "$.o", "$.o.k", "$.missing", "$.d", "$['sp']['a b']", "$.s.x"]}
    assert got == {
        "$.s": "7", "$.n": None, "$.b": None, "$.z": None, "$.a": None, "$.a[1]": "y", "$.o": None,
        "$.o.k": "v", "$.missing": None, "$.d": "last", "$['sp']['a b']": "q", "$.s.x": None,
    }
