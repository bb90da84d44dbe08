"""The strict JSON rule module on small made-up values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from advisorylake.functions import jsonrules as J


def _errors(spark, spec, values):
    texts = [(i, json.dumps(v) if not isinstance(v, str) or not v.startswith("RAW:") else v[4:]) for i, v in enumerate(values)]
    df = spark.createDataFrame(texts, "i int, text string").withColumn("doc", F.try_parse_json("text"))
    got = df.select("i", J.document_errors("doc", spec).alias("e")).collect()
    return [list(r["e"]) for r in sorted(got, key=lambda r: r["i"])]


def test_scalar_kinds(spark):
    spec = J.Obj({
        "s": J.opt(J.Str()), "b": J.opt(J.Bool()), "n": J.opt(J.Num()), "u": J.opt(J.UInt()),
        "t": J.opt(J.Time()), "e": J.opt(J.Enum(("A", "B"))),
    })
    values = [
        {"s": "x", "b": True, "n": 1.5, "u": 3, "t": "2026-01-01T00:00:00+02:00", "e": "A"},
        {"s": 1}, {"b": "true"}, {"n": "1"}, {"u": -1}, {"u": 1.5}, {"t": "2026-01-01"}, {"t": "2026-02-30T00:00:00Z"},
        {"e": "C"}, {"e": 1}, {"n": 2}, {"t": "2026-01-01t10:00:00.123456789z"},
    ]
    ok = [not e for e in _errors(spark, spec, values)]
    assert ok == [True, False, False, False, False, False, False, False, False, False, True, True]


def test_presence_modes_and_unknown_keys(spark):
    spec = J.Obj({"r": J.req(J.Str()), "o": J.opt(J.Str()), "d": J.dflt(J.Str())})
    values = [{"r": "x"}, {}, {"r": None}, {"r": "x", "o": None}, {"r": "x", "d": None}, {"r": "x", "z": 1}, [], "RAW:{bad"]
    got = _errors(spark, spec, values)
    assert [not e for e in got] == [True, False, False, True, False, False, False, False]
    assert got[1] == ["r: missing"] and got[2] == ["r: null"] and got[4] == ["d: null"]
    assert len(got[5]) == 1 and got[5][0].endswith("unknown key z")
    assert got[7] == ["document: not parseable JSON"]
    loose = J.Obj({"r": J.req(J.Str())}, strict=False)
    assert _errors(spark, loose, [{"r": "x", "z": 1}]) == [[]]


def test_lists_and_one_key_objects(spark):
    spec = J.Obj({"xs": J.opt(J.Arr(J.OneKey(("a", "b"))))})
    values = [{"xs": [{"a": "1"}, {"b": "2"}]}, {"xs": [{"b": "2", "other": 3}]}, {"xs": [{"a": "1", "b": "2"}]}, {"xs": [{}]},
              {"xs": [None]}, {"xs": {"a": "1"}}, {"xs": [{"a": 1}]}]
    assert [not e for e in _errors(spark, spec, values)] == [True, False, False, False, False, False, False]
