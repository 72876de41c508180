"""Golden cases of the column functions."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valora.functions import ascii_fold, normalize_ws, parse_calendar_date, parse_rate, split_hash, tokenize
from valora.functions.parsing import weeks_between


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_normalize_whitespace_and_case(spark):
    text = "\tA  b\u001fC É\n"
    assert one(spark, normalize_ws("x"), text) == "a b c é"
    assert one(spark, normalize_ws("x"), None) is None


def test_normalize_is_python_split(spark):
    samples = ["  x\x1cy\x1dz\x1e\x1fw ", "a b c d e　f g\x85h\x0bi\x0cj\rk"]
    got = [one(spark, normalize_ws("x"), s) for s in samples]
    assert got == [" ".join(s.lower().split()) for s in samples]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB é\t\n  \u001f　xY")), max_size=12))
def test_normalize_idempotent(spark, text):
    once = one(spark, normalize_ws("x"), text)
    assert once == " ".join(text.lower().split())
    assert one(spark, normalize_ws("x"), once) == once


@pytest.mark.parametrize("raw,rate", [(" 65 %", 0.65), ("65", 0.65), ("30 %", 0.3), ("100%", 1.0),
                                      ("6.5%", None), ("NA", None), ("", None), (None, None)])
def test_rate(spark, raw, rate):
    assert one(spark, parse_rate("x"), raw) == rate


@pytest.mark.parametrize("raw,ok", [("2023-12-18", True), ("2013-02-30", False), ("0000-00-00", False),
                                    ("31/12/2099", False), ("2023-1-05", False), (None, False)])
def test_calendar_dates(spark, raw, ok):
    got = one(spark, parse_calendar_date("x"), raw)
    assert (got is not None) == ok
    if ok:
        assert got == dt.datetime(2023, 12, 18)


def test_weeks(spark):
    df = spark.createDataFrame([("2023-12-18", "2023-01-02")], "d string, a string")
    d, a = parse_calendar_date("d"), parse_calendar_date("a")
    as_of = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    r = df.select(weeks_between(as_of, d).alias("w"), weeks_between(a, d).alias("c"),
                  weeks_between(epoch, d).alias("e")).collect()[0]
    assert r["w"] == -2.0
    assert r["c"] == 50.0
    assert round(r["e"], 6) == 2815.571429


def test_split_hash(spark):
    assert one(spark, split_hash(120, "test", "x"), "7") == 1549093906


def test_fold_and_tokens(spark):
    assert one(spark, ascii_fold("x"), "gélule œuf straße µg ﬁn m² l’eau") == \
        "gelule uf strae g fin m2 leau"
    assert one(spark, ascii_fold("x"), None) == ""
    assert one(spark, tokenize(ascii_fold("x")), "Gélule 5 mg/ml d'eau B12") == ["gelule", "mg", "ml", "eau", "b12"]
