"""Worked examples for the label rules, lenient casts and shard text parsing."""

from __future__ import annotations

import math

from dentlake.functions.casts import amount_or_zero, lenient_double, lenient_int
from dentlake.functions.labels import lowercase, normalize_label, strip_spaces_and_dots, strip_symbols

LABELS = [
    (" Alfa  Romeo ", "alfaromeo"),
    ("Mercedes-Benz", "mercedesbenz"),
    ("B.M.W.", "bmw"),
    ("Golf 1.6 TDI", "golf16tdi"),
    ("Citroën", "citron"),
    ("ŠKODA", "koda"),
    ("Prius+", "prius+"),
    ("up!", "up"),
    ("a\tb", "a\tb"),
    ("\tA4\n", "a4"),
    (" \tA4", "a4"),
    (".\tA4", "\ta4"),
    ("...", ""),
    ("   ", ""),
    ("", ""),
    (None, None),
]


def _values(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"value {type_}")


def test_normalize_label_examples(spark):
    df = _values(spark, [v for v, _ in LABELS])
    got = dict(df.select("value", normalize_label("value").alias("r")).collect())
    assert got == dict(LABELS)


def test_label_steps(spark):
    df = _values(spark, [" B.M.W. ", "a b ", "Citroën+", None])
    rows = df.select(
        "value",
        strip_spaces_and_dots("value").alias("s"),
        lowercase("value").alias("l"),
        strip_symbols("value").alias("y"),
    ).collect()
    got = {r.value: (r.s, r.l, r.y) for r in rows}
    assert got[" B.M.W. "] == ("BMW", " b.m.w. ", " BMW ")
    assert got["a b "] == ("a b", "a b ", "ab ")
    assert got["Citroën+"] == ("Citroën+", "citroën+", "Citron+")
    assert got[None] == (None, None, None)


CASTS = [
    ("2016", 2016, 2016.0),
    ("+2016", 2016, 2016.0),
    ("2016.0", 2016, 2016.0),
    ("2016.9", 2016, 2016.9),
    (" 2016 ", None, 2016.0),
    ("-5", -5, -5.0),
    ("2e3", None, 2000.0),
    ("99999999999", None, 99999999999.0),
    ("NaN", None, math.nan),
    ("Infinity", None, math.inf),
    ("-infinity", None, -math.inf),
    ("n/a", None, None),
    ("1,5", None, None),
    ("1.5d", None, None),
    ("", None, None),
    (None, None, None),
]


def test_lenient_casts(spark):
    df = _values(spark, [v for v, _, _ in CASTS])
    rows = df.select(
        "value",
        lenient_int("value").alias("i"),
        lenient_double("value").alias("d"),
        amount_or_zero(lenient_double("value")).alias("z"),
    ).collect()
    got = {r.value: (r.i, r.d, r.z) for r in rows}
    for value, want_int, want_double in CASTS:
        i, d, z = got[value]
        assert i == want_int, value
        if want_double is None:
            assert d is None and z == 0.0, value
        elif math.isnan(want_double):
            assert math.isnan(d) and z == 0.0, value
        else:
            assert d == want_double and z == want_double, value


# Shard text lines made up for the test, with a header in another order.
LINES = [
    (1, 1, "damage_id,vehicle_id,country,model,make"),
    (1, 2, '1,,""'),
    (1, 3, "2, ,NULL"),
    (1, 4, "3,x"),
    (1, 5, ""),
    (1, 6, '5,"p,q",r'),
    (1, 7, '6,"say ""hi""",z'),
]
