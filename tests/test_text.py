"""Golden cases and laws of the text rules (squish, equations, ranges, levels)."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xylem.functions import text


def _one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("x"))).collect()]


EQUATIONS = [
    ("Exp(-10.01137401 + 1.97688779*Ln(Diam) + 1.02860759*Ln(Alt))",
     "exp(-10.01137401 + 1.97688779*ln(diam) + 1.02860759*ln(alt))",
     "np.exp(-10.01137401 + 1.97688779*np.log(diam) + 1.02860759*np.log(alt))"),
    ("0.00006*Potencia(diam,1.98226)*Potencia(alt,0.84224)",
     "0.00006*potencia(diam,1.98226)*potencia(alt,0.84224)",
     "0.00006*np.power(diam,1.98226)*np.power(alt,0.84224)"),
    ("POW (Diámetro,2)  * Altura", "pow (diam,2) * alt", "np.power(diam,2) * alt"),
    ("sqrt(Alt)+ABS(Diametro)", "sqrt(alt)+abs(diam)", "np.sqrt(alt)+np.abs(diam)"),
    ("Raiz(Diam)", "raiz(diam)", "np.sqrt(diam)"),
    ("DAP*Ht+DN", "diam*alt+diam", "diam*alt+diam"),
    ("LOG(Diam)^2", "log(diam)^2", "log(diam)^2"),
    ("Raíz(Diam)", "raíz(diam)", "raíz(diam)"),
    ("altímetro*diam2+dnx", "altímetro*diam2+dnx", "altímetro*diam2+dnx"),
    ("EXP (DN)\t* ALT", "exp (diam) * alt", "np.exp(diam) * alt"),
    (None, None, None),
]


def test_normalize_and_numpy_golden(spark):
    raws = [r for r, _, _ in EQUATIONS]
    norm = _one(spark, text.normalize_equation, raws)
    assert norm == [n for _, n, _ in EQUATIONS]
    assert _one(spark, text.to_numpy_expression, norm) == [p for _, _, p in EQUATIONS]


def test_rewrites_are_idempotent(spark):
    norm = _one(spark, text.normalize_equation, [r for r, _, _ in EQUATIONS])
    assert _one(spark, text.normalize_equation, norm) == norm
    numpy = _one(spark, text.to_numpy_expression, norm)
    assert _one(spark, text.to_numpy_expression, numpy) == numpy
    assert not any("np.np." in (p or "") for p in numpy)


RANGES = [
    ("7.5-132.5", 7.5, 132.5), ("  5 - 30 ", 5.0, 30.0), ("30-10", 30.0, 10.0),
    ("5-", 5.0, None), ("5-30 cm", 5.0, None), ("-5", None, 5.0), ("5--10", 5.0, -10.0),
    ("1-2-3", 1.0, None), ("7,5-90", None, 90.0), ("30", None, None), ("-5-10", None, None),
    ("5–30", None, None), ("N/A", None, None), ("na", None, None), ("", None, None),
    (None, None, None), ("1e3-5", None, 5.0),
]


def test_range_golden(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in RANGES], "x string")
    got = [(r["b"]["min"], r["b"]["max"])
           for r in df.select(text.range_bounds("x").alias("b")).collect()]
    assert got == [(lo, hi) for _, lo, hi in RANGES]


def test_level_parsing(spark):
    values = ["2.7", " 3", "4.0", "-1", "x", "Nota", None, "99999999999", "+2", "-0.5", "3."]
    assert _one(spark, text.parse_level, values) == [2, 3, 4, -1, None, None, None, None, 2, 0,
                                                     None]


def test_trim_blank_and_squish(spark):
    values = ["  a  b ", " \t", "", None, "x  y\n", "ñandú"]
    assert _one(spark, text.trim_blank, values) == ["a  b", None, None, None, "x  y",
                                                    "ñandú"]
    assert _one(spark, text.squish, values) == ["a b", "", "", None, "x y", "ñandú"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t  ab-.0123456789xyzDNAlt()*+", max_size=20),
                min_size=1, max_size=8))
def test_squish_laws(spark, values):
    once = _one(spark, text.squish, values)
    assert _one(spark, text.squish, once) == once
    for v in once:
        assert "  " not in v and v == v.strip(" ")
        assert all(not ch.isspace() or ch == " " for ch in v)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 99), st.integers(0, 500),
                          st.integers(0, 99)), min_size=1, max_size=8))
def test_range_inverts_formatting(spark, pairs):
    texts = [f"{a}.{b}-{c}.{d}" for a, b, c, d in pairs]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [(r["b"]["min"], r["b"]["max"])
           for r in df.select(text.range_bounds("x").alias("b")).collect()]
    assert got == [(float(f"{a}.{b}"), float(f"{c}.{d}")) for a, b, c, d in pairs]


@pytest.mark.parametrize("raw", ["Diam*Alt", "DIAMETRO  *  ALTURA", "dap*ht"])
def test_spellings_converge(spark, raw):
    assert _one(spark, text.normalize_equation, [raw]) in (["diam*alt"], ["diam * alt"])
