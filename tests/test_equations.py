"""Equation support, shapes and evaluation against a brute-force evaluator."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from xylem.functions import equations as eqn


def brute_force(text: str, diam: float, alt: float):
    """Evaluate a supported equation with plain Python floats (test oracle)."""
    import ast
    tree = ast.parse(text, mode="eval")

    def ev(node):
        if isinstance(node, ast.Expression):
            return ev(node.body)
        if isinstance(node, ast.Constant):
            return float(node.value)
        if isinstance(node, ast.Name):
            return {"diam": diam, "alt": alt}[node.id]
        if isinstance(node, ast.UnaryOp):
            v = ev(node.operand)
            return -v if isinstance(node.op, ast.USub) else v
        if isinstance(node, ast.BinOp):
            a, b = ev(node.left), ev(node.right)
            if isinstance(node.op, ast.Add):
                r = a + b
            elif isinstance(node.op, ast.Sub):
                r = a - b
            elif isinstance(node.op, ast.Mult):
                r = a * b
            else:
                if b == 0:
                    raise ArithmeticError
                r = a / b
            if not math.isfinite(r):
                raise ArithmeticError
            return r
        name = node.func.id
        args = [ev(a) for a in node.args]
        x = args[0]
        if name == "exp":
            r = math.exp(x) if x < 709 else math.inf
        elif name == "ln":
            if x <= 0:
                raise ArithmeticError
            r = math.log(x)
        elif name in ("sqrt", "raiz"):
            if x < 0:
                raise ArithmeticError
            r = math.sqrt(x)
        elif name == "abs":
            r = abs(x)
        else:
            try:
                r = math.pow(x, args[1])
            except (ValueError, OverflowError):
                raise ArithmeticError
        if not math.isfinite(r):
            raise ArithmeticError
        return r

    if diam is None or alt is None:
        return None
    try:
        return ev(tree)
    except ArithmeticError:
        return None


SUPPORTED = [
    "exp(-10.01137401 + 1.97688779*ln(diam) + 1.02860759*ln(alt))",
    "0.00006*potencia(diam,1.98226)*potencia(alt,0.84224)",
    "pow (diam,2) * alt",
    "sqrt(alt)+abs(diam)",
    "raiz(diam)",
    "diam*alt+diam",
    "0.000311*(diam/100)*(diam/100)*alt*0.09432",
    "-(-diam) + +alt",
    "ln(diam - 30)",
    "1/(diam - 30)",
    "pow(diam - 40, 0.5)",
    "exp(diam*alt)",
    "1/exp(diam*alt*100)",
    "2.5",
]
UNSUPPORTED = ["log(diam)^2", "raíz(diam)", "diam**2", "(diam", "-", "", "diam alt", "2diam",
               "exp(diam, alt)", "pow(diam)", "foo(diam)", "x1.5", "1e5*diam", "diam;alt",
               "np.exp(diam)", "diam if alt else 1", "#"]

POINTS = [(30.0, 20.0), (5.0, 2.0), (40.0, 35.0), (0.0, 10.0), (-3.0, 4.0), (None, 10.0),
          (12.0, None), (30.0, 0.0)]


def test_support_check():
    for e in SUPPORTED:
        assert eqn.is_supported_equation(e), e
    for e in UNSUPPORTED:
        assert not eqn.is_supported_equation(e), e


def test_support_check_in_spark_agrees(spark):
    texts = SUPPORTED + UNSUPPORTED
    df = spark.createDataFrame([(t,) for t in texts], "ecuacion_normalizada string")
    got = {r["ecuacion_normalizada"]: r["supported"] for r in eqn.equation_info(df).collect()}
    for t in texts:
        if t:
            assert got[t] == eqn.is_supported_equation(t), t


def test_shapes_and_coefficients(spark):
    df = spark.createDataFrame([(e,) for e in SUPPORTED], "e string")
    rows = df.select("e", eqn.equation_shape("e").alias("s"),
                     eqn.equation_coefficients("e").alias("c")).collect()
    for r in rows:
        parts = r["s"].split("#")
        rebuilt = parts[0]
        for lit, part in zip(r["c"], parts[1:]):
            rebuilt += _literal(r["e"], lit) + part
        assert len(parts) - 1 == len(r["c"])
        assert rebuilt == r["e"]
    first = rows[0]
    assert first["s"] == "exp(-# + #*ln(diam) + #*ln(alt))"
    assert first["c"] == [10.01137401, 1.97688779, 1.02860759]


def _literal(text, value):
    import re
    for m in re.finditer(r"[0-9]+(?:\.[0-9]+)?", text):
        if float(m.group(0)) == value:
            return m.group(0)
    raise AssertionError(value)


def _evaluate(spark, cap):
    rows = [(e, d, a) for e in SUPPORTED for d, a in POINTS]
    df = spark.createDataFrame(rows, "e string, diam double, alt double").select(
        "e", "diam", "alt", eqn.equation_shape("e").alias("shape"),
        eqn.equation_coefficients("e").alias("coefficients"))
    info = eqn.equation_info(df.select(F.col("e").alias("ecuacion_normalizada")))
    shapes, overflow = eqn.plan_shapes(info, cap=cap)
    return eqn.evaluate(df, shapes, overflow, out="v").collect()


@pytest.mark.parametrize("cap", [64, 2, 0])
def test_evaluation_matches_brute_force(spark, cap):
    for r in _evaluate(spark, cap):
        want = brute_force(r["e"], r["diam"], r["alt"])
        if want is None:
            assert r["v"] is None, (r, cap)
        else:
            assert r["v"] is not None and math.isclose(r["v"], want, rel_tol=1e-12), (r, want)


def test_golden_volumes(spark):
    got = {(r["e"], r["diam"], r["alt"]): r["v"] for r in _evaluate(spark, 64)}
    assert got[(SUPPORTED[0], 30.0, 20.0)] == pytest.approx(0.8137065508, rel=1e-9)
    assert got[(SUPPORTED[1], 30.0, 20.0)] == pytest.approx(0.6338246603, rel=1e-9)


def test_native_plan_has_no_python(spark):
    df = spark.createDataFrame([("raiz(diam)*alt", 4.0, 2.0)], "e string, diam double, alt double") \
        .select("diam", "alt", eqn.equation_shape("e").alias("shape"),
                eqn.equation_coefficients("e").alias("coefficients"))
    out = eqn.evaluate(df, ["raiz(diam)*alt"], False, out="v")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert out.collect()[0]["v"] == 4.0


def test_only_the_stated_grammar_is_supported():
    for text in ("exp(diam,)", "pow(diam,2,)", "(exp)(diam)", "exp(diam)(alt)"):
        assert not eqn.is_supported_equation(text)
    assert eqn.is_supported_equation("exp ( (diam) ) * (alt)")


def test_an_equation_of_thousands_of_terms_evaluates():
    text = "+".join(["1*diam"] * 3000)
    assert eqn.is_supported_equation(text)
    shape = text.replace("1", "#")
    got = eqn.evaluate_batch(pd.Series([shape]), pd.Series([[1.0] * 3000]), pd.Series([2.0]), pd.Series([1.0]))
    assert got[0] == 6000.0
