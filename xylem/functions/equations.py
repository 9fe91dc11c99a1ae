"""Volume equations: support check, shapes with coefficients, and evaluation.

An equation is split, inside Spark, into a *shape* (its text with every
numeric literal replaced by ``#``) and the array of its coefficients.  Shapes
are few even when equations are many, so evaluation works per shape:

* the supported-grammar check runs once per distinct shape (a vectorised
  pandas UDF over the distinct shapes, using the standard ``ast`` module);
* the most used supported shapes, up to a fixed cap, are compiled into one
  native ``CASE WHEN`` expression over ``(shape, coefficients, diam, alt)``,
  which runs inside whole-stage code generation;
* rows whose shape is beyond the cap (or too large to compile) are evaluated
  by an Arrow-batched pandas UDF with the same rules, so no row is left out.

Grammar: unsigned decimals, ``diam``, ``alt``, binary ``+ - * /``, unary
``-`` and ``+``, parentheses, and the calls ``exp ln sqrt raiz abs`` (one
argument) and ``potencia pow`` (two).  Every intermediate value must be
finite: ``ln`` of a non-positive number, division by zero, the root of a
negative number or an overflow make the whole value null (a domain error).
Workbook text is never handed to ``eval`` nor to a SQL parser.
"""

from __future__ import annotations

import ast
import re
import sys
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A numeric literal: digits with an optional '.' fraction, not following a
# letter, digit or underscore.  A minus sign before it stays in the shape.
NUMERIC_LITERAL = r"(?<![\p{L}\p{Nd}_])[0-9]+(?:\.[0-9]+)?"
SHAPE_PLACEHOLDER = "#"

# Callable names and their number of arguments.
FUNCTION_ARITY = {"exp": 1, "ln": 1, "sqrt": 1, "raiz": 1, "abs": 1,
                  "potencia": 2, "pow": 2}
VARIABLES = ("diam", "alt")

# Most used shapes compiled into the native expression.
DEFAULT_SHAPE_CAP = 64

_ALLOWED_CHARS = re.compile(r"^[a-z0-9_#+\-*/()., ]*$")
_PREFIX = "__k"

_INF = float("inf")

# Python accepts a closing comma and a call of anything in brackets; equations do not.
_NOT_IN_GRAMMAR = re.compile(r", *\)|\) *\(")
# Nested calls allowed while a syntax tree is walked: a sum nests once per term.
_DEPTH = 100_000


@contextmanager
def deep_trees():
    """Let recursive functions walk the tree of an equation with thousands of terms."""
    before = sys.getrecursionlimit()
    sys.setrecursionlimit(max(before, _DEPTH))
    try:
        yield
    finally:
        sys.setrecursionlimit(before)


def equation_shape(c) -> Column:
    """The equation text with each numeric literal replaced by ``#``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, NUMERIC_LITERAL, SHAPE_PLACEHOLDER)


def plain_shape(c) -> Column:
    """A supported shape without spaces and with one name per function."""
    c = F.regexp_replace(c, " ", "")
    return F.regexp_replace(F.regexp_replace(c, r"\bpotencia\b", "pow"), r"\braiz\b", "sqrt")


def canonical_shape(c) -> Column:
    """A plain shape with the sign before each number moved into the number, to evaluate like shapes together.

    ``x - 2 * y`` equals ``x + (-2) * y``; the numbers are ``signed_coefficients``.
    """
    added = F.regexp_replace(plain_shape(c), r"(?<=[#)\p{L}\p{Nd}_])-#", "+#")
    return F.regexp_replace(added, "-#", SHAPE_PLACEHOLDER)


def signed_coefficients(c) -> Column:
    """The numeric literals of the equation with a minus sign right before them, for its canonical shape."""
    found = F.regexp_extract_all(F.regexp_replace(c, " ", ""), F.lit("-?" + NUMERIC_LITERAL), 0)
    return F.transform(found, lambda x: x.try_cast("double"))


def equation_coefficients(c) -> Column:
    """The numeric literals of the equation, left to right, as doubles."""
    c = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract_all(c, F.lit(NUMERIC_LITERAL), 0)
    return F.transform(found, lambda x: x.try_cast("double"))


# ---------------------------------------------------------------------------
# Shape grammar (plain Python, applied per distinct shape)
# ---------------------------------------------------------------------------

def _placeholder_text(shape: str) -> str | None:
    if shape is None or not _ALLOWED_CHARS.match(shape) or _PREFIX in shape or _NOT_IN_GRAMMAR.search(shape):
        return None
    parts = shape.split(SHAPE_PLACEHOLDER)
    out = [parts[0]]
    for i, part in enumerate(parts[1:]):
        out.append(f" {_PREFIX}{i} ")
        out.append(part)
    # Leading blanks would read as an indentation error.
    return "".join(out).strip(" ")


def _check(node, n_coef: int) -> bool:
    if isinstance(node, ast.Expression):
        return _check(node.body, n_coef)
    if isinstance(node, ast.BinOp):
        return (isinstance(node.op, (ast.Add, ast.Sub, ast.Mult, ast.Div))
                and _check(node.left, n_coef) and _check(node.right, n_coef))
    if isinstance(node, ast.UnaryOp):
        return isinstance(node.op, (ast.USub, ast.UAdd)) and _check(node.operand, n_coef)
    if isinstance(node, ast.Call):
        return (isinstance(node.func, ast.Name) and node.func.id in FUNCTION_ARITY
                and not node.keywords
                and len(node.args) == FUNCTION_ARITY[node.func.id]
                and all(_check(a, n_coef) for a in node.args))
    if isinstance(node, ast.Name):
        if node.id in VARIABLES:
            return True
        if node.id.startswith(_PREFIX) and node.id[len(_PREFIX):].isdigit():
            return int(node.id[len(_PREFIX):]) < n_coef
        return False
    return False


@lru_cache(maxsize=4096)
@deep_trees()
def parse_shape(shape: str):
    """The syntax tree of a supported shape, or None when it is unsupported."""
    text = _placeholder_text(shape)
    if text is None:
        return None
    try:
        tree = ast.parse(text, mode="eval")
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None
    n_coef = shape.count(SHAPE_PLACEHOLDER)
    return tree if _check(tree, n_coef) else None


def is_supported_shape(shape: str) -> bool:
    return parse_shape(shape) is not None


def is_supported_equation(text: str) -> bool:
    """Plain-Python support check of an equation text (same rule as in Spark)."""
    if text is None or SHAPE_PLACEHOLDER in text:
        return False
    shape = re.sub(r"(?<![^\W\d_])(?<![0-9_])[0-9]+(?:\.[0-9]+)?", SHAPE_PLACEHOLDER, text)
    return is_supported_shape(shape)


@F.pandas_udf(T.BooleanType())
def shape_is_supported(shapes: pd.Series) -> pd.Series:
    """Vectorised grammar check over a batch of shapes."""
    return shapes.map(lambda s: is_supported_shape(s) if isinstance(s, str) else False)


# ---------------------------------------------------------------------------
# Native (JVM) compilation of a set of shapes
# ---------------------------------------------------------------------------
#
# A non-finite intermediate (NaN or an infinity) or a null stays non-finite
# or null through + - * ln sqrt abs and negation, so it is enough to check
# finiteness where an operation could turn such a value back into a finite
# one: the divisor (x/inf = 0), the argument of exp (exp(-inf) = 0), both
# operands of pow (pow(NaN, 0) = 1) and the final value.  Each check repeats
# its operand in the expression tree, so the expanded size of every shape is
# computed first and shapes over budget are left to the vectorised path.

# Largest expanded expression (in nodes) compiled natively for one shape, and
# for all compiled shapes together: beyond that the generated code of the
# evaluating stage outgrows the JVM's method size limit and loses whole-stage
# code generation, which is slower than the vectorised path.
MAX_NATIVE_NODES = 600
MAX_NATIVE_TOTAL_NODES = 400


def _finite(c: Column) -> Column:
    # abs(x) < inf is false for NaN (NaN sorts above every number) and for
    # the infinities, and null for null.
    return F.when(F.abs(c) < F.lit(_INF), c)


def expanded_size(node) -> int:
    """Nodes of the native expression built for a syntax tree."""
    if isinstance(node, ast.Expression):
        return 2 * expanded_size(node.body)
    if isinstance(node, ast.Name):
        return 1
    if isinstance(node, ast.UnaryOp):
        return 1 + expanded_size(node.operand)
    if isinstance(node, ast.BinOp):
        left, right = expanded_size(node.left), expanded_size(node.right)
        return 1 + left + (2 * right if isinstance(node.op, ast.Div) else right)
    args = [expanded_size(a) for a in node.args]
    if node.func.id in ("exp", "pow", "potencia"):
        return 1 + 2 * sum(args)
    return 1 + sum(args)


@deep_trees()
def is_native_shape(shape: str) -> bool:
    """Whether a shape is supported and small enough to compile natively."""
    tree = parse_shape(shape)
    return tree is not None and expanded_size(tree) <= MAX_NATIVE_NODES


def _compile(node, coef: Column, diam: Column, alt: Column) -> Column:
    if isinstance(node, ast.Expression):
        return _finite(_compile(node.body, coef, diam, alt))
    if isinstance(node, ast.Name):
        if node.id == "diam":
            return diam
        if node.id == "alt":
            return alt
        return F.get(coef, int(node.id[len(_PREFIX):]))
    if isinstance(node, ast.UnaryOp):
        inner = _compile(node.operand, coef, diam, alt)
        return -inner if isinstance(node.op, ast.USub) else inner
    if isinstance(node, ast.BinOp):
        a = _compile(node.left, coef, diam, alt)
        b = _compile(node.right, coef, diam, alt)
        if isinstance(node.op, ast.Add):
            return a + b
        if isinstance(node.op, ast.Sub):
            return a - b
        if isinstance(node.op, ast.Mult):
            return a * b
        return F.try_divide(a, _finite(b))
    name = node.func.id
    args = [_compile(a, coef, diam, alt) for a in node.args]
    x = args[0]
    if name == "exp":
        return F.exp(_finite(x))
    if name == "ln":
        return F.ln(x)
    if name in ("sqrt", "raiz"):
        return F.sqrt(x)
    if name == "abs":
        return F.abs(x)
    return F.pow(_finite(x), _finite(args[1]))


def shape_ids(shapes, shape: Column) -> Column:
    """The position (from 1) of each row's shape in ``shapes``; null for others.

    Computing it on the small catalog side lets the per-tree dispatch
    compare integers instead of shape texts.
    """
    expr = None
    for i, s in enumerate(shapes, start=1):
        cond = shape == F.lit(s)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(None).cast("int") if expr is None else expr


def compile_shapes(shapes, shape: Column, coef: Column, diam: Column, alt: Column,
                   shape_id: Column | None = None) -> Column:
    """One native expression evaluating every listed shape; null for other shapes.

    With ``shape_id`` (see :func:`shape_ids`) rows are dispatched on the
    integer id, otherwise on the shape text.
    """
    d, a = _finite(diam.cast("double")), _finite(alt.cast("double"))
    expr = None
    for i, s in enumerate(shapes, start=1):
        if not is_native_shape(s):
            continue
        value = _compile(parse_shape(s), coef, d, a)
        cond = (shape == F.lit(s)) if shape_id is None else (shape_id == F.lit(i))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast("double")
    # Both measures are required, whether or not the equation uses them.
    return F.when(d.isNotNull() & a.isNotNull(), expr)


# ---------------------------------------------------------------------------
# Vectorised numpy evaluation (the path for shapes beyond the cap)
# ---------------------------------------------------------------------------

def _np_finite(x):
    return np.where(np.isfinite(x), x, np.nan)


def _np_eval(node, coef, diam, alt):
    if isinstance(node, ast.Expression):
        return _np_eval(node.body, coef, diam, alt)
    if isinstance(node, ast.Name):
        if node.id == "diam":
            return diam
        if node.id == "alt":
            return alt
        return _np_finite(coef[:, int(node.id[len(_PREFIX):])])
    if isinstance(node, ast.UnaryOp):
        inner = _np_eval(node.operand, coef, diam, alt)
        return -inner if isinstance(node.op, ast.USub) else inner
    if isinstance(node, ast.BinOp):
        a = _np_eval(node.left, coef, diam, alt)
        b = _np_eval(node.right, coef, diam, alt)
        if isinstance(node.op, ast.Add):
            return _np_finite(a + b)
        if isinstance(node.op, ast.Sub):
            return _np_finite(a - b)
        if isinstance(node.op, ast.Mult):
            return _np_finite(a * b)
        return _np_finite(np.where(b == 0, np.nan, a / np.where(b == 0, 1.0, b)))
    if isinstance(node, ast.Call):
        name = node.func.id
        args = [_np_eval(a, coef, diam, alt) for a in node.args]
        x = args[0]
        if name == "exp":
            return _np_finite(np.exp(x))
        if name == "ln":
            return np.where(x > 0, np.log(np.where(x > 0, x, 1.0)), np.nan)
        if name in ("sqrt", "raiz"):
            return np.where(x >= 0, np.sqrt(np.where(x >= 0, x, 0.0)), np.nan)
        if name == "abs":
            return np.abs(x)
        # A power of an undefined value is undefined, also where NumPy gives 1.
        undefined = np.isnan(x) | np.isnan(args[1])
        return np.where(undefined, np.nan, _np_finite(np.power(x, args[1])))
    raise ValueError("unsupported node")


@deep_trees()
def evaluate_batch(shapes: pd.Series, coefs: pd.Series, diam: pd.Series,
                   alt: pd.Series) -> pd.Series:
    """Evaluate a batch of rows, vectorised per distinct shape within the batch."""
    out = np.full(len(shapes), np.nan)
    d_all = _np_finite(pd.to_numeric(diam, errors="coerce").to_numpy(dtype=float))
    a_all = _np_finite(pd.to_numeric(alt, errors="coerce").to_numpy(dtype=float))
    with np.errstate(all="ignore"):
        for s, idx in shapes.groupby(shapes, sort=False).groups.items():
            tree = parse_shape(s)
            if tree is None:
                continue
            pos = shapes.index.get_indexer(idx)
            n = s.count(SHAPE_PLACEHOLDER)
            rows = [coefs.iloc[p] for p in pos]
            mat = np.array([[np.nan] * n if r is None else list(r)[:n] + [np.nan] * (n - len(r))
                            for r in rows], dtype=float).reshape(len(pos), n)
            value = _np_eval(tree, mat, d_all[pos], a_all[pos])
            known = np.isfinite(d_all[pos]) & np.isfinite(a_all[pos])
            out[pos] = np.where(known, value, np.nan)
    res = pd.Series(out)
    return res.where(np.isfinite(out), None)


@F.pandas_udf(T.DoubleType())
def evaluate_equation_udf(shapes: pd.Series, coefs: pd.Series, diam: pd.Series,
                          alt: pd.Series) -> pd.Series:
    """Arrow-batched evaluation of equations, for shapes not compiled natively."""
    return evaluate_batch(shapes.reset_index(drop=True), coefs.reset_index(drop=True),
                          diam.reset_index(drop=True), alt.reset_index(drop=True))


# ---------------------------------------------------------------------------
# DataFrame-level helpers
# ---------------------------------------------------------------------------

def equation_info(equations: DataFrame, column: str = "ecuacion_normalizada") -> DataFrame:
    """Per distinct equation text: shape, coefficients and whether it is supported.

    The grammar check runs once per distinct shape, not per equation or row.
    """
    from xylem.session import ship_package
    ship_package(equations.sparkSession)
    eqs = (equations.select(column).where(F.col(column).isNotNull()).distinct()
           .select(column, equation_shape(column).alias("shape"),
                   equation_coefficients(column).alias("coefficients")))
    shapes = eqs.select("shape").distinct().select(
        "shape", shape_is_supported("shape").alias("supported"))
    # A '#' already in the text would be taken for a coefficient place.
    literal_hash = F.instr(F.col(column), SHAPE_PLACEHOLDER) > 0
    return eqs.join(shapes, "shape").select(
        column, "shape", "coefficients",
        (F.col("supported") & ~literal_hash).alias("supported"))


@deep_trees()
def plan_shapes(info: DataFrame, usage: DataFrame | None = None,
                cap: int = DEFAULT_SHAPE_CAP) -> tuple[list[str], bool]:
    """The supported shapes to compile natively, and whether more exist.

    At most ``cap + 1`` shapes reach the driver.  ``usage`` (rows with a
    ``shape`` column) ranks shapes by how often they are used.
    """
    sup = info.where(F.col("supported")).select("shape")
    if usage is not None:
        ranked = usage.join(sup.distinct(), "shape", "left_semi").groupBy("shape").count()
    else:
        ranked = sup.groupBy("shape").count()
    top = ranked.orderBy(F.desc("count"), F.asc("shape")).limit(cap + 1).collect()
    shapes = [r["shape"] for r in top]
    native, budget = [], MAX_NATIVE_TOTAL_NODES
    for x in shapes[:cap]:
        if is_native_shape(x) and expanded_size(parse_shape(x)) <= budget:
            native.append(x)
            budget -= expanded_size(parse_shape(x))
    return native, len(shapes) > cap or len(native) < len(shapes[:cap])


def evaluate(df: DataFrame, shapes: list[str], overflow: bool,
             shape: str = "shape", coef: str = "coefficients",
             diam: str = "diam", alt: str = "alt", out: str = "value",
             shape_id: str | None = None) -> DataFrame:
    """Add column ``out`` with each row's equation evaluated at (diam, alt).

    Rows whose shape is in ``shapes`` use the native expression.  When
    ``overflow`` is set, the remaining rows are evaluated by the pandas UDF
    in the same pass (it skips rows handled natively).  Pass ``shape_id``
    when the rows carry :func:`shape_ids` of ``shapes``.
    """
    shapes = [s for s in shapes if is_native_shape(s)]
    sid = F.col(shape_id) if shape_id is not None else None
    native = compile_shapes(shapes, F.col(shape), F.col(coef), F.col(diam), F.col(alt), sid)
    if not overflow:
        return df.withColumn(out, native)
    from xylem.session import ship_package
    ship_package(df.sparkSession)
    if sid is not None:
        known = sid.isNotNull()
    elif shapes:
        known = F.coalesce(F.col(shape).isin(*shapes), F.lit(False))
    else:
        known = F.lit(False)
    # One pass: the vectorised path receives a null shape (and does no work)
    # for rows the native expression handles.
    slow = evaluate_equation_udf(F.when(~known, F.col(shape)), F.col(coef),
                                 F.col(diam).cast("double"), F.col(alt).cast("double"))
    return df.withColumn(out, F.when(known, native).otherwise(slow))
