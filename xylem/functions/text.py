"""Text and number rules shared by every operator, as native Column expressions.

All rules run inside the JVM (regular expressions with Java semantics), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one Unicode white-space character.  ``(?U)`` turns ``\s``
# into the Unicode White_Space property, which includes tabs, line breaks,
# the non-breaking space and every other space separator.
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"

# Word characters: a word is a maximal run of letters, digits and underscores.
_WORD = r"\p{L}\p{Nd}_"

# A plain decimal: optional sign, digits, optional '.' fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An unsigned decimal, used to spot numeric-looking descriptions.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"

# Predictor spellings rewritten to the canonical names (lower case).
DIAMETER_ALIASES = ("diametro", "diámetro", "diam", "dn", "dap")
HEIGHT_ALIASES = ("altura", "alt", "ht")

# Function names rewritten into the array-library call form, in the order
# they are applied: each tuple is (spellings, replacement).
NUMPY_FUNCTIONS = (
    (("exp",), "np.exp("),
    (("ln",), "np.log("),
    (("potencia", "pow"), "np.power("),
    (("raiz", "sqrt"), "np.sqrt("),
    (("abs",), "np.abs("),
)

# Range texts that stand for "no range".
RANGE_NULL_TOKENS = ("NA", "N/A", "na", "n/a")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c) -> Column:
    """Strip leading and trailing Unicode white space; null when nothing is left."""
    t = F.regexp_replace(_col(c), _EDGE_WS, "")
    return F.when(t != "", t)


def squish(c) -> Column:
    """Collapse every run of Unicode white space to one ASCII space and trim.

    Null stays null and an empty string stays empty.
    """
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def fold(c) -> Column:
    """Squish and lower-case, for case-insensitive comparisons of names."""
    return F.lower(squish(c))


def parse_plain_decimal(c) -> Column:
    """Read a plain decimal (sign, digits, optional fraction) as a double, else null."""
    s = _col(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_level(c) -> Column:
    """Read an assignment level: a plain decimal truncated toward zero, as int.

    ``2.7`` gives 2, ``4.0`` gives 4, ``-1`` gives -1; anything else, or a
    value beyond the int range, gives null.  The input is squished first.
    """
    s = squish(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def _word_alternation(words) -> str:
    # Longest first, so that alternation never stops at a shorter prefix.
    return "|".join(sorted(words, key=len, reverse=True))


def normalize_equation(c) -> Column:
    """Canonical equation text: lower case, squished, predictors named diam and alt."""
    s = squish(F.lower(_col(c)))
    for aliases, target in ((DIAMETER_ALIASES, "diam"), (HEIGHT_ALIASES, "alt")):
        pattern = rf"(?<![{_WORD}])(?:{_word_alternation(aliases)})(?![{_WORD}])"
        s = F.regexp_replace(s, pattern, target)
    return s


def to_numpy_expression(c) -> Column:
    """Rewrite whole-word function calls into ``np.`` calls.

    A name followed by optional spaces and ``(`` is rewritten with the spaces
    dropped; a name already preceded by ``np.`` is left alone, so the rewrite
    is idempotent and never produces ``np.np.``.
    """
    s = _col(c)
    for names, target in NUMPY_FUNCTIONS:
        pattern = rf"(?<![{_WORD}])(?<!np\.)(?:{_word_alternation(names)})\s*\("
        s = F.regexp_replace(s, pattern, target.replace(".", r"\."))
    return s


def range_bounds(c) -> Column:
    """Parse an applicability range such as ``7.5-132.5`` into a (min, max) struct.

    The text is split at its first ASCII hyphen and each side is read on its
    own as a plain decimal; with no hyphen, or for the NA tokens, both bounds
    are null.  Bounds are never reordered.
    """
    s = squish(c)
    has_hyphen = F.instr(s, "-") > 0
    usable = s.isNotNull() & ~s.isin(*RANGE_NULL_TOKENS) & has_hyphen
    left = F.trim(F.substring_index(s, "-", 1))
    right = F.trim(F.substring(s, F.instr(s, "-") + 1, F.lit(1 << 30)))
    return F.struct(
        F.when(usable, parse_plain_decimal(left)).alias("min"),
        F.when(usable, parse_plain_decimal(right)).alias("max"),
    )
