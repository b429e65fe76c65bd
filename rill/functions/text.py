"""Text column expressions.

All functions return Spark ``Column`` expressions that run inside the JVM
(whole-stage code generation); none of them evaluates rows in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rill.functions._util import as_col

# Optional sign, optional integer digits, a point, optional fraction digits.
_DECIMAL_POINT = r"^([+-]?)([0-9]*)\.[0-9]*\z"
# Optional sign and at least one ASCII digit, nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Optional sign, then digits with an optional fraction, or a fraction alone.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split like ``java.lang.String.split(sep)`` with a one-character ``sep``.

    Leading and inner empty tokens are kept and trailing empty tokens are
    dropped, so ``"a  b  "`` split at a space gives ``["a", "", "b"]``.
    A value made only of separators gives an empty array, and the empty
    string gives one empty token. Spark's ``split`` keeps trailing empty
    tokens, hence the separators at the end are removed first.
    """
    c = as_col(col)
    quoted = _regex_quote(sep)
    stripped = F.regexp_replace(c, quoted + r"+\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def split_all(col: Column | str, sep: str) -> Column:
    """Split at every ``sep``, keeping all empty tokens (no quoting)."""
    return F.split(as_col(col), _regex_quote(sep))


def field(arr: Column, index: int) -> Column:
    """0-based array element, null when the array is shorter."""
    return F.get(arr, index)


def lenient_int(col: Column | str) -> Column:
    """Read text as a 32-bit integer leniently; null when it does not read.

    Spaces and tabs around the text are ignored. ``[sign]digits.digits``
    (either digit run may be empty) gives its integer part truncated toward
    zero, so ``"3.7"`` is 3, ``"-3.7"`` is -3 and ``"."`` is 0. Otherwise the
    text must be an optional sign and ASCII digits. Values outside the
    signed 32-bit range, exponents, suffixes and non-ASCII digits give null.
    """
    t = F.btrim(as_col(col), F.lit(" \t"))
    whole = F.when(
        t.rlike(_DECIMAL_POINT),
        F.concat(
            F.regexp_extract(t, _DECIMAL_POINT, 1),
            F.lit("0"),
            F.regexp_extract(t, _DECIMAL_POINT, 2),
        ),
    ).when(t.rlike(_SIGNED_DIGITS), t)
    return whole.try_cast("int")


def strict_int(col: Column | str) -> Column:
    """An optional sign and ASCII digits within the 32-bit range, else null.

    No spaces are allowed anywhere in the text.
    """
    c = as_col(col)
    return F.when(c.rlike(_SIGNED_DIGITS), c).try_cast("int")


def decimal_number(col: Column | str, trim: str = " ") -> Column:
    """Plain decimal text (``12``, ``-3.5``, ``.5``) as a double, else null.

    Characters in ``trim`` around the number are ignored. Exponents, ``NaN``,
    ``Infinity``, thousands separators and empty text give null.
    """
    t = F.btrim(as_col(col), F.lit(trim))
    return F.when(t.rlike(_DECIMAL_NUMBER), t).try_cast("double")


def is_blank(col: Column | str, chars: str = " ") -> Column:
    """True when the text is empty or made only of ``chars``."""
    return F.btrim(as_col(col), F.lit(chars)) == F.lit("")


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text; null bytes stay null.

    Invalid byte sequences become U+FFFD, as in Java's decoder.
    """
    return F.make_valid_utf8(as_col(col).cast("string"))


def upper_full(col: Column | str) -> Column:
    """Upper-case by full Unicode rules (``ß`` becomes ``SS``)."""
    return F.upper(as_col(col))


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(as_col(col))


def _regex_quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)
