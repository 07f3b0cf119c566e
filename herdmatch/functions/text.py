"""Column expressions for cleaning typed-in and stored text.

Everything here is a plain Spark ``Column`` built from ``pyspark.sql.functions``
so it runs inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_class(codepoints: list[int]) -> str:
    """A Java/RE2 character class listing ``codepoints``, ranges merged."""
    parts, start, prev = [], None, None
    for cp in codepoints + [None]:
        if start is not None and cp == prev + 1:
            prev = cp
            continue
        if start is not None:
            parts.append(f"\\x{{{start:X}}}" if start == prev
                         else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
        start = prev = cp
    return "[" + "".join(parts) + "]"


# Unicode white space: every character Python's str.isspace() accepts
# (tab, newline, no-break space, ideographic space, ...), derived by rule.
WHITESPACE_CLASS = _java_class([cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()])
_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Unicode decimal digits (category Nd) and their ASCII equivalents, derived by
# rule from the Unicode database, so '٣٥' reads as 35 just as ASCII digits do.
_DIGIT_FROM = "".join(chr(cp) for cp in range(sys.maxunicode + 1)
                      if unicodedata.category(chr(cp)) == "Nd" and cp > 0x7F)
_DIGIT_TO = "".join(str(unicodedata.decimal(ch)) for ch in _DIGIT_FROM)

# A typed number: optional sign, then nan/inf/infinity in any case, or digits
# with at most one point and at least one digit and an optional exponent;
# single underscores may join digits.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    r"^[+-]?(?:(?i:nan|inf|infinity)|"
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)$"
)


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends (``F.trim`` only drops spaces)."""
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def normalise(col: Column) -> Column:
    """Strip outer Unicode white space, then lower-case; null stays null."""
    return F.lower(strip_unicode(col))


def rule_text(col: Column) -> Column:
    """Text as the points rule reads it: lower-cased only, never trimmed."""
    return F.lower(col)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so it fails comparisons the way a missing value does."""
    return F.when(~F.isnan(col), col)


def is_missing_number(col: Column) -> Column:
    """True for null or NaN."""
    return col.isNull() | F.isnan(col)


def typed_text(raw: Column) -> Column:
    """Typed number text as the grammar reads it: stripped, with Unicode digits as ASCII ones."""
    # Most texts are plain digits, which need neither.
    return F.when(raw.rlike(r"\A[0-9.-]+\z"), raw).otherwise(F.translate(strip_unicode(raw), _DIGIT_FROM, _DIGIT_TO))


def is_typed_number(text: Column) -> Column:
    """Whether :func:`typed_text` follows the number grammar (:data:`NUMBER_PATTERN`); false for null."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def typed_value(text: Column) -> Column:
    """Double (NaN, +/-Infinity or a finite number) of a :func:`typed_text` that is a number.

    Digits may be joined by underscores and NaN may have a sign, which Spark's cast does not know.
    """
    return F.coalesce(text.try_cast("double"), F.regexp_replace(text, "(?i)^[+-](?=nan$)|_", "").try_cast("double"))
