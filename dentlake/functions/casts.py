"""Lenient casts for dirty numeric text.

Spark 4 runs with ANSI mode, where a plain cast raises on bad input.  These
expressions validate the text with a pattern first and never raise: text
that does not fit gives null.  They are built-in expressions, so they stay
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dentlake.functions.columns import as_column

# A whole number with an optional sign, optionally followed by '.' and digits.
# Group 1 is the integer part.  \A and \z anchor at the very ends, so a
# trailing line break does not match.
_YEAR_TEXT = r"\A([+-]?[0-9]+)(\.[0-9]*)?\z"

# Whitespace allowed around a number: ASCII space and the control characters
# tab, LF, VT, FF and CR.
_PAD = r"[ \t\n\x0B\f\r]*"

# A decimal number: sign, digits with optional decimals, optional exponent.
_DECIMAL_TEXT = (
    r"\A" + _PAD + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _PAD + r"\z"
)
# The words NaN and Infinity, in any case, with an optional sign.
_NAN_TEXT = r"(?i)\A" + _PAD + r"[+-]?nan" + _PAD + r"\z"
_INFINITY_TEXT = r"(?i)\A" + _PAD + r"\+?infinity" + _PAD + r"\z"
_NEG_INFINITY_TEXT = r"(?i)\A" + _PAD + r"-infinity" + _PAD + r"\z"


def lenient_int(value: Column | str) -> Column:
    """Read text as an int: the integer part of ``[+-]digits[.digits]``, else null.

    ``'2016.9'`` gives 2016; ``' 2016 '``, ``'2e3'``, ``'n/a'`` and numbers
    outside the int range give null.
    """
    return F.regexp_extract(as_column(value), _YEAR_TEXT, 1).try_cast("int")


def lenient_double(value: Column | str) -> Column:
    """Read text as a double, or null when it is not a number.

    Accepts surrounding whitespace, a sign, digits with optional decimals and
    exponent, and the words NaN and Infinity in any case.  Decimal commas,
    placeholders such as ``'n/a'`` and empty text give null.
    """
    text = as_column(value)
    return (
        F.when(text.rlike(_DECIMAL_TEXT), F.btrim(text, F.lit(" \t\n\x0b\f\r")).try_cast("double"))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(_INFINITY_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INFINITY_TEXT), F.lit(float("-inf")))
    )


def is_missing_amount(amount: Column) -> Column:
    """True when a parsed amount is null or NaN, i.e. carries no usable value."""
    return amount.isNull() | F.isnan(amount)


def amount_or_zero(amount: Column) -> Column:
    """Replace a null or NaN amount by 0.0; negative and infinite values stay."""
    return F.coalesce(F.nanvl(amount, F.lit(0.0)), F.lit(0.0))


# reported_at comes in three text forms: 'yyyy-MM-dd HH:mm:ss[.ffffff]',
# ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]Z' and 'dd/MM/yyyy'.
_DATE_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
_DAY_MONTH_YEAR_TEXT = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def report_date(value: Column | str) -> Column:
    """The calendar date of a reported_at text in any of its three forms, else null."""
    text = as_column(value)
    return F.when(
        text.rlike(_DATE_TIME_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    ).when(text.rlike(_DAY_MONTH_YEAR_TEXT), F.try_to_date(text, "dd/MM/yyyy"))
