"""Label cleaning expressions for vehicle make and model.

All functions take and return ``Column`` objects and compile to built-in
Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from dentlake.functions.columns import as_column

# The code points that count as whitespace when trimming a label: the
# characters Unicode-aware string stripping removes.
WHITESPACE = "".join(
    chr(cp)
    for cp in (
        *range(0x0009, 0x000D + 1),
        *range(0x001C, 0x0020 + 1),
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200A + 1),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Everything except ASCII letters, digits, plus sign, space, tab, LF, VT, FF and CR.
_SYMBOLS = r"[^A-Za-z0-9+ \t\n\x0B\f\r]"


def strip_spaces_and_dots(value: Column | str) -> Column:
    """Trim Unicode whitespace at both ends, then delete every space and dot.

    Inner tabs and other whitespace stay; case is unchanged; null stays null.
    """
    return F.translate(F.btrim(as_column(value), F.lit(WHITESPACE)), ". ", "")


def lowercase(value: Column | str) -> Column:
    """Lowercase every character by Unicode rules, whatever the locale of the JVM.

    Characters without a lowercase form stay.
    """
    return F.collate(F.lower(F.collate(as_column(value), "UNICODE")), "UTF8_BINARY")


def _lowercase_ascii(value: Column) -> Column:
    """Lowercase as far as ASCII letters come of it; cheaper where all others are deleted.

    The Kelvin sign and the capital I with a dot become k and i.
    """
    return F.translate(value, string.ascii_uppercase + "\u212a\u0130", string.ascii_lowercase + "ki")


def strip_symbols(value: Column | str) -> Column:
    """Delete all but ASCII letters, digits, ASCII whitespace and ``+``.

    Accented and other non-ASCII letters are deleted, not transliterated.
    """
    return F.regexp_replace(as_column(value), _SYMBOLS, "")


def normalize_label(value: Column | str) -> Column:
    """The cleansing job's label rule: strip spaces and dots, lowercase, strip symbols.

    ``' B.M.W. '`` gives ``'bmw'`` and ``'Prius+'`` gives ``'prius+'``.  Applying
    the rule twice may differ from once, because a tab exposed by deleting a
    leading dot is only trimmed by a second pass.
    """
    return strip_symbols(_lowercase_ascii(strip_spaces_and_dots(value)))
