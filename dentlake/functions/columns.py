"""Small helpers for building column expressions over arbitrary schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots or spaces in headers are literal."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Accept a column name (taken literally) or a ``Column``."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Add many integer columns as a balanced tree, keeping expressions shallow."""
    if not terms:
        return F.lit(0)
    items = list(terms)
    while len(items) > 1:
        paired = [items[i] + items[i + 1] for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def null_count(columns: Iterable[str], same_type: bool = False) -> Column:
    """Number of null values among the given columns, as an int.

    Only null counts: empty text, blanks and NaN are values.  With
    ``same_type`` (all columns of one type, such as raw CSV text) the count is
    the array size minus its non-null size, a smaller generated expression
    than one addition per column.
    """
    cols = [F.col(quoted(c)) for c in columns]
    if same_type:
        return (F.lit(len(cols)) - F.size(F.array_compact(F.array(*cols)))).cast("int")
    return balanced_sum([c.isNull().cast("int") for c in cols]).cast("int")


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of text columns; null differs from every text, and no two rows look alike.

    Each value is preceded by its length, so that columns can't run into each other.
    """
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in (F.col(quoted(n)) for n in columns)]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


# Control characters that part the values of a packed row and stand for null.
_NEXT, _NULL = "\x1e", "\x1f"
_PACKED, _SPARE = "_packed", "_spare"


def pack_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Put text columns into one, which makes rows about a third as long in a shuffle.

    Values that hold one of the two control characters used here, or bytes that aren't
    UTF-8, stay as they are in a second column.  :func:`unpack_text` gives every value back.
    """
    columns = list(columns)
    texts = [F.col(quoted(c)) for c in columns]
    joined = F.concat_ws(_NEXT, *[F.coalesce(c, F.lit(_NULL)) for c in texts])
    values = F.concat_ws("", *texts)
    plain = ~F.contains(values, F.lit(_NEXT)) & ~F.contains(values, F.lit(_NULL)) & F.is_valid_utf8(joined)
    others = [F.col(quoted(c)) for c in df.columns if c not in columns]
    return df.select(*others, F.when(plain, joined).alias(_PACKED), F.when(~plain, F.array(*texts)).alias(_SPARE))


def unpack_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The columns that :func:`pack_text` put into one, after the others."""
    others = [F.col(quoted(c)) for c in df.columns if c not in (_PACKED, _SPARE)]
    values = df.select(*others, _SPARE, F.split(_PACKED, _NEXT, -1).alias(_PACKED))
    value = lambda i: F.when(F.col(_SPARE).isNull(), F.nullif(F.col(_PACKED)[i], F.lit(_NULL))).otherwise(F.col(_SPARE)[i])
    return values.select(*others, *[value(i).alias(c) for i, c in enumerate(columns)])
