"""Parsing and decoding of trip codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Vendor codes and their names; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: ColumnOrName, data_type: T.DataType | str) -> Column:
    """Cast that gives NULL instead of failing on a bad value."""
    return _col(c).try_cast(data_type)


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove surrounding whitespace (blanks, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_int_code(c: ColumnOrName) -> Column:
    """Read a landed text code as a 32-bit integer.

    Surrounding blanks are ignored; an integer numeral, or one with a zero
    fraction such as ``1.0``, gives that integer; anything else (empty,
    ``?``, a non-zero fraction, out of range, NULL) gives NULL.
    """
    text = strip_blanks(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0+)?$", 1)
    return F.when(whole != "", whole.try_cast(T.IntegerType()))


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn a floating NaN into NULL; other values pass unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def to_money(c: ColumnOrName) -> Column:
    """A double amount as ``decimal(18,3)``; NaN becomes NULL."""
    return nan_to_null(c).cast(T.DecimalType(18, 3))


def null_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with a constant default."""
    return F.coalesce(_col(c), F.lit(value))


def vendor_name(vendor_id: ColumnOrName) -> Column:
    """Vendor name for a vendor code; NULL for codes without a name."""
    col = _col(vendor_id)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = F.when(col == code, name) if expr is None else expr.when(col == code, name)
    return expr


def base_id(base_num: ColumnOrName) -> Column:
    """Short coded id of a dispatching base number such as ``B02884``.

    The first character is dropped and the rest read as a decimal integer
    ``n``.  The prefix is ``s/`` when 7 divides ``n``, else ``a/`` when 3
    does, else ``e/``; then ``n`` in lower-case hex, padded to at least
    three digits and never cut (``B04096`` gives ``e/1000``).  A NULL base,
    or a rest that is not all digits, gives NULL.
    """
    rest = F.substring(_col(base_num), 2, 1 << 30)
    n = F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast(T.LongType()))
    prefix = F.when(n % 7 == 0, "s/").when(n % 3 == 0, "a/").otherwise("e/")
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def base_id_python(base_num: str | None) -> str | None:
    """Plain-Python twin of :func:`base_id`, for use as a scalar UDF."""
    if base_num is None:
        return None
    rest = base_num[1:]
    if not rest or not rest.isascii() or not rest.isdigit():
        return None
    n = int(rest)
    if n >= 1 << 63:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"


def base_id_udf() -> Column:
    """:func:`base_id_python` as an Arrow-batched Python UDF (the slow path)."""
    return F.udf(base_id_python, T.StringType(), useArrow=True)
