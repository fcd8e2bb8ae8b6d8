"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def surrogate_key(*cols: ColumnOrName) -> Column:
    """32 lower-case hex characters determined by the given values.

    Each value is written as ``<length>:<text>`` and a NULL as ``~``, so the
    encoding of a tuple is unambiguous: distinct tuples, including ones that
    differ only in which value is NULL, hash distinct inputs.
    """
    parts = []
    for c in cols:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.md5(F.concat_ws("|", *parts))
