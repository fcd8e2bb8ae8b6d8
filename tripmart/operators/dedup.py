"""Keep one row per key, chosen by an ordering.

Implemented as ``row_number() = 1`` over a key window.  Catalyst turns the
filter into a ``WindowGroupLimit`` that also runs *before* the shuffle, so a
key holding a third of all rows is cut to one row per input partition on the
map side and never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (column, ascending); NULLs always sort last.
OrderSpec = Sequence[tuple[str, bool]]


def order_columns(order: OrderSpec) -> list[Column]:
    """Sort expressions for ``order`` with NULLs last in either direction."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def tie_break_order(df: DataFrame, keys: Sequence[str], order: OrderSpec,
                    columns: Sequence[str] | None = None) -> list[tuple[str, bool]]:
    """``order`` followed by every other column ascending, in output order.

    Makes the chosen row independent of input order: rows still tied are
    identical in every column.
    """
    used = set(keys) | {c for c, _ in order}
    rest = [(c, True) for c in (columns or df.columns) if c not in used]
    return list(order) + rest


def keep_first(df: DataFrame, keys: Sequence[str], order: OrderSpec,
               break_ties: bool = True) -> DataFrame:
    """One row per distinct ``keys`` tuple: the first under ``order``.

    With ``break_ties`` the remaining columns, in output order, settle ties
    so the result is deterministic.
    """
    full = tie_break_order(df, keys, order) if break_ties else list(order)
    window = Window.partitionBy(*keys).orderBy(*order_columns(full))
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1).drop(rn)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Earliest ``order_col`` per key (NULL counts as latest)."""
    return keep_first(df, keys, [(order_col, True)])


def dedup_keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Latest ``version_col`` per key (NULL counts as oldest)."""
    return keep_first(df, keys, [(version_col, False)])
