"""Lookup and alignment joins.

Lookups are broadcast only after their size is checked; a lookup that turns
out larger than the bound is joined by an ordinary shuffle join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side is unexpectedly large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key: Column | str, lookup_key: str,
                how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach lookup columns to every fact row matched on a single key.

    ``how='inner'`` drops unmatched facts; ``'left'`` keeps them with NULLs.
    The lookup key column is dropped from the result.
    """
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = bounded_broadcast(lookup, max_rows)
    joined = facts.join(side, key == side[lookup_key], how)
    return joined.drop(side[lookup_key])


def role_playing_join(facts: DataFrame, dim: DataFrame, dim_key: str,
                      roles: dict[str, tuple[str, dict[str, str]]],
                      max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join one dimension once per role.

    ``roles`` maps a role name to ``(fact_key_column, {dim_column: output_name})``.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    out = facts
    for role, (fact_key, columns) in roles.items():
        key = f"__{role}_key"
        aliased = dim.select(F.col(dim_key).alias(key),
                             *[F.col(src).alias(dst) for src, dst in columns.items()])
        side = F.broadcast(aliased) if small else aliased
        out = out.join(side, out[fact_key] == side[key], "left").drop(key)
    return out


def full_outer_align(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Align two tables on ``keys``; keys are merged, the missing side is NULL.

    A NULL key never matches, so such rows appear once per side.
    """
    return left.join(right, list(keys), "full_outer")
