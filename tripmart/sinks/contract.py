"""Schema contracts: compare a table's columns with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CONTRACT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("declared_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


class ContractError(ValueError):
    """A table does not match its declared schema."""


def contract_rows(actual: T.StructType, declared: T.StructType) -> list[tuple]:
    """One row per column in either schema; names compare without case."""
    found = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    wanted = {f.name.lower(): f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name in list(wanted) + [n for n in found if n not in wanted]:
        d, a = wanted.get(name), found.get(name)
        if a is None:
            status = "missing"
        elif d is None:
            status = "extra"
        else:
            status = "ok" if a == d else "type_mismatch"
        rows.append((name, d, a, status))
    return rows


def check_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """The contract report of ``df`` against ``declared``.

    Built from the schemas alone (no table data is read).
    """
    return df.sparkSession.createDataFrame(contract_rows(df.schema, declared), CONTRACT_SCHEMA)


def enforce_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Return ``df`` with the declared column order, or raise on any difference."""
    bad = [r for r in contract_rows(df.schema, declared) if r[3] != "ok"]
    if bad:
        raise ContractError(f"schema contract violated: {bad}")
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[f.name.lower()]].alias(f.name) for f in declared.fields])
