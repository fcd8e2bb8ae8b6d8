"""Declared data-quality checks, run as aggregations.

All row-level checks of one table (not null, accepted values, non-negative,
positive) are answered by a single ``agg`` pass; key checks (unique,
unique combination, relationships, duplicate rows) each add one grouped or
anti-joined aggregate.  The report has one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

ROW_LEVEL = {"not_null", "accepted_values", "non_negative", "positive"}


class DataTestFailure(AssertionError):
    """At least one declared check failed; the report lists them all."""

    def __init__(self, failed: list):
        super().__init__(f"{len(failed)} checks failed: {failed}")
        self.failed = failed


@dataclass
class Check:
    """One declared check on a table.

    ``test`` is one of: not_null, accepted_values, non_negative, positive,
    unique, unique_combination, relationships, no_duplicates (also named
    no_duplicate_trips), row_count_above.
    """

    model: str
    test: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: DataFrame | None = None
    parent_key: str | None = None
    threshold: int = 0
    label: str | None = None

    @property
    def column_name(self) -> str:
        return self.label if self.label is not None else ",".join(self.columns)


def _row_failure(check: Check) -> Column:
    c = F.col(check.columns[0])
    if check.test == "not_null":
        return F.count_if(c.isNull())
    if check.test == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))
    if check.test == "non_negative":
        return F.count_if(c < 0)
    if check.test == "positive":
        return F.count_if(c <= 0)
    raise ValueError(check.test)


def _key_failure(df: DataFrame, check: Check) -> DataFrame:
    """One-row DataFrame with column ``failures`` for a key check."""
    cols = list(check.columns)
    if check.test == "unique":
        c = cols[0]
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        return repeated.agg(F.count(F.lit(1)).alias("failures"))
    if check.test == "unique_combination":
        repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
        return repeated.agg(F.count(F.lit(1)).alias("failures"))
    if check.test == "relationships":
        c = cols[0]
        parent_keys = check.parent.select(F.col(check.parent_key).alias("__parent_key")).distinct()
        orphans = df.where(F.col(c).isNotNull()).join(
            parent_keys, F.col(c) == F.col("__parent_key"), "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("failures"))
    if check.test in ("no_duplicates", "no_duplicate_trips"):
        # struct() keeps tuples with NULL members, which count(DISTINCT a, b) would skip.
        tuples = F.struct(*[F.col(c) for c in cols])
        return df.agg((F.count(F.lit(1)) - F.count_distinct(tuples)).alias("failures"))
    if check.test == "row_count_above":
        return df.agg(F.when(F.count(F.lit(1)) > check.threshold, 0).otherwise(1)
                      .cast("long").alias("failures"))
    raise ValueError(check.test)


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """The report of ``checks`` over ``tables`` (keyed by model name).

    Columns: model, test, column_name, failures, status ('pass' or 'fail'),
    one row per check in declaration order.
    """
    parts = []
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        if check.test in ROW_LEVEL:
            by_model.setdefault(check.model, []).append((i, check))
    for model, items in by_model.items():
        aggs = [_row_failure(chk).cast("long").alias(f"f{i}") for i, chk in items]
        one = tables[model].agg(*aggs)
        stack = ", ".join(
            f"{i}, '{chk.model}', '{chk.test}', '{chk.column_name}', f{i}" for i, chk in items)
        parts.append(one.selectExpr(
            f"stack({len(items)}, {stack}) AS (ord, model, test, column_name, failures)"))
    for i, check in enumerate(checks):
        if check.test not in ROW_LEVEL:
            one = _key_failure(tables[check.model], check)
            parts.append(one.select(
                F.lit(i).alias("ord"), F.lit(check.model).alias("model"), F.lit(check.test).alias("test"),
                F.lit(check.column_name).alias("column_name"), F.col("failures").cast("long")))
    report = reduce(DataFrame.unionByName, parts)
    report = report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    return report.orderBy("ord").drop("ord")


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` when any check in the report failed."""
    failed = [tuple(r) for r in report.where(F.col("status") != "pass").collect()]
    if failed:
        raise DataTestFailure(failed)
    return report


def check_not_null(df: DataFrame, col: str) -> int:
    return df.agg(F.count_if(F.col(col).isNull())).first()[0]


def check_scalar(spark: SparkSession, query: str, expected) -> bool:
    """A one-value SQL query must equal ``expected``; ``True`` counts as 1."""
    value = spark.sql(query).first()[0]
    if isinstance(value, bool):
        value = int(value)
    return value == expected
