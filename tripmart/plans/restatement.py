"""Repairing stored trip tables after source files came late, changed or were withdrawn.

:func:`repair_fact` makes the stored trip fact equal to what the source files
give now and returns the trips that changed.  :func:`restate_revenue` also
carries them into the stored revenue report: each changed trip is taken out
with its old values and put in with its new ones, so the report is brought
up to date without reading the trips that stayed the same.

The stored report keeps, beside each sum, the number of values in it.  That
tells an empty sum from zero after values have been taken out, and gives the
means.  It also keeps the digest of the last changes taken in, so a run that
repeats a stopped one never counts a trip twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripmart.functions.time import month_start
from tripmart.operators.comparison import differing_partitions, in_partitions, row_changes
from tripmart.plans import star
from tripmart.plans.interval import PICKUP_MONTH
from tripmart.plans.maintenance import FACT_COLUMNS, read_stored
from tripmart.sinks.tables import PartitionedTable
from tripmart.workspace import new_folder, stored_copy

REPORT_KEY = ["pickup_zone", "revenue_month", "service_type"]
_MEANS = {"avg_monthly_passenger_count": "passenger_count", "avg_monthly_trip_distance": "trip_distance"}
_SUMMED = {**star.REVENUE_MEASURES, "sum_passenger_count": "passenger_count", "sum_trip_distance": "trip_distance"}


def _picked_up_in(months: Sequence) -> Column:
    """Pickups in any of the given months, as time ranges that reach the file scan."""
    pickup, inside = F.col("pickup_datetime"), F.lit(False)
    for month in months:
        first = F.lit(month).cast("date")
        inside = inside | (pickup.isNull() if month is None else
                           (pickup >= first.cast("timestamp_ntz")) & (pickup < F.add_months(first, 1).cast("timestamp_ntz")))
    return inside


def _picked_up_on(days: Sequence) -> Column:
    """Pickups on any of the given days, which may hold None."""
    day = F.to_date("pickup_datetime")
    known = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(False))
    return known | day.isNull() if None in days else known


def pickup_months(*rows: DataFrame) -> list:
    """The months of all pickups in the given rows, which have a column ``pickup_datetime``."""
    return sorted({r[0] for df in rows for r in df.select(month_start("pickup_datetime")).distinct().collect()}, key=str)


def pickup_days(*rows: DataFrame) -> list:
    """The days of all pickups in the given rows, which have a column ``pickup_datetime``."""
    return sorted({r[0] for df in rows for r in df.select(F.to_date("pickup_datetime")).distinct().collect()}, key=str)


@dataclass
class Repair:
    """The right content of the months that differ, staged, and the trips that change with it."""

    table: PartitionedTable
    months: list
    staging: str
    rows: DataFrame
    changes_folder: str
    changes: DataFrame

    def publish(self) -> None:
        """Rewrite the months in the stored fact."""
        if self.months:
            self.table.publish(self.rows, self.staging, self.months)


def find_repair(spark: SparkSession, fact: DataFrame, path: str, months: Sequence | None = None,
                days: Sequence | None = None) -> Repair:
    """What it takes to make the trip fact stored at ``path`` equal to ``fact``; nothing is changed yet.

    ``days`` or ``months`` names the pickup days or months that may differ,
    where the caller knows them.  Otherwise both sides are compared month by
    month through digests, whatever the newest stored pickup is.  Days are the
    better choice: a file often holds a few pickups of other months, whose
    remaining days are then copied from the stored fact, not built again.
    """
    table = PartitionedTable(spark, path, PICKUP_MONTH)
    current = read_stored(spark, path)
    wanted = fact.select(*FACT_COLUMNS, month_start("pickup_datetime").alias(PICKUP_MONTH))
    if days is not None:
        months = sorted({d and d.replace(day=1) for d in days}, key=str)
    elif months is None:
        months = differing_partitions(current, wanted, PICKUP_MONTH, FACT_COLUMNS)
    due = F.lit(True) if days is None else _picked_up_on(days)
    staging, folder = new_folder(spark, "repaired_months"), new_folder(spark, "changed_trips")
    wanted.where(_picked_up_in(months) & due).write.parquet(staging)
    rows = spark.read.schema(wanted.schema).parquet(staging)
    stored = current.where(in_partitions(PICKUP_MONTH, months))
    changes = row_changes(stored.where(due), rows, star.TRIP_KEY, FACT_COLUMNS)
    changes.write.parquet(folder)
    if days is not None:
        stored.where(~due).select(*wanted.columns).write.mode("append").parquet(staging)
        rows = spark.read.schema(wanted.schema).parquet(staging)
    return Repair(table, list(months), staging, rows, folder, spark.read.schema(changes.schema).parquet(folder))


def repair_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Make the stored trip fact equal to ``fact``, rewriting only the months that differ.

    Returns the changed trips as :func:`tripmart.operators.comparison.row_changes` does; a second run finds none.
    """
    repair = find_repair(spark, fact, path)
    repair.publish()
    return repair.changes


def repaired_trips(changes: DataFrame) -> DataFrame:
    """The trips a repair inserted or updated, with their right drop-off and total."""
    action = F.when(F.col("before").isNull(), "insert").otherwise("update")
    return changes.where(F.col("after").isNotNull()).select(
        *star.TRIP_KEY, action.alias("action"), "after.dropoff_datetime", "after.total_amount")


def _totals(signed: DataFrame) -> DataFrame:
    """Sums, value counts and trips per report key; a row with ``sign`` -1 is taken out."""
    def signed_sum(column: str) -> Column:
        return F.sum(F.when(F.col("sign") < 0, -F.col(column)).otherwise(F.col(column)))

    zone = F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone")
    return signed.groupBy(zone, month_start("pickup_datetime").alias("revenue_month"), "service_type").agg(
        *[F.coalesce(signed_sum(src), F.lit(0)).cast("decimal(28,3)").alias(name) for name, src in _SUMMED.items()],
        *[F.sum(F.when(F.col(src).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{name}_values") for name, src in _SUMMED.items()],
        F.sum("sign").alias("total_monthly_trips"))


def report_totals(fact: DataFrame) -> DataFrame:
    """The stored form of the monthly revenue report: sums with their numbers of values."""
    return _totals(fact.withColumn("sign", F.lit(1)))


def revenue_report(totals: DataFrame) -> DataFrame:
    """The monthly revenue report from its stored form."""
    def filled(name: str) -> Column:
        return F.when(F.col(f"{name}_values") > 0, F.col(name))

    means = [(filled(f"sum_{src}").cast("double") / F.col(f"sum_{src}_values")).alias(name) for name, src in _MEANS.items()]
    return totals.select(*REPORT_KEY, *[filled(name).alias(name) for name in star.REVENUE_MEASURES], "total_monthly_trips", *means)


def store_report(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Build the report from the whole fact and store it by month."""
    PartitionedTable(spark, path, "revenue_month").create(report_totals(fact).withColumn("last_change", F.lit(None).cast("string")))


def _note_changes(spark: SparkSession, path: str, folder: str | None) -> None:
    """Note the changes that the report at ``path`` has yet to take in, or with None that it has them all."""
    rows = [(folder,)] if folder else []
    spark.createDataFrame(rows, "folder string").coalesce(1).write.mode("overwrite").parquet(f"{path}.changes")


def _noted_changes(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        noted = spark.read.schema("folder string").parquet(f"{path}.changes").first()
    except AnalysisException:
        return None
    return spark.read.parquet(noted["folder"]) if noted else None


def take_in_changes(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Carry changed trips into the report stored at ``path`` and list the figures that changed.

    Only the months of changed trips are read and rewritten.  Months that
    already took in the same changes stay as they are.
    """
    signed = (changes.where(F.col("before").isNotNull()).select("before.*").withColumn("sign", F.lit(-1))
              .unionByName(changes.where(F.col("after").isNotNull()).select("after.*").withColumn("sign", F.lit(1))))
    delta = stored_copy(_totals(signed), "revenue_changes")
    mark = changes.agg(F.sum(F.xxhash64("before.trip_id", "before", F.lit("to"), "after").cast("decimal(20,0)")).cast("string")).first()[0]
    months = [r[0] for r in delta.select("revenue_month").distinct().collect()]
    table = PartitionedTable(spark, path, "revenue_month")
    current = table.read().where(in_partitions("revenue_month", months))
    done = {r[0] for r in current.where(F.col("last_change") == F.lit(mark)).select("revenue_month").distinct().collect()}
    months = [m for m in months if m not in done]
    due = in_partitions("revenue_month", months)
    current, delta = current.where(due), delta.where(due)

    columns = [c for c in delta.columns if c not in REPORT_KEY]
    restated = (current.drop("last_change").unionByName(delta).groupBy(*REPORT_KEY)
                .agg(*[F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in columns])
                .where("total_monthly_trips > 0").withColumn("last_change", F.lit(mark)))
    staging = new_folder(spark, "restated_months")
    restated.write.parquet(staging)
    restated = spark.read.schema(restated.schema).parquet(staging)
    figures = ["total_monthly_trips", *star.REVENUE_MEASURES]
    changed = row_changes(revenue_report(current), revenue_report(restated), REPORT_KEY, figures)
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    listed = stored_copy(changed.select(
        *REPORT_KEY, change.alias("change"),
        F.col("before.total_monthly_trips").alias("old_trips"), F.col("after.total_monthly_trips").alias("new_trips"),
        F.col("before.revenue_monthly_total_amount").alias("old_total_amount"),
        F.col("after.revenue_monthly_total_amount").alias("new_total_amount")), "restated_figures")
    if months:
        table.publish(restated, staging, months)
    return listed


def restate_revenue(spark: SparkSession, fact: DataFrame, fact_path: str, report_path: str, months: Sequence | None = None,
                    days: Sequence | None = None) -> DataFrame:
    """Bring the stored fact and the stored report up to date with ``fact``; list the report rows that changed.

    ``days`` or ``months`` are the pickup days or months that may differ
    (:func:`pickup_days` or :func:`pickup_months` of the rows in changed
    files); without them all months are compared.  A run that stopped between
    the two tables is finished by the next one.
    """
    left_over = _noted_changes(spark, report_path)
    if left_over is not None:
        take_in_changes(spark, left_over, report_path)
    repair = find_repair(spark, fact, fact_path, months, days)
    _note_changes(spark, report_path, repair.changes_folder)
    repair.publish()
    listed = take_in_changes(spark, repair.changes, report_path)
    _note_changes(spark, report_path, None)
    return listed
