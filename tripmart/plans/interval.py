"""The interval pipeline: land monthly files, stage a pickup window, report it.

::

    monthly files --normalize--> landed trips (append)
    landed trips --window, validity, dedup, payment name--> staged trips (replace window)
    staged trips --daily totals--> daily report (replace window)

Windows are half-open ``[start, end)`` on pickup time.  The stored tables
are partitioned by pickup month, and replacing a window rewrites only the
months it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.session import job
from tripmart.functions.codes import nan_to_null, parse_int_code
from tripmart.functions.rounding import rounded_mean, rounded_sum
from tripmart.functions.time import month_start
from tripmart.operators.dedup import keep_first
from tripmart.operators.incremental import in_window
from tripmart.operators.joins import bounded_broadcast
from tripmart.operators.quality import Check, raise_on_failure, run_checks
from tripmart.sinks.files import store_table
from tripmart.sinks.tables import PartitionedTable, days_between
from tripmart.sources.files import csv_scan_raw
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

# Services with monthly trip files, their table and timestamp prefix.
SERVICES = {"yellow": ("yellow_trips", "tpep"), "green": ("green_trips", "lpep")}

DEFAULT_EXTRACTED_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

LANDED_COLUMNS = [f.name for f in schemas.LANDED_TRIPS.fields]
STAGED_COLUMNS = [f.name for f in schemas.STAGED_TRIPS.fields]

# Partition columns of the stored tables.
SOURCE_FILE = "source_file"
PICKUP_MONTH = "pickup_month"
REPORT_MONTH = "report_month"
PICKUP_DAY = "pickup_day"
REPORT_DAY = "report_day"

# Partition units of the staged and report tables: month keeps few partitions on small
# data; day keeps a one-day window replace to one day's files on large data.
STAGED_PARTITIONS = {"month": PICKUP_MONTH, "day": PICKUP_DAY}
REPORT_PARTITIONS = {"month": REPORT_MONTH, "day": REPORT_DAY}


def months_overlapping(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months that overlap ``[start, end)``."""
    month = dt.date(start.year, start.month, 1)
    out = []
    while month < end:
        out.append(month)
        month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return out


def month_file_name(service: str, month: dt.date) -> str:
    """The monthly file name of a service, e.g. ``yellow_tripdata_2019-01.csv``."""
    return f"{service}_tripdata_{month:%Y-%m}.csv"


def month_file_names(spark: SparkSession, services: Sequence[str], start: dt.date,
                     end: dt.date) -> DataFrame:
    """One row per service and overlapping month with its zero-padded file name.

    The manifest used to select or fetch monthly files.
    """
    months = F.explode(F.sequence(F.trunc(F.lit(start), "month"),
                                  F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 MONTH")))
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    manifest = svc.select("service", months.alias("month"))
    manifest = manifest.select(
        "service", F.trunc("month", "month").alias("month")).distinct()
    return manifest.withColumn(
        "file_name", F.format_string("%s_tripdata_%s.csv", F.col("service"), F.date_format("month", "yyyy-MM")))


def normalize_trips(raw: DataFrame, service: str, extracted_at, source_col: str | None = None) -> DataFrame:
    """A service's raw rows as the 20 landed columns.

    Timestamps lose their ``tpep_``/``lpep_`` prefix, integer codes become
    32-bit (green text codes are parsed leniently), NaN becomes NULL, and
    ``taxi_type`` and ``extracted_at`` are added.  With ``source_col`` the
    row's ``filename`` is kept under that name.
    """
    _, prefix = SERVICES[service]
    text_codes = service == "green"

    def code(name: str):
        return parse_int_code(name) if text_codes and name in ("RatecodeID", "payment_type") \
            else F.col(name).cast(T.IntegerType())

    present = set(raw.columns)

    def dbl(name: str):
        return nan_to_null(name) if name in present else F.lit(None).cast(T.DoubleType())

    cols = {
        "vendor_id": F.col("VendorID").cast(T.IntegerType()),
        "pickup_datetime": F.col(f"{prefix}_pickup_datetime"),
        "dropoff_datetime": F.col(f"{prefix}_dropoff_datetime"),
        "passenger_count": F.col("passenger_count").cast(T.IntegerType()),
        "trip_distance": dbl("trip_distance"),
        "ratecode_id": code("RatecodeID"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "pickup_location_id": F.col("PULocationID").cast(T.IntegerType()),
        "dropoff_location_id": F.col("DOLocationID").cast(T.IntegerType()),
        "payment_type": code("payment_type"),
        **{m: dbl(m) for m in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                               "improvement_surcharge", "total_amount", "congestion_surcharge")},
        "taxi_type": F.lit(service),
        "extracted_at": F.lit(extracted_at).cast(T.TimestampType()),
    }
    out = [cols[c].cast(f.dataType).alias(c) for c, f in zip(LANDED_COLUMNS, schemas.LANDED_TRIPS.fields)]
    if source_col is not None:
        out.append(F.col("filename").alias(source_col))
    return raw.select(*out)


def empty_landed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.LANDED_TRIPS)


def read_monthly_files(spark: SparkSession, root: str, taxi_types: Sequence[str] = ("yellow",),
                       start: dt.date | None = None, end: dt.date | None = None,
                       extracted_at=DEFAULT_EXTRACTED_AT, keep_source: bool = False) -> DataFrame:
    """Rows of the monthly files of ``taxi_types`` overlapping ``[start, end)``, normalized.

    A monthly file is the set of rows sharing ``filename``.  Unknown
    services are skipped, and so are months without rows; no rows at all
    gives an empty 20-column table.  Without a window every file is read.
    The file-name predicate reaches the Parquet scan.
    """
    parts = []
    for service in taxi_types:
        if service not in SERVICES:
            continue
        raw = read_table(spark, root, SERVICES[service][0])
        if start is not None and end is not None:
            names = [month_file_name(service, m) for m in months_overlapping(start, end)]
            raw = raw.where(F.col("filename").isin(names))
        parts.append(normalize_trips(raw, service, extracted_at, SOURCE_FILE if keep_source else None))
    if not parts:
        empty = empty_landed(spark)
        return empty.withColumn(SOURCE_FILE, F.lit(None).cast("string")) if keep_source else empty
    return reduce(DataFrame.unionByName, parts)


def _ts(value) -> F.Column:
    return F.lit(value).cast(T.TimestampNTZType())


def valid_trips(df: DataFrame) -> F.Column:
    """Both timestamps present; fare, total and distance present and non-negative."""
    cond = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    for c in ("fare_amount", "total_amount", "trip_distance"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    return cond


def clean_trips(landed: DataFrame, payments: DataFrame, start, end) -> DataFrame:
    """Staged rows for ``[start, end)``: filter, deduplicate, add the payment name.

    Filtering comes before deduplication, which keeps per five-column key
    the latest ``extracted_at``; ties go to the row smallest in the other
    columns in output order (NULLs last).  Service and vendor are not part
    of the key.
    """
    window = in_window("pickup_datetime", _ts(start), _ts(end))
    kept = landed.select(*LANDED_COLUMNS).where(window & valid_trips(landed))
    deduped = keep_first(kept, schemas.STAGED_TRIP_KEY, [("extracted_at", False)])
    lookup = bounded_broadcast(payments.select(
        F.col("payment_type_id").alias("__pid"), F.col("payment_type_name").alias("__pname")))
    joined = deduped.join(lookup, deduped["payment_type"] == lookup["__pid"], "left")
    return joined.select(*LANDED_COLUMNS, F.col("__pname").alias("payment_type_name"))


def rejected_trips(landed: DataFrame, start, end) -> DataFrame:
    """The landed rows that :func:`clean_trips` filters out for ``[start, end)``, each with all its reasons.

    Rows removed as duplicates are not rejected.
    """
    inside = in_window("pickup_datetime", _ts(start), _ts(end))
    found = [F.when(~F.coalesce(inside, F.lit(False)), "outside_window"),
             F.when(F.col("dropoff_datetime").isNull(), "no_dropoff")]
    for c in ("fare_amount", "total_amount", "trip_distance"):
        found.append(F.when(F.col(c).isNull(), f"no_{c}").when(F.col(c) < 0, f"negative_{c}"))
    rows = landed.select(*[c for c in LANDED_COLUMNS if c != "extracted_at"], F.array_compact(F.array(*found)).alias("reasons"))
    return rows.where(F.size("reasons") > 0)


REPORT_COLUMNS = [
    "pickup_date", "taxi_type", "payment_type_name", "total_trips", "total_passengers",
    "total_distance_miles", "total_fare_amount", "total_tip_amount", "total_revenue",
    "avg_trip_distance_miles", "avg_fare_amount",
]


def daily_trips_report(staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily totals per service and payment name over staged rows in ``[start, end)``.

    A missing payment name is reported as ``'unknown'``, merging with the
    lookup's own ``'unknown'``.  Sums and means are exact, rounded to cents.
    """
    rows = staged.where(in_window("pickup_datetime", _ts(start), _ts(end)))
    # A stored staged table is partitioned by pickup month or day: the matching
    # partition predicate lets the scan skip every partition outside the window.
    if PICKUP_MONTH in staged.columns:
        first = dt.date(start.year, start.month, 1)
        rows = rows.where((F.col(PICKUP_MONTH) >= F.lit(first)) & (F.col(PICKUP_MONTH) < F.lit(end)))
    elif PICKUP_DAY in staged.columns:
        rows = rows.where((F.col(PICKUP_DAY) >= F.lit(start)) & (F.col(PICKUP_DAY) < F.lit(end)))
    grouped = rows.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.col("taxi_type"),
        F.coalesce(F.col("payment_type_name"), F.lit("unknown")).alias("payment_type_name"),
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        rounded_sum("trip_distance").alias("total_distance_miles"),
        rounded_sum("fare_amount").alias("total_fare_amount"),
        rounded_sum("tip_amount").alias("total_tip_amount"),
        rounded_sum("total_amount").alias("total_revenue"),
        rounded_mean("trip_distance").alias("avg_trip_distance_miles"),
        rounded_mean("fare_amount").alias("avg_fare_amount"),
    )


# ------------------------------------------------------------- storage ----

def land(spark: SparkSession, landed_path: str, rows: DataFrame, idempotent: bool = False) -> None:
    """Add landed rows (with their ``source_file``) to the landed table.

    Plain landing appends, so rerunning a month duplicates it.  Idempotent
    landing replaces each landed file's partition instead; a backfill that
    resumes after a stop then never lands a month twice.
    """
    table = PartitionedTable(spark, landed_path, SOURCE_FILE)
    if not table.exists():
        table.create(rows)
    elif idempotent:
        table.overwrite_files(rows)
    else:
        table.append(rows)


def months_of_window(start, end) -> list[dt.date]:
    s = start.date() if isinstance(start, dt.datetime) else start
    e = end
    if isinstance(end, dt.datetime):
        e = (end - dt.timedelta(microseconds=1)).date() + dt.timedelta(days=1)
    return months_overlapping(s, e)


def units_of_window(start, end, unit: str = "month") -> list[dt.date]:
    """Partition values (first days of months, or days) touched by ``[start, end)``."""
    if unit == "month":
        return months_of_window(start, end)
    return days_between(start, end)


def unit_start(col: str, unit: str = "month") -> F.Column:
    return month_start(col) if unit == "month" else F.to_date(col)


def replace_window(spark: SparkSession, path: str, partition_col: str, time_col: str,
                   batch: DataFrame, start, end, partition_expr, unit: str = "month") -> None:
    """Delete the table's rows with ``time_col`` in ``[start, end)``, then insert ``batch``.

    Only the month partitions the window touches are rewritten; rows
    outside the window, NULL times included, stay.  An empty batch still
    clears the window.
    """
    table = PartitionedTable(spark, path, partition_col)
    batch = batch.withColumn(partition_col, partition_expr)
    if not table.exists():
        table.create(batch)
        return
    affected = units_of_window(start, end, unit)
    current = table.read()
    inside = in_window(time_col, _ts(start) if time_col != "pickup_date" else F.lit(start),
                       _ts(end) if time_col != "pickup_date" else F.lit(end))
    keep = current.where(F.col(partition_col).isin(affected) & ~F.coalesce(inside, F.lit(False)))
    content = keep.unionByName(batch.select(*current.columns))
    table.rewrite_partitions(content, affected)


STAGED_CHECKS = [
    Check("staged_trips", "not_null", ("pickup_datetime",)),
    Check("staged_trips", "not_null", ("dropoff_datetime",)),
    Check("staged_trips", "not_null", ("taxi_type",)),
    Check("staged_trips", "non_negative", ("fare_amount",)),
    Check("staged_trips", "non_negative", ("total_amount",)),
    Check("staged_trips", "non_negative", ("trip_distance",)),
    Check("staged_trips", "no_duplicate_trips", tuple(schemas.STAGED_TRIP_KEY)),
]


def report_checks() -> list[Check]:
    checks = [Check("trips_report", "not_null", ("pickup_date",)),
              Check("trips_report", "not_null", ("taxi_type",))]
    return checks + [Check("trips_report", "non_negative", (m,)) for m in REPORT_COLUMNS[3:]]


def stage_window(spark: SparkSession, landed: DataFrame, payments: DataFrame, staged_path: str,
                 start, end, check: bool = True, unit: str = "month") -> DataFrame:
    """Replace the staged table's ``[start, end)`` window and run its declared checks.

    The table is partitioned by pickup ``unit`` ("month" or "day").
    """
    staged = clean_trips(landed, payments, start, end)
    replace_window(spark, staged_path, STAGED_PARTITIONS[unit], "pickup_datetime", staged, start, end,
                   unit_start("pickup_datetime", unit), unit)
    stored = spark.read.parquet(staged_path)
    if check:
        written = stored.where(F.col(STAGED_PARTITIONS[unit]).isin(units_of_window(start, end, unit)))
        raise_on_failure(run_checks(spark, {"staged_trips": written}, STAGED_CHECKS))
    return stored


def report_window(spark: SparkSession, staged: DataFrame, report_path: str, start, end,
                  check: bool = True, unit: str = "month") -> DataFrame:
    """Replace the daily report's ``[start, end)`` window and run its declared checks.

    The report is partitioned by ``unit`` ("month" or "day") of its pickup date.
    """
    report = daily_trips_report(staged, start, end)
    replace_window(spark, report_path, REPORT_PARTITIONS[unit], "pickup_date", report, start, end,
                   unit_start("pickup_date", unit), unit)
    stored = spark.read.parquet(report_path)
    if check:
        written = stored.where(F.col(REPORT_PARTITIONS[unit]).isin(units_of_window(start, end, unit)))
        raise_on_failure(run_checks(spark, {"trips_report": written}, report_checks()))
    return stored


def landed_checks(landed: DataFrame, payments: DataFrame, staged: DataFrame,
                  report: DataFrame) -> tuple[dict, list[Check]]:
    """The declared checks of the four interval-pipeline tables."""
    tables = {"landed_trips": landed, "payment_lookup": payments, "staged_trips": staged,
              "trips_report": report}
    checks = [
        Check("landed_trips", "not_null", ("pickup_datetime",)),
        Check("landed_trips", "not_null", ("taxi_type",)),
        Check("payment_lookup", "not_null", ("payment_type_id",)),
        Check("payment_lookup", "unique", ("payment_type_id",)),
        Check("payment_lookup", "not_null", ("payment_type_name",)),
    ]
    return tables, checks + STAGED_CHECKS + report_checks()


# ----------------------------------------------------------------- jobs ----

# Window the registered jobs process: every service month in the data.
SERVICE_WINDOW = (dt.date(2019, 1, 1), dt.date(2021, 1, 1))


def load_payment_seed(spark: SparkSession, root: str) -> DataFrame:
    """The payment lookup seed, typed."""
    return read_table(spark, root, "payment_lookup").select(
        F.col("payment_type_id").cast("bigint"), F.col("payment_type_name").cast("string"))


def load_payment_file(spark: SparkSession, file: str, path: str) -> DataFrame:
    """Load the payment lookup from a CSV file with a header into the table at ``path``, replacing it.

    Names stay exactly as in the file; an id that is not a whole number is
    NULL.  The declared checks run on the new rows first: if one fails, the
    run ends in an error that names it and the old table stays.
    """
    number = F.col("payment_type_id").rlike(r"^[+-]?\d+\z")
    typed = csv_scan_raw(spark, file, multi_line=True).select(
        F.when(number, F.col("payment_type_id")).try_cast("bigint").alias("payment_type_id"), "payment_type_name")
    return load_checked_payments(spark, typed, path)


def load_checked_payments(spark: SparkSession, payments: DataFrame, path: str) -> DataFrame:
    """Replace the payment lookup at ``path``, unless a declared check fails on the new rows."""
    rows = store_table(spark, payments, "payment_lookup")
    checks = [Check("payment_lookup", "not_null", ("payment_type_id",)), Check("payment_lookup", "unique", ("payment_type_id",)),
              Check("payment_lookup", "not_null", ("payment_type_name",))]
    raise_on_failure(run_checks(spark, {"payment_lookup": rows}, checks))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_trip_ingest(spark: SparkSession, root: str, landed_path: str,
                        taxi_types: Sequence[str] = ("yellow",), start=None, end=None,
                        extracted_at=DEFAULT_EXTRACTED_AT) -> DataFrame:
    """Land the window's monthly files into ``landed_path`` and check the load."""
    rows = read_monthly_files(spark, root, taxi_types, start, end, extracted_at, keep_source=True)
    land(spark, landed_path, rows)
    landed = spark.read.parquet(landed_path)
    # The checks read only the partitions of the files just landed, not the table's history.
    this_load = landed
    if start is not None and end is not None:
        names = [month_file_name(s, m) for s in taxi_types if s in SERVICES for m in months_overlapping(start, end)]
        this_load = landed.where(F.col(SOURCE_FILE).isin(names))
    checks = [Check("landed", "not_null", ("pickup_datetime",)),
              Check("landed", "not_null", ("taxi_type",))]
    raise_on_failure(run_checks(spark, {"landed": this_load}, checks))
    return landed


@job
def monthly_trip_ingest_job(spark: SparkSession, root: str, taxi_types: Sequence[str] = ("yellow",),
                            folder: str | None = None) -> DataFrame:
    """Land every monthly file of the chosen services (yellow by default) as the normalized landed table.

    ``folder`` holds the tables ``landed_trips`` and ``payment_lookup``; it is a new one where not given.
    """
    folder = folder or new_folder(spark, "interval_tables")
    load_checked_payments(spark, load_payment_seed(spark, root), f"{folder}/payment_lookup")
    return monthly_trip_ingest(spark, root, f"{folder}/landed_trips", taxi_types).select(*LANDED_COLUMNS)


def _pipeline(spark: SparkSession, root: str, start, end, taxi_types=("yellow", "green"), report: bool = True,
              check: bool = True):
    paths = {k: new_folder(spark, k) for k in ("landed_trips", "staged_trips", "trips_report")}
    landed = monthly_trip_ingest(spark, root, paths["landed_trips"], taxi_types, start, end)
    payments = load_payment_seed(spark, root)
    staged = stage_window(spark, landed, payments, paths["staged_trips"],
                          dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()), check)
    daily = report_window(spark, staged, paths["trips_report"], start, end, check) if report else None
    return landed, payments, staged, daily


@job
def rejected_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips that staging drops as invalid, with their reasons, in a table of their own."""
    start, end = SERVICE_WINDOW
    landed = monthly_trip_ingest(spark, root, new_folder(spark, "landed_trips"), ("yellow", "green"), start, end)
    return store_table(spark, rejected_trips(landed, start, end), "rejected_trips")


def staged_trips(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """The stored staged trips of both metered services for ``[start, end)``, landed and staged anew."""
    _, _, staged, _ = _pipeline(spark, root, start, end, report=False)
    return staged.select(*STAGED_COLUMNS)


@job
def staged_trips_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicate and label the landed trips of a window, replacing that window in the staged table."""
    return staged_trips(spark, root, *SERVICE_WINDOW)


@job
def daily_trips_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, passengers, distance, fare, tip and revenue per service and payment name, replacing the window in the report."""
    start, end = SERVICE_WINDOW
    _, _, _, report = _pipeline(spark, root, start, end)
    return report.select(*REPORT_COLUMNS)


def trips_backfill(spark: SparkSession, root: str, landed_path: str, staged_path: str,
                   report_path: str, taxi_types=("yellow", "green"),
                   start: dt.date = SERVICE_WINDOW[0], end: dt.date = SERVICE_WINDOW[1],
                   extracted_at=DEFAULT_EXTRACTED_AT) -> DataFrame:
    """Rebuild landed, staged and report data for a long range in one run.

    All months are landed in one scan per service (idempotently, so a
    resumed run never duplicates a month), then the whole range is staged
    and reported as a single window.
    """
    rows = read_monthly_files(spark, root, taxi_types, start, end, extracted_at, keep_source=True)
    land(spark, landed_path, rows, idempotent=True)
    landed = spark.read.parquet(landed_path)
    payments = load_payment_seed(spark, root)
    staged = stage_window(spark, landed, payments, staged_path,
                          dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()))
    report = report_window(spark, staged, report_path, start, end)
    return report.select(*REPORT_COLUMNS)


@job
def trips_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Land, stage and report a long range of past months in one run."""
    paths = [new_folder(spark, k) for k in ("landed_trips", "staged_trips", "trips_report")]
    return trips_backfill(spark, root, *paths)


@job
def interval_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """The 22 declared checks of the interval pipeline's tables for one window; a failing one ends the run after the report."""
    start, end = SERVICE_WINDOW
    tables, checks = landed_checks(*_pipeline(spark, root, start, end, check=False))
    report = raise_on_failure(store_table(spark, run_checks(spark, tables, checks), "interval_checks"))
    return report.select(F.col("model").alias("asset"), F.col("test").alias("check_name"),
                         "column_name", "failures", "status")
