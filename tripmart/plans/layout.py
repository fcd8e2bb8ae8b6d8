"""Storage layout jobs: evenly sized files, file size profiles, dataset copies,
external and managed tables, and a date-partitioned, vendor-clustered copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import job
from tripmart.sinks.files import partition_cluster_write, repartition_write
from tripmart.sources.tables import TRIP_TABLES, read_table, table_path
from tripmart.workspace import checkpoint_root, new_folder


def even_file_rewrite(spark: SparkSession, df: DataFrame, path: str, n: int = 24,
                      overwrite: bool = False) -> DataFrame:
    """Write ``df`` as ``n`` evenly sized Parquet files and read the folder back.

    Rows are dealt round-robin, so file row counts differ by at most one.
    An existing folder is an error unless ``overwrite``.
    """
    repartition_write(df, path, n, "overwrite" if overwrite else "errorifexists")
    return spark.read.parquet(path)


def file_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each ``.parquet`` data file in ``folder`` and the mean, in MiB.

    Listing goes through the binary-file source with only ``path`` and
    ``length`` selected, so file contents are never read; hidden and marker
    files are skipped by the listing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folder).select("path", "length"))
    sized = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                         F.col("length").alias("size_bytes"),
                         (F.col("length") / F.lit(1048576.0)).alias("size_mib"))
    mean = sized.agg(F.avg("size_mib")).first()[0]
    return sized.withColumn("mean_mib", F.lit(mean).cast("double"))


def dataset_copy(spark: SparkSession, root: str, destination: str,
                 datasets=TRIP_TABLES) -> DataFrame:
    """Copy each dataset under ``destination`` (any Hadoop URI) and count the copies."""
    counts = []
    for name in datasets:
        target = f"{destination.rstrip('/')}/{name}"
        read_table(spark, root, name).write.mode("overwrite").parquet(target)
        counted = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_copied"))
        counts.append(counted.select(F.lit(name).alias("dataset"), "rows_copied"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def warehouse_database(spark: SparkSession, name: str = "tripmart") -> str:
    """A catalog database whose managed tables live in the shared workspace.

    The location is specific to the Spark application, as the session
    catalog only lives as long as the application does.
    """
    app = spark.sparkContext.applicationId
    location = f"{checkpoint_root(spark)}/tripmart/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register files as a table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def create_table_as(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a managed table, replacing an older one."""
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def distinct_pickup_locations(spark: SparkSession, yellow_path: str) -> DataFrame:
    """Distinct pickup locations and rows, read in place and from a managed copy."""
    db = warehouse_database(spark)
    external = external_table(spark, f"{db}.yellow_trips_external", yellow_path)
    managed = create_table_as(spark, external, f"{db}.yellow_trips_managed")

    def counts(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count_distinct("PULocationID").alias("distinct_locations"),
                      F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(label).alias("access_path"), "distinct_locations", "total_rows")

    return counts(external, "external").unionByName(counts(managed, "managed"))


DROPOFF_DATE = "dropoff_date"


def write_dropoff_partitioned(df: DataFrame, path: str) -> None:
    """Copy of the yellow trips partitioned by drop-off date, sorted by vendor in each file."""
    with_day = df.withColumn(DROPOFF_DATE, F.to_date("tpep_dropoff_datetime"))
    partition_cluster_write(with_day, path, DROPOFF_DATE, ["VendorID"], spread_by=["tpep_dropoff_datetime"])


def vendors_with_dropoffs(df: DataFrame, lo: dt.datetime, hi: dt.datetime,
                          partitioned: bool = False) -> DataFrame:
    """Distinct vendors (NULL included) with a drop-off in ``[lo, hi]``.

    On the partitioned copy the matching date predicate is added, so only
    the partitions the range touches are read.
    """
    ts = F.col("tpep_dropoff_datetime")
    cond = ts.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    if partitioned:
        cond = F.col(DROPOFF_DATE).between(F.lit(lo.date()), F.lit(hi.date())) & cond
    return df.where(cond).select("VendorID").distinct()


# ----------------------------------------------------------------- jobs ----

@job
def even_file_rewrite_job(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Rewrite the high-volume trips as evenly sized Parquet files and read them back."""
    return even_file_rewrite(spark, read_table(spark, root, "fhvhv_trips"), new_folder(spark, "fhvhv_even"), n)


@job
def output_file_sizes_job(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Size of each file written by the even rewrite, and their mean, in MiB."""
    folder = new_folder(spark, "fhvhv_even")
    even_file_rewrite(spark, read_table(spark, root, "fhvhv_trips"), folder, n)
    return file_size_profile(spark, folder)


@job
def dataset_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the four trip datasets to another folder and count the copies."""
    return dataset_copy(spark, root, new_folder(spark, "dataset_copy"))


@job
def distinct_pickup_location_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup locations and rows of the yellow trips, read in place and from a managed copy."""
    return distinct_pickup_locations(spark, table_path(root, "yellow_trips"))


DEFAULT_DROPOFF_RANGE = (dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 15))


@job
def dropoff_partitioned_vendors_job(spark: SparkSession, root: str,
                                    lo: dt.datetime = DEFAULT_DROPOFF_RANGE[0],
                                    hi: dt.datetime = DEFAULT_DROPOFF_RANGE[1]) -> DataFrame:
    """Vendors with drop-offs in a date range, read from a copy partitioned by drop-off date."""
    path = new_folder(spark, "yellow_by_dropoff_date")
    write_dropoff_partitioned(read_table(spark, root, "yellow_trips"), path)
    return vendors_with_dropoffs(spark.read.parquet(path), lo, hi, partitioned=True)
