"""Reading the landed tables of a data root.

A data root is any Hadoop-readable folder holding one Parquet dataset per
table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips")
LOOKUP_TABLES = ("taxi_zones", "payment_type_lookup", "payment_lookup")
RAW_API_TABLES = ("trip_pages", "book_batches", "player_profiles")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data root."""
    return spark.read.parquet(table_path(root, name))
