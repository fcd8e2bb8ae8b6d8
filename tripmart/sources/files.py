"""File sources: CSV (plain or gzipped), schema inference from a sample,
monthly files tagged with their file name, and CSV-to-Parquet conversion.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.codes import parse_int_code
from tripmart.workspace import new_folder

# Timestamp text in the monthly trip files.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MONTH_IN_NAME = r"(\d{4})-(\d{2})"


def csv_scan_raw(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV with a header; every column is a string, blanks kept.  ``.gz`` files are decompressed.

    ``multi_line`` accepts line breaks inside quotes; each file is then read
    by one task, so it suits small files.
    """
    return (spark.read.option("header", "true").option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def csv_scan_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """CSV read with a declared schema whose names must match the header.

    ``enforceSchema`` is off, so a header that names the columns in another
    order fails the job instead of silently binding by position.  Integer
    columns are read as text and parsed leniently (surrounding blanks and
    zero fractions such as ``1.0`` accepted, anything else NULL).
    """
    int_cols = [f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in int_cols else f.dataType)
                            for f in schema.fields])
    raw = (spark.read.schema(as_text).option("header", "true").option("enforceSchema", "false")
           .option("mode", mode).option("timestampNTZFormat", TRIP_TIME_FORMAT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    cols = [parse_int_code(f.name).cast(f.dataType).alias(f.name) if f.name in int_cols else F.col(f.name)
            for f in schema.fields]
    return raw.select(*cols, F.col("_metadata.file_path").alias("source_path"))


def with_source_file(df: DataFrame, name: str = "filename") -> DataFrame:
    """Tag each row with the name of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def infer_schema_sample(spark: SparkSession, path: str, n: int | None = 1000) -> DataFrame:
    """Column types inferred from the header and the first ``n`` rows of a CSV file.

    The sample is copied to the shared workspace as text and inferred there,
    so only ``n`` rows are ever parsed; ``n=None`` infers over all rows.
    One row per column: position, name, Spark type, and the whole schema as
    DDL on every row.
    """
    lines = spark.read.text(path)
    if n is not None:
        lines = lines.limit(n + 1)
    sample = new_folder(spark, "schema_sample")
    lines.coalesce(1).write.text(sample)
    inferred = (spark.read.option("header", "true").option("inferSchema", "true")
                .option("timestampFormat", TRIP_TIME_FORMAT).csv(sample)).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), inferred.toDDL()) for i, f in enumerate(inferred.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, schema_ddl string")


def csv_to_parquet(spark: SparkSession, src: str | Sequence[str], dst: str, schema: T.StructType,
                   files_per_month: int = 4, mode: str = "overwrite") -> DataFrame:
    """Convert monthly CSV files into typed Parquet partitioned by year and month.

    Year and month come from each file's name, not from pickup times.  All
    files are read in one scan; each month's rows are dealt over
    ``files_per_month`` tasks of its own, one file each, so the number of
    writers grows with the number of months.
    """
    typed = csv_scan_typed(spark, src, schema)
    ym = F.regexp_extract(F.element_at(F.split("source_path", "/"), -2), _MONTH_IN_NAME, 0)
    ym = F.when(ym != "", ym).otherwise(
        F.regexp_extract(F.element_at(F.split("source_path", "/"), -1), _MONTH_IN_NAME, 0))
    out = typed.withColumn("year", F.substring(ym, 1, 4).cast("int")).withColumn(
        "month", F.substring(ym, 6, 2).cast("int")).drop("source_path")
    months = sorted({m[0] for m in map(re.compile(_MONTH_IN_NAME).search, typed.inputFiles()) if m})
    place = F.coalesce(F.array_position(F.array(*map(F.lit, months)), F.concat_ws("-", "year", F.lpad("month", 2, "0"))), F.lit(0))
    dealt = place * files_per_month + F.monotonically_increasing_id() % files_per_month
    out.repartitionById((len(months) + 1) * files_per_month, dealt.cast("int")).write.mode(mode).partitionBy("year", "month").parquet(dst)
    return spark.read.parquet(dst)


def parquet_multi_scan(spark: SparkSession, *paths: str, glob: str | None = None,
                       recursive: bool = False) -> DataFrame:
    """Read several Parquet files or folders (paths, globs, nested folders) as one table.

    All paths are listed in one scan, so Spark plans one set of splits over
    every file instead of one job per file.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(*paths)


def file_schemas(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """``(path, schema)`` of every Parquet file under ``folder``, read from the footers on executors."""
    import pandas as pd

    listed = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").load(folder).select("path"))

    def footers(batches):
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        for batch in batches:
            out = []
            for path in batch["path"]:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_file(inner) as fh:
                    schema = pq.read_schema(fh)
                out.append((path, ", ".join(f"{f.name}:{f.type}" for f in schema)))
            yield pd.DataFrame(out, columns=["path", "schema"])

    return listed.mapInPandas(footers, "path string, schema string")


def parquet_scan_conformed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files whose column types differ between files, as one table of ``schema``.

    Files are grouped by their footer schema (read on executors); each group
    is scanned once with its own types and cast to ``schema`` (a missing
    column reads NULL), and the groups are unioned.  Only the file lists of
    the few distinct schemas pass through the Spark driver.
    """
    from functools import reduce

    from tripmart.operators.unions import conform

    groups = file_schemas(spark, folder).groupBy("schema").agg(F.collect_list("path").alias("paths")).collect()
    if not groups:
        return spark.createDataFrame([], schema)
    parts = [conform(spark.read.parquet(*g["paths"]), schema) for g in groups]
    return reduce(DataFrame.unionByName, parts)
