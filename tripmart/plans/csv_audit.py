"""What a typed load of CSV files would lose, counted per file and column.

The files are read as plain text, each with the columns that its own header
names.  A value counts as bad when it is not blank and the typed reader
(:func:`tripmart.sources.files.csv_scan_typed`) would turn it into NULL.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.codes import parse_int_code
from tripmart.sources.files import TRIP_TIME_FORMAT, csv_scan_raw

AUDIT = "file_path string, column_name string, rows long, empty_values long, bad_values long, example_bad string"
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def fits(column: str, kind: T.DataType) -> Column:
    """Whether the typed reader keeps a non-blank text value.

    Most values are written in the plainest way.  A cast recognizes those,
    and only the others go through the slower parser.
    """
    value = F.col(f"`{column}`")
    if isinstance(kind, T.StringType):
        return F.lit(True)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        plain = value.try_cast(T.IntegerType()).cast("string") == value
        return F.when(plain, True).otherwise(parse_int_code(value).isNotNull())
    if isinstance(kind, T.TimestampNTZType):
        plain = value.rlike(PLAIN_TIME) & value.try_cast(kind).isNotNull()
        return F.when(plain, True).otherwise(F.try_to_timestamp(value, F.lit(TRIP_TIME_FORMAT)).isNotNull())
    return value.try_cast(kind).isNotNull()


def files_by_header(spark: SparkSession, folder: str, glob: str = "*.csv*") -> dict[str, list[str]]:
    """The CSV files under ``folder``, grouped by their first line; only that line of each file is read."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
              .load(folder).select("path").collect())
    paths = [r["path"] for r in listed]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: spark.read.text(path).first(), paths))
    groups = defaultdict(list)
    for path, header in zip(paths, headers, strict=True):
        if header is not None:
            groups[header["value"]].append(path)
    return dict(groups)


def _audit_alike(spark: SparkSession, paths: list[str], declared: Mapping[str, T.DataType]) -> DataFrame:
    """The audit of files that share one header: one pass, one row per file before the columns are laid out as rows.

    Rows are first counted per file and set of bad values.  That needs no
    sort, and as most rows have no bad value, few groups are left to merge.
    """
    raw = csv_scan_raw(spark, paths)
    kinds = [declared.get(name, T.StringType()) for name in raw.columns]
    typed = [i for i, kind in enumerate(kinds) if not isinstance(kind, T.StringType)]
    blanks, bads = [], []
    for i, name in enumerate(raw.columns):
        value = F.col(f"`{name}`")
        blank = value.isNull() | (F.trim(value) == "")
        blanks.append(blank.alias(f"blank{i}"))
        if i in typed:
            bads.append(F.when(~blank & ~fits(name, kinds[i]), value).alias(f"bad{i}"))
    alike = (raw.select(F.col("_metadata.file_path").alias("file_path"), *blanks, *bads)
             .groupBy("file_path", *[f"bad{i}" for i in typed])
             .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(f"blank{i}").alias(f"empty{i}") for i in range(len(kinds))]))
    counts = [F.sum("rows").alias("rows")]
    for i in range(len(kinds)):
        counts.append(F.sum(f"empty{i}").alias(f"empty{i}"))
        bad = F.col(f"bad{i}") if i in typed else F.lit(None).cast("string")
        counts += [F.sum(F.when(bad.isNotNull(), F.col("rows")).otherwise(0)).alias(f"bad{i}"), F.min(bad).alias(f"example{i}")]
    per_file = alike.groupBy("file_path").agg(*counts)
    columns = [F.struct(F.lit(name).alias("column_name"), "rows", F.col(f"empty{i}").alias("empty_values"),
                        F.col(f"bad{i}").alias("bad_values"), F.col(f"example{i}").alias("example_bad")) for i, name in enumerate(raw.columns)]
    return per_file.select("file_path", F.inline(F.array(*columns)))


def audit_csv_values(spark: SparkSession, folder: str, declared: Mapping[str, T.DataType], glob: str = "*.csv*") -> DataFrame:
    """One row per data file and column in its header: rows, blank values, bad values and the smallest bad one.

    ``declared`` gives the types a typed load would use; other columns are
    text and never bad.  Headers may differ between files.  A file without
    data rows gives no row.
    """
    parts = [_audit_alike(spark, paths, declared) for paths in files_by_header(spark, folder, glob).values()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], AUDIT)
