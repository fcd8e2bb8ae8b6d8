"""Tables that take in files whose layout changes over the years.

Monthly files gain columns, change number types and respell column names.
Such a table keeps each load in a folder per layout and notes the layout
beside it.  Reading scans every layout once with its own types, casts it to
the widest ones and puts the layouts together.  A new column or a wider type
therefore never rewrites stored rows, whatever the size of the table.

A load shows once its notes are written, all of them at once, so a stopped
load leaves the table as it was.  Loading again under the same name replaces
the earlier rows of that name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripmart.operators.unions import conform, union_by_name
from tripmart.sources.files import file_schemas

_NOTE = "folder string, layout string, load string"
_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class LayoutConflict(ValueError):
    """A file's column cannot join the table's column of that name."""


def wider_type(name: str, left: T.DataType, right: T.DataType) -> T.DataType:
    """The type that holds both: the longer integer, double for mixed numbers, a time for dates and times."""
    kinds = type(left), type(right)
    if left == right:
        return left
    if all(k in _INTEGERS for k in kinds):
        return max(left, right, key=lambda t: _INTEGERS.index(type(t)))
    if all(k in (*_INTEGERS, T.FloatType, T.DoubleType) for k in kinds):
        return T.DoubleType()
    if set(kinds) == {T.DateType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    raise LayoutConflict(f"column {name}: {left.simpleString()} and {right.simpleString()} have no common type")


def merged_layout(layouts: Iterable[T.StructType]) -> T.StructType:
    """One layout for all: every column once, names compared without case, types as wide as needed.

    The order of ``layouts`` does not matter.  The layout with the most
    columns gives their order; of two spellings the one with small letters stays.
    """
    merged: dict[str, T.StructField] = {}
    for layout in sorted(layouts, key=lambda s: (-len(s.fields), s.json())):
        for field in layout.fields:
            known = merged.get(field.name.lower(), field)
            merged[field.name.lower()] = T.StructField(max(known.name, field.name),
                                                       wider_type(field.name, known.dataType, field.dataType))
    return T.StructType(list(merged.values()))


def _noted_loads(spark: SparkSession, path: str) -> list:
    """One row per load and layout; a handful of short rows for each load."""
    try:
        return spark.read.schema(_NOTE).parquet(f"{path}/notes").collect()
    except AnalysisException:
        return []


def _layout(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def load_files(spark: SparkSession, path: str, load: str, source: str) -> None:
    """Store all Parquet files under the folder ``source`` as the load named ``load`` of the table at ``path``.

    Raises :class:`LayoutConflict`, before anything is stored, if a column's
    types cannot be brought together.
    """
    groups = file_schemas(spark, source).groupBy("schema").agg(F.collect_list("path").alias("paths")).collect()
    if not groups:
        raise FileNotFoundError(f"no Parquet files under {source}")
    parts = [spark.read.parquet(*g["paths"]) for g in groups]
    kept = [_layout(n["layout"]) for n in _noted_loads(spark, path) if n["load"] != load]
    merged_layout([*kept, *(p.schema for p in parts)])
    notes = []
    for part in parts:
        folder = f"{path}/rows/{uuid.uuid4().hex}"
        part.write.parquet(folder)
        notes.append((folder, part.schema.json(), load))
    (spark.createDataFrame(notes, _NOTE).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(f"{path}/notes"))


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """The whole table in its merged layout; columns that a file lacks read NULL."""
    folders: dict[str, list[str]] = {}
    for note in _noted_loads(spark, path):
        folders.setdefault(note["layout"], []).append(note["folder"])
    if not folders:
        raise FileNotFoundError(f"nothing was loaded into {path}")
    merged = merged_layout(map(_layout, folders))
    return union_by_name([conform(spark.read.schema(_layout(text)).parquet(*where), merged)
                          for text, where in sorted(folders.items())])
