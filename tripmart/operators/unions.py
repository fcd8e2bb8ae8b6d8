"""Schema-reconciling unions.  All keep duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Column names present in both tables, in the left table's order."""
    right_names = {c.lower() for c in right.columns}
    return [c for c in left.columns if c.lower() in right_names]


def union_common(frames: dict[str, DataFrame], label_col: str = "service_type") -> DataFrame:
    """Union tables on their shared columns, labelling each row with its key.

    A column that is text in one table and numeric in another becomes the
    numeric type; text that is no number reads NULL.
    """
    names = list(frames)
    shared = frames[names[0]].columns
    for name in names[1:]:
        shared = [c for c in shared if c in set(frames[name].columns)]

    def column(df: DataFrame, name: str) -> Column:
        numeric = [f.schema[name].dataType for f in frames.values() if isinstance(f.schema[name].dataType, T.NumericType)]
        if numeric and isinstance(df.schema[name].dataType, T.StringType):
            number = F.trim(F.col(name)).try_cast("double")
            return number.try_cast(numeric[0]).alias(name)
        return F.col(name)

    parts = [frames[n].select(*[column(frames[n], c) for c in shared], F.lit(n).alias(label_col)) for n in names]
    return reduce(DataFrame.unionByName, parts)


def union_with_defaults(frames: Sequence[DataFrame], defaults: dict[str, tuple[object, T.DataType]],
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Union by name, filling a column a table lacks with a typed constant.

    ``defaults`` maps column name to ``(value, type)``; ``columns`` fixes the
    output order (default: the first table's columns).
    """
    filled = []
    for df in frames:
        for name, (value, dtype) in defaults.items():
            if name not in df.columns:
                df = df.withColumn(name, F.lit(value).cast(dtype))
        filled.append(df)
    order = list(columns) if columns else filled[0].columns
    return reduce(DataFrame.unionByName, [f.select(*order) for f in filled])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by name; a column a table lacks reads NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order and type; absent ones become typed NULLs."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
