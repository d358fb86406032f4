"""Reconciling deliveries whose schemas drifted.

Columns are matched by name ignoring case.  A column keeps the name and
position it has in the first delivery that carries it, and takes the widest
of its types (INT < BIGINT < DOUBLE).  A column a delivery lacks is NULL in
that delivery's rows.  Types that cannot be reconciled raise an error naming
the column.  All of this is decided from the schemas alone; the rows are
only cast, and the deliveries are combined with one ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric widening order used to reconcile drifted columns.
_NUMERIC_ORDER = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


class SchemaConflict(ValueError):
    """Two deliveries give a column types that cannot be reconciled."""


def type_name(dtype: T.DataType | None) -> str | None:
    """Upper-case Spark SQL name of a type (INT, BIGINT, TIMESTAMP_NTZ, ...)."""
    return None if dtype is None else dtype.simpleString().upper()


def wider_type(column: str, a: T.DataType | None, b: T.DataType | None) -> T.DataType:
    """The single type two deliveries' types of ``column`` reconcile to."""
    if a is None:
        return b
    if b is None or a == b:
        return a
    if a in _NUMERIC_ORDER and b in _NUMERIC_ORDER:
        return max(a, b, key=_NUMERIC_ORDER.index)
    raise SchemaConflict(f"column {column!r} has irreconcilable types {type_name(a)} and {type_name(b)}")


def unified_schema(frames: list[DataFrame]) -> T.StructType:
    """Schema of the combined deliveries (names from the first carrier)."""
    names: dict[str, str] = {}
    types: dict[str, T.DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in names:
                names[key] = field.name
                types[key] = field.dataType
            else:
                types[key] = wider_type(names[key], types[key], field.dataType)
    return T.StructType([T.StructField(names[k], types[k], True) for k in names])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: match names ignoring case, cast, fill NULLs."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for target in schema.fields:
        source = by_lower.get(target.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
        elif source.dataType == target.dataType:
            cols.append(F.col(f"`{source.name}`").alias(target.name))
        else:
            cols.append(F.col(f"`{source.name}`").cast(target.dataType).alias(target.name))
    return df.select(*cols)


def union_deliveries(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """UNION ALL of deliveries after reconciling their schemas; keeps every row."""
    if not frames:
        raise ValueError("no deliveries to combine")
    schema = schema or unified_schema(frames)
    return reduce(DataFrame.unionByName, [conform(df, schema) for df in frames])


def schema_alignment(spark: SparkSession, main: DataFrame, backfill: DataFrame) -> DataFrame:
    """Per column (lower-case name): its type in each delivery and the
    unified type.  Built from the two schemas; no rows are read."""
    main_types = {f.name.lower(): f.dataType for f in main.schema.fields}
    back_types = {f.name.lower(): f.dataType for f in backfill.schema.fields}
    order = list(main_types) + [k for k in back_types if k not in main_types]
    rows = []
    for name in order:
        a, b = main_types.get(name), back_types.get(name)
        try:
            unified = type_name(wider_type(name, a, b))
        except SchemaConflict:
            unified = None
        rows.append((name, type_name(a), type_name(b), unified, type_name(a) != type_name(b)))
    schema = "column_name string, main_type string, backfill_type string, unified_type string, differs boolean"
    return spark.createDataFrame(rows, schema)
