"""Profiling: shape, schema and a missing-value audit of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats counted) and n_cols."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn(
        "n_cols", F.lit(len(df.columns)).cast("bigint")
    )


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: column_name and the Spark type name in lower case. Reads no rows."""
    rows = [(f.name, f.dataType.simpleString().lower()) for f in df.schema.fields]
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


def missing_cell(df: DataFrame) -> F.Column:
    """True for a row with any null cell, or a NaN in a floating-point column."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        checks.append(c.isNull())
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            checks.append(F.isnan(c))
    out = F.lit(False)
    for check in checks:
        out = out | F.coalesce(check, F.lit(False))
    return out


def null_audit(df: DataFrame) -> DataFrame:
    """One row: has_null, true if any cell is null or NaN; false for an empty table."""
    return df.agg(F.coalesce(F.bool_or(missing_cell(df)), F.lit(False)).alias("has_null"))


def item_attributes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per item_id with ``columns``: attributes each item carries on all of its rows.

    Aggregating a string per item over every rating would make Spark sort all
    ratings by item (a string aggregate buffer rules out hash aggregation).
    Instead the distinct (item_id, columns) rows are hash-combined map-side,
    with the strings as grouping keys, and the least attribute tuple per item
    is kept over that item-sized result. The count in the second aggregate
    keeps the optimizer from folding the distinct into it, which it would do
    for an aggregate of min alone, as min ignores duplicates.
    """
    distinct = rows.select("item_id", *columns).distinct()
    one = distinct.groupBy("item_id").agg(
        F.when(F.count(F.lit(1)) > 0, F.min(F.struct(*columns))).alias("_a")
    )
    return one.select("item_id", *[F.col(f"_a.{c}").alias(c) for c in columns])
