"""Catalog access: tables by plain or qualified name, and SQL over session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by plain (current database) or database-qualified name."""
    return spark.table(name)


def sql_over_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as the session view ``view`` and run ``query`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


def inline_relation(spark: SparkSession, values: list, column: str = "value",
                    dtype: str = "int") -> DataFrame:
    """A one-column relation made from literal values (built inside the JVM)."""
    from pyspark.sql import types as T

    from loadsmith.operators.tables import small_frame
    schema = T.StructType([T.StructField(column, T._parse_datatype_string(dtype))])
    return small_frame(spark, [(v,) for v in values], schema)
