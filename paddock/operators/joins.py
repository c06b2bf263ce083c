"""Joins with a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (an equi-join on a constant key)."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalar_row.withColumn(key, F.lit(1))), key).drop(key)
