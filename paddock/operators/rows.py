"""Row-level cleaning operators: repeats, quarantine and one row per key.

All of them are hash aggregates, so Spark combines map-side before the
shuffle; a key holding a large share of the rows is collapsed by the partial
aggregate instead of piling up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeats over all columns (NULL equals NULL)."""
    return df.dropDuplicates()


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def split_quarantine(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key columns are all set, and the rows that are not (quarantine)."""
    bad = any_null(keys)
    return df.where(~bad), df.where(bad)


def keep_lowest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the lowest ``order`` columns, then the lowest others.

    Implemented as ``min(struct(order..., others...))`` per key, a single hash
    aggregate with a map-side partial step; no sort and no window. The choice
    is deterministic, so reruns keep the same row.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + others]).alias("_row")
    kept = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; exact repeats collapse, and conflicting rows resolve deterministically."""
    return keep_lowest(df, keys, [])
