"""Global ranking without a single-partition window.

``rank() OVER (ORDER BY x DESC)`` with no partition moves every row to one
task. ``global_rank`` computes the same rank in parallel:

1. approximate quantiles of ``x`` (a distributed sketch aggregate) give
   bucket boundaries, a short list;
2. each row's bucket is a function of its value, so equal values share a
   bucket and bucket 0 holds the largest values;
3. rows per bucket (one aggregate, one row per bucket) give each bucket's
   offset;
4. ``rank() OVER (PARTITION BY bucket ORDER BY x DESC) + offset``.

``top_k_with_ties`` keeps the rows of rank ``<= k`` without ranking at all:
rank(x) <= k exactly when x is at least the k-th largest value, which a
distributed top-k (``orderBy().limit(k)``, a per-partition heap) finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there.

    Used for small intermediate tables that several actions read, so their
    inputs are not recomputed for each action. Without a checkpoint folder
    the frame is returned as it is.
    """
    from paddock.sources import storage

    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        root = storage.checkpoint_root(spark)
        if not root:
            return df
        storage.ensure_checkpoint_dir(spark, root)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order_col: str, rank_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``rank()`` by ``order_col`` descending (NULLs last) over the whole frame, computed in parallel."""
    df = materialize(df)
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(order_col, probs, 10000).alias("q")).first()
    bounds = sorted(set(row["q"] or []))
    x = F.col(order_col)
    if bounds:
        bound_arr = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(bound_arr, lambda b: b > x))
    else:
        bucket = F.lit(0)
    # NULLs rank after every value: a bucket of their own past the last one.
    bucket = F.when(x.isNull(), F.lit(len(bounds) + 1)).otherwise(bucket)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    w = Window.partitionBy("_bucket").orderBy(F.desc_nulls_last(order_col))
    # One row per bucket: at most ``buckets + 1`` rows.
    ranked = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        rank_col, (F.rank().over(w) + F.col("_offset")).cast("int")
    )
    return ranked.drop("_bucket", "_offset")


def kth_largest(df: DataFrame, order_col: str, k: int):
    """The k-th largest non-NULL value of a column (with multiplicity), or None."""
    rows = df.where(F.col(order_col).isNotNull()).orderBy(F.desc(order_col)).limit(k).select(order_col).collect()
    if not rows:
        return None
    return rows[-1][0]


def top_k_with_ties(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Rows whose rank by ``order_col`` descending is at most ``k`` (ties may give more than k)."""
    threshold = kth_largest(df, order_col, k)
    if threshold is None:
        return df.limit(0)
    return df.where(F.col(order_col) >= F.lit(threshold))
