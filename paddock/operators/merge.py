"""Merges of a delivery into a stored table, expressed as DataFrame operators.

Parquet has no ``MERGE INTO``, so each merge is computed as the new content of
the touched part of the table and written back with partition overwrite
(``paddock.sources.storage.overwrite_partitions``).

* ``replace_groups``  - every group (race, season) the source carries replaces
  that whole group; rows a re-sent group leaves out disappear.
* ``upsert``          - matched keys take all source values, new keys are
  inserted, nothing is deleted.
* ``keep_newest``     - an upsert that older rows arriving late don't undo.
* ``merge_columns``   - matched keys take only some columns plus an update
  stamp; new keys are inserted with a creation stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.rows import any_null


class MergeRejected(ValueError):
    """A source the merge refuses: a NULL key or two rows for one key."""


def check_merge_source(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail before writing when a key is NULL or held by two rows (one aggregate)."""
    stats = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum(F.when(any_null(keys), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.lit(1))), F.lit(0)).alias("repeated_keys"),
        )
        .first()
    )
    if stats["null_keys"]:
        raise MergeRejected(f"{stats['null_keys']} source rows have a NULL key in {list(keys)}")
    if stats["repeated_keys"]:
        raise MergeRejected(f"{stats['repeated_keys']} keys in {list(keys)} are held by two rows")


def replace_groups(target: DataFrame, source: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Target rows of groups absent from the source, plus all source rows.

    An empty source returns the target unchanged; new groups are always added.
    """
    groups = source.select(*group_cols).distinct()
    kept = target.join(groups, list(group_cols), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take all source values, new keys are inserted, nothing is deleted."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def keep_newest(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """An upsert that ignores source rows older than the target's row of their key."""
    stored = target.select(*keys, F.col(version).alias("_stored"))
    fresh = source.join(stored, list(keys), "left").where(
        F.col("_stored").isNull() | (F.col(version) >= F.col("_stored"))).drop("_stored")
    return upsert(target, fresh, keys)


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    now: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """Merge where a match updates only ``update_cols`` and stamps ``updated_col``.

    New keys are inserted with ``created_col = now`` and a NULL ``updated_col``.
    Target rows without a match are kept as they are. One full outer join on
    the keys, with a presence flag on each side.
    """
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    s = s.select(*keys, "_in_s", *[F.col(c).alias(f"_s_{c}") for c in source.columns if c not in keys])
    joined = t.join(s, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == created_col:
            out.append(F.when(in_t, F.col(c)).otherwise(now).alias(c))
        elif c == updated_col:
            out.append(F.when(in_t & in_s, now).when(in_t, F.col(c)).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)
