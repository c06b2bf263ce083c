"""What each delivery really changed in the fact tables.

A delivery that sends a race again often repeats most of its rows. As every
delivery's cleaned copy is kept, its changes are the difference between its copy
of a race and the copy that it replaced. Races sent for the first time are new
as a whole and are not compared with anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sources import storage
from paddock.sources.schemas import FACTS, processed_columns
from paddock.sources.storage import Warehouse

# What tells the rows of one race apart.
ROW_KEYS = {
    "results": ("race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("race_id", "qualify_id"),
}
# They say where a row came from, not what it says.
LINEAGE = ("data_source", "file_date", "ingestion_time")


def fact_changes(spark: SparkSession, wh: Warehouse, table: str, file_date: str | None = None) -> DataFrame:
    """The changed rows of a fact table: file_date (the delivery), change and the table's columns without lineage.

    ``change`` is ``inserted``, ``updated`` (with the new values) or ``deleted``
    (with the last ones). NULL equals NULL. ``file_date`` limits the result to one delivery.
    """
    keys = list(ROW_KEYS[table])
    values = [c for c in processed_columns(table) if c not in keys and c not in LINEAGE]
    stored = ingest.fact_table(spark, wh, table)
    sequence = stored.sequence()
    newer, older = sequence.where("before is not null").select("race_id", "file_date"), sequence.where("after is not null").select("race_id", "file_date", "after")
    loaded = stored.races().select("file_date").distinct()
    if file_date is not None:
        of_delivery = F.col("file_date") == F.lit(file_date)
        newer, loaded, older = newer.where(of_delivery), loaded.where(of_delivery), older.where(F.col("after") == F.lit(file_date))
    copies = stored.copies().select(*keys, "file_date", F.struct(*values).alias("row"))

    def rows(of: DataFrame, delivery: str, name: str) -> DataFrame:
        found = copies.join(F.broadcast(of), ["race_id", "file_date"])
        return found.select(F.col(delivery).alias("delivery"), *keys, F.col("row").alias(name))

    # A few dates, and the few races that came again: rows of all other races, nearly all there are, need no shuffle.
    first = copies.join(F.broadcast(loaded), "file_date", "left_semi").join(
        F.broadcast(newer), ["race_id", "file_date"], "left_anti").select(
        F.col("file_date").alias("delivery"), *keys, F.col("row").alias("new"), F.lit("inserted").alias("change"))
    both = rows(newer, "file_date", "new").join(rows(older, "after", "old"), ["delivery", *keys], "full_outer")
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "updated"))
    again = both.withColumn("change", change).where("change is not null").withColumn("new", F.coalesce("new", "old")).drop("old")
    return first.unionByName(again).select(F.col("delivery").alias("file_date"), "change", *keys, "new.*")


def changes_path(wh: Warehouse, table: str) -> str:
    return f"{wh.processed}/changes/{table}"


def store_changes(spark: SparkSession, wh: Warehouse, file_date: str | None = None) -> DataFrame:
    """Store the changed rows of the four fact tables by delivery; returns how many each delivery changed in each race.

    With ``file_date``, only that delivery's changes are worked out and counted.
    """
    counts = []
    for table in FACTS:
        path = changes_path(wh, table)
        changed = fact_changes(spark, wh, table, file_date)
        if file_date is None:
            storage.overwrite_path(changed, path, ["file_date"])
        else:
            storage.overwrite_path(changed.drop("file_date"), f"{path}/file_date={file_date}")
        stored = storage.read_table(spark, path, "race_id BIGINT, change STRING, file_date STRING")
        if file_date is not None:
            stored = stored.where(F.col("file_date") == F.lit(file_date))
        counts.append(stored.groupBy("file_date", F.lit(table).alias("table_name"), "race_id").agg(
            *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "updated", "deleted")]))
    return reduce(DataFrame.unionByName, counts)
