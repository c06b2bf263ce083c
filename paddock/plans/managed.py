"""The processed tables as tables that the catalog owns, with statistics.

Races and the fact tables are bucketed by race, so SQL that joins laps, stops,
results or races by race needs no shuffle. Facts are partitioned by delivery: a
new delivery adds a partition and rewrites those only that held races it sends
again. After each delivery the row count of every table and the null and distinct
counts of every column are refreshed, so that the planner knows the sizes.

A table of this kind is a copy of the stored rows as they stand, for readers
who use SQL. The loads themselves don't depend on it.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sources.feeds import all_delivery_dates
from paddock.sources.schemas import DIMENSIONS, FACTS
from paddock.sources.storage import Warehouse

# Tables joined by race have the same number of buckets; choose more for more data.
BUCKETS = 16
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def write_whole(rows: DataFrame, name: str, buckets: int) -> None:
    """Create or replace a catalog table with these rows."""
    if "race_id" in rows.columns:
        # One task writes a bucket, so that it has one file in each partition.
        rows = rows.repartition(buckets, "race_id")
    writer = rows.write.format("parquet").mode("overwrite")
    if "race_id" in rows.columns:
        writer = writer.bucketBy(buckets, "race_id").sortBy("race_id")
    if name.rsplit(".", 1)[-1] in FACTS:
        writer = writer.partitionBy("file_date")
    writer.saveAsTable(name)


def refresh_fact(spark: SparkSession, wh: Warehouse, table: str, name: str, file_date: str, buckets: int) -> None:
    """Bring a fact table up to date after a load of ``file_date``; inserts must overwrite partitions dynamically."""
    stored = ingest.fact_table(spark, wh, table)
    there = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} if spark.catalog.tableExists(name) else None
    if there is None or f"file_date={file_date}" in there:
        # A delivery loaded again may have lost races that others then regain.
        write_whole(stored.current(), name, buckets)
        return
    # Deliveries that lost races to this one, and those that still have some: a few dates.
    losers = stored.sequence().where(F.col("file_date") == F.lit(file_date)).select("before").distinct().collect()
    dates = {file_date} | {r[0] for r in losers if r[0] is not None}
    left = {r[0] for r in stored.sequence().where("after is null").select("file_date").distinct().collect()}
    rows = stored.current().where(F.col("file_date").isin(sorted(dates & left)))
    rows.repartition(buckets, "race_id").select(*spark.table(name).columns).write.mode("overwrite").insertInto(name)
    for date in sorted(dates - left):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (file_date = '{date}')")


def refresh(spark: SparkSession, wh: Warehouse, namespace: str, file_date: str, buckets: int = BUCKETS) -> None:
    """Bring the eight tables of ``namespace`` and their statistics up to date after a load of ``file_date``."""
    def run(table: str) -> None:
        name = f"{namespace}.{table}"
        if table in DIMENSIONS:
            write_whole(ingest.read_processed(spark, wh, table), name, buckets)
        else:
            refresh_fact(spark, wh, table, name, file_date, buckets)
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")

    # Inserts follow the session's mode, not an option of the write.
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(run, DIMENSIONS + FACTS))
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)


def statistics(spark: SparkSession, namespace: str) -> DataFrame:
    """table_name, column_name, row_count, null_count and distinct_count, as the catalog holds them."""
    out = []
    for table in DIMENSIONS + FACTS:
        name = f"{namespace}.{table}"
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        rows = int(re.search(r"(\d+) rows", about["Statistics"])[1])
        for column in spark.table(name).columns:
            info = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name} `{column}`").collect()}
            out.append((table, column, rows, int(info["num_nulls"]), int(info["distinct_count"])))
    return spark.createDataFrame(out, "table_name STRING, column_name STRING, row_count BIGINT, null_count BIGINT, distinct_count BIGINT")


def load_managed(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], namespace: str, data_source: str = ingest.DATA_SOURCE,
    now: dt.datetime | None = None, dates: list[str] | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Load deliveries in date order, keeping the tables of ``namespace`` current after each; returns their statistics.

    A new namespace keeps its tables' files in the warehouse, where all executors find them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{wh.base}/catalog/{namespace}'")
    for d in dates if dates is not None else all_delivery_dates(feeds):
        ingest.ingest_delivery(spark, wh, feeds, d, data_source, now)
        refresh(spark, wh, namespace, d, buckets)
    return statistics(spark, namespace)
