"""Alternative stored tables and load layouts.

* ``load_laps_in_buckets``     - lap times stored by ``floor(race_id / w)``;
  a delivery rewrites only the buckets holding its races.
* ``drop_then_append_results`` - results in a catalog table with one
  partition per race: a delivery drops its races' partitions, then appends.
* ``append_results_history``   - every delivered results row kept, with
  lineage, in an append-only table partitioned by delivery.
* ``publish_presentation_tables`` - catalog tables over the stored
  presentation folders.
* ``stored_driver_history``    - versioned driver attributes (type 2
  history), updated once per delivery.

Each takes a warehouse and the feed, and loads the deliveries in date order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import add_lineage, clock
from paddock.operators.rows import one_per_key
from paddock.plans import ingest, prepare
from paddock.sources import storage
from paddock.sources.feeds import all_delivery_dates, delivery_dates, delivery_rows
from paddock.sources.schemas import (
    DIMENSIONS, FACTS, FEED_DDL, PRESENTATION_TABLES, PROCESSED_DDL, ddl_columns, processed_columns,
)
from paddock.sources.storage import Warehouse


def load_laps_in_buckets(
    spark: SparkSession, wh: Warehouse, feed: DataFrame, data_source: str = ingest.DATA_SOURCE,
    now: dt.datetime | None = None, dates: list[str] | None = None,
) -> DataFrame:
    """Load lap-time deliveries into race buckets of width ``wh.race_bucket_width``."""
    for d in dates if dates is not None else delivery_dates(feed):
        ingest.load_fact(spark, wh, "lap_times", feed, d, data_source, now, mode="buckets")
    return ingest.read_processed(spark, wh, "lap_times")


# Partitions that one statement drops.
DROPPED_AT_ONCE = 1000


def drop_races(spark: SparkSession, table: str, races: DataFrame) -> None:
    """Drop the partitions of these races (race_id), a bounded number at a time."""
    ids = (str(int(r[0])) for r in races.distinct().toLocalIterator())
    while some := list(islice(ids, DROPPED_AT_ONCE)):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(f'PARTITION (race_id={i})' for i in some)}")


def drop_then_append_results(
    spark: SparkSession, wh: Warehouse, feed: DataFrame, data_source: str = ingest.DATA_SOURCE,
    now: dt.datetime | None = None, namespace: str | None = None, dates: list[str] | None = None,
) -> DataFrame:
    """Load results into a catalog table partitioned by race, dropping a delivery's races first.

    The table is managed by a namespace located in the warehouse, so
    ``ALTER TABLE ... DROP PARTITION`` removes the partitions' files and a
    rerun of a delivery adds no duplicates.
    """
    namespace = namespace or f"paddock_processed_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{wh.processed}/{namespace}'")
    table = f"{namespace}.results_by_race"
    cols = processed_columns("results")
    ordered = [c for c in cols if c != "race_id"] + ["race_id"]
    there = spark.catalog.tableExists(table)
    # An insert tells the catalog its new partitions; creating the table from rows would list all folders for them.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({PROCESSED_DDL['results']}) USING parquet PARTITIONED BY (race_id)")
    # Each race costs a file, however few rows it has, so races are shared out by number and not by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for d in dates if dates is not None else delivery_dates(feed):
        out, quarantined = ingest.prepare_fact_delivery("results", feed, d, data_source, now or clock())
        ingest.write_quarantine(wh, "results", quarantined)
        if there:
            drop_races(spark, table, out.select("race_id"))
        out.select(*ordered).repartition(tasks, "race_id").write.insertInto(table)
        there = True
    return spark.table(table).select(*cols)


HISTORY_COLUMNS = ddl_columns(FEED_DDL["results"]) + ["file_date", "data_source", "ingestion_time"]


def append_results_history(
    spark: SparkSession, wh: Warehouse, feed: DataFrame, data_source: str = ingest.DATA_SOURCE,
    now: dt.datetime | None = None, dates: list[str] | None = None,
) -> DataFrame:
    """Append each delivery's results rows, as given, once; a delivery already present is skipped."""
    path = f"{wh.processed}/results_history"
    log = ingest.DeliveryLog(spark, f"{wh.state}/results_history_log")
    done = log.completed()
    ddl = ", ".join(
        [FEED_DDL["results"], "data_source STRING", "ingestion_time TIMESTAMP", "file_date STRING"]
    )
    for d in dates if dates is not None else delivery_dates(feed):
        if d in done:
            continue
        loadable, quarantined = prepare.fact_split("results", delivery_rows(feed, d))
        ingest.write_quarantine(wh, "results", quarantined)
        rows = one_per_key(loadable, ["file_date", "result_id"]).drop("file_date")
        out = add_lineage(rows, data_source, d, now or clock())
        # What an interrupted run left of this delivery is replaced.
        storage.overwrite_partitions(out, path, ["file_date"])
        log.record(d)
    return storage.read_table(spark, path, ddl).select(*HISTORY_COLUMNS)


def publish_presentation_tables(
    spark: SparkSession, wh: Warehouse, namespace: str,
) -> DataFrame:
    """Make the four stored presentation tables readable by name in ``namespace``.

    The namespace is created if absent. A name that already exists raises and
    is left unchanged. Each name shows its table's declared columns and
    always the rows now stored.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    parts = []
    for table in PRESENTATION_TABLES:
        name = f"{namespace}.{table}"
        storage.name_table(spark, name, ingest.source_of(spark, wh, table), PROCESSED_DDL[table])
        parts.append(spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_processed_tables(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], namespace: str,
    data_source: str = ingest.DATA_SOURCE, now: dt.datetime | None = None, dates: list[str] | None = None,
) -> DataFrame:
    """Load deliveries in date order and keep the eight processed tables readable by name in ``namespace``.

    After each delivery every name shows the rows and declared columns that
    are stored; a name that exists is refreshed. Returns each table's rows
    and those of the last delivery, read by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    tables = DIMENSIONS + FACTS
    dates = dates if dates is not None else all_delivery_dates(feeds)
    for d in dates:
        ingest.ingest_delivery(spark, wh, feeds, d, data_source, now)
        for table in tables:
            storage.name_table(spark, f"{namespace}.{table}", ingest.source_of(spark, wh, table), PROCESSED_DDL[table], refresh=True)
    last = F.lit(dates[-1] if dates else None)
    counts = [
        spark.table(f"{namespace}.{t}").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("file_date") == last).cast("bigint").alias("delivery_rows"),
        ).select(F.lit(t).alias("table_name"), "rows", "delivery_rows")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def stored_driver_history(
    spark: SparkSession, wh: Warehouse, feed: DataFrame, dates: list[str] | None = None
) -> DataFrame:
    """Keep the versioned driver history as a stored table, updated once per delivery.

    Each update reads the stored history, computes its new content and
    writes it to a folder named after the delivery; the table is the latest
    one, so a failed update leaves the previous history whole. Deliveries up
    to the latest one applied are skipped.
    """
    from paddock.plans import audits

    root = f"{wh.processed}/driver_history"
    applied = [d for d in storage.list_partition_values(spark, root, "after")
               if storage.table_exists(spark, f"{root}/after={d}")]
    history = storage.read_table(spark, f"{root}/after={applied[-1]}", audits.HISTORY_DDL) if applied else None
    for d in dates if dates is not None else delivery_dates(feed):
        if applied and d <= applied[-1]:
            continue
        history = audits.update_driver_history(history, feed, d)
        path = f"{root}/after={d}"
        history.write.mode("overwrite").parquet(path)
        history = storage.read_table(spark, path, audits.HISTORY_DDL)
    if history is None:
        return spark.createDataFrame([], audits.HISTORY_DDL)
    return history
