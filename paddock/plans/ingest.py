"""Stored loads of feed deliveries into the processed layer.

* Dimensions (circuits, races, constructors, drivers): each delivery carries
  them in full and overwrites the table; races are stored by ``race_year``.
* Facts (results, pit_stops, lap_times, qualifying): each delivery replaces,
  for every race it carries, all stored rows of that race. A load cleans its
  delivery once and stores it as the delivery's own copy; an index of races
  says which copy counts (``paddock.sources.deliveries``). No stored file is
  rewritten, and readers see a delivery's races only when all its rows are there.
* Alternatively facts are stored by ``race_bucket = floor(race_id / width)``:
  a load then rewrites the buckets that its races fall in. Upserts by key use
  this, as they mix rows of several deliveries in one race.
* Rows with a NULL load key (header lines read as data) are written to the
  quarantine area, partitioned by delivery, instead of being loaded. Fields of
  text files that don't fit their type load as NULL; their lines are kept there too.

Loads assume one writer per table; reruns are safe because a load's result
depends only on the stored table and the delivery.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import add_lineage, clock
from paddock.operators.merge import check_merge_source, keep_newest, replace_groups, upsert
from paddock.plans import prepare
from paddock.sources import storage
from paddock.sources.deliveries import DeliveredTable
from paddock.sources.feeds import BAD_LINE, csv_dates, csv_delivery_path, delivery_rows, read_csv_delivery
from paddock.sources.schemas import DIMENSIONS, FACTS, PROCESSED_DDL, processed_columns
from paddock.sources.storage import Warehouse

DATA_SOURCE = "motorsport feed"
BUCKET = "race_bucket"


# A table whose rows are merged one by one has at most this many buckets, however many races there are.
SHARED_BUCKETS = 128


def race_bucket(width: int):
    return F.floor(F.col("race_id") / F.lit(width)).cast("int")


def shared_bucket(width: int):
    """A race's bucket where buckets take turns, so that their number doesn't grow with the races."""
    return F.pmod(race_bucket(width), F.lit(SHARED_BUCKETS))


def fact_table(spark: SparkSession, wh: Warehouse, table: str) -> DeliveredTable:
    """A fact table stored by delivery."""
    return DeliveredTable(spark, f"{wh.processed}/deliveries/{table}", PROCESSED_DDL[table])


def read_processed(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A processed table with its declared columns, whichever way it is stored."""
    path, ddl = wh.processed_path(table), PROCESSED_DDL[table]
    if table in FACTS:
        delivered = fact_table(spark, wh, table)
        if delivered.exists() or not storage.table_exists(spark, path):
            return delivered.current()
        ddl += f", {BUCKET} INT"
    return storage.read_table(spark, path, ddl).select(*processed_columns(table))


def _read_bucketed(spark: SparkSession, path: str, ddl: str, buckets: DataFrame) -> DataFrame:
    """Stored rows of the touched buckets (a one-column DataFrame); dynamic partition pruning skips the other folders."""
    return storage.read_table(spark, path, f"{ddl}, {BUCKET} INT").join(F.broadcast(buckets), BUCKET, "left_semi")


def touched_buckets(df: DataFrame) -> DataFrame:
    """Buckets that rows fall in, at most one for each stored folder."""
    return df.select(BUCKET).distinct()


def write_bad_lines(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Keep the rows of a text delivery that have fields of another type than declared, each with its whole line."""
    if BAD_LINE in rows.columns:
        bad = rows.where(F.col(BAD_LINE).isNotNull())
        storage.overwrite_partitions(bad, f"{wh.quarantine}/lines/{table}", ["file_date"])


class Loaded(NamedTuple):
    """How many rows a load stored and how many it quarantined, counted while they were written."""

    rows: int
    quarantined: int


def load_dimension(
    spark: SparkSession, wh: Warehouse, table: str, feed: DataFrame, file_date: str,
    data_source: str = DATA_SOURCE, now: dt.datetime | None = None,
) -> Loaded:
    """Overwrite a processed dimension with one delivery (repeats removed first)."""
    now = now or clock()
    write_bad_lines(wh, table, delivery_rows(feed, file_date))
    rows = prepare.DIMENSION_PREPARE[table](delivery_rows(feed, file_date)).drop("file_date")
    out = add_lineage(rows, data_source, file_date, now).select(*processed_columns(table))
    partition = ["race_year"] if table == "races" else None
    return Loaded(storage.overwrite_path(out, wh.processed_path(table), partition), 0)


def prepare_fact_delivery(
    table: str, feed: DataFrame, file_date: str, data_source: str, now: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Loadable processed rows (with lineage) and quarantined raw rows of a delivery."""
    rows = delivery_rows(feed, file_date)
    loadable, quarantined = prepare.fact_split(table, rows)
    clean = prepare.laps_of_delivery if table == "lap_times" else prepare.FACT_PREPARE[table]
    prepared = clean(loadable).drop("file_date")
    return add_lineage(prepared, data_source, file_date, now).select(*processed_columns(table)), quarantined


def write_quarantine(wh: Warehouse, table: str, quarantined: DataFrame) -> int:
    """Keep a delivery's rejected rows, replacing what an earlier run of it left; returns how many they are."""
    return storage.overwrite_partitions(quarantined, f"{wh.quarantine}/{table}", ["file_date"])


def store_replacing_races(
    spark: SparkSession, path: str, ddl: str, out: DataFrame, mode: str = "replace",
    merge_keys: tuple[str, ...] = ("race_id",),
) -> None:
    """Write a prepared delivery into a race-bucketed table.

    ``mode="replace"`` replaces whole races; ``mode="upsert"`` merges on
    ``merge_keys`` and deletes nothing; ``mode="newest"`` does so too, but
    leaves rows of newer deliveries. The first delivery creates the table.
    """
    if not storage.table_exists(spark, path):
        storage.overwrite_path(out.hint("rebalance", BUCKET), path, [BUCKET])
        return
    stored = _read_bucketed(spark, path, ddl, touched_buckets(out))
    if mode == "replace":
        new = replace_groups(stored, out, ["race_id"])
    elif mode == "upsert":
        new = upsert(stored, out, list(merge_keys))
    elif mode == "newest":
        new = keep_newest(stored, out, list(merge_keys))
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    storage.overwrite_partitions(new, path, [BUCKET])


def replace_races(spark: SparkSession, wh: Warehouse, path: str, ddl: str, races: DataFrame, rows: DataFrame) -> None:
    """Give each race of ``races`` (race_id) the given rows, which may be none, in a table of shared buckets."""
    races = races.select("race_id").distinct().withColumn(BUCKET, shared_bucket(wh.race_bucket_width))
    stored = _read_bucketed(spark, path, ddl, touched_buckets(races))
    kept = stored.join(races.select("race_id"), "race_id", "left_anti")
    new = kept.unionByName(rows.select(*kept.columns))
    # At most one value for each stored folder; a bucket without rows left is not overwritten.
    emptied = stored.select(BUCKET).distinct().join(new.select(BUCKET).distinct(), BUCKET, "left_anti").collect()
    storage.overwrite_partitions(new, path, [BUCKET])
    storage.clear_partitions(spark, path, BUCKET, [r[0] for r in emptied], ddl)


def load_fact(
    spark: SparkSession, wh: Warehouse, table: str, feed: DataFrame, file_date: str,
    data_source: str = DATA_SOURCE, now: dt.datetime | None = None, mode: str = "replace",
) -> Loaded | None:
    """Load one delivery of a fact feed: quarantine, clean, replace its races.

    ``mode="buckets"`` does the same in a table stored by race bucket.
    ``mode="upsert"`` (results only) merges on (result_id, race_id) there,
    refusing a delivery that holds two rows for one key. Both return None, as
    their writes mix the rows of several deliveries.
    """
    out, quarantined = prepare_fact_delivery(table, feed, file_date, data_source, now or clock())
    if mode == "upsert":
        check_merge_source(out, ("result_id", "race_id"))
    rejected = write_quarantine(wh, table, quarantined)
    write_bad_lines(wh, table, delivery_rows(feed, file_date))
    if mode == "replace":
        return Loaded(fact_table(spark, wh, table).store(out, file_date), rejected)
    out = out.withColumn(BUCKET, race_bucket(wh.race_bucket_width))
    merge = ("replace", ("race_id",)) if mode == "buckets" else (mode, ("result_id", "race_id"))
    store_replacing_races(spark, wh.processed_path(table), PROCESSED_DDL[table], out, *merge)
    return None


def ingest_delivery(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], file_date: str,
    data_source: str = DATA_SOURCE, now: dt.datetime | None = None, parallel: int = 8,
) -> None:
    """Load one delivery into the processed tables of the given feeds.

    The loads touch separate tables, so they are submitted as
    concurrent Spark jobs from ``parallel`` driver threads (the scheduler
    shares the executors between them). Any failure is raised after all
    submitted loads have finished. What each load stored and quarantined is
    noted (see ``load_report``).
    """
    now = now or clock()
    tasks = [(load_dimension, t) for t in DIMENSIONS if t in feeds] + [(load_fact, t) for t in FACTS if t in feeds]

    def run(task) -> tuple[str, int, int]:
        fn, table = task
        return table, *fn(spark, wh, table, feeds[table], file_date, data_source, now)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(run, task) for task in tasks]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    done = spark.createDataFrame([(file_date, *f.result(), clock()) for f in futures], LOADS_DDL)
    done.coalesce(1).write.mode("append").parquet(f"{wh.state}/loads")


LOADS_DDL = "file_date STRING, table_name STRING, rows BIGINT, quarantined BIGINT, loaded_at TIMESTAMP"


def load_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows stored and quarantined by the last load of each delivery and table, as counted by the loads themselves."""
    loads = storage.read_table(spark, f"{wh.state}/loads", LOADS_DDL)
    last = loads.groupBy("file_date", "table_name").agg(F.max_by(F.struct("rows", "quarantined"), "loaded_at").alias("last"))
    return last.select("file_date", "table_name", "last.rows", "last.quarantined")


def load_csv_folders(
    spark: SparkSession, wh: Warehouse, root: str, data_source: str = DATA_SOURCE, now: dt.datetime | None = None,
) -> str | None:
    """Load every dated folder of CSV files below ``root`` that isn't loaded yet, oldest first; returns the last date.

    Each load reads its own folder only. A feed that a folder lacks keeps what
    earlier folders brought.
    """
    log = DeliveryLog(spark, f"{wh.state}/ingest_log")
    done, dates = log.completed(), csv_dates(spark, root)
    for file_date in dates:
        if file_date not in done:
            there = [t for t in DIMENSIONS + FACTS if storage.path_exists(spark, csv_delivery_path(root, file_date, t))]
            feeds = {t: read_csv_delivery(spark, root, file_date, t) for t in there}
            ingest_delivery(spark, wh, feeds, file_date, data_source, now)
            log.record(file_date)
    return max(dates, default=None)


def delivered_table(spark: SparkSession, wh: Warehouse, table: str) -> DeliveredTable | None:
    """A table's storage by delivery, if it has one."""
    if table == "race_results":
        return DeliveredTable(spark, wh.presentation_path(table), PROCESSED_DDL[table], "race_year")
    return fact_table(spark, wh, table) if table in FACTS else None


def source_of(spark: SparkSession, wh: Warehouse, table: str) -> str:
    """What SQL selects a stored table's current rows from."""
    delivered = delivered_table(spark, wh, table)
    path = wh.processed_path(table) if table in DIMENSIONS else wh.presentation_path(table)
    return delivered.query() if delivered else f"parquet.`{path}`"


def row_counts(spark: SparkSession, wh: Warehouse, tables, file_date: str | None = None) -> DataFrame:
    """table_name, rows and (when a delivery is given) delivery_rows of stored tables.

    Tables stored by delivery are counted from their index of races, without
    reading their rows; the others are small.
    """
    parts = []
    for table in tables:
        delivered = delivered_table(spark, wh, table)
        if delivered:
            counts = delivered.counts(file_date)
        else:
            df = read_processed(spark, wh, table) if table in DIMENSIONS else storage.read_table(
                spark, wh.presentation_path(table), PROCESSED_DDL[table])
            of_delivery = F.col("file_date") == F.lit(file_date) if "file_date" in df.columns else F.lit(False)
            counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(of_delivery).alias("delivery_rows"))
        parts.append(counts.select(F.lit(table).alias("table_name"), "rows", *(["delivery_rows"] if file_date is not None else [])))
    return reduce(DataFrame.unionByName, parts)


# Delivery log: a small table of completed deliveries, appended when a load finishes.

LOG_DDL = "file_date STRING, completed_at TIMESTAMP"


@dataclass
class DeliveryLog:
    spark: SparkSession
    path: str

    def completed(self) -> set[str]:
        if not storage.table_exists(self.spark, self.path):
            return set()
        rows = storage.read_table(self.spark, self.path, LOG_DDL).select("file_date").distinct().collect()
        return {r[0] for r in rows}

    def record(self, file_date: str, now: dt.datetime | None = None) -> None:
        ts = now or dt.datetime.now(dt.timezone.utc)
        df = self.spark.createDataFrame([(file_date, ts)], LOG_DDL)
        df.coalesce(1).write.mode("append").format("parquet").save(self.path)
