"""Structured Streaming loads of the fact feeds.

Each stream reads a folder (or glob) of Parquet feed files and applies every
micro-batch with ``foreachBatch``. A batch may hold several deliveries, or a
part of one; they are applied in ``file_date`` order, and an older delivery
that arrives late changes nothing newer. Every write is idempotent (a race or a
key is replaced by the same rows when a batch is replayed), so a restart from
the checkpoint after a failure at any point gives the same tables as one
uninterrupted run, and nothing is counted twice.

* ``results_load``      - the results table, maintained as ``ingest_results``
  does (races replaced whole).
* ``keyed_latest``      - a table of the latest row per key (laps, stops,
  results per race and driver); nothing is ever deleted. The live
  leaderboard, pit-stop counts and season points are aggregates over it.

State lives in race-bucketed Parquet tables below a warehouse, so a batch
rewrites only the buckets its races fall in.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.rows import split_quarantine
from paddock.plans import ingest, prepare
from paddock.plans.ingest import BUCKET, shared_bucket
from paddock.sources import storage
from paddock.sources.schemas import feed_schema
from paddock.sources.storage import Warehouse


def feed_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a feed (a folder or a glob), typed by the feed schema."""
    reader = spark.readStream.schema(feed_schema(table, with_file_date=True))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _batch_dates(batch: DataFrame) -> list[str]:
    """Deliveries present in a micro-batch, oldest first (a handful of values)."""
    return sorted(r[0] for r in batch.select("file_date").distinct().collect() if r[0] is not None)


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results_load(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, data_source: str = ingest.DATA_SOURCE,
    now: dt.datetime | None = None, files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream results deliveries into the processed results table, replacing whole races.

    Arrived rows are kept by delivery, so a delivery that comes in several
    files is loaded again, whole, with each of them. A batch notes each
    delivery that it has loaded; when it is repeated after a stop, it goes on
    with the next one.
    """
    landed = f"{wh.state}/landed_results"

    def arrived(path: str) -> DataFrame:
        return spark.read.schema(feed_schema("results", with_file_date=True)).parquet(path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        part = f"{landed}/batch={epoch_id}"
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file_date").parquet(part)
        log = ingest.DeliveryLog(spark, f"{wh.state}/results_batches/{epoch_id}")
        done = log.completed()
        for d in _batch_dates(arrived(part)):
            if d in done:
                continue
            # As in a batch load, a later delivery that has nothing to load of a race leaves it alone.
            newer = prepare.fact_split("results", arrived(landed).where(F.col("file_date") > d), [])[0].select("race_id")
            rows = arrived(landed).where(F.col("file_date") == d).join(newer, "race_id", "left_anti")
            ingest.load_fact(spark, wh, "results", rows, d, data_source, now)
            log.record(d)

    return _run(feed_stream(spark, source, "results", files_per_trigger), apply, checkpoint, available_now)


# Latest row per key ---------------------------------------------------------------------------------

KEYED = {
    "lap_times": (("race_id", "driver_id", "lap"), "race_id BIGINT, driver_id BIGINT, lap INT, position INT, "
                  "milliseconds INT, file_date STRING"),
    "pit_stops": (("race_id", "driver_id", "stop"), "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, "
                  "milliseconds INT, file_date STRING"),
    "results": (("race_id", "driver_id"), "race_id BIGINT, driver_id BIGINT, result_id BIGINT, points INT, "
                "file_date STRING"),
}


def latest_per_key(table: str, batch: DataFrame) -> DataFrame:
    """Rows of a batch reduced to the latest delivery's row per key (NULL keys dropped).

    For results, each delivery first keeps one row per race and driver (the
    lowest result_id) with points parsed, as a results load does.
    """
    keys, ddl = KEYED[table]
    cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
    if table == "results":
        loadable, _ = prepare.fact_split("results", batch)
        rows = prepare.results(loadable)
    else:
        rows, _ = split_quarantine(batch, keys)
    others = [c for c in cols if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "file_date").alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def keyed_latest(
    spark: SparkSession, source: str, table: str, wh: Warehouse, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream a feed into a table holding the latest row per key; nothing is deleted."""
    keys, ddl = KEYED[table]
    path = keyed_path(wh, table)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        out = latest_per_key(table, batch).withColumn(BUCKET, shared_bucket(wh.race_bucket_width))
        ingest.store_replacing_races(spark, path, ddl, out, mode="newest", merge_keys=tuple(keys))

    return _run(feed_stream(spark, source, table, files_per_trigger), apply, checkpoint, available_now)


def keyed_path(wh: Warehouse, table: str) -> str:
    return f"{wh.processed}/latest_{table}"


def read_keyed(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    _, ddl = KEYED[table]
    return storage.read_table(spark, keyed_path(wh, table), f"{ddl}, {BUCKET} INT").drop(BUCKET)


def live_leaderboard(laps: DataFrame) -> DataFrame:
    """Per race and driver: highest lap received, the position on it, and laps received."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("position"),
        F.count_distinct("lap").cast("bigint").alias("laps_received"),
    )


def pit_stop_counts(stops: DataFrame) -> DataFrame:
    """Per race and driver: distinct stops, total and longest stop time."""
    return stops.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").cast("bigint").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def season_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: points (NULL when all are NULL) and results, for races in ``races``."""
    joined = results.join(races.select("race_id", "race_year"), "race_id")
    return joined.groupBy("race_year", "driver_id").agg(
        F.sum("points").cast("bigint").alias("points"), F.count(F.lit(1)).cast("bigint").alias("races")
    )


def await_all(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

