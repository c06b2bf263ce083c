"""The delivery chain: ingest, then rebuild the presentation tables incrementally.

For one delivery D, after ``ingest_delivery``:

1. ``build_race_results``   - D's processed results joined to D's dimensions;
   every race D carries is replaced in ``race_results`` (stored by delivery,
   like the facts), even when the joins leave none of its rows.
2. ``build_driver_standings`` / ``build_constructor_standings`` - the
   seasons of D's race_results rows, and of the rows that these replaced, are
   recomputed from all stored race_results rows of those seasons and replace
   their ``race_year`` partitions; other seasons are untouched. The index of
   race_results names the seasons; their rows lie in folders by season.
3. ``build_calculated_race_results`` - D's scored top-ten finishes are merged
   on (driver_id, race_id) into the stored scores (by race bucket): a match
   updates position, points, score and ``updated_date``; a new key is
   inserted with ``created_date``. Nothing is deleted.

``replay`` loads every delivery in date order and records each completed one
in a delivery log, so a restarted run skips what is done and reloads a
half-loaded delivery in full. ``full_reload`` empties both layers first, in
place, so readers of the warehouse see the reloaded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import audit_time, clock
from paddock.operators.merge import merge_columns
from paddock.plans import ingest, marts
from paddock.plans.ingest import BUCKET, DATA_SOURCE, DeliveryLog, shared_bucket
from paddock.sources import storage
from paddock.sources.deliveries import DeliveredTable
from paddock.sources.feeds import all_delivery_dates
from paddock.sources.schemas import DIMENSIONS, FACTS, PRESENTATION_TABLES, PROCESSED_DDL, processed_columns
from paddock.sources.storage import Warehouse


def _processed_delivery(spark: SparkSession, wh: Warehouse, table: str, file_date: str) -> DataFrame:
    return ingest.read_processed(spark, wh, table).where(F.col("file_date") == F.lit(file_date))


def _presentation(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    if table == "race_results":
        return race_results_table(spark, wh).current()
    ddl = PROCESSED_DDL[table] + (f", {BUCKET} INT" if table == "calculated_race_results" else "")
    return storage.read_table(spark, wh.presentation_path(table), ddl)


def race_results_table(spark: SparkSession, wh: Warehouse) -> DeliveredTable:
    return ingest.delivered_table(spark, wh, "race_results")


def build_race_results(spark: SparkSession, wh: Warehouse, file_date: str, now: dt.datetime | None = None) -> None:
    """Replace D's races in the stored race_results."""
    results = _processed_delivery(spark, wh, "results", file_date)
    dims = {t: ingest.read_processed(spark, wh, t) for t in DIMENSIONS}
    rows = marts.widen_results(results, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now or clock())
    carried = ingest.fact_table(spark, wh, "results").races().where(F.col("file_date") == F.lit(file_date))
    race_results_table(spark, wh).store(rows, file_date, carried)


def touched_seasons(spark: SparkSession, wh: Warehouse, file_date: str) -> list[int | None]:
    """Seasons that may have gained or lost race_results rows by D (one value per season; NULL is a season too).

    These are the seasons that any delivery gave to the races D carries, taken
    from the index of races. A delivery that was taken back counts too.
    """
    races = race_results_table(spark, wh).all_races()
    carried = races.where(F.col("file_date") == F.lit(file_date)).select("race_id").distinct()
    seasons = races.where("rows > 0").join(carried, "race_id", "left_semi").select("race_year").distinct()
    return [r[0] for r in seasons.collect()]


def _in_seasons(seasons: list[int | None]):
    """Membership in a season list, where a NULL season matches NULL."""
    known = [s for s in seasons if s is not None]
    cond = F.col("race_year").isin(known) if known else F.lit(False)
    if any(s is None for s in seasons):
        cond = cond | F.col("race_year").isNull()
    return cond


def build_standings(spark: SparkSession, wh: Warehouse, file_date: str, table: str) -> None:
    """Recompute the seasons D touched from all their race_results rows and replace them."""
    seasons = touched_seasons(spark, wh, file_date)
    if not seasons:
        return
    rr = _presentation(spark, wh, "race_results").where(_in_seasons(seasons))
    fn = marts.driver_standings if table == "driver_standings" else marts.constructor_standings
    out = fn(rr).select(*processed_columns(table))
    path = wh.presentation_path(table)
    if storage.table_exists(spark, path):
        emptied = set(seasons) - {r[0] for r in rr.select("race_year").distinct().collect()}
        storage.overwrite_partitions(out, path, ["race_year"])
        storage.clear_partitions(spark, path, "race_year", list(emptied), PROCESSED_DDL[table])
    else:
        storage.overwrite_path(out, path, ["race_year"])


def build_calculated_race_results(
    spark: SparkSession, wh: Warehouse, file_date: str, now: dt.datetime | None = None
) -> None:
    """Merge D's scored top-ten finishes into the stored scores."""
    now = now or clock()
    results = _processed_delivery(spark, wh, "results", file_date)
    dims = {t: ingest.read_processed(spark, wh, t) for t in ("races", "drivers", "constructors")}
    source = marts.score_source(results, dims["races"], dims["drivers"], dims["constructors"]).drop("file_date")
    source = source.withColumn(BUCKET, shared_bucket(wh.race_bucket_width))
    cols = processed_columns("calculated_race_results")
    path = wh.presentation_path("calculated_race_results")
    ts = audit_time(now)
    if not storage.table_exists(spark, path):
        # Create the target once: every key is new.
        first = source.withColumns({"created_date": ts, "updated_date": F.lit(None).cast("timestamp")})
        storage.overwrite_path(first.select(*cols, BUCKET).hint("rebalance", BUCKET), path, [BUCKET])
        return
    ddl = PROCESSED_DDL["calculated_race_results"]
    stored = ingest._read_bucketed(spark, path, ddl, ingest.touched_buckets(source))
    src = source.withColumns({"created_date": F.lit(None).cast("timestamp"), "updated_date": F.lit(None).cast("timestamp")})
    merged = merge_columns(
        stored,
        src.select(*cols, BUCKET),
        ["driver_id", "race_id"],
        ["position", "points", "calculated_points"],
        ts,
    )
    storage.overwrite_partitions(merged, path, [BUCKET])


def refresh_delivery(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], file_date: str,
    data_source: str = DATA_SOURCE, now: dt.datetime | None = None,
) -> None:
    """Ingest one delivery, then rebuild the four presentation tables in order.

    A failing step raises, so the later steps do not run.
    """
    now = now or clock()
    ingest.ingest_delivery(spark, wh, feeds, file_date, data_source, now)
    build_race_results(spark, wh, file_date, now)
    build_standings(spark, wh, file_date, "driver_standings")
    build_standings(spark, wh, file_date, "constructor_standings")
    build_calculated_race_results(spark, wh, file_date, now)


def replay(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], up_to: str | None = None,
    data_source: str = DATA_SOURCE, now: dt.datetime | None = None, with_presentation: bool = False,
    stop_after: int | None = None,
) -> list[str]:
    """Load every delivery up to ``up_to`` in date order, skipping those already logged.

    Returns the deliveries loaded by this call. ``stop_after`` ends the run
    after that many deliveries (used to exercise restarts).
    """
    log = DeliveryLog(spark, f"{wh.state}/{'chain' if with_presentation else 'ingest'}_log")
    done = log.completed()
    loaded = []
    for file_date in all_delivery_dates(feeds, up_to):
        if file_date in done:
            continue
        if stop_after is not None and len(loaded) >= stop_after:
            break
        if with_presentation:
            refresh_delivery(spark, wh, feeds, file_date, data_source, now)
        else:
            ingest.ingest_delivery(spark, wh, feeds, file_date, data_source, now)
        log.record(file_date)
        loaded.append(file_date)
    return loaded


def reset_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Leave every stored table of both layers without rows, and forget which deliveries were loaded."""
    # The logs go first: a reload that stops early is not taken for a loaded warehouse.
    tables = {f"{wh.state}/{name}_log": ingest.LOG_DDL for name in ("chain", "ingest", "withdrawn")}
    tables |= {f"{wh.state}/loads": ingest.LOADS_DDL}
    for table in DIMENSIONS + FACTS + PRESENTATION_TABLES:
        delivered = ingest.delivered_table(spark, wh, table)
        if delivered:
            delivered.clear()
        else:
            tables[wh.processed_path(table) if table in DIMENSIONS else wh.presentation_path(table)] = PROCESSED_DDL[table]
    for path, ddl in tables.items():
        if storage.table_exists(spark, path):
            storage.overwrite_path(spark.createDataFrame([], ddl), path)


def full_reload(
    spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], data_source: str = DATA_SOURCE,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Empty both layers in place, reload every delivery with the presentation builds; row counts of twelve tables."""
    reset_layers(spark, wh)
    replay(spark, wh, feeds, None, data_source, now, with_presentation=True)
    return ingest.row_counts(spark, wh, DIMENSIONS + FACTS + PRESENTATION_TABLES)
