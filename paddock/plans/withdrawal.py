"""Taking a faulty delivery back.

Afterwards all tables are what the other loaded deliveries would have made
them:

* facts and ``race_results`` keep a copy of each delivery, so their races show
  again what the deliveries before it said, without any row being written;
* dimensions change only when it was the newest delivery;
* standings follow the seasons that gain or lose rows, and scores are merged
  anew for its races.

A withdrawal that was interrupted can be repeated. It is noted at the end; a
repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import clock
from paddock.plans import chain, ingest, marts, prepare
from paddock.plans.ingest import BUCKET, DATA_SOURCE, DeliveryLog, shared_bucket
from paddock.sources.feeds import delivery_rows
from paddock.sources.schemas import DIMENSIONS, FACTS, PRESENTATION_TABLES, PROCESSED_DDL
from paddock.sources.storage import Warehouse


def carried_races(results: DataFrame, file_date: str) -> DataFrame:
    """Races that a delivery of results carries."""
    loadable, _ = prepare.fact_split("results", delivery_rows(results, file_date), [])
    return loadable.select("race_id").distinct()


def restore(spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], file_date: str, dates: list[str],
            data_source: str, now: dt.datetime) -> None:
    """Make the stored tables what the deliveries ``dates`` make them, given that ``file_date`` was loaded too."""
    kept = {t: df.where(F.col("file_date").isin(dates)) for t, df in feeds.items()}
    if not dates or file_date > max(dates):
        for table in DIMENSIONS:
            ingest.load_dimension(spark, wh, table, kept[table], max(dates, default=file_date), data_source, now)

    for table in (*FACTS, "race_results"):
        ingest.delivered_table(spark, wh, table).withdraw(file_date)
    for table in ("driver_standings", "constructor_standings"):
        chain.build_standings(spark, wh, file_date, table)

    # Scores keep what the first delivery said and take what the last one says, so later deliveries of a race don't hide this one.
    races = carried_races(feeds["results"], file_date)
    results = kept["results"].join(races, "race_id", "left_semi")
    scores = marts.calculated_race_results(kept | {"results": results}, now).withColumn(BUCKET, shared_bucket(wh.race_bucket_width))
    ingest.replace_races(spark, wh, wh.presentation_path("calculated_race_results"),
                         PROCESSED_DDL["calculated_race_results"], races, scores)


def withdraw(spark: SparkSession, wh: Warehouse, feeds: dict[str, DataFrame], file_date: str,
             data_source: str = DATA_SOURCE, now: dt.datetime | None = None) -> DataFrame:
    """Take ``file_date`` back from a warehouse that ``chain.replay`` filled.

    Returns table_name, rows_before and rows_after of the twelve tables. A
    delivery that was never loaded, or is withdrawn already, changes nothing.
    A later replay doesn't load it again.
    """
    tables = DIMENSIONS + FACTS + PRESENTATION_TABLES
    before = ingest.row_counts(spark, wh, tables).collect()
    log = DeliveryLog(spark, f"{wh.state}/withdrawn_log")
    loaded = DeliveryLog(spark, f"{wh.state}/chain_log").completed() - log.completed()
    if file_date in loaded:
        restore(spark, wh, feeds, file_date, sorted(loaded - {file_date}), data_source, now or clock())
        log.record(file_date)
    counts = spark.createDataFrame([(r.table_name, r.rows) for r in before], "table_name string, rows_before bigint")
    return counts.join(ingest.row_counts(spark, wh, tables).withColumnRenamed("rows", "rows_after"), "table_name")
