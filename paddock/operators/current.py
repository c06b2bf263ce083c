"""The current state of the processed tables, computed declaratively.

Loading deliveries one by one with race replacement leaves, for every race,
exactly the rows of the latest delivery that carried it. The same state is
one aggregate and one join over the whole feed:

1. drop quarantined rows (a NULL load key);
2. the last ``file_date`` of every race that came more than once - a partial
   aggregate, one row per such race;
3. drop those races' rows of other deliveries (a join with these few races);
4. the per-delivery cleaning of ``paddock.plans.prepare``.

Analyses read this instead of replaying stored loads; the tests check it
equals the stored tables the incremental loads write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.rows import keep_lowest
from paddock.plans import prepare
from paddock.sources.feeds import latest_delivery


def up_to(feed: DataFrame, as_of: str | None) -> DataFrame:
    if as_of is None:
        return feed
    return feed.where(F.col("file_date") <= F.lit(as_of))


def delivery_key(col: str = "file_date"):
    """A ``yyyy-MM-dd`` delivery date as a date, which is quick to read for every row.

    Dates keep the per-race maximum a hash aggregate (a string maximum
    would need a sort-based one).
    """
    return F.col(col).try_cast("date")


def latest_delivery_rows(loadable: DataFrame, group_col: str = "race_id") -> DataFrame:
    """Rows of the latest delivery carrying each group (race).

    Only races that were sent again have rows to drop. These races alone are
    broadcast, one small row each, so the rows themselves are never shuffled
    for it, however many races there are.
    """
    keyed = loadable.withColumn("_delivery", delivery_key()).where(F.col("_delivery").isNotNull())
    resent = keyed.groupBy(group_col).agg(F.min("_delivery").alias("_first"), F.max("_delivery").alias("_last")).where("_first < _last")
    joined = keyed.join(F.broadcast(resent.drop("_first")), group_col, "left")
    return joined.where("_last is null or _delivery = _last").select(*loadable.columns)


def current_fact(
    feed: DataFrame, table: str, as_of: str | None = None, columns=None, cluster_by: list[str] | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Processed fact table after every delivery up to ``as_of`` (default: all) was loaded.

    Columns are the processed ones without ``data_source`` and
    ``ingestion_time``; ``file_date`` is the delivery that supplied the row.
    ``columns`` limits the feed columns read to those a job uses (keys are
    always kept). ``cluster_by`` hash-partitions the rows once by those
    columns (the race, or some of a row's keys), so the cleaning and a job's
    later windows and aggregates over the same columns run without further
    shuffles. Clustered rows have no ``file_date``: a race's rows share it.
    ``repeats`` leaves the rows as they were sent, for jobs that don't mind repeats.
    """
    loadable, _ = prepare.fact_split(table, up_to(feed, as_of), columns)
    latest = latest_delivery_rows(loadable)
    if repeats:
        return latest
    if cluster_by:
        # A constant is neither shuffled nor compared.
        latest = latest.repartition(*cluster_by).withColumn("file_date", F.lit(""))
        return prepare.FACT_PREPARE[table](latest).drop("file_date")
    return prepare.FACT_PREPARE[table](latest)


def current_results_as_sent(feed: DataFrame, columns=None) -> DataFrame:
    """Current results with the feed's own columns: status ids, and points as text."""
    loadable, _ = prepare.fact_split("results", feed, columns)
    return keep_lowest(latest_delivery_rows(loadable), ["file_date", "race_id", "driver_id"], ["result_id"])


def dimension_at(feed: DataFrame, table: str, file_date: str | None = None) -> DataFrame:
    """Processed dimension rows of one delivery, by default the latest (repeats removed), ``file_date`` kept."""
    rows = feed.where(F.col("file_date") == F.lit(file_date or latest_delivery(feed)))
    return prepare.DIMENSION_PREPARE[table](rows)


def dimensions_by_delivery(feed: DataFrame, table: str, as_of: str | None = None) -> DataFrame:
    """Processed dimension rows of every delivery, keyed by ``file_date``."""
    return prepare.DIMENSION_PREPARE[table](up_to(feed, as_of))


def current_races(races_feed: DataFrame, file_date: str | None = None) -> DataFrame:
    """Races of one delivery, repeats once: race_id, race_year, round, circuit_id, name, race_timestamp."""
    return dimension_at(races_feed, "races", file_date).drop("file_date")


def race_dates(races_feed: DataFrame, file_date: str | None = None) -> DataFrame:
    """race_id and race_date text of one delivery's races (repeats once)."""
    rows = races_feed.where(F.col("file_date") == F.lit(file_date or latest_delivery(races_feed)))
    return rows.select("race_id", "race_date").where(F.col("race_id").isNotNull()).distinct()
