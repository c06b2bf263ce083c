"""Trends and causes over the current tables: driver form, title fights, retirements, tyre wear, stale scores.

Inputs are current tables (``paddock.operators.current``) and, for form and
stale scores, the scored finishes. Windows are partitioned by driver, or by
race and driver; all other steps are aggregates that combine before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.racing import RD, counted_laps, cumulative_points


def driver_form(scores: DataFrame, race_dates: DataFrame, finishes: int = 5) -> DataFrame:
    """Each driver's mean score over a scored finish and those before it, ``finishes`` at most.

    Finishes are ordered by race date (NULL first), then race id, across
    seasons. The first ones average what there is. Finishes of races absent
    from ``race_dates`` are left out.
    """
    order = Window.partitionBy("driver_id").orderBy(F.asc_nulls_first("race_date"), "race_id")
    scored = scores.select("driver_id", "driver_name", "race_id", F.col("calculated_points").alias("score"))
    return scored.join(race_dates, "race_id").select(
        "driver_id", "driver_name", "race_id", "race_date", "score",
        F.avg("score").over(order.rowsBetween(1 - finishes, 0)).alias("form"),
    )


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's share of the season's points after every round.

    A team appears from the first round it has a result in. Races without a
    season or round are left out; the share is NULL while nobody has points.
    """
    known = races.where(F.col("race_year").isNotNull() & F.col("round").isNotNull())
    points = cumulative_points(results, known, "constructor_id")
    everyone = F.sum("cumulative_points").over(Window.partitionBy("race_year", "round"))
    return points.withColumn(
        "points_share", F.when(everyone != 0, F.col("cumulative_points") / everyone)
    )


def qualifying_to_race_delta(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Mean places gained from qualifying to the finish per season and driver.

    Only classified finishes with a qualifying position count. Of several
    qualifying rows of a driver and race, the lowest ``qualify_id`` is taken.
    """
    slots = qualifying.where(F.col("position").isNotNull()).groupBy(*RD).agg(
        F.min_by("position", "qualify_id").alias("_slot"))
    counted = results.where(F.col("position").isNotNull()).join(slots, RD).join(
        races.select("race_id", "race_year"), "race_id")
    return counted.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("races"), F.avg(F.col("_slot") - F.col("position")).alias("avg_delta"))


def retirement_causes(results: DataFrame, races: DataFrame, statuses: DataFrame) -> DataFrame:
    """Retirements per season, team and status, with the status text and its share of the team's retirements.

    ``results`` carries ``status_id``. A status id that ``statuses`` lacks has a NULL cause.
    """
    retired = results.where(F.col("position_text") == "R").join(races.select("race_id", "race_year"), "race_id")
    counts = retired.groupBy("race_year", "constructor_id", "status_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("retirements"))
    team = F.sum("retirements").over(Window.partitionBy("race_year", "constructor_id"))
    causes = statuses.select("status_id", F.col("status").alias("cause")).distinct()
    return counts.withColumn("share", F.col("retirements") / team).join(causes, "status_id", "left").select(
        "race_year", "constructor_id", F.col("status_id").cast("int").alias("status_id"), "cause", "retirements", "share")


def stint_pace_trend(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """How lap times drift within each stint: the least-squares slope over its laps.

    The opening lap, untimed laps and laps with a pit stop don't count.
    Stints are numbered as in ``racing.stint_lengths``; those with fewer
    than two counted laps have no row. Repeated laps count once.
    """
    return counted_laps(laps, stops).groupBy(*RD, "stint").agg(
        F.count(F.lit(1)).cast("bigint").alias("counted_laps"), F.avg("milliseconds").alias("avg_ms"),
        F.regr_slope("milliseconds", "lap").alias("ms_per_lap"),
    ).where(F.col("counted_laps") >= 2)


def stale_scores(scores: DataFrame, results: DataFrame, cutoff: int = 10) -> DataFrame:
    """Stored scores that the current results no longer support.

    ``reason`` is ``missing`` (no current result), ``unscored`` (its position
    no longer scores) or ``changed`` (another scoring position).
    """
    now = results.select(*RD, F.col("position").alias("current_position"), F.lit(True).alias("_found"))
    scoring = F.coalesce(F.col("current_position").between(1, cutoff), F.lit(False))
    reason = (
        F.when(F.col("_found").isNull(), "missing").when(~scoring, "unscored")
        .when(F.col("current_position") != F.col("position"), "changed")
    )
    return scores.join(now, RD, "left").select(
        "driver_id", "race_id", F.col("position").alias("stored_position"),
        F.col("calculated_points").alias("stored_score"), "current_position", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
