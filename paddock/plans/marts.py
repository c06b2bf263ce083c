"""Presentation tables: race results, season standings and finish scores.

Each table has a pure builder over DataFrames (used by reports and to check
the stored tables) and a stored, incremental build in ``paddock.plans.chain``.

* ``race_results``           - one wide row per result: the results of the
  latest delivery carrying each race, inner-joined to *that delivery's*
  races, circuits, drivers and constructors. A missing dimension row drops
  the result; a dimension id held by two rows doubles it.
* ``driver_standings``       - per season, driver name and nationality:
  points, wins and rank.
* ``constructor_standings``  - the same per season and team.
* ``calculated_race_results`` - every top-ten finish scored ``11 - position``,
  merged delivery by delivery on (driver_id, race_id): first-seen names and
  season, last-seen position and score, created and updated stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import position_score, run_time
from paddock.operators import current
from paddock.operators.rows import keep_lowest
from paddock.plans import prepare
from paddock.sources.schemas import processed_columns

RACE_RESULT_COLUMNS = processed_columns("race_results")
# Results columns each builder reads (keys are always read).
WIDE_RESULT_COLUMNS = ["constructor_id", "grid", "fastest_lap", "finish_time", "points", "position"]
SCORE_RESULT_COLUMNS = ["constructor_id", "position", "points"]


def widen_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Join processed results to the dimensions of the same delivery (``file_date``).

    Every input carries ``file_date``; joining on it makes the join pick the
    dimension rows of the delivery that supplied each result, so one pass
    builds the rows of many deliveries. Dimension sides are projected to the
    columns used before joining; adaptive execution broadcasts them while
    they are small.
    """
    r = races.select(
        "race_id",
        "file_date",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    c = circuits.select("circuit_id", "file_date", F.col("location").alias("circuit_location"))
    d = drivers.select(
        "driver_id",
        "file_date",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    k = constructors.select("constructor_id", "file_date", F.col("name").alias("team"))
    wide = (
        results.join(r, ["race_id", "file_date"])
        .join(c, ["circuit_id", "file_date"])
        .join(d, ["driver_id", "file_date"])
        .join(k, ["constructor_id", "file_date"])
    )
    return wide.select(
        "race_id",
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "grid",
        "fastest_lap",
        F.col("finish_time").alias("race_time"),
        "points",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "position",
        "file_date",
        run_time(now).alias("ingestion_time"),
    )


def race_results(feeds: dict[str, DataFrame], now: dt.datetime | None = None, as_of: str | None = None) -> DataFrame:
    """Final race_results after building it for every delivery up to ``as_of``."""
    return widen_results(
        current.current_fact(feeds["results"], "results", as_of, WIDE_RESULT_COLUMNS),
        current.dimensions_by_delivery(feeds["races"], "races", as_of),
        current.dimensions_by_delivery(feeds["circuits"], "circuits", as_of),
        current.dimensions_by_delivery(feeds["drivers"], "drivers", as_of),
        current.dimensions_by_delivery(feeds["constructors"], "constructors", as_of),
        now,
    )


def standings(race_results_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Season standings over race results grouped by ``race_year`` and ``group_cols``.

    total_points is the sum of points (NULL when all are NULL), wins counts
    first places, rank orders a season by points then wins, NULL totals last,
    ties sharing a rank. The window is partitioned by season over the
    aggregated rows, one per season and competitor.
    """
    keys = ["race_year", *group_cols]
    agg = race_results_df.groupBy(*keys).agg(
        F.sum("points").cast("bigint").alias("total_points"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season, driver name and nationality; team is not a key."""
    return standings(race_results_df, ["driver_name", "driver_nationality"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and team name; both cars of a team count."""
    return standings(race_results_df, ["team"])


def score_source(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    cutoff: int = 10,
) -> DataFrame:
    """Scored top-ten finishes of each delivery, one row per delivery, driver and race.

    Results with position 1..cutoff are joined to the same delivery's
    drivers, constructors and races (circuits are not needed, so a race at an
    unknown circuit still scores). Identical rows count once; if a doubled
    dimension row leaves two different rows for one key, the lowest is kept
    so the merge source has unique keys.
    """
    top = results.where(F.col("position").between(1, cutoff))
    src = (
        top.join(drivers.select("driver_id", "file_date", F.col("name").alias("driver_name")), ["driver_id", "file_date"])
        .join(
            constructors.select("constructor_id", "file_date", F.col("name").alias("team_name")),
            ["constructor_id", "file_date"],
        )
        .join(races.select("race_id", "file_date", "race_year"), ["race_id", "file_date"])
        .select(
            "file_date",
            "race_year",
            "team_name",
            "driver_id",
            "driver_name",
            "race_id",
            "position",
            "points",
            position_score("position", cutoff).alias("calculated_points"),
        )
    )
    return keep_lowest(src, ["file_date", "driver_id", "race_id"], [])


def fold_scores(scored: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Replay the per-delivery score merges in one aggregate per (driver_id, race_id).

    Season and names come from the first delivery that scored the key,
    position and scores from the last; created_date is the first delivery's
    run time and updated_date the last one's when more than one delivery
    matched it.
    """
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    agg = scored.groupBy("driver_id", "race_id").agg(
        F.min_by(first, "file_date").alias("_first"),
        F.max_by(last, "file_date").alias("_last"),
        F.min("file_date").alias("_created"),
        F.max("file_date").alias("_updated"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        F.col("_first.race_year").alias("race_year"),
        F.col("_first.team_name").alias("team_name"),
        "driver_id",
        F.col("_first.driver_name").alias("driver_name"),
        "race_id",
        F.col("_last.position").alias("position"),
        F.col("_last.points").alias("points"),
        F.col("_last.calculated_points").alias("calculated_points"),
        run_time(now, "_created").alias("created_date"),
        F.when(F.col("_n") > 1, run_time(now, "_updated")).cast("timestamp").alias("updated_date"),
    )


def calculated_race_results(
    feeds: dict[str, DataFrame], now: dt.datetime | None = None, as_of: str | None = None
) -> DataFrame:
    """Final calculated_race_results after merging every delivery up to ``as_of``."""
    loadable, _ = prepare.fact_split("results", current.up_to(feeds["results"], as_of), SCORE_RESULT_COLUMNS)
    per_delivery = prepare.results(loadable)
    scored = score_source(
        per_delivery,
        current.dimensions_by_delivery(feeds["races"], "races", as_of),
        current.dimensions_by_delivery(feeds["drivers"], "drivers", as_of),
        current.dimensions_by_delivery(feeds["constructors"], "constructors", as_of),
    )
    return fold_scores(scored, now)
