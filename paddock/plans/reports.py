"""Dominance reports over calculated_race_results.

total_points is the sum of calculated_points, avg_points its mean and
total_races the row count; since only top-ten finishes are scored,
total_races counts top-ten finishes, not races. Names group exactly as
stored: namesakes combine, one name spelled two ways gives two rows, NULL is
a group of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank, materialize, top_k_with_ties
from paddock.sources import storage

DRIVER = "driver_name"
TEAM = "team_name"


def _measures():
    return [
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).cast("bigint").alias("total_races"),
        F.avg("calculated_points").alias("avg_points"),
    ]


def era(scores: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Rows of seasons ``first`` to ``last``, both included."""
    if first is None and last is None:
        return scores
    return scores.where(F.col("race_year").between(first, last))


def by_name(scores: DataFrame, key: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Total, number and average of the scores of each name; a season range filters rows before grouping."""
    return era(scores, first, last).groupBy(key).agg(*_measures())


# The functions below take what ``by_name`` returns.


def totals(names: DataFrame) -> DataFrame:
    """Totals per name, highest total first."""
    return names.drop("avg_points").orderBy(F.desc_nulls_last("total_points"))


def averages(names: DataFrame) -> DataFrame:
    """Totals and average per name, highest average first."""
    return names.orderBy(F.desc_nulls_last("avg_points"))


def dominant(names: DataFrame, more_than: int) -> DataFrame:
    """Names with strictly more than ``more_than`` top-ten finishes, by average."""
    return averages(names.where(F.col("total_races") > more_than))


def ranked(names: DataFrame, rank_col: str, more_than: int) -> DataFrame:
    """Dominant names ranked by unrounded average; the threshold applies before ranking."""
    kept = names.where(F.col("total_races") > more_than)
    return global_rank(kept, "avg_points", rank_col).orderBy(F.desc_nulls_last("avg_points"))


def top_seasons(seasons: DataFrame, names: DataFrame, key: str, k: int, more_than: int = 50) -> DataFrame:
    """The season measures of the names ranked in the all-time top ``k`` (ties included).

    ``seasons`` has the measures by season and name. The names are chosen by a distributed top-k.
    """
    kept = names.where(F.col("total_races") > more_than)
    chosen = top_k_with_ties(kept, "avg_points", k).select(F.col(key).alias("_chosen"))
    picked = seasons.join(chosen, seasons[key].eqNullSafe(chosen["_chosen"]), "left_semi")
    return picked.orderBy(F.asc("race_year"), F.desc_nulls_last("avg_points"))


class Summary:
    """The measures by season and name, by name, and by name within an era, from one pass over the scores.

    The three groupings are grouping sets of one aggregate; its result is small and stored.
    """

    def __init__(self, scores: DataFrame, key: str, first: int = 2001, last: int = 2020):
        self.key = key
        within = scores.withColumn("_in_era", F.coalesce(F.col("race_year").between(first, last), F.lit(False)))
        sets = [[F.col("race_year"), F.col(key)], [F.col(key)], [F.col("_in_era"), F.col(key)]]
        self.groups = materialize(within.groupingSets(sets, "race_year", "_in_era", key).agg(
            *_measures(), F.grouping("race_year").alias("_all_years"), F.grouping("_in_era").alias("_any_era")))
        measures = [key, "total_points", "total_races", "avg_points"]
        self.seasons = self.groups.where("_all_years = 0").select("race_year", *measures)
        self.names = self.groups.where("_all_years = 1 and _any_era = 1").select(*measures)
        self.era = self.groups.where("_in_era").select(*measures)


def driver_totals(scores: DataFrame) -> DataFrame:
    return totals(by_name(scores, DRIVER))


def driver_averages(scores: DataFrame) -> DataFrame:
    return averages(by_name(scores, DRIVER))


def dominant_drivers(scores: DataFrame, more_than: int = 50) -> DataFrame:
    return dominant(by_name(scores, DRIVER), more_than)


def dominant_drivers_era(scores: DataFrame, first: int = 2001, last: int = 2020, more_than: int = 50) -> DataFrame:
    return dominant(by_name(scores, DRIVER, first, last), more_than)


def ranked_drivers(scores: DataFrame, more_than: int = 50) -> DataFrame:
    return ranked(by_name(scores, DRIVER), "driver_rank", more_than)


def top_driver_seasons(scores: DataFrame, k: int = 10) -> DataFrame:
    summary = Summary(scores, DRIVER)
    return top_seasons(summary.seasons, summary.names, DRIVER, k)


def team_totals(scores: DataFrame) -> DataFrame:
    return totals(by_name(scores, TEAM))


def team_averages(scores: DataFrame) -> DataFrame:
    return averages(by_name(scores, TEAM))


def dominant_teams(scores: DataFrame, more_than: int = 50) -> DataFrame:
    return dominant(by_name(scores, TEAM), more_than)


def dominant_teams_era(scores: DataFrame, first: int = 2001, last: int = 2020, more_than: int = 100) -> DataFrame:
    return dominant(by_name(scores, TEAM, first, last), more_than)


def ranked_teams(scores: DataFrame, more_than: int = 50) -> DataFrame:
    return ranked(by_name(scores, TEAM), "team_rank", more_than)


def top_team_seasons(scores: DataFrame, k: int = 10) -> DataFrame:
    summary = Summary(scores, TEAM)
    return top_seasons(summary.seasons, summary.names, TEAM, k)


def publish(spark: SparkSession, scores: DataFrame, root: str) -> DataFrame:
    """Store the twelve reports below ``root``, each in a folder of its name, and return all their rows.

    ``report`` names a row's report; columns that a report lacks are NULL. The
    scores are read once for the drivers and once for the teams.
    """
    drivers, teams = Summary(scores, DRIVER), Summary(scores, TEAM)
    made = {
        "driver_totals": totals(drivers.names), "driver_averages": averages(drivers.names),
        "dominant_drivers": dominant(drivers.names, 50), "dominant_drivers_era": dominant(drivers.era, 50),
        "ranked_drivers": ranked(drivers.names, "driver_rank", 50),
        "top_driver_seasons": top_seasons(drivers.seasons, drivers.names, DRIVER, 10),
        "team_totals": totals(teams.names), "team_averages": averages(teams.names),
        "dominant_teams": dominant(teams.names, 50), "dominant_teams_era": dominant(teams.era, 100),
        "ranked_teams": ranked(teams.names, "team_rank", 50),
        "top_team_seasons": top_seasons(teams.seasons, teams.names, TEAM, 10),
    }
    parts = []
    for name, report in made.items():
        storage.overwrite_path(report, f"{root}/{name}")
        stored = storage.read_table(spark, f"{root}/{name}", report.schema.toDDL())
        renamed = {DRIVER: "name", TEAM: "name", "driver_rank": "place", "team_rank": "place"}
        columns = {renamed.get(c, c): F.col(c) for c in stored.columns}
        parts.append(stored.select(F.lit(name).alias("report"), *[
            columns.get(c, F.lit(None)).cast(kind).alias(c)
            for c, kind in (("race_year", "int"), ("name", "string"), ("total_points", "bigint"),
                            ("total_races", "bigint"), ("avg_points", "double"), ("place", "int"))]))
    return reduce(DataFrame.unionByName, parts)


def rows_per(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Load audit: rows per value of ``col``, tagged with the table name."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"), col, "rows"
    )


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Rank-one rows of both standings; a tie for first gives several rows."""
    d = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"), "total_points", "wins"
    )
    t = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"), "total_points", "wins"
    )
    return d.unionByName(t)
