"""Race analyses over the current processed tables.

Inputs are current tables (``paddock.operators.current``): facts after every
delivery, and the races of the latest delivery. Each function is a pure
``DataFrame -> DataFrame`` transform built from aggregates, joins and
windows. Windows are partitioned by race and driver (a few dozen rows each)
or by race and lap; a race-level minimum or median is an aggregate joined
back, which adaptive execution broadcasts while the per-race table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import is_lap_time, lap_time_ms

RD = ["race_id", "driver_id"]


def _with_races(df: DataFrame, races: DataFrame, cols=("race_year",)) -> DataFrame:
    """Attach race attributes; rows of races absent from ``races`` are dropped."""
    return df.join(races.select("race_id", *cols), "race_id")


# Laps -------------------------------------------------------------------------------------------


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Per race, every driver who set the race's least lap time, with their earliest such lap."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    holders = timed.join(best, ["race_id", "milliseconds"], "left_semi")
    return holders.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("lap"), F.min("milliseconds").alias("milliseconds")
    )


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit, every lap holding the all-time least lap time; ``laps`` may hold repeats.

    Each race's best time is found before the shuffle, and only laps that hold
    a record are cleaned of repeats, so the laps themselves stay where they are.
    """
    timed = laps.where(F.col("milliseconds").isNotNull()).select(*RD, "lap", "milliseconds")
    fastest = _with_races(
        timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds")), races, ("circuit_id", "race_year"))
    best = fastest.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    # A few races for each circuit.
    records = F.broadcast(fastest.join(best, ["circuit_id", "milliseconds"]))
    held = timed.join(records.select("race_id", "milliseconds"), ["race_id", "milliseconds"], "left_semi").distinct()
    return held.join(records, ["race_id", "milliseconds"]).select(
        "circuit_id", "milliseconds", "race_id", "driver_id", "lap", "race_year"
    )


def laps_led_per_season(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Laps led (position 1) and distinct races led per season and driver."""
    led = _with_races(laps.where(F.col("position") == 1), races)
    per_race = led.groupBy("race_year", "driver_id", "race_id").agg(F.count(F.lit(1)).alias("n"))
    return per_race.groupBy("race_year", "driver_id").agg(
        F.sum("n").cast("bigint").alias("laps_led"), F.count(F.lit(1)).cast("bigint").alias("races_led")
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Cumulative race time after each lap and the gap to the least cumulative time of that lap.

    The cumulative time is NULL when any lap 1..n is missing or untimed: a
    running count of timed laps 1..n must equal n.
    """
    w = Window.partitionBy(*RD).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    counted = (F.col("lap") >= 1) & F.col("milliseconds").isNotNull()
    run = laps.select(
        *RD,
        "lap",
        F.sum(F.when(counted, F.col("milliseconds").cast("bigint"))).over(w).alias("_sum"),
        F.sum(F.when(counted, F.lit(1)).otherwise(F.lit(0))).over(w).alias("_timed"),
    )
    cum = run.select(
        *RD, "lap", F.when(F.col("_timed") == F.col("lap"), F.col("_sum")).cast("bigint").alias("cumulative_ms")
    )
    leader = Window.partitionBy("race_id", "lap")
    return cum.withColumn("gap_ms", (F.col("cumulative_ms") - F.min("cumulative_ms").over(leader)).cast("bigint"))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost lap by lap, comparing each lap with lap number - 1."""
    w = Window.partitionBy(*RD).orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    delta = F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull(),
                   prev_pos - F.col("position"))
    steps = laps.select(*RD, "lap", "position", delta.alias("_d"))
    return steps.groupBy(*RD).agg(
        F.count(F.lit(1)).cast("bigint").alias("laps"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def counted_laps(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Timed laps without lap 1, pit laps and repeats: race_id, driver_id, lap, milliseconds and ``stint`` (from 1).

    Laps and stops are laid side by side and put in order once per race and
    driver. That one shuffle and sort also shows repeats, so the laps need no
    cleaning before, and what is computed per race and driver afterwards needs
    no other shuffle.
    """
    pits = stops.where(F.col("lap").isNotNull()).select(*RD, "lap", F.lit(None).cast("int").alias("milliseconds"),
                                                        F.col("lap").alias("_pit")).distinct()
    both = laps.select(*RD, "lap", "milliseconds", F.lit(None).cast("int").alias("_pit")).unionByName(pits)
    # A stop comes before the laps of its number.
    order = Window.partitionBy(*RD).orderBy("lap", F.col("_pit").asc_nulls_last(), "milliseconds")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = both.withColumns({
        "stint": (F.count("_pit").over(so_far) + 1).cast("int"),
        "_last_pit": F.max("_pit").over(so_far),
        "_lap_before": F.lag("lap").over(order),
        "_ms_before": F.lag("milliseconds").over(order),
    })
    pit_lap = F.col("_last_pit").eqNullSafe(F.col("lap"))
    repeat = F.col("_lap_before").eqNullSafe(F.col("lap")) & F.col("_ms_before").eqNullSafe(F.col("milliseconds"))
    return numbered.where((F.col("lap") > 1) & F.col("milliseconds").isNotNull() & ~pit_lap & ~repeat).select(
        *RD, "lap", "milliseconds", "stint")


def lap_time_consistency(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of lap times, without lap 1 and pit laps; repeated laps count once."""
    return counted_laps(laps, stops).groupBy(*RD).agg(
        F.count(F.lit(1)).cast("bigint").alias("counted_laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def neutralised_laps(laps: DataFrame, factor: float = 1.2) -> DataFrame:
    """Laps whose median time exceeds ``factor`` times the race's median lap (lap 1 left out)."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    per_lap = timed.groupBy("race_id", "lap").agg(F.median("milliseconds").alias("lap_median"))
    per_race = timed.where(F.col("lap") != 1).groupBy("race_id").agg(F.median("milliseconds").alias("race_median"))
    return (
        per_lap.join(per_race, "race_id")
        .where(F.col("lap_median") > F.lit(factor) * F.col("race_median"))
        .select("race_id", "lap", "lap_median", "race_median")
    )


# Pit stops --------------------------------------------------------------------------------------


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Stops, total, mean and longest stop time per race and driver (NULL times counted as stops)."""
    return stops.groupBy(*RD).agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.avg("milliseconds").alias("avg_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def stint_lengths(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: first lap, last lap and length of each.

    Boundaries are the distinct stop laps below the driver's highest lap; the
    final stint always ends on the highest lap.
    """
    last = laps.groupBy(*RD).agg(F.max("lap").alias("_last"))
    bounds = (
        stops.where(F.col("lap").isNotNull())
        .select(*RD, "lap")
        .distinct()
        .join(last, RD)
        .where(F.col("lap") < F.col("_last"))
    )
    w = Window.partitionBy(*RD).orderBy("lap")
    closed = bounds.select(
        *RD,
        F.row_number().over(w).alias("stint"),
        F.coalesce(F.lag("lap").over(w) + 1, F.lit(1)).alias("first_lap"),
        F.col("lap").alias("last_lap"),
    )
    tail = bounds.groupBy(*RD).agg(F.count(F.lit(1)).alias("_n"), F.max("lap").alias("_b"))
    final = last.join(tail, RD, "left").select(
        *RD,
        (F.coalesce(F.col("_n"), F.lit(0)) + 1).alias("stint"),
        F.coalesce(F.col("_b") + 1, F.lit(1)).alias("first_lap"),
        F.col("_last").alias("last_lap"),
    )
    out = closed.unionByName(final)
    return out.select(
        *RD,
        F.col("stint").cast("int"),
        F.col("first_lap").cast("int"),
        F.col("last_lap").cast("int"),
        (F.col("last_lap") - F.col("first_lap") + 1).cast("int").alias("laps"),
    )


def pit_stop_outliers(stops: DataFrame, races: DataFrame, k: float = 5.0) -> DataFrame:
    """Stops slower than median + k x MAD of their circuit and season (MAD > 0)."""
    timed = _with_races(stops.where(F.col("milliseconds").isNotNull()), races, ("circuit_id", "race_year"))
    g = ["circuit_id", "race_year"]
    med = timed.groupBy(*g).agg(F.median("milliseconds").alias("median_ms"))
    dev = timed.join(med, g).withColumn("_dev", F.abs(F.col("milliseconds") - F.col("median_ms")))
    mad = dev.groupBy(*g).agg(F.median("_dev").alias("mad_ms"))
    return (
        dev.join(mad, g)
        .where((F.col("mad_ms") > 0) & (F.col("milliseconds") > F.col("median_ms") + F.lit(k) * F.col("mad_ms")))
        .select("race_id", "driver_id", "stop", "milliseconds", "circuit_id", "race_year", "median_ms", "mad_ms")
    )


def undercut_gains(laps: DataFrame, stops: DataFrame, within: int = 5) -> DataFrame:
    """What drivers gained by stopping before the car just ahead, which stops at most ``within`` laps later.

    A row for each stop and rival one place ahead on the lap before it, unless
    the rival stops on the same lap. ``gained_ms`` compares the times from the
    stop to the lap after the rival's; it is NULL where one of these laps
    has no time. ``passed`` says who is ahead on the last of them.

    One window gives each lap the few that follow it, so the laps are shuffled
    once and only those before a stop are matched with a rival's.
    """
    lap = F.struct("lap", "position", "milliseconds")
    rows = laps.select(*RD, "lap", "position", F.lit(True).alias("_run"), lap.alias("_lap")).unionByName(
        stops.where(F.col("lap").isNotNull()).select(*RD, "lap", F.col("lap").alias("_stop")), allowMissingColumns=True)
    following = Window.partitionBy(*RD).orderBy("lap")
    seen = rows.select(
        *RD, "lap", "position", "_run",
        F.min("_stop").over(following.rangeBetween(1, within + 1)).alias("_next"),
        F.collect_list("_lap").over(following.rangeBetween(1, within + 2)).alias("_laps"),
    ).where(F.col("_run") & F.col("position").isNotNull() & F.col("_next").isNotNull())
    own = seen.where(F.col("_next") == F.col("lap") + 1)
    ahead = seen.where(F.col("_next") > F.col("lap") + 1).select(
        "race_id", "lap", (F.col("position") + 1).alias("position"), F.col("driver_id").alias("rival_id"),
        F.col("_next").alias("rival_lap"), F.col("_laps").alias("_rival_laps"))

    def total(column: str):
        timed = F.filter(column, lambda x: (x["lap"] <= F.col("rival_lap") + 1) & x["milliseconds"].isNotNull())
        return F.when(F.size(timed) == F.col("rival_lap") + 1 - F.col("lap"),
                      F.aggregate(timed, F.lit(0).cast("bigint"), lambda s, x: s + x["milliseconds"]))

    def last_position(column: str):
        return F.get(F.filter(column, lambda x: x["lap"] == F.col("rival_lap") + 1), F.lit(0))["position"]

    return own.join(ahead, ["race_id", "lap", "position"]).select(
        *RD, F.col("_next").alias("lap"), "rival_id", "rival_lap",
        (total("_rival_laps") - total("_laps")).alias("gained_ms"),
        (last_position("_laps") < last_position("_rival_laps")).alias("passed"))


# Results ----------------------------------------------------------------------------------------


def positions_gained(results: DataFrame, races: DataFrame) -> DataFrame:
    """Grid minus finishing position per season and driver (pit-lane starts and unclassified left out)."""
    counted = _with_races(results.where((F.col("grid") > 0) & F.col("position").isNotNull()), races)
    gained = counted.withColumn("_g", F.col("grid") - F.col("position"))
    return gained.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("classified_starts"),
        F.sum("_g").cast("bigint").alias("total_gained"),
        F.avg("_g").alias("avg_gained"),
        F.max("_g").cast("int").alias("best_gain"),
    )


def cumulative_points(results: DataFrame, races: DataFrame, competitor: str) -> DataFrame:
    """Points in each round and up to it, for every competitor (a driver or team id) and round of a season.

    A competitor appears from the first round they have a result in. A total
    holds until their next result, so each result is expanded over the rounds
    up to it, from a short per-season array of rounds. Results without a
    competitor count no points.
    """
    scored = _with_races(results, races, ("race_year", "round")).where(F.col("round").isNotNull())
    points = F.when(F.col(competitor).isNotNull(), F.col("points"))
    per_round = scored.groupBy("race_year", "round", competitor).agg(
        F.coalesce(F.sum(points), F.lit(0)).cast("bigint").alias("round_points"))
    rounds = scored.groupBy("race_year").agg(F.array_sort(F.collect_set("round")).alias("_rounds"))
    # Few bytes become many rows here: a fixed number of partitions isn't merged into one task for its size.
    partitions = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("race_year", competitor).orderBy("round")
    totals = per_round.repartition(partitions, "race_year", competitor).select(
        "race_year", competitor, F.col("round").alias("_from"), F.lead("round").over(w).alias("_next"), "round_points",
        F.sum("round_points").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_points"))
    # One row for each season.
    start = F.array_position("_rounds", F.col("_from"))
    end = F.coalesce(F.array_position("_rounds", F.col("_next")), F.size("_rounds") + 1)
    held = totals.join(F.broadcast(rounds), "race_year").withColumn(
        "round", F.explode(F.slice("_rounds", start.cast("int"), (end - start).cast("int"))))
    return held.select(
        "race_year", "round", competitor,
        F.when(F.col("round") == F.col("_from"), F.col("round_points")).otherwise(F.lit(0)).cast("bigint").alias("round_points"),
        "cumulative_points")


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative points and standing of every driver after every round of each season."""
    standing = Window.partitionBy("race_year", "round").orderBy(F.desc("cumulative_points"))
    return cumulative_points(results, races, "driver_id").select(
        "race_year", "round", "driver_id", "cumulative_points", F.rank().over(standing).cast("int").alias("standing")
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For team-mates (same race and constructor), races together and who finished ahead.

    The pairs are formed only inside one race and constructor, where a team
    enters a handful of cars.
    """
    r = _with_races(results, races).select("race_year", "race_id", "constructor_id", "driver_id", "position_order")
    a = r.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                 F.col("position_order").alias("_pa"))
    b = r.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("position_order").alias("_pb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    per_race = pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b", "race_id").agg(
        F.max(F.col("_pa") < F.col("_pb")).alias("_a"), F.max(F.col("_pb") < F.col("_pa")).alias("_b")
    )
    return per_race.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("races_together"),
        F.count_if(F.col("_a")).cast("bigint").alias("a_ahead"),
        F.count_if(F.col("_b")).cast("bigint").alias("b_ahead"),
    )


def driver_career_summary(results: DataFrame, races: DataFrame, qualifying: DataFrame, drivers: DataFrame) -> DataFrame:
    """Seasons, starts, wins, podiums, poles and points of every driver with a counted result.

    ``drivers`` are the current dimension rows; a driver id with two
    different names gets a NULL name.
    """
    res = _with_races(results, races)
    career = res.groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count(F.lit(1)).cast("bigint").alias("starts"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
        F.count_if(F.col("position").between(1, 3)).cast("bigint").alias("podiums"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
    )
    poles = (
        qualifying.join(races.select("race_id"), "race_id", "left_semi")
        .where(F.col("position") == 1)
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("poles"))
    )
    names = drivers.groupBy("driver_id").agg(
        F.count_distinct("name").alias("_n"),
        F.count_if(F.col("name").isNull()).alias("_nulls"),
        F.max("name").alias("_name"),
    ).select("driver_id", F.when((F.col("_n") == 1) & (F.col("_nulls") == 0), F.col("_name")).alias("name"))
    return (
        career.join(names, "driver_id", "left")
        .join(poles, "driver_id", "left")
        .select(
            "driver_id", "name", "first_season", "last_season", "starts", "wins", "podiums",
            F.coalesce(F.col("poles"), F.lit(0)).cast("bigint").alias("poles"), "points",
        )
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Entries, classified finishes and retirements (position text R) per season and team."""
    res = _with_races(results, races)
    out = res.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_if(F.col("position").isNotNull()).cast("bigint").alias("finished"),
        F.count_if(F.col("position_text") == "R").cast("bigint").alias("retired"),
    )
    return out.withColumn("retirement_rate", F.col("retired") / F.col("entries"))


# Qualifying -------------------------------------------------------------------------------------


def qualifying_progression(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Sessions, second- and third-session appearances and poles per season and driver."""
    q = _with_races(qualifying, races)
    return q.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(is_lap_time("q2")).cast("bigint").alias("reached_q2"),
        F.count_if(is_lap_time("q3")).cast("bigint").alias("reached_q3"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("poles"),
    )


def pole_to_win_conversion(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of races with exactly one pole sitter that the pole sitter won."""
    poles = (
        qualifying.where(F.col("position") == 1)
        .groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("driver_id").alias("driver_id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    counted = _with_races(poles, races)
    winners = results.where(F.col("position") == 1).select(*RD).distinct().withColumn("_won", F.lit(True))
    scored = counted.join(winners, RD, "left")
    out = scored.groupBy("race_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("pole_races"),
        F.count_if(F.coalesce(F.col("_won"), F.lit(False))).cast("bigint").alias("pole_wins"),
    )
    return out.withColumn("conversion", F.col("pole_wins") / F.col("pole_races"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Best session time per race and driver, and the gap to the race's best."""
    best = qualifying.select(*RD, F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).alias("_b"))
    per_driver = best.where(F.col("_b").isNotNull()).groupBy(*RD).agg(F.min("_b").alias("best_ms"))
    pole = per_driver.groupBy("race_id").agg(F.min("best_ms").alias("_pole"))
    return per_driver.join(pole, "race_id").select(
        *RD,
        F.col("best_ms").cast("bigint").alias("best_ms"),
        (F.col("best_ms") - F.col("_pole")).cast("bigint").alias("gap_ms"),
        (F.lit(100.0) * (F.col("best_ms") - F.col("_pole")) / F.col("_pole")).alias("gap_pct"),
    )


# Reconciliation and completeness ----------------------------------------------------------------


def results_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Results whose lap count differs from the number of recorded laps (NULL laps listed)."""
    counts = laps.groupBy(*RD).agg(F.count(F.lit(1)).cast("bigint").alias("lap_rows"))
    joined = results.select(*RD, F.col("laps").alias("result_laps")).join(counts, RD, "left")
    joined = joined.withColumn("lap_rows", F.coalesce(F.col("lap_rows"), F.lit(0)).cast("bigint"))
    return joined.where(F.col("result_laps").isNull() | (F.col("result_laps") != F.col("lap_rows")))


def fastest_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Results whose reported fastest lap time is not the least recorded lap time."""
    reported = results.where(is_lap_time("fastest_lap_time")).select(
        *RD, lap_time_ms("fastest_lap_time").alias("reported_ms")
    )
    recorded = laps.groupBy(*RD).agg(F.min("milliseconds").cast("bigint").alias("recorded_ms"))
    joined = reported.join(recorded, RD, "left")
    return joined.where(F.col("recorded_ms").isNull() | (F.col("recorded_ms") != F.col("reported_ms")))


def feed_completeness(races: DataFrame, results: DataFrame, laps: DataFrame, stops: DataFrame,
                      qualifying: DataFrame) -> DataFrame:
    """Per current race, row counts of each fact feed and whether results, laps and qualifying arrived."""
    out = races.select("race_id", "race_year")
    for name, df in (("result_rows", results), ("lap_rows", laps), ("stop_rows", stops), ("qualifying_rows", qualifying)):
        counts = df.groupBy("race_id").agg(F.count(F.lit(1)).cast("bigint").alias(name))
        out = out.join(counts, "race_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.withColumn(
        "complete", (F.col("result_rows") > 0) & (F.col("lap_rows") > 0) & (F.col("qualifying_rows") > 0)
    )
