"""What the driver and what the car contributed to the scores.

Every finish is explained by a base score, an effect of its driver and an
effect of its car, a team's car of one season. The effects are the least
squares solution with their squares added, which is unique and pulls effects
known from few finishes towards zero.

Finishes are first counted per driver and car. For given drivers the best
effects of the cars follow directly, so only the drivers' effects are searched,
by conjugate gradients: each step joins the counts with the current effects and
sums them per car and per driver. Effects stay in tables; only sums over all
drivers reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources import storage


def _car_effects(cells: DataFrame, drivers: DataFrame, effect: str, base: float, scored: bool) -> DataFrame:
    """The best effect of each car, given the base and the drivers' effects; without scores, of finishes that scored 0."""
    left = (F.col("total") if scored else F.lit(0.0)) - F.col("n") * (F.col(effect) + F.lit(base))
    return cells.join(drivers.select("driver_id", effect), "driver_id").groupBy("car").agg(
        (F.sum(left) / (F.sum("n") + 1)).alias("car_effect"))


def _from_cars(cells: DataFrame, cars: DataFrame) -> DataFrame:
    """The sum of the cars' effects over each driver's finishes."""
    return cells.join(cars, "car").groupBy("driver_id").agg(F.sum(F.col("n") * F.col("car_effect")).alias("from_cars"))


def driver_car_scores(scores: DataFrame, tolerance: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Mean and adjusted scores of every driver (``kind`` driver) and every season's car (``kind`` car).

    An adjusted score is the base plus the driver's or the car's effect: what a
    driver would score in a usual car, and a car with a usual driver. NULL is a
    season or a team like any other. Raises if the effects don't settle within
    ``max_iter`` steps.
    """
    spark = scores.sparkSession
    if spark.sparkContext.getCheckpointDir() is None and (root := storage.checkpoint_root(spark)):
        storage.ensure_checkpoint_dir(spark, root)
    cells = scores.groupBy("driver_id", "race_year", "team_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("calculated_points").cast("double")).alias("total"),
    ).withColumn("car", F.to_json(F.struct("race_year", "team_name"))).checkpoint()
    totals = cells.groupBy("driver_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    # The residuals of a start from zero: what the cars alone leave unexplained.
    nothing = totals.select("driver_id", F.lit(0.0).alias("effect"))
    start = totals.join(_from_cars(cells, _car_effects(cells, nothing, "effect", 0.0, scored=True)), "driver_id")
    state = start.select("driver_id", "n", F.lit(0.0).alias("effect"), (F.col("total") - F.col("from_cars")).alias("residual"))
    state = state.withColumn("step", F.col("residual") / (F.col("n") + 1)).checkpoint()
    finishes, base_residual, size = state.agg(
        F.sum("n"), F.sum("residual"), F.sum(F.col("residual") * F.col("step"))).first()
    base, base_step = 0.0, (base_residual / finishes if finishes else 0.0)
    size = first = (size or 0.0) + (base_residual or 0.0) * base_step
    for _ in range(max_iter):
        if size <= tolerance ** 2 * first:
            break
        # How the residuals change along the step.
        cars = _car_effects(cells, state, "step", base_step, scored=False)
        change = (F.col("n") + 1) * F.col("step") + F.col("n") * F.lit(base_step) + F.col("from_cars")
        state = state.join(_from_cars(cells, cars), "driver_id").withColumn("change", change).drop("from_cars").checkpoint()
        weight = F.col("n") + 1
        steps, changes, along, left, mixed, squared = state.agg(
            F.sum("step"), F.sum("change"), F.sum(F.col("step") * F.col("change")), F.sum(F.col("residual") ** 2 / weight),
            F.sum(F.col("residual") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight)).first()
        base_change = changes - steps
        length = size / (along + base_step * base_change)
        before = left + base_residual ** 2 / finishes
        mixed += base_residual * base_change / finishes
        squared += base_change ** 2 / finishes
        size = max(0.0, before - 2 * length * mixed + length ** 2 * squared)
        base += length * base_step
        base_residual -= length * base_change
        turn = size / before
        base_step = base_residual / finishes + turn * base_step
        residual = F.col("residual") - F.lit(length) * F.col("change")
        state = state.select(
            "driver_id", "n", (F.col("effect") + F.lit(length) * F.col("step")).alias("effect"), residual.alias("residual"),
            (residual / weight + F.lit(turn) * F.col("step")).alias("step"))
    else:
        raise RuntimeError(f"effects have not settled after {max_iter} steps")

    drivers = totals.join(state.select("driver_id", "effect"), "driver_id").select(
        F.lit("driver").alias("kind"), "driver_id", F.lit(None).cast("int").alias("race_year"),
        F.lit(None).cast("string").alias("team_name"), "n", "total", "effect")
    cars = cells.groupBy("car", "race_year", "team_name").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(
        _car_effects(cells, state, "effect", base, scored=True), "car")
    both = drivers.unionByName(cars.select(
        F.lit("car").alias("kind"), F.lit(None).cast("bigint").alias("driver_id"), "race_year", "team_name", "n", "total",
        F.col("car_effect").alias("effect")))
    return both.select(
        "kind", "driver_id", "race_year", "team_name", F.col("n").alias("finishes"), (F.col("total") / F.col("n")).alias("avg_score"),
        (F.lit(base) + F.col("effect")).alias("adjusted_score"))
