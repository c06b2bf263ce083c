"""Estimates, fits and ratings over the current tables.

* Approximate aggregates use Spark's mergeable sketches (HyperLogLog++ for
  distinct counts, the Greenwald-Khanna summary of ``percentile_approx``
  for quantiles), so each task summarises its rows and only the sketches
  are shuffled.
* ``grid_to_finish_regression`` uses the built-in ``regr_*`` aggregates,
  one pass per season.
* ``points_finish_classifier`` is a Spark ML logistic regression on grid,
  qualifying position and the earlier-season top-ten rates of the driver
  and team (computed with windows over per-season counts).
* ``live_win_chance`` learns from past races who wins from which state of the
  race. Its logistic regression sums over the stored laps at each step, as they
  are too many to keep in memory.
* ``driver_dominance_pagerank`` iterates PageRank without forming driver
  pairs: what a driver receives from one race is a suffix sum over the
  race's finishing order, a window per race.
* ``driver_strength_ratings`` fits Bradley-Terry strengths, which don't depend
  on the order of races, as a logistic regression over counted duels.
* ``driver_elo_ratings`` is a sequential replay by nature (every race
  depends on the ratings after the previous one). Races are range-
  partitioned in date order into chunks; chunk k is replayed by one task
  that starts from the ratings after chunk k-1, which are joined onto its
  rows, so ratings flow between chunks through stored tables, never
  through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.shipping import ship_by_value
from paddock.operators.joins import with_scalar
from paddock.sources import storage

ship_by_value(__name__)

# Sketches ---------------------------------------------------------------------------------------


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers with a result per season (relative s.d. ``rsd``)."""
    joined = results.join(races.select("race_id", "race_year"), "race_id")
    return joined.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("approx_drivers")
    )


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile lap time per circuit; rank error at most 1/accuracy."""
    timed = laps.where(F.col("milliseconds").isNotNull()).join(races.select("race_id", "circuit_id"), "race_id")
    q = timed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "circuit_id", "laps",
        F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p90_ms"),
        F.col("_q")[2].cast("int").alias("p99_ms"),
    )


def heavy_hitter_lap_leaders(laps: DataFrame, races: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Drivers leading at least ``min_share`` of a season's led laps, with their led-lap counts.

    Counting per season and driver is a map-side combined aggregate whose
    output has one row per season and leader, so the counts are exact (zero
    error, inside any stated tolerance) at the cost of a small shuffle.
    """
    led = laps.where(F.col("position") == 1).join(races.select("race_id", "race_year"), "race_id")
    per = led.groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per.groupBy("race_year").agg(F.sum("_n").alias("_total"))
    return (
        per.join(total, "race_year")
        .where(F.col("_n") >= F.lit(min_share) * F.col("_total"))
        .select("race_year", "driver_id", F.col("_n").cast("double").alias("approx_laps_led"))
    )


# Fits -------------------------------------------------------------------------------------------


def grid_to_finish_regression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, least squares of position_order on grid (grid above 0), with R squared."""
    rows = results.where(F.col("grid") > 0).join(races.select("race_id", "race_year"), "race_id")
    y, x = F.col("position_order").cast("double"), F.col("grid").cast("double")
    fit = rows.groupBy("race_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("grid").alias("_grids"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )
    return fit.where(F.col("_grids") >= 2).select("race_year", "n", "intercept", "slope", "r2")


def _prior_rate(rows: DataFrame, key: str, prior: float, weight: float) -> DataFrame:
    """Top-ten rate of ``key`` over seasons before each season, shrunk towards ``prior``."""
    per = rows.groupBy(key, "race_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("label")).alias("_k")
    )
    w = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        key, "race_year",
        ((F.coalesce(F.sum("_k").over(w), F.lit(0)) + F.lit(prior * weight))
         / (F.coalesce(F.sum("_n").over(w), F.lit(0)) + F.lit(weight))).alias(f"{key}_rate"),
    )


def _slot_rate(train: DataFrame, rows: DataFrame, col: str, prior: float, weight: float) -> DataFrame:
    """Smoothed training top-ten rate of each value of ``col`` (a short table, one row per slot)."""
    rates = train.groupBy(col).agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(f"{col}_rate")
    ).checkpoint()
    return rows.join(F.broadcast(rates), col, "left").fillna(prior, subset=[f"{col}_rate"])


def _logit(c: str):
    p = F.least(F.greatest(F.col(c), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (F.lit(1.0) - p))


def _chance(weights, intercept: float, names: list[str]):
    """What a fitted logistic regression predicts, as a column.

    The fitted model's own transformer can't be sent to tasks once the session has observed a DataFrame.
    """
    score = sum((F.col(c) * float(w) for c, w in zip(names, weights)), F.lit(float(intercept)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(batch)`` over all batches of these numeric rows; each task sends one array."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [of(batch.to_numpy(dtype=float)) for batch in batches if len(batch)]
        if sums:
            yield pd.DataFrame({"sums": [np.sum(sums, axis=0)]})

    return np.sum([r.sums for r in rows.mapInPandas(run, "sums array<double>").collect()], axis=0)


def _fit_chance(rows: DataFrame, names: list[str], penalty: float, max_iter: int = 50) -> tuple[list[float], float]:
    """Weights and intercept of a logistic regression of ``label`` on ``names``, by Newton's method.

    A step sums over ``rows``, so they are neither shuffled nor kept in memory,
    however many there are. ``penalty`` applies to the weights of standardised columns.
    """
    data, k = rows.select("label", *names), len(names)
    moments = _summed(data, lambda m: np.concatenate([[len(m)], m.sum(axis=0), (m[:, 1:] ** 2).sum(axis=0)]))
    share = moments[1] / moments[0] if moments.ndim else 0.5
    if not moments.ndim or share in (0, 1):
        # Only one outcome is known, or none.
        return [0.0] * k, 60.0 * (share - 0.5)
    means = moments[2:k + 2] / moments[0]
    spread = np.sqrt(np.maximum(moments[k + 2:] / moments[0] - means ** 2, 0.0))
    scales = np.where(spread > 1e-9 * (1 + np.abs(means)), spread, np.inf)

    def sums_at(at: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def of(m: np.ndarray) -> np.ndarray:
            x = np.column_stack([np.ones(len(m)), (m[:, 1:] - means) / scales])
            score = x @ at
            p = np.exp(-np.logaddexp(0.0, -score))
            loss = np.logaddexp(0.0, score) - m[:, 0] * score
            return np.concatenate([[loss.sum()], x.T @ (p - m[:, 0]), ((x.T * (p * (1 - p))) @ x).ravel()])
        return of

    ridge = np.array([0.0] + [penalty] * k)
    at, step, lowest = np.array([math.log(share / (1 - share))] + [0.0] * k), np.zeros(k + 1), math.inf
    for _ in range(max_iter):
        sums = _summed(data, sums_at(at)) / moments[0]
        loss = sums[0] + (ridge * at * at).sum() / 2
        if loss > lowest + 1e-12:
            step = step / 2
            at = at - step
            continue
        lowest = loss
        slope = sums[1:k + 2] + ridge * at
        step = -np.linalg.lstsq(sums[k + 2:].reshape(k + 1, k + 1) + np.diag(ridge), slope, rcond=None)[0]
        at = at + step
        # What the step gains is about half of this.
        if -slope @ step < 1e-10:
            break
    weights = at[1:] / scales
    return weights.tolist(), float(at[0] - weights @ means)


def points_finish_classifier(
    results: DataFrame, races: DataFrame, qualifying: DataFrame, train_last: int = 2022,
    predict_first: int = 2023, predict_last: int = 2025, weight: float = 20.0,
) -> DataFrame:
    """Probability of a top-ten finish for results of seasons ``predict_first`` to ``predict_last``.

    Features, all allowed inputs of a pre-race prediction: the grid slot and
    the current qualifying slot, each as its smoothed top-ten rate in the
    training seasons (the relation is far from linear: the last slots of a
    session rarely finish in the top ten), and the top-ten rates of the
    driver and the constructor over strictly earlier seasons. A logistic
    regression (Spark ML) combines their log-odds; it is trained on seasons
    up to ``train_last``.
    """
    rows = results.join(races.select("race_id", "race_year"), "race_id").select(
        "race_id", "driver_id", "constructor_id", "race_year",
        F.coalesce(F.col("grid"), F.lit(-1)).alias("grid_slot"),
        F.when(F.col("position").between(1, 10), 1.0).otherwise(0.0).alias("label"),
    )
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("quali_slot"))
    rows = rows.join(quali, ["race_id", "driver_id"], "left").fillna(-1, subset=["quali_slot"]).checkpoint()
    train_rows = rows.where(F.col("race_year") <= train_last)
    prior = train_rows.agg(F.avg("label")).first()[0] or 0.5
    for col in ("grid_slot", "quali_slot"):
        rows = _slot_rate(train_rows, rows, col, prior, weight)
    for key in ("driver_id", "constructor_id"):
        # Each season's rate uses the labels of strictly earlier seasons only.
        rows = rows.join(_prior_rate(rows, key, prior, weight), [key, "race_year"], "left")
    names = ["grid_slot_rate", "quali_slot_rate", "driver_id_rate", "constructor_id_rate"]
    feats = rows.select("race_id", "driver_id", "race_year", "label", *[_logit(c).alias(c) for c in names])
    # The rows are read for the fit and for the predictions; their joins are worked out once.
    feats = feats.checkpoint()
    data = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(feats)
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(data.where(F.col("race_year") <= train_last))
    predicted = feats.where(F.col("race_year").between(predict_first, predict_last))
    return predicted.select("race_id", "driver_id", _chance(model.coefficients, model.intercept, names).alias("p_top_ten"))


def _running_margin(laps: DataFrame) -> DataFrame:
    """Seconds from each driver's time since the start to the best rival's after the same lap; below 0 behind it."""
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    field = Window.partitionBy("race_id", "lap")
    timed = laps.withColumn("_timed", F.count("milliseconds").over(so_far)).withColumn(
        "_total", F.when(F.col("_timed") == F.col("lap"), F.sum("milliseconds").over(so_far)))
    rival = F.when(
        F.col("_total") == F.min("_total").over(field), F.lead("_total").over(field.orderBy(F.asc_nulls_last("_total")))
    ).otherwise(F.min("_total").over(field))
    return timed.withColumn("margin", F.coalesce((rival - F.col("_total")) / 1000.0, F.lit(0.0))).drop("_timed", "_total")


def live_win_chance(
    laps: DataFrame, results: DataFrame, races: DataFrame, train_last: int = 2022, predict_first: int = 2023,
    predict_last: int = 2025, weight: float = 20.0, stage: int = 10,
) -> DataFrame:
    """Each driver's chance to win after every lap of the seasons ``predict_first`` to ``predict_last``.

    Learned from the seasons up to ``train_last``: how often a running position
    won from that stage of a race (``stage`` laps each), the time to the best
    rival and the share of races that the driver won in earlier seasons. A
    logistic regression combines them, and the chances of one lap are scaled to a sum
    of 1. Nothing after the lap is used.
    """
    known = races.where(F.col("race_year") <= predict_last).select("race_id", "race_year")
    won = results.select("race_id", "driver_id", F.when(F.col("position") == 1, 1.0).otherwise(0.0).alias("label"))
    entries = laps.select("race_id", "driver_id").distinct().join(known, "race_id").join(
        won, ["race_id", "driver_id"], "left").fillna(0.0, subset=["label"])
    rates = _prior_rate(entries, "driver_id", 0.1, weight)
    # One row for each race, with its few drivers, joins with laps that are clustered by race already.
    fields = entries.join(rates, ["driver_id", "race_year"]).groupBy("race_id", "race_year").agg(
        F.collect_list(F.struct("driver_id", "label", "driver_id_rate")).alias("field"))
    own = F.filter("field", lambda x: x["driver_id"] == F.col("driver_id"))
    place = F.coalesce(F.col("position"), F.lit(-1)) * 1000 + F.least(F.floor(F.col("lap") / stage), F.lit(999))
    stored = storage.shared_root(laps.sparkSession, "win_chance")
    _running_margin(laps).join(fields, "race_id").select(
        "race_id", "lap", "race_year", "margin", place.alias("place"), F.inline(own)).write.parquet(stored)
    rows = laps.sparkSession.read.parquet(stored)

    learned = F.col("race_year") <= train_last
    # A row for each running position and stage.
    rows = _slot_rate(rows.where(learned), rows, "place", 0.1, weight)
    size = F.signum("margin") * F.log1p(F.abs("margin"))
    features = rows.select(
        "race_id", "driver_id", "lap", "race_year", "label", _logit("place_rate").alias("place"),
        _logit("driver_id_rate").alias("driver"), size.alias("margin"), (size * F.col("lap") / 50.0).alias("late_margin"))
    names = ["place", "driver", "margin", "late_margin"]
    chance = _chance(*_fit_chance(features.where(learned), names, 1e-6), names)
    scored = features.where(F.col("race_year").between(predict_first, predict_last)).withColumn(
        "_p", F.greatest(chance, F.lit(1e-12)))
    return scored.select(
        "race_id", "driver_id", "lap", (F.col("_p") / F.sum("_p").over(Window.partitionBy("race_id", "lap"))).alias("win_chance"))


# Graph ------------------------------------------------------------------------------------------


def driver_dominance_pagerank(
    spark: SparkSession, results: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank over "finished behind" edges, iterated until scores change by less than ``tol`` of their mean.

    An edge a -> b gains 1 for each race where a's position is greater than
    b's. Node u's out-weight W(u) is the number of (race, driver ahead)
    pairs, which per race is ``rank(position) - 1``. What v receives from a
    race is the sum of score(u) / W(u) over the drivers finishing behind it:
    a window sum over the race ordered by position, from the next position
    on. Dangling nodes (W = 0) spread their score evenly.
    """
    ensure = storage.checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None and ensure:
        storage.ensure_checkpoint_dir(spark, ensure)
    rows = results.where(F.col("position").isNotNull()).select("race_id", "driver_id", "position")
    rows = rows.withColumn(
        "_ahead", F.rank().over(Window.partitionBy("race_id").orderBy("position")) - 1
    ).repartition("race_id").checkpoint()
    out_w = rows.groupBy("driver_id").agg(F.sum("_ahead").cast("double").alias("_w")).checkpoint()
    n = out_w.count()
    if n == 0:
        return out_w.select("driver_id", F.lit(0.0).alias("score"))
    scores = out_w.select("driver_id", "_w", F.lit(1.0 / n).alias("score"))
    behind = Window.partitionBy("race_id").orderBy("position").rangeBetween(1, Window.unboundedFollowing)
    for i in range(1, max_iter + 1):
        dangling = scores.agg(F.coalesce(F.sum(F.when(F.col("_w") == 0, F.col("score"))), F.lit(0.0)).alias("_d"))
        share = scores.select("driver_id", F.when(F.col("_w") > 0, F.col("score") / F.col("_w")).otherwise(0.0).alias("_x"))
        received = (
            rows.join(share, "driver_id")
            .withColumn("_in", F.coalesce(F.sum("_x").over(behind), F.lit(0.0)))
            .groupBy("driver_id")
            .agg(F.sum("_in").alias("_in"))
        )
        new = (
            with_scalar(out_w.join(received, "driver_id", "left"), dangling)
            .select(
                "driver_id", "_w",
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.col("_d") / n))
                .alias("score"),
            )
            .checkpoint()
        )
        if i % check_every == 0 or i == max_iter:
            delta = new.join(scores.select("driver_id", F.col("score").alias("_old")), "driver_id").agg(
                F.max(F.abs(F.col("score") - F.col("_old")))
            ).first()[0]
            scores = new
            if delta is not None and delta * n < tol:
                break
        else:
            scores = new
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_iter} rounds")
    return scores.select("driver_id", "score")


# Ratings ----------------------------------------------------------------------------------------


def driver_strength_ratings(results: DataFrame, max_iter: int = 2000) -> DataFrame:
    """Strengths such that a beats b with the chance ``s_a / (s_a + s_b)``, from who finished ahead of whom.

    Every driver also has one win and one loss against a fixed opponent of
    strength 1, which makes the solution unique. The most likely strengths are
    those whose expected wins are the actual ones, and their logarithms are the
    weights of a logistic regression on who takes part. Each duel enters from
    both sides, with a weight for either side's driver; the two differ in sign.

    Duels are counted per pair of drivers first, within races, whose fields are
    bounded. Spark's driver holds the fitted model, one number for each driver.
    A driver without a classified rival has the strength 1.
    """
    spark = results.sparkSession
    placed = results.where(F.col("position").isNotNull()).select("race_id", "driver_id", "position")
    ids = sorted(r.driver_id for r in placed.select("driver_id").distinct().collect())
    schema = "driver_id bigint, comparisons bigint, wins bigint, strength double"
    if not ids:
        return spark.createDataFrame([], schema)
    places = spark.createDataFrame(list(zip(ids, range(len(ids)))), "driver_id long, place int")
    field = placed.join(places, "driver_id").drop("driver_id")
    ahead = field.select("race_id", F.col("place").alias("a"), F.col("position").alias("_first"))
    behind = field.select("race_id", F.col("place").alias("b"), F.col("position").alias("_second"))
    duels = ahead.join(behind, "race_id").where("_first < _second").groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("double").alias("n")).checkpoint()

    # The place after the last driver's is the fixed opponent's; the encoder gives it no weight.
    rival = F.lit(len(ids))
    fixed = places.withColumn("won", F.explode(F.array(F.lit(0.0), F.lit(1.0)))).withColumn("n", F.lit(1.0))
    rows = (
        duels.select("a", "b", F.lit(1.0).alias("won"), "n")
        .unionByName(duels.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(0.0).alias("won"), "n"))
        .unionByName(fixed.select(F.col("place").alias("a"), rival.alias("b"), "won", "n"))
        .unionByName(fixed.select(rival.alias("a"), F.col("place").alias("b"), "won", "n"))
    )
    encoded = OneHotEncoder(inputCols=["a", "b"], outputCols=["one", "other"]).fit(rows).transform(rows)
    data = VectorAssembler(inputCols=["one", "other"], outputCol="features").transform(encoded)
    fitted = LogisticRegression(
        labelCol="won", weightCol="n", fitIntercept=False, regParam=0.0, maxIter=max_iter, tol=1e-15,
    ).fit(data.select("won", "n", "features"))
    weights = fitted.coefficients.toArray()
    strengths = np.exp((weights[:len(ids)] - weights[len(ids):]) / 2).tolist()

    sides = duels.select(F.col("a").alias("place"), "n", F.col("n").alias("won")).unionByName(
        duels.select(F.col("b").alias("place"), "n", F.lit(0.0).alias("won")))
    counts = sides.groupBy("place").agg(F.sum("n").alias("comparisons"), F.sum("won").alias("wins"))
    rated = spark.createDataFrame(list(zip(ids, range(len(ids)), strengths)), "driver_id long, place int, strength double")
    return rated.join(counts, "place", "left").select(
        "driver_id", F.coalesce("comparisons", F.lit(0)).cast("bigint").alias("comparisons"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"), "strength")


def _replay_chunk(pdf: pd.DataFrame, k_factor: float) -> pd.DataFrame:
    """Replay the races of one chunk in order; returns final ratings and rated races per driver."""
    ratings = dict(zip(pdf["driver_id"], pdf["rating0"]))
    counts = dict(zip(pdf["driver_id"], pdf["rated0"]))
    pdf = pdf.sort_values(["race_date", "race_id", "driver_id"], kind="mergesort")
    for _, race in pdf.groupby(["race_date", "race_id"], sort=True):
        ids = race["driver_id"].to_numpy()
        pos = race["position"].to_numpy(dtype=float)
        n = len(ids)
        if n < 2:
            continue
        r = np.array([ratings[i] for i in ids], dtype=float)
        expected = 1.0 / (1.0 + np.power(10.0, (r[None, :] - r[:, None]) / 400.0))
        score = np.where(pos[:, None] < pos[None, :], 1.0, np.where(pos[:, None] == pos[None, :], 0.5, 0.0))
        diff = score - expected
        np.fill_diagonal(diff, 0.0)
        change = (k_factor / (n - 1)) * diff.sum(axis=1)
        for j, d in enumerate(ids):
            ratings[d] = r[j] + change[j]
            counts[d] = counts[d] + 1
    return pd.DataFrame(
        {"driver_id": list(ratings.keys()), "rating": list(ratings.values()), "rated_races": list(counts.values())}
    )


def driver_elo_ratings(
    spark: SparkSession, results: DataFrame, race_dates: DataFrame, workdir: str, k_factor: float = 32.0,
    initial: float = 1500.0, races_per_chunk: int = 5000,
) -> DataFrame:
    """Elo ratings after replaying every race with two or more classified drivers in date order.

    ``race_dates`` has race_id and race_date (text ``yyyy-MM-dd``) of the
    races to replay; races absent from it are left out.
    """
    classified = results.where(F.col("position").isNotNull()).select("race_id", "driver_id", "position")
    rows = classified.join(race_dates.select("race_id", "race_date"), "race_id")
    sizes = rows.groupBy("race_id", "race_date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    n_races = sizes.count()
    schema = "driver_id bigint, rating double, rated_races bigint"
    if n_races == 0:
        return spark.createDataFrame([], schema)
    chunks = max(1, math.ceil(n_races / races_per_chunk))
    # Range partitioning keeps date order across partitions: chunk i precedes chunk i+1.
    order = sizes.repartitionByRange(chunks, "race_date", "race_id").select(
        "race_id", F.spark_partition_id().alias("chunk")
    )
    staged = f"{workdir}/elo_rows"
    rows.join(order, "race_id").write.mode("overwrite").partitionBy("chunk").parquet(staged)
    present = sorted(int(v) for v in storage.list_partition_values(spark, staged, "chunk"))
    state_path = None
    for step, chunk in enumerate(present):
        part = spark.read.schema("race_id BIGINT, driver_id BIGINT, position INT, race_date STRING, chunk INT") \
            .parquet(staged).where(F.col("chunk") == chunk).drop("chunk")
        drivers = part.select("driver_id").distinct()
        if state_path is None:
            start = drivers.select("driver_id", F.lit(initial).alias("rating0"), F.lit(0).cast("bigint").alias("rated0"))
        else:
            state = spark.read.schema(schema).parquet(state_path)
            start = drivers.join(state, "driver_id", "left").select(
                "driver_id",
                F.coalesce(F.col("rating"), F.lit(initial)).alias("rating0"),
                F.coalesce(F.col("rated_races"), F.lit(0)).cast("bigint").alias("rated0"),
            )
        packed = part.join(start, "driver_id")
        replayed = packed.groupBy(F.lit(chunk).alias("_chunk")).applyInPandas(
            lambda pdf: _replay_chunk(pdf, k_factor), schema
        )
        if state_path is None:
            new_state = replayed
        else:
            old = spark.read.schema(schema).parquet(state_path)
            new_state = old.join(replayed, "driver_id", "left_anti").unionByName(replayed)
        next_path = f"{workdir}/elo_state_{step}"
        new_state.write.mode("overwrite").parquet(next_path)
        state_path = next_path
    return spark.read.schema(schema).parquet(state_path)
