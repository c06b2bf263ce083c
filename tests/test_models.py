"""Sketches, fits and ratings against exact or brute-force computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.operators import current
from paddock.plans import models
from tests.feeds import feed


@pytest.fixture(scope="module")
def state(spark, medium):
    fs = E.feeds(spark, medium)
    return {
        "results": current.current_fact(fs["results"], "results").cache(),
        "laps": current.current_fact(fs["lap_times"], "lap_times").cache(),
        "quali": current.current_fact(fs["qualifying"], "qualifying"),
        "races": current.current_races(fs["races"]).cache(),
        "dates": current.race_dates(fs["races"]),
    }


def test_approx_distinct_drivers_within_five_percent(state):
    approx = models.approx_distinct_drivers_per_season(state["results"], state["races"])
    exact = state["results"].join(state["races"], "race_id").groupBy("race_year").agg(
        F.count_distinct("driver_id").alias("exact"))
    rows = approx.join(exact, "race_year").collect()
    assert rows and all(abs(r.approx_drivers - r.exact) <= 0.05 * r.exact for r in rows)
    assert approx.count() == exact.count()


def test_approx_quantiles_within_one_percent_of_rank(state):
    out = models.approx_lap_time_quantiles(state["laps"], state["races"])
    timed = state["laps"].where(F.col("milliseconds").isNotNull()).join(state["races"], "race_id")
    per = {}
    for r in timed.select("circuit_id", "milliseconds").collect():
        per.setdefault(r.circuit_id, []).append(r.milliseconds)
    for r in out.collect():
        values = np.array(per[r.circuit_id])
        assert r.laps == len(values)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert v in set(values.tolist())
            share = float((values <= v).mean())
            assert q - 0.01 <= share <= q + 0.01


def test_heavy_hitters_meet_the_share_bounds(state):
    out = {(r.race_year, r.driver_id): r.approx_laps_led for r in
           models.heavy_hitter_lap_leaders(state["laps"], state["races"]).collect()}
    led = state["laps"].where(F.col("position") == 1).join(state["races"], "race_id")
    counts = {(r.race_year, r.driver_id): r.n for r in led.groupBy("race_year", "driver_id").agg(F.count("*").alias("n")).collect()}
    totals = defaultdict(int)
    for (y, _), n in counts.items():
        totals[y] += n
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share >= 0.05:
            assert key in out and abs(out[key] - n) <= 0.01 * totals[key[0]]
        if share < 0.04:
            assert key not in out


def test_regression_matches_numpy(state):
    out = {r.race_year: r for r in models.grid_to_finish_regression(state["results"], state["races"]).collect()}
    rows = state["results"].where(F.col("grid") > 0).join(state["races"], "race_id").select(
        "race_year", "grid", "position_order").collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r.race_year].append((r.grid, r.position_order))
    for year, pts in by_year.items():
        x, y = np.array(pts, dtype=float).T
        if len(set(x)) < 2:
            assert year not in out
            continue
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
        got = out[year]
        assert got.n == len(x)
        assert got.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        assert got.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_fitted_chances_equal_those_of_the_library_for_all_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2)) * [1.0, 30.0] + [0.0, 100.0]
    won = rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - (x[:, 1] - 110) / 20)))
    rows = spark.createDataFrame([(float(w), float(a), float(b), 1.0) for w, (a, b) in zip(won, x)], "label double, a double, b double, c double")
    weights, intercept = models._fit_chance(rows, ["a", "b", "c"], 1e-6)
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    known = LogisticRegression(regParam=1e-6, tol=1e-12).fit(data)
    assert [*weights, intercept] == pytest.approx([*known.coefficients, known.intercept], rel=1e-3, abs=1e-6)
    assert models._fit_chance(rows.where("label = 0"), ["a"], 1e-6) == ([0.0], -30.0)


def test_a_classifier_predicts_in_a_session_that_has_observed_a_dataframe(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    # Invented races of four drivers.
    races = spark.createDataFrame([(r, 2015 + r) for r in range(1, 10)], "race_id long, race_year int")
    results = spark.createDataFrame(
        [(r, d, d % 2, d, d if (r + d) % 4 else None) for r in range(1, 10) for d in range(1, 5)],
        "race_id long, driver_id long, constructor_id long, grid int, position int")
    found = models.points_finish_classifier(results, races, results.select("race_id", "driver_id", F.col("grid").alias("position"))).collect()
    assert len(found) == 8 and all(0 <= r.p_top_ten <= 1 for r in found)


def test_classifier_predicts_recent_seasons_better_than_chance(spark, state):
    pred = models.points_finish_classifier(state["results"], state["races"], state["quali"])
    truth = state["results"].join(state["races"], "race_id").where(F.col("race_year").between(2023, 2025)).select(
        "race_id", "driver_id", F.when(F.col("position").between(1, 10), 1.0).otherwise(0.0).alias("label"))
    joined = pred.join(truth, ["race_id", "driver_id"])
    assert joined.count() == truth.count() == pred.count()
    assert pred.where((F.col("p_top_ten") < 0) | (F.col("p_top_ten") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_top_ten", labelCol="label").evaluate(joined)
    # Held-out AUC measured at about 0.60 on these tables; see the notes on the allowed features.
    assert auc > 0.55


def _classified(state):
    rows = state["results"].where(F.col("position").isNotNull()).join(state["dates"], "race_id").select(
        "race_id", "driver_id", "position", "race_date").collect()
    return rows


def test_elo_matches_a_sequential_replay(spark, state, workdir):
    got = {r.driver_id: (r.rating, r.rated_races) for r in
           models.driver_elo_ratings(spark, state["results"], state["dates"], workdir, races_per_chunk=40).collect()}
    races = defaultdict(list)
    for r in _classified(state):
        races[(r.race_date, r.race_id)].append((r.driver_id, r.position))
    ratings, counts = {}, defaultdict(int)
    for key in sorted(races):
        entries = races[key]
        if len(entries) < 2:
            continue
        before = {d: ratings.get(d, 1500.0) for d, _ in entries}
        n = len(entries)
        for a, pa in entries:
            total = 0.0
            for b, pb in entries:
                if a != b:
                    s = 1.0 if pa < pb else 0.5 if pa == pb else 0.0
                    total += s - 1.0 / (1.0 + 10 ** ((before[b] - before[a]) / 400.0))
            ratings[a] = before[a] + 32.0 / (n - 1) * total
            counts[a] += 1
    assert set(got) == set(ratings)
    for d in ratings:
        assert got[d][0] == pytest.approx(ratings[d], abs=1e-6)
        assert got[d][1] == counts[d]


def test_pagerank_matches_power_iteration(spark, state):
    got = {r.driver_id: r.score for r in models.driver_dominance_pagerank(spark, state["results"]).collect()}
    rows = state["results"].where(F.col("position").isNotNull()).select("race_id", "driver_id", "position").collect()
    nodes = sorted({r.driver_id for r in rows})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race = defaultdict(list)
    for r in rows:
        by_race[r.race_id].append((r.driver_id, r.position))
    for entries in by_race.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa > pb:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = np.where(out > 0, s / np.where(out > 0, out, 1.0), 0.0)
        new = 0.15 / n + 0.85 * (w.T @ x + s[out == 0].sum() / n)
        done = np.abs(new - s).max() < 1e-15
        s = new
        if done:
            break
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for d in nodes:
        assert got[d] == pytest.approx(s[idx[d]], abs=1e-10)


def test_pagerank_gives_dangling_winners_their_due(spark):
    # Invented results: driver 1 always wins, 3 is never classified ahead of anyone.
    res = feed(spark, "results", [
        dict(result_id=i, race_id=r, driver_id=d, position=p, file_date="2024-01-01")
        for i, (r, d, p) in enumerate([(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 3, 2), (3, 2, 1), (3, 4, None)])
    ])
    scores = {r.driver_id: r.score for r in models.driver_dominance_pagerank(spark, current.current_fact(res, "results")).collect()}
    assert set(scores) == {1, 2, 3}
    assert scores[1] > scores[2] > scores[3]
    assert sum(scores.values()) == pytest.approx(1.0)


def test_strengths_expect_the_actual_wins(spark, state):
    got = {r.driver_id: r for r in models.driver_strength_ratings(state["results"]).collect()}
    races = defaultdict(list)
    for r in state["results"].where(F.col("position").isNotNull()).select("race_id", "driver_id", "position").collect():
        races[r.race_id].append((r.driver_id, r.position))
    expected, wins, duels = defaultdict(float), defaultdict(int), defaultdict(int)
    for entries in races.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa != pb:
                    duels[a] += 1
                    wins[a] += pa < pb
                    expected[a] += got[a].strength / (got[a].strength + got[b].strength)
    assert set(got) == {d for entries in races.values() for d, _ in entries}
    for d, r in got.items():
        assert (r.comparisons, r.wins) == (duels[d], wins[d])
        assert expected[d] + 2 * r.strength / (r.strength + 1) == pytest.approx(wins[d] + 1, abs=1e-3)
    assert sum(r.strength / (1 + r.strength) for r in got.values()) == pytest.approx(len(got) / 2, abs=1e-4)


def test_strengths_of_two_drivers(spark):
    # Made-up results: driver 1 beats 2 in both races; nobody is placed with 3, and 4 isn't placed.
    res = feed(spark, "results", [
        dict(result_id=i, race_id=r, driver_id=d, position=p, file_date="2024-01-01")
        for i, (r, d, p) in enumerate([(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 9), (3, 3, 1), (3, 4, None)])
    ])
    out = {r.driver_id: r for r in models.driver_strength_ratings(res).collect()}
    assert set(out) == {1, 2, 3} and out[3].strength == pytest.approx(1) and out[3].comparisons == 0
    s = out[1].strength
    assert out[2].strength == pytest.approx(1 / s)
    # Of three wins with the fixed opponent's, two are over driver 2: 2s / (s + 1/s) + 2s / (s + 1) = 3.
    assert 2 * s / (s + 1 / s) + 2 * s / (s + 1) == pytest.approx(3)
