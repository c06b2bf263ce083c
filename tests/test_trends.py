"""Trend analyses against rows worked out by hand. All input rows are invented for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.plans import contributions, models, racing, trends


def rows(df, *order):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_form_averages_the_last_finishes_in_date_order(spark):
    scores = spark.createDataFrame(
        [(1, "Ana", race, score) for race, score in ((10, 4), (11, 10), (12, 1), (13, 7), (99, 9))] + [(2, "Ana", 10, 3)],
        "driver_id long, driver_name string, race_id long, calculated_points int")
    # Race 12 has no date and comes first; races 10 and 11 share one; race 99 is unknown.
    dates = spark.createDataFrame([(10, "2020-01-01"), (11, "2020-01-01"), (12, None), (13, "2021-01-01")],
                                  "race_id long, race_date string")
    got = {(r.driver_id, r.race_id): r.form for r in trends.driver_form(scores, dates, finishes=3).collect()}
    assert got == {(1, 12): 1.0, (1, 10): 2.5, (1, 11): 5.0, (1, 13): 7.0, (2, 10): 3.0}


def test_points_share_counts_every_round_of_a_team_since_its_first(spark):
    races = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (3, None, 1), (4, 2021, None), (5, 2022, 1)],
                                  "race_id long, race_year int, round int")
    results = spark.createDataFrame(
        [(1, 7, 6), (1, 7, None), (2, 8, 2), (3, 7, 50), (4, 7, 50), (5, 9, None)],
        "race_id long, constructor_id long, points int")
    got = rows(trends.constructor_points_share(results, races).select(
        "race_year", "round", "constructor_id", "round_points", "cumulative_points", "points_share"))
    assert got == [(2020, 1, 7, 6, 6, 1.0), (2020, 2, 7, 0, 6, 0.75), (2020, 2, 8, 2, 2, 0.25), (2022, 1, 9, 0, 0, None)]


def test_delta_takes_the_first_qualifying_row_with_a_position(spark):
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, None)], "race_id long, race_year int")
    results = spark.createDataFrame([(1, 1, 2), (2, 1, 5), (3, 1, 1), (9, 1, 1), (1, 2, None)],
                                    "race_id long, driver_id long, position int")
    qualifying = spark.createDataFrame(
        [(1, 1, 1, None), (2, 1, 1, 4), (3, 1, 1, 9), (4, 2, 1, 4), (5, 3, 1, 3), (6, 9, 1, 3), (7, 1, 2, 1)],
        "qualify_id long, race_id long, driver_id long, position int")
    got = rows(trends.qualifying_to_race_delta(results, qualifying, races))
    assert got == [(None, 1, 1, 2.0), (2020, 1, 2, 0.5)]


def test_causes_of_retirements_keep_ids_without_a_name(spark):
    races = spark.createDataFrame([(1, 2020), (2, None)], "race_id long, race_year int")
    results = spark.createDataFrame([(1, 7, "R", 5), (1, 7, "R", 5), (1, 7, "R", 130), (1, 7, "1", 1), (2, 7, "R", 6)],
                                    "race_id long, constructor_id long, position_text string, status_id int")
    statuses = spark.createDataFrame([(5, "Engine"), (5, "Engine"), (6, "Engine")], "status_id long, status string")
    got = rows(trends.retirement_causes(results, races, statuses))
    assert [r[:5] for r in got] == [(None, 7, 6, "Engine", 1), (2020, 7, 5, "Engine", 2), (2020, 7, 130, None, 1)]
    assert [r[5] for r in got] == pytest.approx([1, 2 / 3, 1 / 3])


def test_pace_trend_leaves_out_the_opening_lap_and_pit_laps(spark):
    times = {1: 200, 2: 100, 3: 110, 4: 500, 5: 100, 6: None, 7: 96, 8: 90}
    laps = spark.createDataFrame([(1, 1, lap, ms) for lap, ms in times.items()],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    # Two stops on lap 4, one on the last lap, whose stint would have no lap.
    stops = spark.createDataFrame([(1, 1, 4), (1, 1, 4), (1, 1, 8), (1, 1, None)], "race_id long, driver_id long, lap int")
    got = rows(trends.stint_pace_trend(laps, stops))
    assert [r[:4] for r in got] == [(1, 1, 1, 2), (1, 1, 2, 2)]
    assert [r[4:] for r in got] == [pytest.approx((105, 10)), pytest.approx((98, -2))]


def test_stale_scores_name_their_reason(spark):
    scores = spark.createDataFrame([(1, 1, 1, 10), (2, 1, 2, 9), (3, 1, 3, 8), (4, 1, 4, 7), (5, 1, 5, 6)],
                                   "driver_id long, race_id long, position int, calculated_points int")
    results = spark.createDataFrame([(1, 1, 1), (2, 1, 3), (3, 1, None), (4, 1, 11)],
                                    "driver_id long, race_id long, position int")
    assert rows(trends.stale_scores(scores, results)) == [
        (2, 1, 2, 9, 3, "changed"), (3, 1, 3, 8, None, "unscored"), (4, 1, 4, 7, 11, "unscored"),
        (5, 1, 5, 6, None, "missing")]


def test_retirements_by_cause_add_up_to_those_of_the_team(spark, odd):
    causes = E.retirement_causes(spark, odd).groupBy("race_year", "constructor_id").sum("retirements")
    teams = E.constructor_reliability(spark, odd).where("retired > 0").select("race_year", "constructor_id", "retired")
    assert rows(causes) == rows(teams)


@pytest.mark.parametrize("job", [E.driver_form_trend, E.constructor_points_share, E.qualifying_to_race_delta,
                                 E.stint_pace_trend, E.stale_scores])
def test_trends_have_one_row_for_each_key(spark, odd, job):
    out = job(spark, odd)
    keys = [c for c in out.columns if c in ("race_year", "round", "race_id", "driver_id", "constructor_id", "stint")]
    assert out.count() == out.select(keys).distinct().count() > 0


def test_undercut_compares_the_laps_between_two_stops(spark):
    """Driver 2 stops on lap 3 behind driver 1, who stops on lap 5; driver 3 stops together with driver 2."""
    order = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 3, 2], 4: [1, 2, 3], 5: [1, 2, 3], 6: [2, 1, 3], 7: [2, 1, 3]}
    pits = [(1, 2, 3), (1, 3, 3), (1, 1, 5), (1, 2, None)]
    laps = [(1, d, lap, order[lap].index(d) + 1, 100 + 20 * ((1, d, lap) in pits) + d) for lap in order for d in (1, 2, 3)]

    def gains(laps, within=5):
        return rows(racing.undercut_gains(
            spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int, milliseconds int"),
            spark.createDataFrame(pits, "race_id long, driver_id long, lap int"), within))

    assert gains(laps) == [(1, 2, 3, 1, 5, -4, True)]
    assert gains(laps, within=1) == []
    untimed = [(*row[:4], None) if row[1:3] == (1, 4) else row for row in laps]
    assert gains(untimed) == [(1, 2, 3, 1, 5, None, True)]
    retired = [row for row in laps if row[1:3] != (1, 6)]
    assert gains(retired) == [(1, 2, 3, 1, 5, None, None)]


def test_driver_and_car_scores_equal_a_dense_solution(spark):
    finishes = [(d, year, team, (d * 7 + place * 3 + (year or 0)) % 10 + 1)
                for place, (year, team) in enumerate([(2020, "A"), (2020, None), (None, "A"), (None, None), (2021, "A")])
                for d in range(1, 9) if (d + place) % 3]
    finishes += finishes[:7]
    drivers, cars = sorted({f[0] for f in finishes}), list(dict.fromkeys(f[1:3] for f in finishes))
    design = np.array([[1.0, *[f[0] == d for d in drivers], *[f[1:3] == car for car in cars]] for f in finishes])
    scores = np.array([f[3] for f in finishes], dtype=float)
    penalty = np.diag([0.0] + [1.0] * (len(drivers) + len(cars)))
    base, *effects = np.linalg.solve(design.T @ design + penalty, design.T @ scores)
    frame = spark.createDataFrame(finishes, "driver_id long, race_year int, team_name string, calculated_points int")
    out = contributions.driver_car_scores(frame).collect()
    expected = {("driver", d, None, None): e for d, e in zip(drivers, effects)}
    expected |= {("car", None, *car): e for car, e in zip(cars, effects[len(drivers):])}
    assert {tuple(r)[:4] for r in out} == set(expected) and len(out) == len(expected)
    for r in out:
        own = [f[3] for f in finishes if (f[0] == r.driver_id if r.kind == "driver" else f[1:3] == (r.race_year, r.team_name))]
        assert (r.finishes, r.avg_score) == (len(own), pytest.approx(np.mean(own)))
        assert r.adjusted_score == pytest.approx(base + expected[tuple(r)[:4]], abs=1e-7)
    assert contributions.driver_car_scores(frame.where("driver_id < 0")).collect() == []


def test_win_chances_use_nothing_after_the_lap(spark):
    """Invented races of three drivers: the leader after lap 1 usually wins; the last race is predicted."""
    # Chances can be worked out in sessions that have observed a DataFrame.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    last = 24
    races = spark.createDataFrame([(r, 2023 if r == last else 2000 + r % 20) for r in range(1, last + 1)], "race_id long, race_year int")
    winner = {r: 1 + r % 3 if r % 5 else 1 + (r + 1) % 3 for r in range(1, last + 1)}
    results = [(r, d, 1 if d == winner[r] else None) for r in winner for d in (1, 2, 3)]
    laps = [(r, d, lap, 1 + (d - 1 - r) % 3, 90000 + 500 * ((d - 1 - r) % 3)) for r in winner for d in (1, 2, 3) for lap in (1, 2, 3)]
    laps = [(*row[:3], None, None) if row[:3] == (last, 3, 1) else row for row in laps]

    def chances(laps, results):
        out = models.live_win_chance(
            spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int, milliseconds int"),
            spark.createDataFrame(results, "race_id long, driver_id long, position int"), races)
        return {(r.race_id, r.driver_id, r.lap): r.win_chance for r in out.collect()}

    found = chances(laps, results)
    assert set(found) == {(last, d, lap) for d in (1, 2, 3) for lap in (1, 2, 3)}
    for lap in (1, 2, 3):
        assert sum(found[last, d, lap] for d in (1, 2, 3)) == pytest.approx(1)
    assert max((1, 2, 3), key=lambda d: found[last, d, 2]) == 1 + last % 3
    altered = [(*row[:3], 4 - row[3], 1) if row[0] == last and row[2] == 3 else row for row in laps]
    again = chances(altered, [r for r in results if r[0] != last])
    for lap in (1, 2):
        assert [again[last, d, lap] for d in (1, 2, 3)] == pytest.approx([found[last, d, lap] for d in (1, 2, 3)])


def test_totals_are_expanded_over_later_rounds_in_all_partitions(spark):
    races = spark.createDataFrame([(r, 2020, r) for r in range(1, 6)], "race_id long, race_year int, round int")
    results = spark.createDataFrame([(1, 7, 10), (3, 7, 5), (2, 8, 1), (5, 9, None), (4, 9, 2)], "race_id long, driver_id long, points int")
    totals = racing.cumulative_points(results, races, "driver_id")
    assert totals.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = sorted((r.driver_id, r["round"], r.round_points, r.cumulative_points) for r in totals.collect())
    assert got == [(7, 1, 10, 10), (7, 2, 0, 10), (7, 3, 5, 15), (7, 4, 0, 15), (7, 5, 0, 15),
                   (8, 2, 1, 1), (8, 3, 0, 1), (8, 4, 0, 1), (8, 5, 0, 1), (9, 4, 2, 2), (9, 5, 0, 2)]


def test_lap_records_take_laps_that_were_sent_twice(spark):
    races = spark.createDataFrame([(1, 4, 2020), (2, 4, 2021), (3, 5, 2021)], "race_id long, circuit_id long, race_year int")
    laps = spark.createDataFrame([(1, 7, 2, 80), (1, 7, 2, 80), (2, 8, 3, 80), (2, 8, 4, 81), (3, 8, 1, 90), (9, 8, 1, 10)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    got = sorted(tuple(r) for r in racing.circuit_lap_records(laps, races).collect())
    assert got == [(4, 80, 1, 7, 2, 2020), (4, 80, 2, 8, 3, 2021), (5, 90, 3, 8, 1, 2021)]


def test_lap_analyses_put_laps_in_order_once(spark):
    """Laps that were sent twice count once, and laps are shuffled once, however large the tables."""
    laps = spark.createDataFrame([(1, 1, 1, 120), (1, 1, 2, 100), (1, 1, 2, 100), (1, 1, 3, 110), (1, 1, 3, 110), (1, 1, 4, 130), (1, 1, 5, 90)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 1, 4), (1, 1, 4), (1, 1, None)], "race_id long, driver_id long, lap int")
    assert rows(racing.lap_time_consistency(laps, stops)) == [(1, 1, 3, pytest.approx(100), pytest.approx(10))]
    assert rows(trends.stint_pace_trend(laps, stops)) == [(1, 1, 1, 2, pytest.approx(105), pytest.approx(10))]
    for job in (racing.lap_time_consistency, trends.stint_pace_trend):
        plan = job(laps, stops)._jdf.queryExecution().executedPlan().toString()
        # One shuffle removes repeated stops, the other brings each driver's laps and stops together.
        assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
