"""Presentation tables and reports on small invented feeds."""

from __future__ import annotations

import datetime as dt

from paddock.plans import marts, prepare, reports
from tests.feeds import dims, feed

D1, D2 = "2024-01-01", "2024-02-01"


def collect(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(str(x) for x in t))


def race_results_rows(spark, rows):
    return spark.createDataFrame(
        rows, "race_year int, driver_name string, driver_nationality string, team string, points int, position int"
    )


def test_standings_rank_by_points_then_wins_with_gaps(spark):
    rr = []
    for name, points, wins in (("A", 50, 2), ("B", 50, 1), ("C", 50, 1), ("D", 40, 0)):
        for i in range(2):
            rr.append((2020, name, "X", "T", points // 2, 1 if i < wins else 2))
    got = collect(marts.driver_standings(race_results_rows(spark, rr)), "driver_name", "total_points", "wins", "rank")
    assert got == [("A", 50, 2, 1), ("B", 50, 1, 2), ("C", 50, 1, 2), ("D", 40, 0, 4)]


def test_standings_of_null_points_are_null_and_no_wins_count_zero(spark):
    rr = race_results_rows(spark, [(2020, "A", "X", "T", None, None)])
    row = marts.driver_standings(rr).collect()[0]
    assert (row.total_points, row.wins, row.rank) == (None, 0, 1)


def test_team_is_not_a_standings_key_but_nationality_is(spark):
    rr = race_results_rows(spark, [
        (2020, "Ana Silva", "X", "T1", 10, 1), (2020, "Ana Silva", "X", "T2", 8, 2),  # changed team mid-season
        (2020, "Bo Lee", "Y", "T1", 6, 3), (2020, "Bo Lee", "Z", "T3", 4, 4),  # namesakes
    ])
    got = collect(marts.driver_standings(rr), "driver_name", "driver_nationality", "total_points")
    assert got == [("Ana Silva", "X", 18), ("Bo Lee", "Y", 6), ("Bo Lee", "Z", 4)]


def _feeds(spark, results, races, drivers, dates=(D1,), circuits=(1,)):
    fs = dims(spark, dates, circuits=circuits, races=races, drivers=drivers)
    fs["results"] = feed(spark, "results", results)
    return fs


def test_unknown_circuit_drops_a_result_from_race_results_but_not_from_scores(spark):
    races = [dict(race_id=10, circuit_id=99), dict(race_id=11, circuit_id=1)]
    drivers = [dict(driver_id=1)]
    results = [dict(result_id=1, race_id=10, driver_id=1, file_date=D1),
               dict(result_id=2, race_id=11, driver_id=1, file_date=D1)]
    fs = _feeds(spark, results, races, drivers)
    assert collect(marts.race_results(fs), "race_id") == [(11,)]
    assert collect(marts.calculated_race_results(fs), "race_id") == [(10,), (11,)]


def test_scores_keep_first_names_take_latest_position_and_stamp_dates(spark):
    races = [dict(race_id=10, season=2020)]
    d1_drivers = feed(spark, "drivers", [dict(driver_id=1, forename="Ana", file_date=D1),
                                         dict(driver_id=1, forename="Anna", file_date=D2)])
    results = [
        dict(result_id=1, race_id=10, driver_id=1, position=3, position_text="3", points="15", file_date=D1),
        dict(result_id=1, race_id=10, driver_id=1, position=1, position_text="1", points="25", file_date=D2),
    ]
    fs = _feeds(spark, results, races, [], dates=(D1, D2))
    fs["drivers"] = d1_drivers
    first = marts.calculated_race_results(fs, as_of=D1).collect()[0]
    assert (first.calculated_points, first.position, first.updated_date) == (8, 3, None)
    assert first.created_date == dt.datetime(2024, 1, 1)
    final = marts.calculated_race_results(fs).collect()[0]
    assert (final.driver_name, final.position, final.points, final.calculated_points) == ("Ana Silva", 1, 25, 10)
    assert final.created_date == dt.datetime(2024, 1, 1) and final.updated_date == dt.datetime(2024, 2, 1)


def test_a_finish_corrected_to_eleventh_keeps_its_old_score(spark):
    races = [dict(race_id=10)]
    drivers = [dict(driver_id=1)]
    results = [
        dict(result_id=1, race_id=10, driver_id=1, position=3, position_text="3", file_date=D1),
        dict(result_id=1, race_id=10, driver_id=1, position=11, position_text="11", file_date=D2),
    ]
    fs = _feeds(spark, results, races, drivers, dates=(D1, D2))
    row = marts.calculated_race_results(fs).collect()[0]
    assert (row.position, row.calculated_points, row.updated_date) == (3, 8, None)


def test_only_top_ten_finishes_are_scored(spark):
    races = [dict(race_id=10)]
    drivers = [dict(driver_id=i) for i in range(1, 5)]
    results = [dict(result_id=i, race_id=10, driver_id=i, position=p, file_date=D1)
               for i, p in ((1, 1), (2, 10), (3, 11), (4, None))]
    fs = _feeds(spark, results, races, drivers)
    assert collect(marts.calculated_race_results(fs), "driver_id", "calculated_points") == [(1, 10), (2, 1)]


def test_lowest_result_id_wins_for_one_race_and_driver(spark):
    rows = feed(spark, "results", [dict(result_id=7, race_id=1, driver_id=1, file_date=D1),
                                   dict(result_id=5, race_id=1, driver_id=1, grid=3, file_date=D1)])
    loadable, _ = prepare.fact_split("results", rows)
    assert collect(prepare.results(loadable), "result_id", "grid") == [(5, 3)]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "race_year int, driver_name string, team_name string, calculated_points int")


def test_threshold_is_strict_and_applies_before_ranking(spark):
    rows = [(2000, "A", "T", 10)] * 50 + [(2000, "B", "T", 9)] * 51
    ranked = reports.ranked_drivers(_scores(spark, rows)).collect()
    assert [(r.driver_name, r.driver_rank) for r in ranked] == [("B", 1)]


def test_era_keeps_both_end_seasons(spark):
    rows = [(y, "A", "T", 5) for y in (2000, 2001, 2020, 2021) for _ in range(20)]
    out = reports.dominant_drivers_era(_scores(spark, rows), 2001, 2020, more_than=10).collect()[0]
    assert out.total_races == 40


def test_top_seasons_take_tied_names_and_all_their_seasons(spark):
    rows = []
    for i, avg in enumerate([10, 9, 9, 8, 7, 6, 5, 4, 3, 2, 2, 1]):
        rows += [(2000 + (j % 3), f"N{i}", "T", avg) for j in range(60)]
    out = reports.top_driver_seasons(_scores(spark, rows))
    names = {r.driver_name for r in out.collect()}
    assert len(names) == 11 and "N11" not in names
    first = out.collect()[0]
    assert first.race_year == 2000
    years = [r.race_year for r in out.collect()]
    assert years == sorted(years)


def test_report_orders(spark):
    rows = [(2000, "A", "T", 10)] * 3 + [(2000, "B", "T", 4)] * 10 + [(2000, "C", "T", 7)] * 5
    scores = _scores(spark, rows)
    assert [r.driver_name for r in reports.driver_totals(scores).collect()] == ["B", "C", "A"]
    assert [r.driver_name for r in reports.driver_averages(scores).collect()] == ["A", "C", "B"]
