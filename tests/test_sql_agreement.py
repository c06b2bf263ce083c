"""Each job agrees with an SQL statement of its rules, run by DuckDB on the same tables.

The ``odd`` tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest

from paddock import entrypoints as E
from paddock.plans import expected_sql as X
from tests.conftest import duck

PAIRS = [
    (E.driver_standings, X.DRIVER_STANDINGS_SQL),
    (E.constructor_standings, X.CONSTRUCTOR_STANDINGS_SQL),
    (E.race_results, X.RACE_RESULTS_SQL),
    (E.calculated_race_results, X.CALCULATED_RACE_RESULTS_SQL),
    (E.driver_totals, X.DRIVER_TOTALS_SQL),
    (E.driver_averages, X.DRIVER_AVERAGES_SQL),
    (E.dominant_drivers, X.DOMINANT_DRIVERS_SQL),
    (E.dominant_drivers_era, X.DOMINANT_DRIVERS_ERA_SQL),
    (E.ranked_drivers, X.RANKED_DRIVERS_SQL),
    (E.top_driver_seasons, X.TOP_DRIVER_SEASONS_SQL),
    (E.team_totals, X.TEAM_TOTALS_SQL),
    (E.team_averages, X.TEAM_AVERAGES_SQL),
    (E.dominant_teams, X.DOMINANT_TEAMS_SQL),
    (E.dominant_teams_era, X.DOMINANT_TEAMS_ERA_SQL),
    (E.ranked_teams, X.RANKED_TEAMS_SQL),
    (E.top_team_seasons, X.TOP_TEAM_SEASONS_SQL),
    (E.season_champions, X.SEASON_CHAMPIONS_SQL),
    (E.fastest_lap_per_race, X.FASTEST_LAP_PER_RACE_SQL),
    (E.circuit_lap_records, X.CIRCUIT_LAP_RECORDS_SQL),
    (E.laps_led_per_season, X.LAPS_LED_PER_SEASON_SQL),
    (E.gap_to_leader, X.GAP_TO_LEADER_SQL),
    (E.lap_position_changes, X.LAP_POSITION_CHANGES_SQL),
    (E.lap_time_consistency, X.LAP_TIME_CONSISTENCY_SQL),
    (E.neutralised_laps, X.NEUTRALISED_LAPS_SQL),
    (E.pit_stop_summary, X.PIT_STOP_SUMMARY_SQL),
    (E.undercut_gains, X.UNDERCUT_GAINS_SQL),
    (E.stint_lengths, X.STINT_LENGTHS_SQL),
    (E.pit_stop_outliers, X.PIT_STOP_OUTLIERS_SQL),
    (E.positions_gained, X.POSITIONS_GAINED_SQL),
    (E.championship_progression, X.CHAMPIONSHIP_PROGRESSION_SQL),
    (E.teammate_head_to_head, X.TEAMMATE_HEAD_TO_HEAD_SQL),
    (E.driver_career_summary, X.DRIVER_CAREER_SUMMARY_SQL),
    (E.constructor_reliability, X.CONSTRUCTOR_RELIABILITY_SQL),
    (E.qualifying_progression, X.QUALIFYING_PROGRESSION_SQL),
    (E.pole_to_win_conversion, X.POLE_TO_WIN_CONVERSION_SQL),
    (E.qualifying_gap_to_pole, X.QUALIFYING_GAP_TO_POLE_SQL),
    (E.results_lap_reconciliation, X.RESULTS_LAP_RECONCILIATION_SQL),
    (E.fastest_lap_reconciliation, X.FASTEST_LAP_RECONCILIATION_SQL),
    (E.feed_completeness, X.FEED_COMPLETENESS_SQL),
    (E.delivery_quality_report, X.DELIVERY_QUALITY_REPORT_SQL),
    (E.orphan_references, X.ORPHAN_REFERENCES_SQL),
    (E.namesake_drivers, X.NAMESAKE_DRIVERS_SQL),
    (E.nonintegral_points, X.NONINTEGRAL_POINTS_SQL),
    (E.driver_history_scd2, X.DRIVER_HISTORY_SCD2_SQL),
    (E.resent_races, X.RESENT_RACES_SQL),
    (E.touched_seasons, X.TOUCHED_SEASONS_SQL),
    (E.rows_per_delivery, X.ROWS_PER_DELIVERY_SQL),
    (E.rows_per_race, X.ROWS_PER_RACE_SQL),
    (E.rows_per_season, X.ROWS_PER_SEASON_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, odd, odd_duck, job, sql):
    cur = odd_duck.execute(sql)
    cols = [c[0] for c in cur.description]
    expected = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in job(spark, odd).collect())
    assert got == expected
