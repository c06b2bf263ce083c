"""SQL statements of what the marts and reports return, over the feed tables.

Each constant is a standalone query for DuckDB (and mostly Spark SQL) over the
eight feed tables registered as views under their names. The tests run them
next to the DataFrame jobs and compare the rows; they restate the rules
of the jobs independently of the DataFrame code.
"""

from __future__ import annotations

# Current processed results: per race the latest delivery carrying it (rows
# with a NULL load key are quarantined first), one row per race and driver
# with the lowest result_id, points parsed when the text is a whole number.
_CURRENT_RESULTS = """
res_ok AS (
  SELECT * FROM results
  WHERE result_id IS NOT NULL AND race_id IS NOT NULL AND driver_id IS NOT NULL
),
res_pick AS (
  SELECT *, row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id) AS rn
  FROM (SELECT DISTINCT * FROM res_ok)
),
res_all AS (
  SELECT result_id, race_id, driver_id, constructor_id, car_number, grid, position, position_text,
         position_order,
         CASE WHEN regexp_matches(points, '^[+-]?[0-9]+$') THEN TRY_CAST(points AS INTEGER) END AS points,
         laps, finish_time, milliseconds, fastest_lap, fastest_lap_rank, fastest_lap_time,
         fastest_lap_speed, file_date
  FROM res_pick WHERE rn = 1
),
res_cur AS (
  SELECT a.* FROM res_all a
  JOIN (SELECT race_id, max(file_date) AS fd FROM res_ok GROUP BY race_id) m
    ON a.race_id = m.race_id AND a.file_date = m.fd
)"""

_DIMENSIONS = """
races_d AS (SELECT DISTINCT * FROM races),
circuits_d AS (SELECT DISTINCT * FROM circuits),
drivers_d AS (SELECT DISTINCT * FROM drivers),
constructors_d AS (SELECT DISTINCT * FROM constructors)"""

_RACE_RESULTS = """
rr AS (
  SELECT r.race_id, ra.season AS race_year, ra.name AS race_name, c.location AS circuit_location,
         r.grid, r.fastest_lap, r.finish_time AS race_time, r.points,
         d.forename || ' ' || d.surname AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.position, r.file_date
  FROM res_cur r
  JOIN races_d ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  JOIN circuits_d c ON c.circuit_id = ra.circuit_id AND c.file_date = r.file_date
  JOIN drivers_d d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_d k ON k.constructor_id = r.constructor_id AND k.file_date = r.file_date
)"""

_PREFIX = "WITH " + ",".join([_CURRENT_RESULTS, _DIMENSIONS, _RACE_RESULTS])

RACE_RESULTS_SQL = (
    _PREFIX
    + """
SELECT race_id, race_year, race_name, circuit_location, grid, fastest_lap, race_time, points,
       driver_name, driver_number, driver_nationality, team, position, file_date
FROM rr"""
)

DRIVER_STANDINGS_SQL = (
    _PREFIX
    + """
SELECT race_year, driver_name, driver_nationality,
       CAST(sum(points) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM rr GROUP BY race_year, driver_name, driver_nationality"""
)

CONSTRUCTOR_STANDINGS_SQL = (
    _PREFIX
    + """
SELECT race_year, team,
       CAST(sum(points) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM rr GROUP BY race_year, team"""
)

# Scores: every delivery's top-ten finishes joined to the same delivery's
# drivers, constructors and races, merged on (driver_id, race_id) in
# delivery order. Audit stamps are left out (they depend on the run time).
_SCORES = """
scored AS (
  SELECT DISTINCT r.file_date, ra.season AS race_year, k.name AS team_name, r.driver_id,
         d.forename || ' ' || d.surname AS driver_name, r.race_id, r.position, r.points,
         11 - r.position AS calculated_points
  FROM res_all r
  JOIN drivers_d d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_d k ON k.constructor_id = r.constructor_id AND k.file_date = r.file_date
  JOIN races_d ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  WHERE r.position BETWEEN 1 AND 10
),
firsts AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date,
                             race_year, team_name, driver_name) = 1
),
lasts AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC,
                             race_year, team_name, driver_name) = 1
),
crr AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
         l.calculated_points
  FROM firsts f JOIN lasts l ON f.driver_id = l.driver_id AND f.race_id = l.race_id
)"""

_SCORES_PREFIX = "WITH " + ",".join([_CURRENT_RESULTS, _DIMENSIONS, _SCORES])

CALCULATED_RACE_RESULTS_SQL = _SCORES_PREFIX + "\nSELECT * FROM crr"


def _measures(key: str) -> str:
    return (
        f"{key}, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
        "CAST(count(*) AS BIGINT) AS total_races"
    )


def _totals(key: str) -> str:
    return _SCORES_PREFIX + f"\nSELECT {_measures(key)} FROM crr GROUP BY {key}"


def _averages(key: str, where: str = "", having: str = "") -> str:
    return (
        _SCORES_PREFIX
        + f"\nSELECT {_measures(key)}, avg(calculated_points) AS avg_points FROM crr {where} "
        f"GROUP BY {key} {having}"
    )


def _ranked(key: str, rank_col: str, more_than: int) -> str:
    return (
        _SCORES_PREFIX
        + f"""
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_col}
FROM (SELECT {_measures(key)}, avg(calculated_points) AS avg_points FROM crr
      GROUP BY {key} HAVING count(*) > {more_than})"""
    )


def _top_seasons(key: str, more_than: int, k: int) -> str:
    return (
        _SCORES_PREFIX
        + f""",
ranked AS (
  SELECT {key} AS chosen, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rnk
  FROM crr GROUP BY {key} HAVING count(*) > {more_than}
)
SELECT race_year, {_measures(key)}, avg(calculated_points) AS avg_points
FROM crr WHERE {key} IN (SELECT chosen FROM ranked WHERE rnk <= {k})
GROUP BY race_year, {key}"""
    )


DRIVER_TOTALS_SQL = _totals("driver_name")
DRIVER_AVERAGES_SQL = _averages("driver_name")
DOMINANT_DRIVERS_SQL = _averages("driver_name", having="HAVING count(*) > 50")
DOMINANT_DRIVERS_ERA_SQL = _averages(
    "driver_name", where="WHERE race_year BETWEEN 2001 AND 2020", having="HAVING count(*) > 50"
)
RANKED_DRIVERS_SQL = _ranked("driver_name", "driver_rank", 50)
TOP_DRIVER_SEASONS_SQL = _top_seasons("driver_name", 50, 10)
TEAM_TOTALS_SQL = _totals("team_name")
TEAM_AVERAGES_SQL = _averages("team_name")
DOMINANT_TEAMS_SQL = _averages("team_name", having="HAVING count(*) > 50")
DOMINANT_TEAMS_ERA_SQL = _averages(
    "team_name", where="WHERE race_year BETWEEN 2001 AND 2020", having="HAVING count(*) > 100"
)
RANKED_TEAMS_SQL = _ranked("team_name", "team_rank", 50)
TOP_TEAM_SEASONS_SQL = _top_seasons("team_name", 50, 10)


# Current laps, stops and qualifying: per race the latest delivery carrying
# it, rows with a NULL load key dropped, repeats once. Current races: the
# races rows of the latest delivery.
_CURRENT_FACTS = """
laps_ok AS (
  SELECT DISTINCT * FROM lap_times
  WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
),
laps_cur AS (
  SELECT l.* FROM laps_ok l
  JOIN (SELECT race_id, max(file_date) AS fd FROM laps_ok GROUP BY race_id) m
    ON l.race_id = m.race_id AND l.file_date = m.fd
),
stops_ok AS (
  SELECT DISTINCT * FROM pit_stops
  WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop IS NOT NULL
),
stops_cur AS (
  SELECT s.* FROM stops_ok s
  JOIN (SELECT race_id, max(file_date) AS fd FROM stops_ok GROUP BY race_id) m
    ON s.race_id = m.race_id AND s.file_date = m.fd
),
quali_ok AS (
  SELECT DISTINCT * FROM qualifying
  WHERE qualify_id IS NOT NULL AND race_id IS NOT NULL AND driver_id IS NOT NULL
),
quali_cur AS (
  SELECT q.* FROM quali_ok q
  JOIN (SELECT race_id, max(file_date) AS fd FROM quali_ok GROUP BY race_id) m
    ON q.race_id = m.race_id AND q.file_date = m.fd
),
races_cur AS (
  SELECT DISTINCT race_id, season AS race_year, round_no AS round, circuit_id
  FROM races WHERE file_date = '2025-12-14'
)"""

_ALL = "WITH " + ",".join([_CURRENT_RESULTS, _DIMENSIONS, _RACE_RESULTS, _CURRENT_FACTS])


def _lap_ms(col: str) -> str:
    pat = r"'^([0-9]+):([0-9]{2})\.([0-9]{3})$'"
    return (
        f"CASE WHEN regexp_matches({col}, {pat}) THEN "
        f"CAST(regexp_extract({col}, {pat}, 1) AS BIGINT) * 60000 + "
        f"CAST(regexp_extract({col}, {pat}, 2) AS BIGINT) * 1000 + "
        f"CAST(regexp_extract({col}, {pat}, 3) AS BIGINT) END"
    )


def _is_lap(col: str) -> str:
    return rf"coalesce(regexp_matches({col}, '^([0-9]+):([0-9]{{2}})\.([0-9]{{3}})$'), false)"


FASTEST_LAP_PER_RACE_SQL = _ALL + """
SELECT l.race_id, l.driver_id, min(l.lap) AS lap, min(l.milliseconds) AS milliseconds
FROM laps_cur l
JOIN (SELECT race_id, min(milliseconds) AS ms FROM laps_cur GROUP BY race_id) b
  ON l.race_id = b.race_id AND l.milliseconds = b.ms
GROUP BY l.race_id, l.driver_id"""

CIRCUIT_LAP_RECORDS_SQL = _ALL + """,
timed AS (
  SELECT r.circuit_id, l.milliseconds, l.race_id, l.driver_id, l.lap, r.race_year
  FROM laps_cur l JOIN races_cur r ON l.race_id = r.race_id WHERE l.milliseconds IS NOT NULL
)
SELECT t.* FROM timed t
JOIN (SELECT circuit_id, min(milliseconds) AS ms FROM timed GROUP BY circuit_id) b
  ON t.circuit_id = b.circuit_id AND t.milliseconds = b.ms"""

LAPS_LED_PER_SEASON_SQL = _ALL + """
SELECT r.race_year, l.driver_id, CAST(count(*) AS BIGINT) AS laps_led,
       CAST(count(DISTINCT l.race_id) AS BIGINT) AS races_led
FROM laps_cur l JOIN races_cur r ON l.race_id = r.race_id
WHERE l.position = 1 GROUP BY r.race_year, l.driver_id"""

GAP_TO_LEADER_SQL = _ALL + """,
cum AS (
  SELECT race_id, driver_id, lap,
         CASE WHEN sum(CASE WHEN lap >= 1 AND milliseconds IS NOT NULL THEN 1 ELSE 0 END)
                   OVER w = lap
              THEN CAST(sum(CASE WHEN lap >= 1 THEN milliseconds END) OVER w AS BIGINT) END
           AS cumulative_ms
  FROM laps_cur
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT race_id, driver_id, lap, cumulative_ms,
       CAST(cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM cum"""

LAP_POSITION_CHANGES_SQL = _ALL + """,
steps AS (
  SELECT a.race_id, a.driver_id, a.lap, a.position, p.position - a.position AS d
  FROM laps_cur a LEFT JOIN laps_cur p
    ON p.race_id = a.race_id AND p.driver_id = a.driver_id AND p.lap = a.lap - 1
)
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps,
       arg_min_null(position, lap) AS first_position, arg_max_null(position, lap) AS last_position,
       CAST(coalesce(sum(CASE WHEN d > 0 THEN d END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN d < 0 THEN -d END), 0) AS BIGINT) AS places_lost
FROM steps GROUP BY race_id, driver_id"""

LAP_TIME_CONSISTENCY_SQL = _ALL + """
SELECT l.race_id, l.driver_id, CAST(count(*) AS BIGINT) AS counted_laps,
       avg(l.milliseconds) AS mean_ms, stddev_samp(l.milliseconds) AS stddev_ms
FROM laps_cur l
WHERE l.lap > 1 AND l.milliseconds IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stops_cur s
                  WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap)
GROUP BY l.race_id, l.driver_id"""

NEUTRALISED_LAPS_SQL = _ALL + """,
per_lap AS (SELECT race_id, lap, median(milliseconds) AS lap_median FROM laps_cur
            WHERE milliseconds IS NOT NULL GROUP BY race_id, lap),
per_race AS (SELECT race_id, median(milliseconds) AS race_median FROM laps_cur
             WHERE milliseconds IS NOT NULL AND lap <> 1 GROUP BY race_id)
SELECT p.race_id, p.lap, CAST(p.lap_median AS DOUBLE) AS lap_median,
       CAST(r.race_median AS DOUBLE) AS race_median
FROM per_lap p JOIN per_race r ON p.race_id = r.race_id
WHERE p.lap_median > 1.2 * r.race_median"""

UNDERCUT_GAINS_SQL = _ALL + """,
pits AS (SELECT DISTINCT race_id, driver_id, lap FROM stops_cur WHERE lap IS NOT NULL),
tries AS (
  SELECT p.race_id, p.driver_id, p.lap, r.driver_id AS rival_id,
         (SELECT min(q.lap) FROM pits q WHERE q.race_id = p.race_id AND q.driver_id = r.driver_id AND q.lap >= p.lap)
           AS rival_lap
  FROM pits p
  JOIN laps_cur l ON l.race_id = p.race_id AND l.driver_id = p.driver_id AND l.lap = p.lap - 1
  JOIN laps_cur r ON r.race_id = p.race_id AND r.lap = p.lap - 1 AND r.position = l.position - 1
),
spans AS (
  SELECT t.race_id, t.driver_id, t.lap, t.rival_id, t.rival_lap,
         count(x.milliseconds) FILTER (WHERE x.driver_id = t.driver_id) AS own_laps,
         sum(x.milliseconds) FILTER (WHERE x.driver_id = t.driver_id) AS own_ms,
         max(x.position) FILTER (WHERE x.driver_id = t.driver_id AND x.lap = t.rival_lap + 1) AS own_place,
         count(x.milliseconds) FILTER (WHERE x.driver_id = t.rival_id) AS rival_laps,
         sum(x.milliseconds) FILTER (WHERE x.driver_id = t.rival_id) AS rival_ms,
         max(x.position) FILTER (WHERE x.driver_id = t.rival_id AND x.lap = t.rival_lap + 1) AS rival_place
  FROM tries t
  LEFT JOIN laps_cur x ON x.race_id = t.race_id AND x.driver_id IN (t.driver_id, t.rival_id)
    AND x.lap BETWEEN t.lap AND t.rival_lap + 1
  WHERE t.rival_lap BETWEEN t.lap + 1 AND t.lap + 5
  GROUP BY ALL
)
SELECT race_id, driver_id, lap, rival_id, rival_lap,
       CAST(CASE WHEN own_laps = rival_lap + 2 - lap AND rival_laps = rival_lap + 2 - lap THEN rival_ms - own_ms END
            AS BIGINT) AS gained_ms,
       own_place < rival_place AS passed
FROM spans"""

PIT_STOP_SUMMARY_SQL = _ALL + """
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       avg(milliseconds) AS avg_ms, max(milliseconds) AS longest_ms
FROM stops_cur GROUP BY race_id, driver_id"""

STINT_LENGTHS_SQL = _ALL + """,
last AS (SELECT race_id, driver_id, max(lap) AS last_lap FROM laps_cur GROUP BY race_id, driver_id),
bounds AS (
  SELECT DISTINCT s.race_id, s.driver_id, s.lap FROM stops_cur s
  JOIN last l ON s.race_id = l.race_id AND s.driver_id = l.driver_id
  WHERE s.lap IS NOT NULL AND s.lap < l.last_lap
),
ends AS (
  SELECT race_id, driver_id, lap AS end_lap FROM bounds
  UNION ALL SELECT race_id, driver_id, last_lap FROM last
),
stints AS (
  SELECT race_id, driver_id,
         CAST(row_number() OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) AS INTEGER) AS stint,
         CAST(coalesce(lag(end_lap) OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) + 1, 1) AS INTEGER)
           AS first_lap,
         end_lap AS last_lap
  FROM ends
)
SELECT race_id, driver_id, stint, first_lap, last_lap, CAST(last_lap - first_lap + 1 AS INTEGER) AS laps
FROM stints"""

PIT_STOP_OUTLIERS_SQL = _ALL + """,
timed AS (
  SELECT s.race_id, s.driver_id, s.stop, s.milliseconds, r.circuit_id, r.race_year
  FROM stops_cur s JOIN races_cur r ON s.race_id = r.race_id WHERE s.milliseconds IS NOT NULL
),
med AS (SELECT circuit_id, race_year, median(milliseconds) AS median_ms FROM timed GROUP BY ALL),
mad AS (
  SELECT t.circuit_id, t.race_year, median(abs(t.milliseconds - m.median_ms)) AS mad_ms
  FROM timed t JOIN med m USING (circuit_id, race_year) GROUP BY ALL
)
SELECT t.race_id, t.driver_id, t.stop, t.milliseconds, t.circuit_id, t.race_year,
       CAST(m.median_ms AS DOUBLE) AS median_ms, CAST(d.mad_ms AS DOUBLE) AS mad_ms
FROM timed t JOIN med m USING (circuit_id, race_year) JOIN mad d USING (circuit_id, race_year)
WHERE d.mad_ms > 0 AND t.milliseconds > m.median_ms + 5 * d.mad_ms"""

POSITIONS_GAINED_SQL = _ALL + """
SELECT r.race_year, x.driver_id, CAST(count(*) AS BIGINT) AS classified_starts,
       CAST(sum(x.grid - x.position) AS BIGINT) AS total_gained, avg(x.grid - x.position) AS avg_gained,
       CAST(max(x.grid - x.position) AS INTEGER) AS best_gain
FROM res_cur x JOIN races_cur r ON x.race_id = r.race_id
WHERE x.grid > 0 AND x.position IS NOT NULL GROUP BY r.race_year, x.driver_id"""

CHAMPIONSHIP_PROGRESSION_SQL = _ALL + """,
scored AS (
  SELECT r.race_year, r.round, x.driver_id, coalesce(x.points, 0) AS points
  FROM res_cur x JOIN races_cur r ON x.race_id = r.race_id
),
rounds AS (SELECT DISTINCT race_year, round FROM scored),
firsts AS (SELECT race_year, driver_id, min(round) AS first_round FROM scored GROUP BY ALL),
grid AS (
  SELECT f.race_year, o.round, f.driver_id FROM firsts f
  JOIN rounds o ON o.race_year = f.race_year AND o.round >= f.first_round
),
cum AS (
  SELECT g.race_year, g.round, g.driver_id,
         CAST((SELECT sum(s.points) FROM scored s WHERE s.race_year = g.race_year
               AND s.driver_id = g.driver_id AND s.round <= g.round) AS BIGINT) AS cumulative_points
  FROM grid g
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year, round ORDER BY cumulative_points DESC) AS INTEGER)
          AS standing
FROM cum"""

TEAMMATE_HEAD_TO_HEAD_SQL = _ALL + """,
r AS (SELECT ra.race_year, x.race_id, x.constructor_id, x.driver_id, x.position_order
      FROM res_cur x JOIN races_cur ra ON x.race_id = ra.race_id)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       CAST(count(DISTINCT a.race_id) AS BIGINT) AS races_together,
       CAST(count(DISTINCT CASE WHEN a.position_order < b.position_order THEN a.race_id END) AS BIGINT) AS a_ahead,
       CAST(count(DISTINCT CASE WHEN b.position_order < a.position_order THEN a.race_id END) AS BIGINT) AS b_ahead
FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id"""

DRIVER_CAREER_SUMMARY_SQL = _ALL + """,
names AS (
  SELECT driver_id, CASE WHEN count(DISTINCT nm) = 1 AND count(*) FILTER (WHERE nm IS NULL) = 0
                         THEN max(nm) END AS name
  FROM (SELECT driver_id, forename || ' ' || surname AS nm FROM drivers WHERE file_date = '2025-12-14')
  GROUP BY driver_id
),
poles AS (
  SELECT q.driver_id, count(*) AS poles FROM quali_cur q
  WHERE q.position = 1 AND q.race_id IN (SELECT race_id FROM races_cur) GROUP BY q.driver_id
)
SELECT x.driver_id, n.name, min(r.race_year) AS first_season, max(r.race_year) AS last_season,
       CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE x.position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE x.position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
       CAST(coalesce(max(p.poles), 0) AS BIGINT) AS poles,
       CAST(coalesce(sum(x.points), 0) AS BIGINT) AS points
FROM res_cur x JOIN races_cur r ON x.race_id = r.race_id
LEFT JOIN names n ON n.driver_id = x.driver_id LEFT JOIN poles p ON p.driver_id = x.driver_id
GROUP BY x.driver_id, n.name"""

CONSTRUCTOR_RELIABILITY_SQL = _ALL + """
SELECT r.race_year, x.constructor_id, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(x.position) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE x.position_text = 'R') AS BIGINT) AS retired,
       count(*) FILTER (WHERE x.position_text = 'R') / count(*) AS retirement_rate
FROM res_cur x JOIN races_cur r ON x.race_id = r.race_id GROUP BY r.race_year, x.constructor_id"""

QUALIFYING_PROGRESSION_SQL = _ALL + f"""
SELECT r.race_year, q.driver_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE {_is_lap('q.q2')}) AS BIGINT) AS reached_q2,
       CAST(count(*) FILTER (WHERE {_is_lap('q.q3')}) AS BIGINT) AS reached_q3,
       CAST(count(*) FILTER (WHERE q.position = 1) AS BIGINT) AS poles
FROM quali_cur q JOIN races_cur r ON q.race_id = r.race_id GROUP BY r.race_year, q.driver_id"""

POLE_TO_WIN_CONVERSION_SQL = _ALL + """,
poles AS (SELECT race_id, min(driver_id) AS driver_id FROM quali_cur WHERE position = 1
          GROUP BY race_id HAVING count(*) = 1),
counted AS (
  SELECT r.race_year, p.race_id,
         EXISTS (SELECT 1 FROM res_cur x WHERE x.race_id = p.race_id AND x.driver_id = p.driver_id
                 AND x.position = 1) AS won
  FROM poles p JOIN races_cur r ON p.race_id = r.race_id
)
SELECT race_year, CAST(count(*) AS BIGINT) AS pole_races,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS pole_wins,
       count(*) FILTER (WHERE won) / count(*) AS conversion
FROM counted GROUP BY race_year"""

QUALIFYING_GAP_TO_POLE_SQL = _ALL + f""",
best AS (
  SELECT race_id, driver_id,
         min(list_min([{_lap_ms('q1')}, {_lap_ms('q2')}, {_lap_ms('q3')}])) AS best_ms
  FROM quali_cur GROUP BY race_id, driver_id
),
timed AS (SELECT * FROM best WHERE best_ms IS NOT NULL)
SELECT t.race_id, t.driver_id, CAST(t.best_ms AS BIGINT) AS best_ms,
       CAST(t.best_ms - p.pole AS BIGINT) AS gap_ms, 100.0 * (t.best_ms - p.pole) / p.pole AS gap_pct
FROM timed t JOIN (SELECT race_id, min(best_ms) AS pole FROM timed GROUP BY race_id) p
  ON t.race_id = p.race_id"""

RESULTS_LAP_RECONCILIATION_SQL = _ALL + """,
counts AS (SELECT race_id, driver_id, count(*) AS n FROM laps_cur GROUP BY race_id, driver_id)
SELECT x.race_id, x.driver_id, x.laps AS result_laps, CAST(coalesce(c.n, 0) AS BIGINT) AS lap_rows
FROM res_cur x LEFT JOIN counts c ON c.race_id = x.race_id AND c.driver_id = x.driver_id
WHERE x.laps IS NULL OR x.laps <> coalesce(c.n, 0)"""

FASTEST_LAP_RECONCILIATION_SQL = _ALL + f""",
rec AS (SELECT race_id, driver_id, min(milliseconds) AS ms FROM laps_cur GROUP BY race_id, driver_id),
rep AS (SELECT race_id, driver_id, {_lap_ms('fastest_lap_time')} AS reported_ms FROM res_cur
        WHERE {_is_lap('fastest_lap_time')})
SELECT p.race_id, p.driver_id, CAST(p.reported_ms AS BIGINT) AS reported_ms, CAST(r.ms AS BIGINT) AS recorded_ms
FROM rep p LEFT JOIN rec r ON r.race_id = p.race_id AND r.driver_id = p.driver_id
WHERE r.ms IS NULL OR r.ms <> p.reported_ms"""

FEED_COMPLETENESS_SQL = _ALL + """,
c AS (
  SELECT r.race_id, r.race_year,
         CAST((SELECT count(*) FROM res_cur x WHERE x.race_id = r.race_id) AS BIGINT) AS result_rows,
         CAST((SELECT count(*) FROM laps_cur x WHERE x.race_id = r.race_id) AS BIGINT) AS lap_rows,
         CAST((SELECT count(*) FROM stops_cur x WHERE x.race_id = r.race_id) AS BIGINT) AS stop_rows,
         CAST((SELECT count(*) FROM quali_cur x WHERE x.race_id = r.race_id) AS BIGINT) AS qualifying_rows
  FROM races_cur r
)
SELECT *, result_rows > 0 AND lap_rows > 0 AND qualifying_rows > 0 AS complete FROM c"""

NONINTEGRAL_POINTS_SQL = _ALL + """,
raw_cur AS (
  SELECT p.* FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id) AS rn
    FROM (SELECT DISTINCT * FROM res_ok)) p
  JOIN (SELECT race_id, max(file_date) AS fd FROM res_ok GROUP BY race_id) m
    ON p.race_id = m.race_id AND p.file_date = m.fd
  WHERE rn = 1
)
SELECT race_id, driver_id, points AS points_text,
       CASE WHEN regexp_matches(trim(points), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(points) AS DOUBLE) END AS points_value
FROM raw_cur WHERE NOT coalesce(regexp_matches(points, '^[+-]?[0-9]+$'), false)"""

RESENT_RACES_SQL = """
WITH per AS (
  SELECT file_date, race_id, count(*) AS n FROM (SELECT DISTINCT * FROM results WHERE race_id IS NOT NULL)
  GROUP BY file_date, race_id
),
seq AS (
  SELECT file_date, race_id, n,
         lag(file_date) OVER (PARTITION BY race_id ORDER BY file_date) AS previous_file_date,
         lag(n) OVER (PARTITION BY race_id ORDER BY file_date) AS previous_n
  FROM per
)
SELECT file_date, race_id, previous_file_date, CAST(previous_n AS BIGINT) AS previous_rows,
       CAST(n AS BIGINT) AS rows
FROM seq WHERE previous_file_date IS NOT NULL"""

ROWS_PER_SEASON_SQL = (
    _PREFIX
    + """
SELECT 'driver_standings' AS table_name, race_year, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT race_year, driver_name, driver_nationality FROM rr) GROUP BY race_year
UNION ALL
SELECT 'constructor_standings', race_year, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT race_year, team FROM rr) GROUP BY race_year"""
)

ROWS_PER_RACE_SQL = _ALL + """
SELECT 'lap_times' AS table_name, race_id, CAST(count(*) AS BIGINT) AS rows FROM laps_cur GROUP BY race_id
UNION ALL SELECT 'qualifying', race_id, CAST(count(*) AS BIGINT) FROM quali_cur GROUP BY race_id
UNION ALL SELECT 'race_results', race_id, CAST(count(*) AS BIGINT) FROM rr GROUP BY race_id"""

ROWS_PER_DELIVERY_SQL = _ALL + """
SELECT 'results' AS table_name, file_date, CAST(count(*) AS BIGINT) AS rows FROM res_cur GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, CAST(count(*) AS BIGINT) FROM stops_cur GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, CAST(count(*) AS BIGINT) FROM laps_cur GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, CAST(count(*) AS BIGINT) FROM quali_cur GROUP BY file_date"""

ORPHAN_REFERENCES_SQL = _ALL + """,
dims AS (
  SELECT 'races' AS dim, race_id AS id FROM races WHERE file_date = '2025-12-14'
  UNION SELECT 'drivers', driver_id FROM drivers WHERE file_date = '2025-12-14'
  UNION SELECT 'constructors', constructor_id FROM constructors WHERE file_date = '2025-12-14'
  UNION SELECT 'circuits', circuit_id FROM circuits WHERE file_date = '2025-12-14'
),
refs AS (
  SELECT 'results' AS table_name, 'race_id' AS column_name, 'races' AS dim, race_id AS id FROM res_cur
  UNION ALL SELECT 'results', 'driver_id', 'drivers', driver_id FROM res_cur
  UNION ALL SELECT 'results', 'constructor_id', 'constructors', constructor_id FROM res_cur
  UNION ALL SELECT 'pit_stops', 'race_id', 'races', race_id FROM stops_cur
  UNION ALL SELECT 'pit_stops', 'driver_id', 'drivers', driver_id FROM stops_cur
  UNION ALL SELECT 'lap_times', 'race_id', 'races', race_id FROM laps_cur
  UNION ALL SELECT 'lap_times', 'driver_id', 'drivers', driver_id FROM laps_cur
  UNION ALL SELECT 'qualifying', 'race_id', 'races', race_id FROM quali_cur
  UNION ALL SELECT 'qualifying', 'driver_id', 'drivers', driver_id FROM quali_cur
  UNION ALL SELECT 'qualifying', 'constructor_id', 'constructors', constructor_id FROM quali_cur
  UNION ALL SELECT 'races', 'circuit_id', 'circuits', circuit_id FROM races_cur
)
SELECT table_name, column_name, CAST(id AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS rows
FROM refs r WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.dim = r.dim AND d.id = r.id)
GROUP BY table_name, column_name, id"""

TOUCHED_SEASONS_SQL = (
    _PREFIX.replace("res_all a\n  JOIN (SELECT race_id, max(file_date) AS fd FROM res_ok GROUP BY race_id) m\n"
                    "    ON a.race_id = m.race_id AND a.file_date = m.fd",
                    "res_all a WHERE a.file_date = '2025-12-14'")
    + "\nSELECT DISTINCT race_year FROM rr"
)

SEASON_CHAMPIONS_SQL = (
    _PREFIX
    + """,
ds AS (
  SELECT race_year, driver_name AS name, sum(points) AS tp, count(*) FILTER (WHERE position = 1) AS w,
         rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                      count(*) FILTER (WHERE position = 1) DESC) AS rnk
  FROM rr GROUP BY race_year, driver_name, driver_nationality
),
cs AS (
  SELECT race_year, team AS name, sum(points) AS tp, count(*) FILTER (WHERE position = 1) AS w,
         rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                      count(*) FILTER (WHERE position = 1) DESC) AS rnk
  FROM rr GROUP BY race_year, team
)
SELECT race_year, 'driver' AS kind, name, CAST(tp AS BIGINT) AS total_points, CAST(w AS BIGINT) AS wins
FROM ds WHERE rnk = 1
UNION ALL
SELECT race_year, 'team', name, CAST(tp AS BIGINT), CAST(w AS BIGINT) FROM cs WHERE rnk = 1"""
)


def _quality(table: str, keys: list[str]) -> str:
    cols = "*"
    null_cond = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, t.file_date, CAST(t.n AS BIGINT) AS rows, CAST(t.n - t.d AS BIGINT) AS repeated_rows,
       CAST(t.nk AS BIGINT) AS null_key_rows, CAST(coalesce(c.ck, 0) AS BIGINT) AS conflicting_keys
FROM (SELECT file_date, count(*) AS n, count(*) FILTER (WHERE {null_cond}) AS nk,
             (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} i WHERE i.file_date IS NOT DISTINCT FROM o.file_date)) AS d
      FROM {table} o GROUP BY file_date) t
LEFT JOIN (SELECT file_date, count(*) AS ck FROM (
             SELECT file_date, {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE NOT ({null_cond})
             GROUP BY file_date, {key_list} HAVING count(*) > 1) GROUP BY file_date) c
  ON c.file_date IS NOT DISTINCT FROM t.file_date"""


DELIVERY_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _quality(t, k)
    for t, k in [
        ("circuits", ["circuit_id"]),
        ("constructors", ["constructor_id"]),
        ("drivers", ["driver_id"]),
        ("races", ["race_id"]),
        ("results", ["race_id", "driver_id"]),
        ("pit_stops", ["race_id", "driver_id", "stop"]),
        ("lap_times", ["race_id", "driver_id", "lap"]),
        ("qualifying", ["qualify_id"]),
    ]
)

NAMESAKE_DRIVERS_SQL = """
WITH k AS (
  SELECT driver_id, trim(nationality) AS nat,
         trim(regexp_replace(lower(nfc_normalize(forename || ' ' || surname)), '\\s+', ' ', 'g')) AS name_key
  FROM drivers WHERE file_date = '2025-12-14' AND forename IS NOT NULL AND surname IS NOT NULL
)
SELECT name_key, list_sort(list(DISTINCT driver_id)) AS driver_ids, list_sort(list(DISTINCT nat)) AS nationalities
FROM k GROUP BY name_key HAVING count(DISTINCT driver_id) >= 2"""

DRIVER_HISTORY_SCD2_SQL = """
WITH d AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS idx
           FROM (SELECT DISTINCT file_date FROM drivers WHERE file_date IS NOT NULL)),
c AS (
  SELECT DISTINCT x.driver_id, x.driver_ref, x.number, x.code, x.forename, x.surname, x.dob, x.nationality, d.idx
  FROM drivers x JOIN d ON x.file_date = d.file_date WHERE x.driver_id IS NOT NULL
),
g AS (
  SELECT *, idx - row_number() OVER (PARTITION BY driver_id, driver_ref, number, code, forename, surname, dob,
                                     nationality ORDER BY idx) AS grp
  FROM c
),
v AS (
  SELECT driver_id, driver_ref, number, code, forename, surname, dob, nationality,
         min(idx) AS f, max(idx) AS t
  FROM g GROUP BY driver_id, driver_ref, number, code, forename, surname, dob, nationality, grp
)
SELECT v.driver_id, v.driver_ref, v.number, v.code, v.forename, v.surname, v.dob, v.nationality,
       df.file_date AS valid_from, dt.file_date AS valid_to, dt.file_date IS NULL AS is_current
FROM v JOIN d df ON df.idx = v.f LEFT JOIN d dt ON dt.idx = v.t + 1"""
