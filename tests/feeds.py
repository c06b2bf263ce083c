"""Small feed tables built in tests, with defaults for the columns a case does not set.

All rows here are invented for the tests.
"""

from __future__ import annotations

from paddock.sources.schemas import feed_schema

DEFAULTS = {
    "circuits": dict(circuit_ref="c", name="Circuit", location="Town", country="Land", lat=1.0, lng=2.0, alt=10,
                     url="u"),
    "races": dict(season=2020, round_no=1, circuit_id=1, name="Race", race_date="2020-03-01",
                  start_time="14:00:00", url="u"),
    "constructors": dict(constructor_ref="t", name="Team", nationality="Land", url="u"),
    "drivers": dict(driver_ref="d", number=1, code="DRV", forename="Ana", surname="Silva", dob="1990-01-01",
                    nationality="Land", url="u"),
    "results": dict(constructor_id=1, car_number=1, grid=1, position=1, position_text="1", position_order=1,
                    points="25", laps=50, finish_time="1:30:00.000", milliseconds=5400000, fastest_lap=10,
                    fastest_lap_rank=1, fastest_lap_time="1:20.000", fastest_lap_speed=200.0, status_id=1),
    "pit_stops": dict(lap=10, time_of_day="14:30:00", duration="22.000", milliseconds=22000),
    "lap_times": dict(position=1, lap_time="1:30.000", milliseconds=90000),
    "qualifying": dict(constructor_id=1, car_number=1, position=1, q1="1:30.000", q2=None, q3=None),
}


def feed(spark, table: str, rows: list[dict]):
    """A feed DataFrame (declared schema plus file_date) from partial rows."""
    schema = feed_schema(table, with_file_date=True)
    full = []
    for r in rows:
        merged = {**DEFAULTS[table], **r}
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def dims(spark, file_dates, circuits=(1,), races=(), drivers=(), constructors=(1,)):
    """Dimension feeds carried in full by every delivery in ``file_dates``."""
    out = {
        "circuits": feed(spark, "circuits", [dict(circuit_id=c, file_date=d) for d in file_dates for c in circuits]),
        "constructors": feed(
            spark, "constructors",
            [dict(constructor_id=k, name=f"Team {k}", file_date=d) for d in file_dates for k in constructors],
        ),
        "races": feed(spark, "races", [dict(r, file_date=d) for d in file_dates for r in races]),
        "drivers": feed(spark, "drivers", [dict(r, file_date=d) for d in file_dates for r in drivers]),
    }
    return out
