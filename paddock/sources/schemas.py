"""Declared schemas of the feeds and of the processed tables.

Feeds are never read with schema inference: every reader passes one of the
schemas below, so types are fixed and a bad value becomes NULL instead of
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed layouts, as a delivery carries them (one row per line of the feed file).
FEED_DDL = {
    "circuits": (
        "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "races": (
        "race_id BIGINT, season INT, round_no INT, circuit_id BIGINT, name STRING, "
        "race_date STRING, start_time STRING, url STRING"
    ),
    "constructors": (
        "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, url STRING"
    ),
    "drivers": (
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, forename STRING, "
        "surname STRING, dob STRING, nationality STRING, url STRING"
    ),
    "results": (
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, "
        "grid INT, position INT, position_text STRING, position_order INT, points STRING, laps INT, "
        "finish_time STRING, milliseconds INT, fastest_lap INT, fastest_lap_rank INT, "
        "fastest_lap_time STRING, fastest_lap_speed FLOAT, status_id INT"
    ),
    "pit_stops": (
        "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time_of_day STRING, duration STRING, "
        "milliseconds INT"
    ),
    "lap_times": (
        "race_id BIGINT, driver_id BIGINT, lap INT, position INT, lap_time STRING, milliseconds INT"
    ),
    "qualifying": (
        "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    # Names of the ways a result ends; only analyses read it.
    "status": "status_id BIGINT, status STRING",
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
TABLES = ("circuits", "races", "constructors", "drivers") + FACTS

# Columns that must be present for a fact row to be loaded; rows with a NULL in
# any of them (header lines read as data, for instance) go to quarantine.
LOAD_KEYS = {
    "results": ("result_id", "race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualify_id", "race_id", "driver_id"),
}

# Row identity inside one processed fact table.
FACT_KEYS = {
    "results": ("race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualify_id",),
}

# Key of each dimension, as used for validation and change reports.
DIMENSION_KEYS = {
    "circuits": "circuit_id",
    "constructors": "constructor_id",
    "drivers": "driver_id",
    "races": "race_id",
}

# Key columns used to validate raw deliveries.
DELIVERY_KEYS = {
    "circuits": ("circuit_id",),
    "constructors": ("constructor_id",),
    "drivers": ("driver_id",),
    "races": ("race_id",),
    "results": ("race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualify_id",),
}

LINEAGE_DDL = "data_source STRING, file_date STRING, ingestion_time TIMESTAMP"

PROCESSED_DDL = {
    "circuits": (
        "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
        "latitude DOUBLE, longitude DOUBLE, altitude INT, " + LINEAGE_DDL
    ),
    "races": (
        "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
        "race_timestamp TIMESTAMP, " + LINEAGE_DDL
    ),
    "constructors": (
        "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
        + LINEAGE_DDL
    ),
    "drivers": (
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, forename STRING, "
        "surname STRING, dob STRING, nationality STRING, name STRING, " + LINEAGE_DDL
    ),
    "results": (
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, "
        "grid INT, position INT, position_text STRING, position_order INT, points INT, laps INT, "
        "finish_time STRING, milliseconds INT, fastest_lap INT, fastest_lap_rank INT, "
        "fastest_lap_time STRING, fastest_lap_speed FLOAT, " + LINEAGE_DDL
    ),
    "pit_stops": (
        "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time_of_day STRING, duration STRING, "
        "milliseconds INT, " + LINEAGE_DDL
    ),
    "lap_times": (
        "race_id BIGINT, driver_id BIGINT, lap INT, position INT, lap_time STRING, milliseconds INT, "
        + LINEAGE_DDL
    ),
    "qualifying": (
        "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, car_number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING, " + LINEAGE_DDL
    ),
    "race_results": (
        "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
        "circuit_location STRING, grid INT, fastest_lap INT, race_time STRING, points INT, "
        "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
        "position INT, file_date STRING, ingestion_time TIMESTAMP"
    ),
    "driver_standings": (
        "race_year INT, driver_name STRING, driver_nationality STRING, total_points BIGINT, "
        "wins BIGINT, rank INT"
    ),
    "constructor_standings": (
        "race_year INT, team STRING, total_points BIGINT, wins BIGINT, rank INT"
    ),
    "calculated_race_results": (
        "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
        "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
        "updated_date TIMESTAMP"
    ),
}

PRESENTATION_TABLES = (
    "race_results",
    "driver_standings",
    "constructor_standings",
    "calculated_race_results",
)


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def struct_of(ddl: str) -> T.StructType:
    """A StructType from a DDL column list."""
    return T.StructType.fromDDL(ddl)


def feed_schema(table: str, with_file_date: bool = False) -> T.StructType:
    ddl = FEED_DDL[table]
    if with_file_date:
        ddl += ", file_date STRING"
    return struct_of(ddl)


def processed_columns(table: str) -> list[str]:
    return ddl_columns(PROCESSED_DDL[table])
