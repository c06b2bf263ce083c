"""How one delivery of each feed becomes rows of its processed table.

These are pure ``DataFrame -> DataFrame`` transforms; the stored loads
(``paddock.plans.ingest``), the streaming loads and the declarative current
state (``paddock.operators.current``) all use them, so the three agree.

Each function takes delivery rows that still carry ``file_date`` (and may hold
several deliveries; every step keeps ``file_date`` in its keys) and returns
processed columns with ``file_date`` kept. Lineage columns other than
``file_date`` are added by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.expressions import full_name, race_timestamp, whole_number
from paddock.operators.rows import dedupe_rows, keep_lowest, split_quarantine
from paddock.sources.schemas import FACT_KEYS, LOAD_KEYS, ddl_columns, FEED_DDL


def _raw(df: DataFrame, table: str) -> DataFrame:
    return df.select(*ddl_columns(FEED_DDL[table]), "file_date")


def circuits(rows: DataFrame) -> DataFrame:
    """Renames the coordinates to full words and drops ``url``, after removing repeats."""
    d = dedupe_rows(_raw(rows, "circuits"))
    return d.select(
        "circuit_id",
        "circuit_ref",
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        "file_date",
    )


def races(rows: DataFrame) -> DataFrame:
    """Season and round renamed; the start instant built from date and time texts."""
    d = dedupe_rows(_raw(rows, "races"))
    return d.select(
        "race_id",
        F.col("season").alias("race_year"),
        F.col("round_no").alias("round"),
        "circuit_id",
        "name",
        race_timestamp("race_date", "start_time").alias("race_timestamp"),
        "file_date",
    )


def constructors(rows: DataFrame) -> DataFrame:
    d = dedupe_rows(_raw(rows, "constructors"))
    return d.select("constructor_id", "constructor_ref", "name", "nationality", "file_date")


def drivers(rows: DataFrame) -> DataFrame:
    """Adds ``name``; repeats are removed before ``url`` is dropped, so url-only variants stay."""
    d = dedupe_rows(_raw(rows, "drivers"))
    return d.select(
        "driver_id",
        "driver_ref",
        "number",
        "code",
        "forename",
        "surname",
        "dob",
        "nationality",
        full_name("forename", "surname").alias("name"),
        "file_date",
    )


DIMENSION_PREPARE = {
    "circuits": circuits,
    "races": races,
    "constructors": constructors,
    "drivers": drivers,
}


def fact_split(table: str, rows: DataFrame, columns=None) -> tuple[DataFrame, DataFrame]:
    """Loadable rows and quarantined rows (a NULL in a load key) of a fact delivery.

    ``columns``, when given, keeps only those feed columns (plus the load
    keys, ``result_id`` for results, and ``file_date``), so the scan reads
    no more than a job uses. Rows that share a delivery and a key are
    copies, so picking one row per key is unaffected by the pruning.
    """
    if columns is None:
        return split_quarantine(_raw(rows, table), LOAD_KEYS[table])
    feed_cols = ddl_columns(FEED_DDL[table])
    wanted = set(columns) | set(LOAD_KEYS[table]) | set(FACT_KEYS[table])
    kept = [c for c in feed_cols if c in wanted]
    return split_quarantine(rows.select(*kept, "file_date"), LOAD_KEYS[table])


RESULT_COLUMNS = (
    "result_id", "race_id", "driver_id", "constructor_id", "car_number", "grid", "position", "position_text",
    "position_order", "points", "laps", "finish_time", "milliseconds", "fastest_lap", "fastest_lap_rank",
    "fastest_lap_time", "fastest_lap_speed",
)


def results(loadable: DataFrame) -> DataFrame:
    """One result per race and driver (lowest ``result_id``), points parsed, status dropped.

    Exact repeats collapse inside the same aggregate. Works on the full feed
    columns or on a pruned subset of them.
    """
    kept = keep_lowest(loadable, ["file_date", "race_id", "driver_id"], ["result_id"])
    present = set(kept.columns)
    cols = [
        whole_number("points").alias("points") if c == "points" else F.col(c)
        for c in RESULT_COLUMNS
        if c in present
    ]
    return kept.select(*cols, "file_date")


def _one_per_fact_key(table: str, loadable: DataFrame) -> DataFrame:
    """One row per delivery and key.

    The feeds promise that rows sharing a delivery and a key are copies, so
    removing exact repeats leaves one row per key; ``distinct`` is a hash
    aggregate with a map-side step.
    """
    kept = loadable.distinct()
    return kept.select(*[c for c in ddl_columns(FEED_DDL[table]) if c in kept.columns], "file_date")


def laps_of_delivery(loadable: DataFrame) -> DataFrame:
    """Laps of one delivery, repeats once, without ``file_date``: the same rows as ``lap_times`` gives.

    Nearly all laps differ, so a hash table of those seen holds them all; a
    small file has many millions. Sorted by race and driver, repeats lie side
    by side, and a sort can spill. Laps of a driver also take less room when
    stored together.
    """
    keys = ["race_id", "driver_id"]
    rows = loadable.select(*ddl_columns(FEED_DDL["lap_times"])).repartition(*keys)
    same = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy(F.lit(1))
    return rows.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def pit_stops(loadable: DataFrame) -> DataFrame:
    return _one_per_fact_key("pit_stops", loadable)


def lap_times(loadable: DataFrame) -> DataFrame:
    return _one_per_fact_key("lap_times", loadable)


def qualifying(loadable: DataFrame) -> DataFrame:
    """One row per ``qualify_id``; an empty session text becomes NULL."""
    kept = _one_per_fact_key("qualifying", loadable)
    return kept.withColumns({q: F.when(F.col(q) != "", F.col(q)) for q in ("q1", "q2", "q3") if q in kept.columns})


FACT_PREPARE = {
    "results": results,
    "pit_stops": pit_stops,
    "lap_times": lap_times,
    "qualifying": qualifying,
}
