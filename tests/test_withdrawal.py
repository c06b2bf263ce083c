"""Taking a delivery back, against the tables that the other deliveries make."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import current
from paddock.plans import chain, ingest, marts, withdrawal
from paddock.sources import storage
from paddock.sources.schemas import DIMENSIONS, FACTS, PRESENTATION_TABLES, processed_columns
from paddock.sources.storage import Warehouse
from tests.feeds import dims, feed

DATES = ["2024-01-01", "2024-02-01", "2024-03-01"]
STAMPS = ("data_source", "ingestion_time", "created_date", "updated_date")


def deliveries(spark):
    """Made-up feeds: race 1 is sent by all, 2 by the first two, 3 only by the second, 4 only by the third."""
    carried = {1: DATES, 2: DATES[:2], 3: DATES[1:2], 4: DATES[2:]}
    # The drivers swap places with each delivery, and the second one has nobody of number 3.
    finishes = [(r, d, 1 + (d + i) % 3, f) for r, dates in carried.items() for i, f in enumerate(dates)
                for d in (1, 2, 3) if (d, f) != (3, DATES[1])]
    races = [dict(race_id=r, season=2019 + r // 2) for r in (1, 2, 3, 4)]
    drivers = [dict(driver_id=d, surname=f"Driver {d}") for d in (1, 2, 3)]
    out = dims(spark, DATES, races=races, drivers=drivers)
    out["drivers"] = out["drivers"].withColumn("forename", F.concat(F.lit("Of "), "file_date"))
    keys = [dict(race_id=r, driver_id=d, position=p, file_date=f) for r, d, p, f in finishes]
    out["results"] = feed(spark, "results", [dict(k, result_id=i) for i, k in enumerate(keys)])
    out["lap_times"] = feed(spark, "lap_times", [dict(k, lap=1) for k in keys])
    out["pit_stops"] = feed(spark, "pit_stops", [{**k, "stop": 1} for k in keys])
    out["qualifying"] = feed(spark, "qualifying", [dict(k, qualify_id=i) for i, k in enumerate(keys)])
    return out


def rows_of(tables):
    return {t: sorted(map(str, df.select(*[c for c in processed_columns(t) if c not in STAMPS]).collect()))
            for t, df in tables.items()}


def stored(spark, wh):
    tables = {t: ingest.read_processed(spark, wh, t) for t in DIMENSIONS + FACTS}
    return rows_of(tables | {t: chain._presentation(spark, wh, t) for t in PRESENTATION_TABLES})


def computed(feeds):
    """What the deliveries of some feeds make of each table."""
    tables = {t: current.dimension_at(feeds[t], t) for t in DIMENSIONS}
    tables |= {t: current.current_fact(feeds[t], t) for t in FACTS}
    results = marts.race_results(feeds)
    return rows_of(tables | {
        "race_results": results, "driver_standings": marts.driver_standings(results),
        "constructor_standings": marts.constructor_standings(results),
        "calculated_race_results": marts.calculated_race_results(feeds)})


@pytest.mark.parametrize("taken", DATES[1:])
def test_tables_are_as_if_the_delivery_had_never_come(spark, workdir, taken):
    feeds = deliveries(spark)
    wh = Warehouse(workdir, 1)
    chain.replay(spark, wh, feeds, with_presentation=True)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in withdrawal.withdraw(spark, wh, feeds, taken).collect()}
    expected = computed({t: df.where(F.col("file_date") != taken) for t, df in feeds.items()})
    assert stored(spark, wh) == expected
    assert {t: after for t, (_, after) in counts.items()} == {t: len(rows) for t, rows in expected.items()}
    again = withdrawal.withdraw(spark, wh, feeds, taken, now=dt.datetime(2030, 1, 1)).collect()
    assert all(r.rows_before == r.rows_after for r in again) and stored(spark, wh) == expected


def test_scores_of_many_races_share_a_bounded_number_of_folders(spark, workdir):
    wh, ids = Warehouse(workdir), [25 * i for i in range(1, 401)]
    fs = dims(spark, DATES[:2], races=[dict(race_id=r) for r in ids], drivers=[dict(driver_id=1)])
    rows = [dict(result_id=r, race_id=r, driver_id=1, position=1, file_date=DATES[0]) for r in ids]
    rows += [dict(result_id=r, race_id=r, driver_id=1, position=2, file_date=DATES[1]) for r in ids[::100]]
    chain.replay(spark, wh, fs | {"results": feed(spark, "results", rows)}, with_presentation=True)
    folders = storage.list_partition_values(spark, wh.presentation_path("calculated_race_results"), "race_bucket")
    assert len(folders) == ingest.SHARED_BUCKETS
    scores = chain._presentation(spark, wh, "calculated_race_results").select("race_id", "position").collect()
    assert sorted(map(tuple, scores)) == [(r, 2 if r in ids[::100] else 1) for r in ids]
