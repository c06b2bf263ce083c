"""Tables that the catalog owns, and the changes that deliveries make."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.operators import current
from paddock.plans import chain, changes, ingest, managed
from paddock.sources.feeds import delivery_dates
from paddock.sources.schemas import DIMENSIONS, FACTS, processed_columns
from paddock.sources.storage import Warehouse
from tests.feeds import feed
from tests.test_incremental import D1, D2, D3, same_rows

NAMES = "t_managed"


@pytest.fixture(scope="module")
def loaded(spark, odd, tmp_path_factory):
    """The tables of the catalog after two deliveries, the last one loaded twice, and their statistics each time."""
    fs, wh = E.feeds(spark, odd), Warehouse(str(tmp_path_factory.mktemp("managed")))
    dates = delivery_dates(fs["results"])
    fs = {t: df.where(F.col("file_date").isin(dates[0], dates[-1])) for t, df in fs.items()}
    first = managed.load_managed(spark, wh, fs, NAMES, buckets=4).collect()
    again = managed.load_managed(spark, wh, fs, NAMES, dates=dates[-1:], buckets=4).collect()
    return fs, first, again


def test_statistics_agree_with_the_tables(spark, loaded):
    fs, first, again = loaded
    assert [r[:4] for r in first] == [r[:4] for r in again]
    found = {(r.table_name, r.column_name): r[2:] for r in again}
    for table in DIMENSIONS + FACTS:
        rows = spark.table(f"{NAMES}.{table}")
        expected = current.current_fact(fs[table], table) if table in FACTS else current.dimension_at(fs[table], table)
        assert same_rows(rows, expected) and set(rows.columns) == set(processed_columns(table))
        exact = rows.agg(F.count("*"), *[f(c) for c in rows.columns for f in (F.count, F.count_distinct)]).first()
        for i, c in enumerate(rows.columns):
            n, nulls, distinct = found[table, c]
            assert (n, nulls) == (exact[0], exact[0] - exact[1 + 2 * i])
            assert abs(distinct - exact[2 + 2 * i]) <= max(2, exact[2 + 2 * i] / 5), (table, c)
        assert spark.catalog.getTable(f"{NAMES}.{table}").tableType == "MANAGED"


def test_tables_are_joined_by_race_without_a_shuffle(spark, loaded):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without broadcasts, as for tables too large for them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql(f"""SELECT r.driver_id, l.milliseconds, s.duration, c.race_year FROM {NAMES}.results r
            JOIN {NAMES}.races c USING (race_id) JOIN {NAMES}.lap_times l USING (race_id) JOIN {NAMES}.pit_stops s USING (race_id)""")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan


def test_joins_are_planned_from_stored_row_counts(spark, loaded):
    rows = [spark.table(f"{NAMES}.{t}").count() for t in ("results", "races")]
    spark.conf.set("spark.sql.cbo.enabled", "true")
    try:
        joined = spark.sql(f"SELECT * FROM {NAMES}.results JOIN {NAMES}.races USING (race_id)")
        leaves = joined._jdf.queryExecution().optimizedPlan().collectLeaves()
        known = [int(str(leaves.apply(i).stats().rowCount().get())) for i in range(leaves.size())]
    finally:
        spark.conf.unset("spark.sql.cbo.enabled")
    assert known == rows


def test_changes_between_made_up_deliveries(spark, workdir):
    sent = [
        # Race 1: lap 1 stays, lap 2 changes to NULL, lap 3 goes and lap 4 comes. Race 2 is repeated as it was.
        (1, 1, 10, D1), (1, 2, 20, D1), (1, 3, 30, D1), (2, 1, 5, D1),
        (1, 1, 10, D2), (1, 2, None, D2), (1, 4, 40, D2), (2, 1, 5, D2), (3, 1, 7, D2),
        (1, 1, 10, D3), (1, 2, None, D3),
    ]
    fs = {t: feed(spark, t, []) for t in FACTS}
    fs["lap_times"] = feed(spark, "lap_times", [dict(race_id=r, driver_id=1, lap=n, milliseconds=m, file_date=d) for r, n, m, d in sent])
    wh = Warehouse(workdir)
    chain.replay(spark, wh, fs)
    expected = {(D1, 1, 3, 0, 0), (D1, 2, 1, 0, 0), (D2, 1, 1, 1, 1), (D2, 3, 1, 0, 0), (D3, 1, 0, 0, 1)}
    out = changes.store_changes(spark, wh)
    assert {(r.file_date, r.race_id, r.inserted, r.updated, r.deleted) for r in out.collect()} == expected
    one = changes.store_changes(spark, wh, D2)
    assert {tuple(r) for r in one.collect()} == {(d, "lap_times", *rest) for d, *rest in expected if d == D2}
    rows = spark.read.parquet(changes.changes_path(wh, "lap_times")).where("race_id = 1")
    assert sorted((str(r.file_date), r.change, r.lap) for r in rows.collect() if str(r.file_date) > D1) == [
        (D2, "deleted", 3), (D2, "inserted", 4), (D2, "updated", 2), (D3, "deleted", 4)]


def test_changes_applied_in_order_give_the_final_tables(spark, odd, workdir):
    counts = E.fact_change_feed(spark, odd, path=workdir)
    wh = Warehouse(workdir)
    kept = counts.groupBy("table_name", "race_id").agg(F.sum(F.col("inserted") - F.col("deleted")).alias("n")).where("n > 0")
    for table, keys in changes.ROW_KEYS.items():
        final = ingest.read_processed(spark, wh, table).drop(*changes.LINEAGE)
        steps = spark.read.parquet(changes.changes_path(wh, table))
        last = steps.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in steps.columns if c not in keys]), "file_date").alias("last"))
        applied = last.select(*keys, "last.*").where("change <> 'deleted'")
        assert same_rows(applied, final, final.columns)
        assert same_rows(kept.where(F.col("table_name") == table), final.groupBy("race_id").agg(F.count("*").alias("n")), ["race_id", "n"])


def test_rows_of_races_sent_once_are_not_shuffled_for_their_changes(spark, workdir):
    laps = feed(spark, "lap_times", [{"race_id": r, "driver_id": 1, "lap": 1, "file_date": d} for r, d in ((1, D1), (2, D1), (2, D2))])
    wh = Warehouse(workdir)
    chain.replay(spark, wh, {"lap_times": laps})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = changes.fact_changes(spark, wh, "lap_times")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the two copies of a race that came again are joined row by row.
    assert plan.count("SortMergeJoin") == 1
