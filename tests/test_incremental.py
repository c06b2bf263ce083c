"""Stored incremental loads: equality with the declarative state, reruns, restarts and partition scope."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.operators import current
from paddock.operators.merge import MergeRejected
from paddock.plans import chain, ingest, marts, prepare, reports, variants
from paddock.sources import storage
from paddock.sources.feeds import delivery_dates
from paddock.sources.schemas import DIMENSIONS, FACTS, PROCESSED_DDL
from paddock.sources.storage import Warehouse
from paddock.streaming import loads as streams
from tests.feeds import dims, feed

D1, D2, D3 = "2024-01-01", "2024-02-01", "2024-03-01"


def same_rows(a, b, cols=None):
    cols = cols or [c for c in b.columns if c not in ("ingestion_time", "data_source")]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files_by_partition(path: str) -> dict[str, set]:
    local = path.replace("file:", "")
    out = {}
    for name in os.listdir(local):
        full = os.path.join(local, name)
        if os.path.isdir(full):
            out[name] = {(f, os.stat(os.path.join(full, f)).st_mtime_ns) for f in os.listdir(full) if f.endswith(".parquet")}
    return out


@pytest.mark.parametrize("table", ["results", "pit_stops", "lap_times", "qualifying"])
def test_stored_fact_load_equals_the_current_state(spark, odd, workdir, table):
    stored = getattr(E, f"ingest_{table}")(spark, odd, path=workdir)
    expected = current.current_fact(E.feeds(spark, odd, (table,))[table], table)
    assert same_rows(stored, expected)
    assert stored.where(F.col("data_source").isNull() | F.col("ingestion_time").isNull()).count() == 0


def test_rerun_of_a_delivery_changes_only_ingestion_time(spark, odd, workdir):
    wh = Warehouse(workdir)
    fs = E.feeds(spark, odd, ("results",))
    for d in delivery_dates(fs["results"]):
        ingest.load_fact(spark, wh, "results", fs["results"], d)
    before = ingest.read_processed(spark, wh, "results").collect()
    last = delivery_dates(fs["results"])[-1]
    ingest.load_fact(spark, wh, "results", fs["results"], last, now=dt.datetime(2030, 1, 1))
    after = ingest.read_processed(spark, wh, "results")
    strip = lambda rows: sorted(tuple(v for k, v in r.asDict().items() if k != "ingestion_time") for r in rows)
    assert strip(before) == strip(after.collect())
    assert after.where(F.col("ingestion_time") == F.lit(dt.datetime(2030, 1, 1))).count() == after.where(
        F.col("file_date") == last).count()


def test_a_delivery_of_header_lines_only_changes_nothing(spark, workdir):
    laps = feed(spark, "lap_times", [
        dict(race_id=1, driver_id=1, lap=1, file_date=D1), dict(race_id=1, driver_id=1, lap=2, file_date=D1),
        # Header lines read as data: every id is NULL.
        dict(race_id=None, driver_id=None, lap=None, position=None, lap_time="time", milliseconds=None, file_date=D1),
        dict(race_id=None, driver_id=None, lap=None, position=None, lap_time="time", milliseconds=None, file_date=D2),
    ])
    wh = Warehouse(workdir)
    ingest.load_fact(spark, wh, "lap_times", laps, D1)
    before = sorted(ingest.read_processed(spark, wh, "lap_times").select("race_id", "lap", "file_date").collect())
    ingest.load_fact(spark, wh, "lap_times", laps, D2)
    after = sorted(ingest.read_processed(spark, wh, "lap_times").select("race_id", "lap", "file_date").collect())
    assert before == after and len(after) == 2
    quarantined = spark.read.parquet(f"{wh.quarantine}/lap_times")
    assert quarantined.count() == 2


def test_only_touched_buckets_are_rewritten_and_bucket_mates_survive(spark, workdir):
    rows = [dict(race_id=r, driver_id=1, lap=lap, file_date=D1) for r in (1, 2, 11, 21) for lap in (1, 2)]
    rows += [dict(race_id=1, driver_id=1, lap=1, milliseconds=1, file_date=D2)]  # race 1 re-sent with one lap
    laps = feed(spark, "lap_times", rows)
    wh = Warehouse(workdir, race_bucket_width=10)
    variants.load_laps_in_buckets(spark, wh, laps, dates=[D1])
    path = wh.processed_path("lap_times")
    before = files_by_partition(path)
    out = variants.load_laps_in_buckets(spark, wh, laps, dates=[D2])
    after = files_by_partition(path)
    assert before["race_bucket=1"] == after["race_bucket=1"] and before["race_bucket=2"] == after["race_bucket=2"]
    assert before["race_bucket=0"] != after["race_bucket=0"]
    got = sorted((r.race_id, r.lap, r.milliseconds) for r in out.collect())
    assert got == [(1, 1, 1), (2, 1, 90000), (2, 2, 90000), (11, 1, 90000), (11, 2, 90000),
                   (21, 1, 90000), (21, 2, 90000)]


def test_new_and_resent_races_rewrite_no_file(spark, workdir):
    rows = [dict(race_id=r, driver_id=d, lap=1, file_date=D1) for r in (1, 2, 3) for d in (1, 2)]
    rows += [dict(race_id=4, driver_id=1, lap=1, file_date=D2), dict(race_id=2, driver_id=1, lap=1, milliseconds=5, file_date=D3)]
    laps, wh = feed(spark, "lap_times", rows), Warehouse(workdir)
    table = ingest.fact_table(spark, wh, "lap_times")
    seen = {}
    for d in (D1, D2, D3):
        loaded = ingest.load_fact(spark, wh, "lap_times", laps, d)
        files = files_by_partition(f"{table.path}/rows")
        assert loaded == ({D1: 6, D2: 1, D3: 1}[d], 0) and seen.items() <= files.items()
        seen = files
    stored = ingest.read_processed(spark, wh, "lap_times")
    assert same_rows(stored, current.current_fact(laps, "lap_times"))
    assert [tuple(r) for r in table.counts(D3).collect()] == [(6, 1)] and stored.count() == 6
    # An older delivery that is loaded again replaces what came after it: the last load counts.
    ingest.load_fact(spark, wh, "lap_times", laps, D1)
    assert sorted((r.race_id, r.file_date) for r in stored_again(spark, wh).collect()) == [(r, D1) for r in (1, 1, 2, 2, 3, 3)] + [(4, D2)]


def stored_again(spark, wh):
    return ingest.read_processed(spark, wh, "lap_times").select("race_id", "file_date")


def test_a_load_that_stops_before_its_index_is_written_stays_unseen(spark, workdir, monkeypatch):
    laps = feed(spark, "lap_times", [dict(race_id=1, driver_id=1, lap=n, file_date=d) for n, d in ((1, D1), (2, D1), (1, D2))])
    wh = Warehouse(workdir)
    ingest.load_fact(spark, wh, "lap_times", laps, D1)
    write = storage.overwrite_path

    def failing(df, path, partition_by=None):
        if "/races/" in path:
            raise OSError("the cluster went away")
        return write(df, path, partition_by)

    monkeypatch.setattr(storage, "overwrite_path", failing)
    with pytest.raises(OSError):
        ingest.load_fact(spark, wh, "lap_times", laps, D2)
    monkeypatch.undo()
    assert ingest.read_processed(spark, wh, "lap_times").count() == 2
    ingest.load_fact(spark, wh, "lap_times", laps, D2)
    assert ingest.read_processed(spark, wh, "lap_times").count() == 1


def test_each_delivery_is_cleaned_once_and_reports_its_rows(spark, odd, workdir):
    fs, wh = E.feeds(spark, odd), Warehouse(workdir)
    dates = chain.replay(spark, wh, fs)
    report = {(r.file_date, r.table_name): (r.rows, r.quarantined) for r in ingest.load_report(spark, wh).collect()}
    for d in (dates[0], dates[-1]):
        for t in ("results", "lap_times", "pit_stops", "qualifying"):
            rows, bad = ingest.prepare_fact_delivery(t, fs[t], d, "x", dt.datetime(2030, 1, 1))
            assert report[d, t] == (rows.count(), bad.count())
        assert report[d, "drivers"] == (current.dimension_at(fs["drivers"], "drivers", d).count(), 0)
    counts = {r.table_name: (r.rows, r.delivery_rows) for r in ingest.row_counts(spark, wh, DIMENSIONS + FACTS, dates[-1]).collect()}
    for t in DIMENSIONS + FACTS:
        stored = ingest.read_processed(spark, wh, t)
        assert counts[t] == (stored.count(), stored.where(F.col("file_date") == dates[-1]).count())


def test_seasons_to_recompute_come_from_the_index_of_races(spark, workdir, monkeypatch):
    races = [dict(race_id=r, season=2018 + r) for r in (1, 2, 3)]
    fs = dims(spark, (D1, D2), races=races, drivers=[dict(driver_id=1)])
    fs["results"] = feed(spark, "results", [dict(result_id=i, race_id=r, driver_id=1, file_date=d)
                                            for i, (r, d) in enumerate([(1, D1), (2, D1), (2, D2), (3, D2)])])
    wh = Warehouse(workdir)
    chain.replay(spark, wh, fs, with_presentation=True)
    monkeypatch.setattr(type(chain.race_results_table(spark, wh)), "copies", None)
    assert sorted(chain.touched_seasons(spark, wh, D2)) == [2020, 2021]


def test_upsert_mode_keeps_rows_a_resent_race_leaves_out_and_refuses_repeated_keys(spark, workdir):
    res = feed(spark, "results", [
        dict(result_id=1, race_id=1, driver_id=1, file_date=D1), dict(result_id=2, race_id=1, driver_id=2, file_date=D1),
        dict(result_id=1, race_id=1, driver_id=1, grid=9, file_date=D2),
    ])
    wh = Warehouse(workdir)
    for d in (D1, D2):
        ingest.load_fact(spark, wh, "results", res, d, mode="upsert")
    got = sorted((r.result_id, r.grid, r.file_date) for r in ingest.read_processed(spark, wh, "results").collect())
    assert got == [(1, 9, D2), (2, 1, D1)]
    bad = feed(spark, "results", [dict(result_id=5, race_id=2, driver_id=1, file_date=D3),
                                  dict(result_id=5, race_id=2, driver_id=2, file_date=D3)])
    with pytest.raises(MergeRejected):
        ingest.load_fact(spark, wh, "results", bad, D3, mode="upsert")
    assert ingest.read_processed(spark, wh, "results").count() == 2


def test_drop_then_append_and_history_are_rerun_safe(spark, small, workdir):
    fs = E.feeds(spark, small, ("results",))
    wh = Warehouse(workdir)
    first = variants.drop_then_append_results(spark, wh, fs["results"], namespace="t_drop_append")
    expected = current.current_fact(fs["results"], "results")
    assert same_rows(first, expected)
    last = delivery_dates(fs["results"])[-1]
    again = variants.drop_then_append_results(spark, wh, fs["results"], namespace="t_drop_append", dates=[last])
    assert same_rows(again, expected)
    hist = variants.append_results_history(spark, wh, fs["results"])
    n = hist.count()
    assert variants.append_results_history(spark, wh, fs["results"], dates=[last]).count() == n
    distinct = fs["results"].where(F.col("result_id").isNotNull() & F.col("race_id").isNotNull()
                                   & F.col("driver_id").isNotNull()).distinct().count()
    assert n == distinct


def test_chain_equals_the_declarative_presentation_tables(spark, odd, workdir):
    fs = E.feeds(spark, odd)
    wh = Warehouse(workdir)
    now = dt.datetime(2030, 1, 1)
    chain.replay(spark, wh, fs, now=now, with_presentation=True)
    rr = chain._presentation(spark, wh, "race_results")
    expected_rr = marts.race_results(fs, now)
    assert same_rows(rr, expected_rr, expected_rr.columns)
    for table, fn in (("driver_standings", marts.driver_standings), ("constructor_standings", marts.constructor_standings)):
        exp = fn(expected_rr)
        assert same_rows(chain._presentation(spark, wh, table), exp, exp.columns)
    exp = marts.calculated_race_results(fs, now)
    assert same_rows(chain._presentation(spark, wh, "calculated_race_results"), exp, exp.columns)


def test_replay_resumes_after_a_stop_and_a_full_rerun_changes_nothing(spark, small, workdir):
    fs = E.feeds(spark, small)
    whole = Warehouse(f"{workdir}/whole")
    chain.replay(spark, whole, fs)
    resumed = Warehouse(f"{workdir}/resumed")
    assert len(chain.replay(spark, resumed, fs, stop_after=2)) == 2
    # A half-loaded delivery: the third one's dimensions only, not logged.
    third = sorted({r[0] for r in fs["results"].select("file_date").distinct().collect()})[2]
    ingest.load_dimension(spark, resumed, "drivers", fs["drivers"], third)
    assert len(chain.replay(spark, resumed, fs)) == 3
    assert chain.replay(spark, resumed, fs) == []
    for t in ("circuits", "drivers", "results", "lap_times", "pit_stops", "qualifying"):
        assert same_rows(ingest.read_processed(spark, resumed, t), ingest.read_processed(spark, whole, t))


def test_season_standings_recompute_touched_seasons_only(spark, workdir):
    races = [dict(race_id=1, season=2020), dict(race_id=2, season=2021), dict(race_id=3, season=2021)]
    fs = dims(spark, (D1, D2), races=races, drivers=[dict(driver_id=1), dict(driver_id=2, forename="Bo")])
    fs["results"] = feed(spark, "results", [
        dict(result_id=1, race_id=1, driver_id=1, points="25", file_date=D1),
        dict(result_id=2, race_id=2, driver_id=1, points="25", file_date=D1),
        dict(result_id=3, race_id=3, driver_id=2, points="18", position=2, file_date=D2),
    ])
    for t in ("pit_stops", "lap_times", "qualifying"):
        fs[t] = feed(spark, t, [])
    wh = Warehouse(workdir)
    chain.replay(spark, wh, fs, up_to=D1, with_presentation=True)
    path = wh.presentation_path("driver_standings")
    before = files_by_partition(path)
    chain.replay(spark, wh, fs, with_presentation=True)
    after = files_by_partition(path)
    assert before["race_year=2020"] == after["race_year=2020"]
    got = sorted((r.race_year, r.driver_name, r.total_points) for r in chain._presentation(spark, wh, "driver_standings").collect())
    assert got == [(2020, "Ana Silva", 25), (2021, "Ana Silva", 25), (2021, "Bo Silva", 18)]


def test_a_season_that_loses_its_only_race_leaves_the_standings(spark, workdir):
    fs = dims(spark, (D1,), races=[dict(race_id=1, season=2020), dict(race_id=2, season=2021)], drivers=[dict(driver_id=1)])
    later = dims(spark, (D2,), races=[dict(race_id=1, season=2021), dict(race_id=2, season=2021)], drivers=[dict(driver_id=1)])
    fs = {t: fs[t].unionByName(later[t]) for t in fs}
    fs["results"] = feed(spark, "results", [
        dict(result_id=1, race_id=1, driver_id=1, file_date=D1), dict(result_id=2, race_id=2, driver_id=1, file_date=D1),
        dict(result_id=1, race_id=1, driver_id=1, file_date=D2)])
    wh = Warehouse(workdir)
    chain.replay(spark, wh, fs, with_presentation=True)
    for table in ("driver_standings", "constructor_standings"):
        assert [(r.race_year, r.total_points) for r in chain._presentation(spark, wh, table).collect()] == [(2021, 50)]
    # A reload in place leaves the same tables.
    for t in ("pit_stops", "lap_times", "qualifying"):
        fs[t] = feed(spark, t, [])
    counts = {r.table_name: r.rows for r in chain.full_reload(spark, wh, fs).collect()}
    assert (counts["results"], counts["race_results"], counts["driver_standings"], counts["lap_times"]) == (2, 2, 1, 0)


def test_driver_history_applies_each_delivery_once(spark, workdir):
    drivers = feed(spark, "drivers", [dict(driver_id=1, code=c, file_date=d) for c, d in (("A", D1), ("B", D2), ("B", D3))])
    for _ in range(2):
        history = variants.stored_driver_history(spark, Warehouse(workdir), drivers)
        assert sorted((r.code, r.valid_from, r.valid_to) for r in history.collect()) == [("A", D1, D2), ("B", D2, None)]


def test_processed_tables_are_read_by_name_after_each_delivery(spark, small, workdir):
    fs, wh = E.feeds(spark, small), Warehouse(workdir)
    dates = delivery_dates(fs["results"])
    for upto in (dates[:1], dates[1:2], dates[1:2]):
        out = {r.table_name: r for r in variants.publish_processed_tables(spark, wh, fs, "t_processed", dates=upto).collect()}
        assert len(out) == 8 and all(r.delivery_rows > 0 for r in out.values())
        named = spark.table("t_processed.results")
        assert same_rows(named, current.current_fact(fs["results"], "results", as_of=upto[-1]))
        assert "race_bucket" not in named.columns


def test_reports_follow_the_stored_scores(spark, medium, workdir):
    wh = Warehouse(workdir)
    scores = E.calculated_race_results(spark, medium)
    storage.overwrite_path(scores.withColumn("race_bucket", F.lit(0)), wh.presentation_path("calculated_race_results"),
                           ["race_bucket"])
    out = E.publish_dominance_reports(spark, "/no/feeds/here", path=workdir)
    assert out.select("report").distinct().count() == 12
    ranked = out.where("report = 'ranked_drivers'").select(F.col("name").alias("driver_name"), "place")
    assert same_rows(ranked, E.ranked_drivers(spark, medium).select("driver_name", F.col("driver_rank").alias("place")))


def test_all_reports_read_the_scores_once_for_drivers_and_once_for_teams(spark, medium, workdir):
    scores = E.calculated_race_results(spark, medium).checkpoint()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    out = reports.publish(spark, scores.mapInArrow(counted, scores.schema), workdir).collect()
    assert read.value == 2 * scores.count()
    made = {}
    for r in out:
        made.setdefault(r.report, []).append((r.race_year, r.name, r.total_points, r.total_races, r.avg_points, r.place))
    for name in made:
        single = getattr(reports, name)(scores)
        columns = {c.removeprefix("driver_").removeprefix("team_"): c for c in single.columns}
        expected = [tuple(r[columns[c]] if c in columns else None
                          for c in ("race_year", "name", "total_points", "total_races", "avg_points", "rank")) for r in single.collect()]
        assert sorted(map(str, made[name])) == sorted(map(str, expected))
    assert len(made) == 12


def test_streams_load_split_deliveries_whole_and_ignore_late_ones(spark, workdir):
    parts = [(D2, 1, "10"), (D2, 2, "8"), (D1, 1, "1"), (D1, 3, "1")]
    wh, landing = Warehouse(f"{workdir}/wh"), f"{workdir}/landing"
    for i, (date, driver, points) in enumerate(parts):
        # Race 1 comes in two files of one delivery, then an older delivery of it arrives.
        one = feed(spark, "results", [dict(result_id=driver, race_id=1, driver_id=driver, points=points, file_date=date)])
        one.coalesce(1).write.parquet(f"{landing}/{i}")
        streams.await_all(streams.results_load(spark, f"{landing}/*/*.parquet", wh, f"{workdir}/a"))
        streams.await_all(streams.keyed_latest(spark, f"{landing}/*/*.parquet", "results", wh, f"{workdir}/b"))
    whole = ingest.read_processed(spark, wh, "results")
    assert sorted((r.driver_id, r.points) for r in whole.collect()) == [(1, 10), (2, 8)]
    latest = streams.read_keyed(spark, wh, "results")
    assert sorted((r.driver_id, r.points) for r in latest.collect()) == [(1, 10), (2, 8), (3, 1)]


def _land(spark, feed_df, landing, dates):
    for d in dates:
        feed_df.where(F.col("file_date") == d).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{d}")


def test_results_stream_restarts_without_losing_or_repeating_a_delivery(spark, odd, workdir):
    fs = E.feeds(spark, odd, ("results",))
    dates = delivery_dates(fs["results"])
    landing, wh = f"{workdir}/landing", Warehouse(f"{workdir}/wh")
    ck = f"{workdir}/checkpoint"
    _land(spark, fs["results"], landing, dates[:2])
    streams.await_all(streams.results_load(spark, f"{landing}/*/*.parquet", wh, ck, files_per_trigger=1))
    _land(spark, fs["results"], landing, dates[2:])
    streams.await_all(streams.results_load(spark, f"{landing}/*/*.parquet", wh, ck, files_per_trigger=1))
    # A restart with nothing new changes nothing.
    streams.await_all(streams.results_load(spark, f"{landing}/*/*.parquet", wh, ck))
    assert same_rows(ingest.read_processed(spark, wh, "results"), current.current_fact(fs["results"], "results"))


def test_a_stream_keeps_races_of_which_only_unusable_rows_are_sent_again(spark, workdir):
    # A later delivery holds one row of race 1, without a driver.
    rows = [dict(result_id=1, race_id=1, driver_id=1, file_date=D1), dict(result_id=2, race_id=1, driver_id=None, file_date=D2)]
    results = feed(spark, "results", rows)
    _land(spark, results, f"{workdir}/landing", (D1, D2))
    wh = Warehouse(f"{workdir}/wh")
    streams.await_all(streams.results_load(spark, f"{workdir}/landing/*/*.parquet", wh, f"{workdir}/a"))
    stored = ingest.read_processed(spark, wh, "results")
    assert stored.count() == 1 and same_rows(stored, current.current_fact(results, "results"))


def test_keyed_streams_restart_without_double_counting(spark, odd, workdir):
    fs = E.feeds(spark, odd, ("pit_stops",))
    dates = delivery_dates(fs["pit_stops"])
    landing = f"{workdir}/landing"
    split_wh, split_ck = Warehouse(f"{workdir}/split"), f"{workdir}/split_ck"
    _land(spark, fs["pit_stops"], landing, dates[:3])
    streams.await_all(streams.keyed_latest(spark, f"{landing}/*/*.parquet", "pit_stops", split_wh, split_ck))
    _land(spark, fs["pit_stops"], landing, dates[3:])
    streams.await_all(streams.keyed_latest(spark, f"{landing}/*/*.parquet", "pit_stops", split_wh, split_ck))
    whole = E.stream_pit_stop_counts(spark, odd, path=f"{workdir}/whole")
    split = streams.pit_stop_counts(streams.read_keyed(spark, split_wh, "pit_stops"))
    assert same_rows(split, whole, whole.columns)
    # Later rows replace earlier ones per key, nothing is deleted: compare with a direct computation.
    rows = fs["pit_stops"].where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("stop").isNotNull())
    latest = rows.groupBy("race_id", "driver_id", "stop").agg(F.max_by("milliseconds", "file_date").alias("milliseconds"))
    assert same_rows(split, streams.pit_stop_counts(latest), whole.columns)


def test_publish_refuses_to_overwrite_an_existing_table(spark, small, workdir):
    wh = Warehouse(workdir)
    chain.replay(spark, wh, E.feeds(spark, small), with_presentation=True)
    counts = {r.table_name: r.rows for r in variants.publish_presentation_tables(spark, wh, "t_presentation").collect()}
    assert counts["race_results"] == chain._presentation(spark, wh, "race_results").count()
    with pytest.raises(Exception):
        variants.publish_presentation_tables(spark, wh, "t_presentation")
    assert spark.table("t_presentation.race_results").count() == counts["race_results"]
    assert storage.table_exists(spark, wh.presentation_path("race_results"))


def test_many_touched_buckets_are_pruned_by_a_semi_join(spark, workdir):
    rows = [dict(race_id=r, driver_id=1, lap=1, file_date=D1) for r in (1, 11, 21, 31)]
    rows += [dict(race_id=r, driver_id=1, lap=1, milliseconds=5, file_date=D2) for r in (1, 11)]
    laps = feed(spark, "lap_times", rows)
    wh = Warehouse(workdir, race_bucket_width=10)
    variants.load_laps_in_buckets(spark, wh, laps, dates=[D1])
    before = files_by_partition(wh.processed_path("lap_times"))
    out = variants.load_laps_in_buckets(spark, wh, laps, dates=[D2])
    after = files_by_partition(wh.processed_path("lap_times"))
    assert before["race_bucket=2"] == after["race_bucket=2"] and before["race_bucket=3"] == after["race_bucket=3"]
    assert sorted((r.race_id, r.milliseconds) for r in out.collect()) == [(1, 5), (11, 5), (21, 90000), (31, 90000)]


def test_streamed_laps_share_a_fixed_number_of_folders(spark, workdir):
    laps = feed(spark, "lap_times", [dict(race_id=25 * n, driver_id=1, lap=1, file_date=D1) for n in range(200)])
    laps.write.parquet(f"{workdir}/laps")
    wh = Warehouse(f"{workdir}/warehouse")
    streams.await_all(streams.keyed_latest(spark, f"{workdir}/laps", "lap_times", wh, f"{workdir}/checkpoint"))
    assert len(storage.list_partition_values(spark, streams.keyed_path(wh, "lap_times"), ingest.BUCKET)) == ingest.SHARED_BUCKETS
    assert streams.read_keyed(spark, wh, "lap_times").count() == 200


def test_laps_are_clustered_by_driver_before_repeats_are_removed(spark, capsys):
    laps = feed(spark, "lap_times", [dict(race_id=1, driver_id=1, lap=lap, file_date=D1) for lap in (1, 1, 2)])
    rows, _ = ingest.prepare_fact_delivery("lap_times", laps, D1, "test", dt.datetime(2025, 1, 1))
    assert rows.count() == 2
    capsys.readouterr()
    rows.explain()
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out)) == ["race_id, driver_id"]


def test_folders_that_a_delivery_does_not_touch_are_not_read(spark, workdir, capsys):
    laps = feed(spark, "lap_times", [dict(race_id=r, driver_id=1, lap=1, file_date=d) for r, d in ((1, D1), (11, D1), (1, D2))])
    wh = Warehouse(workdir, race_bucket_width=10)
    variants.load_laps_in_buckets(spark, wh, laps, dates=[D1])
    rows, _ = ingest.prepare_fact_delivery("lap_times", laps, D2, "test", dt.datetime(2025, 1, 1))
    touched = ingest.touched_buckets(rows.withColumn(ingest.BUCKET, ingest.race_bucket(10)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large deliveries aren't broadcast by their size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        ingest._read_bucketed(spark, wh.processed_path("lap_times"), PROCESSED_DDL["lap_times"], touched).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "dynamicpruning" in capsys.readouterr().out


def test_races_of_a_small_delivery_are_written_by_several_tasks(spark, workdir):
    rows = [{"result_id": 100 * i + r, "race_id": r, "driver_id": 1, "file_date": d} for i, d in enumerate((D1, D2)) for r in range(40)]
    stored = variants.drop_then_append_results(spark, Warehouse(workdir), feed(spark, "results", rows), namespace="t_spread")
    assert stored.count() == 40
    files = [re.search(r"race_id=(\d+)/part-(\d+)", f).groups() for f in stored.inputFiles()]
    assert len(files) == len({race for race, _ in files}) == 40 and len({task for _, task in files}) > 1


def test_repeated_laps_of_a_delivery_are_found_by_sorting(spark):
    lap = {"race_id": 1, "driver_id": 1, "lap": 1, "file_date": D1}
    rows = feed(spark, "lap_times", [lap, lap, lap | {"lap": 2, "milliseconds": 5}, lap | {"lap": 2, "milliseconds": 6}, lap | {"driver_id": 2}])
    once = prepare.laps_of_delivery(rows)
    assert same_rows(once, prepare.lap_times(rows).drop("file_date")) and once.count() == 4
    assert "HashAggregate" not in once._jdf.queryExecution().executedPlan().toString()
