"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables.

Every function here reads the feed tables (``<base>/<table>.parquet``), runs
one job or report of the library and returns its result as a DataFrame.
Jobs that store tables write them below a fresh folder in the session's
shared checkpoint folder (``spark.checkpoint.dir``) unless a warehouse path
is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import current
from paddock.plans import audits, chain, changes, contributions, ingest, managed, marts, models, prepare, racing, reports, trends, variants, withdrawal
from paddock.sources import raw_layer, storage
from paddock.sources.feeds import delivery_dates, latest_delivery, read_csv_feed, read_feed, read_feeds
from paddock.sources.schemas import DIMENSIONS, FACTS, PRESENTATION_TABLES, TABLES, processed_columns
from paddock.streaming import loads as streams

MART_FEEDS = ("results", "races", "circuits", "drivers", "constructors")


def feeds(spark: SparkSession, base: str, tables=TABLES) -> dict[str, DataFrame]:
    return read_feeds(spark, base, tables)


def csv_feeds(spark: SparkSession, raw_root: str, tables=TABLES) -> dict[str, DataFrame]:
    """Feeds read from dated CSV deliveries (``<raw_root>/<file_date>/<table>.csv``).

    They have the same columns as the Parquet feed tables, so every job and
    load of this module runs on them, for example
    ``chain.refresh_delivery(spark, wh, csv_feeds(spark, raw_root), "2025-12-14")``.
    """
    return {t: read_csv_feed(spark, raw_root, t) for t in tables}


# Presentation tables, computed from the feeds (the state the stored chain reaches).


def race_results(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    return marts.race_results(feeds(spark, base, MART_FEEDS), now)


def driver_standings(spark: SparkSession, base: str) -> DataFrame:
    return marts.driver_standings(marts.race_results(feeds(spark, base, MART_FEEDS)))


def constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    return marts.constructor_standings(marts.race_results(feeds(spark, base, MART_FEEDS)))


def calculated_race_results(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    return marts.calculated_race_results(feeds(spark, base, ("results", "races", "drivers", "constructors")), now)


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return calculated_race_results(spark, base)


def driver_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.driver_totals(_scores(spark, base))


def driver_averages(spark: SparkSession, base: str) -> DataFrame:
    return reports.driver_averages(_scores(spark, base))


def dominant_drivers(spark: SparkSession, base: str, more_than: int = 50) -> DataFrame:
    return reports.dominant_drivers(_scores(spark, base), more_than)


def dominant_drivers_era(
    spark: SparkSession, base: str, first: int = 2001, last: int = 2020, more_than: int = 50
) -> DataFrame:
    return reports.dominant_drivers_era(_scores(spark, base), first, last, more_than)


def ranked_drivers(spark: SparkSession, base: str) -> DataFrame:
    return reports.ranked_drivers(_scores(spark, base))


def top_driver_seasons(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_driver_seasons(_scores(spark, base), k)


def team_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.team_totals(_scores(spark, base))


def team_averages(spark: SparkSession, base: str) -> DataFrame:
    return reports.team_averages(_scores(spark, base))


def dominant_teams(spark: SparkSession, base: str, more_than: int = 50) -> DataFrame:
    return reports.dominant_teams(_scores(spark, base), more_than)


def dominant_teams_era(
    spark: SparkSession, base: str, first: int = 2001, last: int = 2020, more_than: int = 100
) -> DataFrame:
    return reports.dominant_teams_era(_scores(spark, base), first, last, more_than)


def ranked_teams(spark: SparkSession, base: str) -> DataFrame:
    return reports.ranked_teams(_scores(spark, base))


def top_team_seasons(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_team_seasons(_scores(spark, base), k)


def season_champions(spark: SparkSession, base: str) -> DataFrame:
    rr = marts.race_results(feeds(spark, base, MART_FEEDS))
    return reports.season_champions(marts.driver_standings(rr), marts.constructor_standings(rr))


# Stored loads and the delivery chain. Each call loads into a fresh warehouse.



def warehouse(spark: SparkSession, name: str, path: str | None = None, width: int = 25) -> storage.Warehouse:
    return storage.Warehouse(path or storage.shared_root(spark, name), width)


def _ingest_dimension(table: str):
    def run(spark: SparkSession, base: str, file_date: str | None = None, data_source: str = ingest.DATA_SOURCE,
            now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
        wh = warehouse(spark, f"ingest_{table}", path)
        feed = feeds(spark, base, (table,))[table]
        ingest.load_dimension(spark, wh, table, feed, file_date or latest_delivery(feed), data_source, now)
        return ingest.read_processed(spark, wh, table)

    run.__name__ = f"ingest_{table}"
    run.__doc__ = f"Load delivery ``file_date`` of the {table} feed, overwriting the processed table."
    return run


ingest_circuits = _ingest_dimension("circuits")
ingest_races = _ingest_dimension("races")
ingest_constructors = _ingest_dimension("constructors")
ingest_drivers = _ingest_dimension("drivers")


def _ingest_fact(table: str, mode: str = "replace"):
    def run(spark: SparkSession, base: str, file_date: str | None = None, data_source: str = ingest.DATA_SOURCE,
            now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
        wh = warehouse(spark, f"ingest_{table}", path)
        feed = feeds(spark, base, (table,))[table]
        for d in delivery_dates(feed, file_date):
            ingest.load_fact(spark, wh, table, feed, d, data_source, now, mode)
        return ingest.read_processed(spark, wh, table)

    run.__name__ = f"ingest_{table}"
    run.__doc__ = f"Load every delivery of the {table} feed up to ``file_date`` in order ({mode} by race)."
    return run


ingest_results = _ingest_fact("results")
ingest_pit_stops = _ingest_fact("pit_stops")
ingest_lap_times = _ingest_fact("lap_times")
ingest_qualifying = _ingest_fact("qualifying")
upsert_results_by_key = _ingest_fact("results", "upsert")


def ingest_delivery(spark: SparkSession, base: str, file_date: str | None = None,
                    data_source: str = ingest.DATA_SOURCE, now: dt.datetime | None = None,
                    path: str | None = None) -> DataFrame:
    """Load delivery ``file_date`` into the eight processed tables after all earlier ones."""
    wh = warehouse(spark, "ingest_delivery", path)
    fs = feeds(spark, base)
    file_date = file_date or latest_delivery(*fs.values())
    chain.replay(spark, wh, fs, file_date, data_source, now)
    return ingest.row_counts(spark, wh, DIMENSIONS + FACTS, file_date)


def replay_deliveries(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                      now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Load every delivery in order, skipping deliveries a previous run logged as loaded."""
    wh = warehouse(spark, "replay_deliveries", path)
    fs = feeds(spark, base)
    chain.replay(spark, wh, fs, None, data_source, now)
    last = max(chain.all_delivery_dates(fs))
    return ingest.row_counts(spark, wh, DIMENSIONS + FACTS, last)


def refresh_after_delivery(spark: SparkSession, base: str, file_date: str | None = None,
                           data_source: str = ingest.DATA_SOURCE, now: dt.datetime | None = None,
                           path: str | None = None) -> DataFrame:
    """Run the chain (ingest and the four builds) for every delivery up to ``file_date``."""
    wh = warehouse(spark, "refresh_after_delivery", path)
    chain.replay(spark, wh, feeds(spark, base), file_date, data_source, now, with_presentation=True)
    return ingest.row_counts(spark, wh, PRESENTATION_TABLES)


def full_reload(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Start both layers empty and rebuild everything from every delivery."""
    wh = warehouse(spark, "full_reload", path)
    return chain.full_reload(spark, wh, feeds(spark, base), data_source, now)


def load_csv_folders(spark: SparkSession, raw_root: str, data_source: str = ingest.DATA_SOURCE,
                     now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Load all dated folders of CSV files (``<raw_root>/<file_date>/<table>.csv``); row counts of the eight tables."""
    wh = warehouse(spark, "csv_folders", path)
    last = ingest.load_csv_folders(spark, wh, raw_root, data_source, now)
    return ingest.row_counts(spark, wh, DIMENSIONS + FACTS, last)


def withdraw_delivery(spark: SparkSession, base: str, file_date: str | None = None,
                      data_source: str = ingest.DATA_SOURCE, now: dt.datetime | None = None,
                      path: str | None = None) -> DataFrame:
    """Take a faulty delivery back, by default the last but one; row counts of all tables before and after.

    Deliveries that aren't loaded yet are loaded first.
    """
    wh = warehouse(spark, "withdraw", path)
    fs = feeds(spark, base)
    chain.replay(spark, wh, fs, None, data_source, now, with_presentation=True)
    file_date = file_date or chain.all_delivery_dates(fs)[-2:][0]
    return withdrawal.withdraw(spark, wh, fs, file_date, data_source, now)


# Analyses over the current tables.


def _fact(spark: SparkSession, base: str, table: str, *columns: str, by_race: bool = False, repeats: bool = False) -> DataFrame:
    """Current rows of a fact feed, reading only its keys and ``columns``.

    ``by_race`` clusters the rows by race once, for jobs whose windows and
    aggregates all work within a race (a race holds a bounded number of rows:
    its laps times its cars).
    """
    return current.current_fact(read_feed(spark, base, table), table, columns=list(columns),
                                cluster_by=["race_id"] if by_race else None, repeats=repeats)


def _races(spark: SparkSession, base: str) -> DataFrame:
    return current.current_races(read_feed(spark, base, "races"))


def fastest_lap_per_race(spark: SparkSession, base: str) -> DataFrame:
    return racing.fastest_lap_per_race(_fact(spark, base, "lap_times", "milliseconds"))


def circuit_lap_records(spark: SparkSession, base: str) -> DataFrame:
    return racing.circuit_lap_records(_fact(spark, base, "lap_times", "milliseconds", repeats=True), _races(spark, base))


def laps_led_per_season(spark: SparkSession, base: str) -> DataFrame:
    return racing.laps_led_per_season(_fact(spark, base, "lap_times", "position"), _races(spark, base))


def gap_to_leader(spark: SparkSession, base: str) -> DataFrame:
    return racing.gap_to_leader(_fact(spark, base, "lap_times", "milliseconds", by_race=True))


def lap_position_changes(spark: SparkSession, base: str) -> DataFrame:
    return racing.lap_position_changes(_fact(spark, base, "lap_times", "position"))


def lap_time_consistency(spark: SparkSession, base: str) -> DataFrame:
    return racing.lap_time_consistency(
        _fact(spark, base, "lap_times", "milliseconds", repeats=True), _fact(spark, base, "pit_stops", "lap")
    )


def neutralised_laps(spark: SparkSession, base: str, factor: float = 1.2) -> DataFrame:
    return racing.neutralised_laps(_fact(spark, base, "lap_times", "milliseconds").repartition("race_id"), factor)


def pit_stop_summary(spark: SparkSession, base: str) -> DataFrame:
    return racing.pit_stop_summary(_fact(spark, base, "pit_stops", "milliseconds"))


def stint_lengths(spark: SparkSession, base: str) -> DataFrame:
    return racing.stint_lengths(
        _fact(spark, base, "lap_times"), _fact(spark, base, "pit_stops", "lap")
    )


def pit_stop_outliers(spark: SparkSession, base: str) -> DataFrame:
    return racing.pit_stop_outliers(_fact(spark, base, "pit_stops", "milliseconds"), _races(spark, base))


def undercut_gains(spark: SparkSession, base: str, within: int = 5) -> DataFrame:
    """Time and places gained by stopping before the car just ahead."""
    return racing.undercut_gains(
        _fact(spark, base, "lap_times", "position", "milliseconds"), _fact(spark, base, "pit_stops", "lap"), within)


def positions_gained(spark: SparkSession, base: str) -> DataFrame:
    return racing.positions_gained(_fact(spark, base, "results", "grid", "position"), _races(spark, base))


def championship_progression(spark: SparkSession, base: str) -> DataFrame:
    return racing.championship_progression(_fact(spark, base, "results", "points"), _races(spark, base))


def teammate_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    return racing.teammate_head_to_head(_fact(spark, base, "results", "constructor_id", "position_order"), _races(spark, base))


def driver_career_summary(spark: SparkSession, base: str) -> DataFrame:
    drivers = current.dimension_at(read_feed(spark, base, "drivers"), "drivers")
    return racing.driver_career_summary(
        _fact(spark, base, "results", "position", "points"), _races(spark, base),
        _fact(spark, base, "qualifying", "position"), drivers
    )


def constructor_reliability(spark: SparkSession, base: str) -> DataFrame:
    return racing.constructor_reliability(_fact(spark, base, "results", "constructor_id", "position", "position_text"), _races(spark, base))


def qualifying_progression(spark: SparkSession, base: str) -> DataFrame:
    return racing.qualifying_progression(_fact(spark, base, "qualifying", "q2", "q3", "position"), _races(spark, base))


def pole_to_win_conversion(spark: SparkSession, base: str) -> DataFrame:
    return racing.pole_to_win_conversion(
        _fact(spark, base, "qualifying", "position"), _fact(spark, base, "results", "position"), _races(spark, base)
    )


def qualifying_gap_to_pole(spark: SparkSession, base: str) -> DataFrame:
    return racing.qualifying_gap_to_pole(_fact(spark, base, "qualifying", "q1", "q2", "q3"))


def results_lap_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return racing.results_lap_reconciliation(
        _fact(spark, base, "results", "laps"), _fact(spark, base, "lap_times")
    )


def fastest_lap_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return racing.fastest_lap_reconciliation(
        _fact(spark, base, "results", "fastest_lap_time"),
        _fact(spark, base, "lap_times", "milliseconds"),
    )


def feed_completeness(spark: SparkSession, base: str) -> DataFrame:
    return racing.feed_completeness(
        _races(spark, base), _fact(spark, base, "results"), _fact(spark, base, "lap_times"),
        _fact(spark, base, "pit_stops"), _fact(spark, base, "qualifying"),
    )


# Trends and causes.


def driver_form_trend(spark: SparkSession, base: str) -> DataFrame:
    """Rolling average score of each driver over the last five scored finishes."""
    return trends.driver_form(_scores(spark, base), current.race_dates(read_feed(spark, base, "races")))


def constructor_points_share(spark: SparkSession, base: str) -> DataFrame:
    """Each team's share of the season's points after every round."""
    return trends.constructor_points_share(
        _fact(spark, base, "results", "constructor_id", "points"), _races(spark, base)
    )


def qualifying_to_race_delta(spark: SparkSession, base: str) -> DataFrame:
    """Average places gained from qualifying to the finish per season and driver."""
    return trends.qualifying_to_race_delta(
        _fact(spark, base, "results", "position"), _fact(spark, base, "qualifying", "position"), _races(spark, base)
    )


def retirement_causes(spark: SparkSession, base: str) -> DataFrame:
    """What makes each team's cars retire, by season."""
    results = current.current_results_as_sent(
        read_feed(spark, base, "results"), ["constructor_id", "position_text", "status_id"])
    statuses = read_feed(spark, base, "status")
    newest = statuses.where(F.col("file_date") == F.lit(latest_delivery(statuses)))
    return trends.retirement_causes(results, _races(spark, base), newest)


def stint_pace_trend(spark: SparkSession, base: str) -> DataFrame:
    """How each driver's lap times drift within a stint."""
    return trends.stint_pace_trend(
        _fact(spark, base, "lap_times", "milliseconds", repeats=True), _fact(spark, base, "pit_stops", "lap")
    )


def stale_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores that the current results no longer support."""
    return trends.stale_scores(_scores(spark, base), _fact(spark, base, "results", "position"))


# Audits.


def delivery_quality_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Counts of each delivery's repeats, missing keys and conflicts.

    The stored report also has ``flagged``: whether a delivery has missing keys or conflicts.
    """
    report = audits.delivery_quality_report(feeds(spark, base))
    flagged = (F.col("null_key_rows") > 0) | (F.col("conflicting_keys") > 0)
    stored = f"{warehouse(spark, 'audits', path).base}/audits/delivery_quality"
    storage.overwrite_path(report.withColumn("flagged", flagged).coalesce(1), stored)
    return spark.read.parquet(stored).select(*report.columns)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    fs = feeds(spark, base)
    refs = {"results": ["constructor_id"], "qualifying": ["constructor_id"], "pit_stops": [], "lap_times": []}
    tables = {t: current.current_fact(fs[t], t, columns=refs[t]) for t in FACTS}
    tables["races"] = current.current_races(fs["races"])
    dims = {t: current.dimension_at(fs[t], t) for t in DIMENSIONS}
    return audits.orphan_references(tables, dims)


def namesake_drivers(spark: SparkSession, base: str) -> DataFrame:
    return audits.namesake_drivers(current.dimension_at(read_feed(spark, base, "drivers"), "drivers"))


def nonintegral_points(spark: SparkSession, base: str) -> DataFrame:
    return audits.nonintegral_points(read_feed(spark, base, "results"))


def dimension_changes(spark: SparkSession, base: str) -> DataFrame:
    return audits.dimension_changes_report(feeds(spark, base, ("circuits", "constructors", "drivers", "races")))


def driver_history_scd2(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Driver history kept as a stored table, updated delivery by delivery in date order."""
    wh = warehouse(spark, "driver_history", path)
    feed = read_feed(spark, base, "drivers")
    return variants.stored_driver_history(spark, wh, feed)


def resent_races(spark: SparkSession, base: str) -> DataFrame:
    return audits.resent_races(read_feed(spark, base, "results"))


def touched_seasons(spark: SparkSession, base: str, file_date: str | None = None) -> DataFrame:
    """Seasons of the race_results rows built for one delivery."""
    fs = feeds(spark, base, MART_FEEDS)
    file_date = file_date or latest_delivery(fs["results"])
    one = {t: df.where(df.file_date == file_date) for t, df in fs.items()}
    loadable, _ = prepare.fact_split("results", one["results"])
    rr = marts.widen_results(
        prepare.results(loadable),
        current.dimensions_by_delivery(one["races"], "races"),
        current.dimensions_by_delivery(one["circuits"], "circuits"),
        current.dimensions_by_delivery(one["drivers"], "drivers"),
        current.dimensions_by_delivery(one["constructors"], "constructors"),
    )
    return rr.select("race_year").distinct()


def rows_per_delivery(spark: SparkSession, base: str) -> DataFrame:
    fs = feeds(spark, base, FACTS)
    parts = [reports.rows_per(current.current_fact(fs[t], t, columns=[]), t, "file_date") for t in FACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(out.rows.desc())


def rows_per_race(spark: SparkSession, base: str) -> DataFrame:
    fs = feeds(spark, base)
    parts = [
        reports.rows_per(current.current_fact(fs["lap_times"], "lap_times", columns=[]), "lap_times", "race_id"),
        reports.rows_per(current.current_fact(fs["qualifying"], "qualifying", columns=[]), "qualifying", "race_id"),
        reports.rows_per(marts.race_results(fs), "race_results", "race_id"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rows_per_season(spark: SparkSession, base: str) -> DataFrame:
    rr = marts.race_results(feeds(spark, base, MART_FEEDS))
    out = reports.rows_per(marts.driver_standings(rr), "driver_standings", "race_year").unionByName(
        reports.rows_per(marts.constructor_standings(rr), "constructor_standings", "race_year")
    )
    return out.orderBy(out.race_year.desc())


# Storage variants, raw layer and catalog.


def overwrite_touched_race_buckets(spark: SparkSession, base: str, width: int = 25,
                                   data_source: str = ingest.DATA_SOURCE, now: dt.datetime | None = None,
                                   path: str | None = None) -> DataFrame:
    """Lap times stored in race buckets of ``width`` ids; each delivery rewrites only its buckets."""
    wh = warehouse(spark, "race_buckets", path, width)
    return variants.load_laps_in_buckets(spark, wh, read_feed(spark, base, "lap_times"), data_source, now)


def drop_then_append_results(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                             now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Results in a table with one partition per race; a delivery drops its races, then appends."""
    wh = warehouse(spark, "drop_then_append", path)
    return variants.drop_then_append_results(spark, wh, read_feed(spark, base, "results"), data_source, now)


def append_results_history(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                           now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Every delivered results row, once per delivery, in an append-only history."""
    wh = warehouse(spark, "results_history", path)
    return variants.append_results_history(spark, wh, read_feed(spark, base, "results"), data_source, now)


def publish_presentation_tables(spark: SparkSession, base: str, namespace: str | None = None,
                                path: str | None = None) -> DataFrame:
    """Run the chain for every delivery, then register the four presentation tables in a namespace."""
    wh = warehouse(spark, "publish", path)
    chain.replay(spark, wh, feeds(spark, base, MART_FEEDS), with_presentation=True)
    return variants.publish_presentation_tables(spark, wh, namespace or f"presentation_{uuid.uuid4().hex[:8]}")


def publish_processed_tables(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                             now: dt.datetime | None = None, namespace: str | None = None,
                             path: str | None = None) -> DataFrame:
    """Load every delivery and keep the eight processed tables readable by name in a namespace."""
    wh = warehouse(spark, "processed", path)
    return variants.publish_processed_tables(
        spark, wh, feeds(spark, base), namespace or f"processed_{uuid.uuid4().hex[:8]}", data_source, now)


def managed_processed_tables(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                             now: dt.datetime | None = None, namespace: str | None = None,
                             path: str | None = None) -> DataFrame:
    """Load every delivery and keep the processed tables as tables of the catalog; their statistics after the last one."""
    wh = warehouse(spark, "managed", path)
    return managed.load_managed(spark, wh, feeds(spark, base), namespace or f"managed_{uuid.uuid4().hex[:8]}", data_source, now)


def fact_change_feed(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store what each delivery changed in the four fact tables; changed rows per delivery, table and race."""
    wh = warehouse(spark, "changes", path)
    chain.replay(spark, wh, feeds(spark, base, FACTS))
    return changes.store_changes(spark, wh)


def delivery_load_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load every delivery; the rows each load stored and quarantined, counted while they were written."""
    wh = warehouse(spark, "load_report", path)
    chain.replay(spark, wh, feeds(spark, base))
    return ingest.load_report(spark, wh)


def publish_dominance_reports(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store the twelve dominance reports, made from the stored scores; without stored scores, build those first."""
    wh = warehouse(spark, "reports", path)
    if not storage.table_exists(spark, wh.presentation_path("calculated_race_results")):
        chain.replay(spark, wh, feeds(spark, base, MART_FEEDS), with_presentation=True)
    return reports.publish(spark, chain._presentation(spark, wh, "calculated_race_results"), f"{wh.presentation}/reports")


def define_raw_tables(spark: SparkSession, base: str, file_date: str | None = None,
                      namespace: str | None = None, path: str | None = None) -> DataFrame:
    """Write delivery ``file_date`` in the raw layouts, declare the raw tables and count them back."""
    wh = warehouse(spark, "raw_tables", path)
    fs = feeds(spark, base)
    raw_layer.write_raw_layouts(fs, wh.raw, file_date or latest_delivery(*fs.values()))
    ns = namespace or f"raw_{uuid.uuid4().hex[:8]}"
    raw_layer.define_raw_tables(spark, ns, wh.raw)
    parts = [
        raw_layer.read_raw(spark, ns, t).groupBy().count().select(
            F.lit(t).alias("table_name"), F.col("count").cast("bigint").alias("rows"))
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_drivers_nested_names(spark: SparkSession, base: str, file_date: str | None = None,
                             path: str | None = None) -> DataFrame:
    """Drivers read from the JSON raw table whose name is a struct, with the full name derived."""
    wh = warehouse(spark, "raw_drivers", path)
    fs = feeds(spark, base, ("drivers",))
    raw_layer.write_raw_layouts(fs, wh.raw, file_date or latest_delivery(fs["drivers"]))
    ns = f"raw_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    spark.catalog.createTable(f"{ns}.drivers", path=raw_layer.raw_path(wh.raw, "drivers"), source="json",
                              schema=raw_layer.raw_schema("drivers"))
    return raw_layer.nested_names(raw_layer.read_raw(spark, ns, "drivers", flatten=False))


# Streaming loads over the feed tables.


def _stream_source(base: str, table: str) -> str:
    """A glob naming the feed file, usable as a file stream source."""
    return f"{base.rstrip('/')}/{{{table}.parquet}}"


def stream_results_load(spark: SparkSession, base: str, data_source: str = ingest.DATA_SOURCE,
                        now: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Results loaded as a checkpointed stream of deliveries; the final processed results table."""
    wh = warehouse(spark, "stream_results", path)
    q = streams.results_load(spark, _stream_source(base, "results"), wh, f"{wh.state}/results_checkpoint",
                             data_source, now)
    streams.await_all(q)
    return ingest.read_processed(spark, wh, "results")


def _keyed(spark: SparkSession, base: str, table: str, path: str | None) -> DataFrame:
    wh = warehouse(spark, f"stream_{table}", path)
    q = streams.keyed_latest(spark, _stream_source(base, table), table, wh, f"{wh.state}/{table}_checkpoint")
    streams.await_all(q)
    return streams.read_keyed(spark, wh, table)


def stream_live_leaderboard(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Latest lap and running position per race and driver from the lap-times stream."""
    return streams.live_leaderboard(_keyed(spark, base, "lap_times", path))


def stream_pit_stop_counts(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Pit stops and stop time per race and driver from the pit-stop stream."""
    return streams.pit_stop_counts(_keyed(spark, base, "pit_stops", path))


def stream_season_points(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Running season points per driver from the results stream, seasons from the latest races."""
    return streams.season_points(_keyed(spark, base, "results", path), _races(spark, base))


# Estimates, fits and ratings.


def approx_distinct_drivers_per_season(spark: SparkSession, base: str) -> DataFrame:
    return models.approx_distinct_drivers_per_season(_fact(spark, base, "results"), _races(spark, base))


def approx_lap_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return models.approx_lap_time_quantiles(_fact(spark, base, "lap_times", "milliseconds"), _races(spark, base))


def heavy_hitter_lap_leaders(spark: SparkSession, base: str) -> DataFrame:
    return models.heavy_hitter_lap_leaders(_fact(spark, base, "lap_times", "position"), _races(spark, base))


def grid_to_finish_regression(spark: SparkSession, base: str) -> DataFrame:
    return models.grid_to_finish_regression(_fact(spark, base, "results", "grid", "position_order"), _races(spark, base))


def points_finish_classifier(spark: SparkSession, base: str) -> DataFrame:
    return models.points_finish_classifier(
        _fact(spark, base, "results", "constructor_id", "grid", "position"), _races(spark, base),
        _fact(spark, base, "qualifying", "position"),
    )


def driver_dominance_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return models.driver_dominance_pagerank(spark, _fact(spark, base, "results", "position"))


def driver_car_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of drivers adjusted for their cars, and of cars adjusted for their drivers."""
    return contributions.driver_car_scores(_scores(spark, base))


def live_win_chance(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's chance to win after every lap of recent seasons."""
    return models.live_win_chance(
        _fact(spark, base, "lap_times", "position", "milliseconds", by_race=True), _fact(spark, base, "results", "position"),
        _races(spark, base))


def driver_strength_ratings(spark: SparkSession, base: str) -> DataFrame:
    """All drivers of all eras on one scale, whatever the order of the races."""
    return models.driver_strength_ratings(_fact(spark, base, "results", "position"))


def driver_elo_ratings(spark: SparkSession, base: str, races_per_chunk: int = 5000,
                       path: str | None = None) -> DataFrame:
    wh = warehouse(spark, "elo", path)
    dates = current.race_dates(read_feed(spark, base, "races"))
    return models.driver_elo_ratings(spark, _fact(spark, base, "results", "position"), dates, wh.state,
                                     races_per_chunk=races_per_chunk)


# Presentation tables built and stored by the delivery chain.


def _stored_presentation(spark: SparkSession, base: str, table: str, path: str | None) -> DataFrame:
    wh = warehouse(spark, f"build_{table}", path)
    chain.replay(spark, wh, feeds(spark, base, MART_FEEDS), with_presentation=True)
    return chain._presentation(spark, wh, table).select(*processed_columns(table))


def build_race_results(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """race_results after the chain ran for every delivery: each delivery replaced its races."""
    return _stored_presentation(spark, base, "race_results", path)


def build_driver_standings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stored driver standings after every delivery recomputed the seasons it touched."""
    return _stored_presentation(spark, base, "driver_standings", path)


def build_constructor_standings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stored constructor standings after every delivery recomputed the seasons it touched."""
    return _stored_presentation(spark, base, "constructor_standings", path)


def build_calculated_race_results(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stored scores after every delivery merged its top-ten finishes."""
    return _stored_presentation(spark, base, "calculated_race_results", path)
