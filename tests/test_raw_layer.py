"""Raw layouts round-trip exactly, and the untyped scan sees every field as text."""

from __future__ import annotations

import os

from paddock import entrypoints as E
from paddock.plans import ingest
from paddock.sources import raw_layer
from paddock.sources.schemas import FEED_DDL, TABLES, ddl_columns
from paddock.sources.storage import Warehouse

LATEST = "2025-12-14"


def test_every_raw_table_reads_back_the_delivery(spark, odd, workdir):
    wh = Warehouse(workdir)
    fs = E.feeds(spark, odd)
    # Small documents, so the multi-line JSON feeds span several files.
    raw_layer.write_raw_layouts(fs, wh.raw, LATEST, rows_per_document=25)
    raw_layer.define_raw_tables(spark, "t_raw_roundtrip", wh.raw)
    for table in TABLES:
        got = raw_layer.read_raw(spark, "t_raw_roundtrip", table)
        expected = fs[table].where(f"file_date = '{LATEST}'").select(*ddl_columns(FEED_DDL[table]))
        assert got.exceptAll(expected).count() == 0, table
        assert expected.exceptAll(got).count() == 0, table
    # Redefining the tables leaves the files in place.
    raw_layer.define_raw_tables(spark, "t_raw_roundtrip", wh.raw)
    assert raw_layer.read_raw(spark, "t_raw_roundtrip", "lap_times").count() == fs["lap_times"].where(
        f"file_date = '{LATEST}'").count()


def test_nested_driver_names(spark, small):
    out = E.raw_drivers_nested_names(spark, small)
    rows = out.collect()
    assert rows and all(
        r.full_name == (None if r.name.forename is None or r.name.surname is None else f"{r.name.forename} {r.name.surname}")
        for r in rows
    )
    expected = E.feeds(spark, small, ("drivers",))["drivers"].where(f"file_date = '{LATEST}'").count()
    assert len(rows) == expected


def test_untyped_scan_reads_positional_text_columns(spark, small, workdir):
    fs = E.feeds(spark, small, ("pit_stops",))
    paths = raw_layer.write_delivery_csv(fs, workdir, LATEST)
    df = raw_layer.untyped_scan(spark, paths["pit_stops"])
    assert df.columns == [f"_c{i}" for i in range(7)]
    assert all(t == "string" for _, t in df.dtypes)
    assert df.count() == fs["pit_stops"].where(f"file_date = '{LATEST}'").count()
    profile = {r.column_name: r for r in raw_layer.profile_untyped("pit_stops", df).collect()}
    assert profile["_c4"].numeric_values == 0  # time of day is text


def test_dated_csv_deliveries_read_back_as_the_feed(spark, odd, workdir):
    from paddock.sources.feeds import CSV_WITH_HEADER, csv_delivery_path, read_csv_delivery, read_csv_feed

    fs = E.feeds(spark, odd)
    dates = sorted(r[0] for r in fs["results"].select("file_date").distinct().collect())
    for table, feed_df in fs.items():
        for d in dates[:2]:
            rows = feed_df.where(f"file_date = '{d}'").select(*ddl_columns(FEED_DDL[table]))
            rows.coalesce(1).write.options(**raw_layer.CSV_TEXT).option("header", CSV_WITH_HEADER[table]).csv(
                csv_delivery_path(workdir, d, table))
        expected = feed_df.where(feed_df.file_date.isin(dates[:2]))
        got = read_csv_feed(spark, workdir, table).select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, table
    one = read_csv_delivery(spark, workdir, dates[0], "lap_times")
    assert one.count() == fs["lap_times"].where(f"file_date = '{dates[0]}'").count()


def test_the_chain_runs_on_dated_csv_deliveries(spark, small, workdir):
    from paddock.plans import chain, ingest
    from paddock.sources.feeds import CSV_WITH_HEADER, csv_delivery_path

    fs = E.feeds(spark, small)
    first = sorted(r[0] for r in fs["results"].select("file_date").distinct().collect())[0]
    for table, feed_df in fs.items():
        rows = feed_df.where(f"file_date = '{first}'").select(*ddl_columns(FEED_DDL[table]))
        rows.coalesce(1).write.options(**raw_layer.CSV_TEXT).option("header", CSV_WITH_HEADER[table]).csv(
            csv_delivery_path(f"{workdir}/raw", first, table))
    wh = Warehouse(f"{workdir}/wh")
    chain.refresh_delivery(spark, wh, E.csv_feeds(spark, f"{workdir}/raw"), first)
    parquet_wh = Warehouse(f"{workdir}/parquet")
    chain.refresh_delivery(spark, parquet_wh, fs, first)
    for table in ("results", "lap_times", "drivers"):
        a = ingest.read_processed(spark, wh, table).drop("ingestion_time")
        b = ingest.read_processed(spark, parquet_wh, table).drop("ingestion_time")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_lines_with_fields_of_another_type_load_with_nulls_and_are_kept(spark, workdir):
    # Made-up lines: a header, a good one, a lap time that is no number and a lap that is no number.
    folder = f"{workdir}/raw/2024-01-01"
    os.makedirs(folder)
    with open(f"{folder}/lap_times.csv", "w") as f:
        f.write("raceId,driverId,lap,position,time,milliseconds\n1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,slow\n1,1,last,1,1:32.000,92000\n")
    with open(f"{folder}/constructors.csv", "w") as f:
        f.write('id,ref,name,nationality,url\n1,a,"Team\nA",Land,u\nx,b,Team B,Land,u\n')
    wh = Warehouse(f"{workdir}/wh")
    ingest.load_csv_folders(spark, wh, f"{workdir}/raw")
    laps = ingest.read_processed(spark, wh, "lap_times")
    assert sorted((r.lap, r.milliseconds) for r in laps.collect()) == [(1, 90000), (2, None)]
    teams = ingest.read_processed(spark, wh, "constructors")
    assert {(r.constructor_id, r.name) for r in teams.collect()} == {(1, "Team\nA"), (None, "Team B")}
    lines = {t: [r.bad_line for r in spark.read.parquet(f"{wh.quarantine}/lines/{t}").collect()] for t in ("lap_times", "constructors")}
    assert sorted(line.split(",")[2] for line in lines["lap_times"]) == ["2", "lap", "last"]
    assert [line.strip() for line in lines["constructors"]] == ["x,b,Team B,Land,u"]
