"""Physical plans: filters and columns reach the scan, no per-row Python, no Cartesian products."""

from __future__ import annotations

import pytest

from paddock import entrypoints as E
from paddock.operators.current import latest_delivery_rows
from paddock.plans import ingest
from paddock.sources.feeds import delivery_rows, read_feed
from paddock.sources.storage import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_delivery_filter_is_pushed_to_the_scan(spark, small):
    df = delivery_rows(read_feed(spark, small, "results"), "2025-12-14").select("race_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2025-12-14)]" in text
    assert "ReadSchema: struct<race_id:bigint,file_date:string>" in text


@pytest.mark.parametrize(
    "job",
    [E.driver_standings, E.ranked_drivers, E.top_team_seasons, E.gap_to_leader, E.stint_lengths,
     E.championship_progression, E.teammate_head_to_head, E.pit_stop_outliers, E.delivery_quality_report,
     E.dimension_changes, E.feed_completeness, E.orphan_references],
    ids=lambda f: f.__name__,
)
def test_no_row_python_udf_and_no_cartesian_product(spark, small, job):
    text = plan(job(spark, small))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_the_columns_a_report_uses(spark, small):
    text = plan(E.driver_standings(spark, small))
    results_scans = [line for line in text.splitlines() if "results.parquet" in line and "ReadSchema" in line]
    assert results_scans
    assert all("fastest_lap_speed" not in line and "status_id" in line for line in results_scans) or all(
        "fastest_lap_speed" not in line for line in results_scans
    )


def test_current_rows_are_chosen_without_a_shuffle_of_all_rows(spark, small, workdir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    feed = read_feed(spark, small, "lap_times")
    wh = Warehouse(workdir)
    for date in ("2024-12-31", "2025-12-14"):
        ingest.load_fact(spark, wh, "lap_times", feed, date)
    spark.conf.set(threshold, "-1")
    try:
        assert "SortMergeJoin" not in plan(latest_delivery_rows(feed))
        text = plan(ingest.read_processed(spark, wh, "lap_times"))
        assert "BroadcastHashJoin [race_id" in text and "BroadcastHashJoin [file_date" in text
        # The cleaning and both windows work on rows that were clustered by race once.
        assert plan(E.gap_to_leader(spark, small)).count("Exchange hashpartitioning(race_id") <= 2
    finally:
        spark.conf.set(threshold, before)
