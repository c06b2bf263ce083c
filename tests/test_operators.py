"""Merge, cleaning and ranking operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.merge import MergeRejected, check_merge_source, merge_columns, replace_groups, upsert
from paddock.operators.ranking import global_rank, top_k_with_ties
from paddock.operators.rows import keep_lowest, split_quarantine

RDP = "race int, driver string, points int"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_updates_matches_inserts_new_and_deletes_nothing(spark):
    target = spark.createDataFrame([(1, "A", 10), (1, "B", 8), (2, "A", 6)], RDP)
    source = spark.createDataFrame([(1, "A", 9), (3, "C", 5)], RDP)
    out = upsert(target, source, ["race", "driver"])
    assert rows(out, "race", "driver", "points") == [(1, "A", 9), (1, "B", 8), (2, "A", 6), (3, "C", 5)]


def test_replace_groups_drops_rows_a_resent_race_leaves_out(spark):
    target = spark.createDataFrame([(1, "A", 10), (1, "B", 8), (2, "A", 6)], RDP)
    source = spark.createDataFrame([(1, "A", 9), (3, "C", 5)], RDP)
    out = replace_groups(target, source, ["race"])
    assert rows(out, "race", "driver", "points") == [(1, "A", 9), (2, "A", 6), (3, "C", 5)]


def test_replace_groups_adds_new_groups_and_ignores_an_empty_source(spark):
    target = spark.createDataFrame([(1, "A", 10), (1, "B", 8), (2, "A", 6)], RDP)
    new = spark.createDataFrame([(3, "C", 5)], RDP)
    assert len(rows(replace_groups(target, new, ["race"]), "race")) == 4
    empty = spark.createDataFrame([], RDP)
    assert rows(replace_groups(target, empty, ["race"]), "race", "driver", "points") == rows(
        target, "race", "driver", "points"
    )


def test_merge_columns_stamps_created_then_updated(spark):
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    ddl = "driver_id int, race_id int, name string, position int, score int, created_date timestamp, updated_date timestamp"
    empty = spark.createDataFrame([], ddl)
    first = spark.createDataFrame([(7, 1, "Ana", 3, 8, None, None)], ddl)
    after1 = merge_columns(empty, first, ["driver_id", "race_id"], ["position", "score"], F.lit(t1))
    r = after1.collect()[0]
    assert (r.position, r.score, r.updated_date) == (3, 8, None)
    assert r.created_date == dt.datetime(2024, 1, 1)
    second = spark.createDataFrame([(7, 1, "Renamed", 1, 10, None, None)], ddl)
    after2 = merge_columns(after1, second, ["driver_id", "race_id"], ["position", "score"], F.lit(t2)).collect()[0]
    assert (after2.name, after2.position, after2.score) == ("Ana", 1, 10)
    assert after2.created_date == r.created_date
    assert after2.updated_date == dt.datetime(2024, 2, 1)


def test_merge_source_with_null_or_repeated_key_is_refused(spark):
    with pytest.raises(MergeRejected):
        check_merge_source(spark.createDataFrame([(1, None, 3)], RDP), ["race", "driver"])
    with pytest.raises(MergeRejected):
        check_merge_source(spark.createDataFrame([(1, "A", 3), (1, "A", 4)], RDP), ["race", "driver"])
    check_merge_source(spark.createDataFrame([(1, "A", 3), (1, "B", 4)], RDP), ["race", "driver"])


def test_keep_lowest_keeps_the_lowest_result_id(spark):
    df = spark.createDataFrame([(1, 1, 7, "x"), (1, 1, 5, "y"), (1, 1, 5, "y"), (1, 2, 9, "z")],
                               "race_id int, driver_id int, result_id int, v string")
    out = keep_lowest(df, ["race_id", "driver_id"], ["result_id"])
    assert rows(out, "race_id", "driver_id", "result_id", "v") == [(1, 1, 5, "y"), (1, 2, 9, "z")]


def test_split_quarantine(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (1, None)], "a int, b int")
    good, bad = split_quarantine(df, ["a", "b"])
    assert good.count() == 1 and bad.count() == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60))
def test_global_rank_equals_an_unpartitioned_window_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x int")
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.desc_nulls_last("x"))))
    got = global_rank(df, "x", "r", buckets=4)
    assert rows(got, "id", "r") == rows(expected, "id", "r")


def test_top_k_with_ties_keeps_tied_rows(spark):
    # Twelve names; the tenth and eleventh tie.
    vals = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 1]
    df = spark.createDataFrame([(f"d{i}", float(v)) for i, v in enumerate(vals)], "name string, avg double")
    assert top_k_with_ties(df, "avg", 10).count() == 11
