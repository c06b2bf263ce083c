"""Tables that deliveries fill race by race, stored by delivery.

Every delivery keeps one cleaned copy of its rows, and an index says which races
it carried. The rows of a race are those of the delivery that was loaded last
with it, so a delivery replaces races without touching any file that is already
stored, and a delivery that is taken back gives its races back to the ones before.

Below a table's folder:

* ``rows/file_date=<delivery>``  - the rows as cleaned, columns as declared;
* ``races/file_date=<delivery>`` - race_id, how many rows it has and when it was
  loaded. It is written last: until then readers don't see the new rows.
* ``withdrawn``                  - deliveries taken back, and when.

An index has one row for each race and delivery, a tiny part of the rows. Only
races that were sent again are joined with the stored rows when these are read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.expressions import audit_time, clock
from paddock.sources import storage
from paddock.sources.schemas import ddl_columns

WITHDRAWN_DDL = "file_date STRING, withdrawn_at TIMESTAMP"


@dataclass(frozen=True)
class DeliveredTable:
    """A table below ``path`` with the columns of ``ddl``, of which ``race_id`` and ``file_date`` are two.

    ``partition`` names a column that has few values in each delivery; its
    values get their own folders and are kept in the index too.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition: str | None = None

    def _index_keys(self) -> list[str]:
        return ["race_id", *([self.partition] if self.partition else [])]

    def _ddl_of(self, columns: list[str]) -> str:
        return ", ".join(part for part in self.ddl.split(", ") if part.split(" ")[0] in columns)

    def exists(self) -> bool:
        return storage.table_exists(self.spark, f"{self.path}/races")

    def store(self, rows: DataFrame, file_date: str, carried: DataFrame | None = None) -> int:
        """Keep these rows as a delivery's copy, in place of an earlier one; returns how many they are.

        ``carried`` (race_id) adds races that the delivery empties. The rows are
        computed once, and counted as they are written.
        """
        copy, folders = f"{self.path}/rows/file_date={file_date}", [self.partition] if self.partition else None
        n = storage.overwrite_path(rows.drop("file_date"), copy, folders)
        stored = storage.read_table(self.spark, copy, self._ddl_of([c for c in ddl_columns(self.ddl) if c != "file_date"]))
        races = stored.groupBy(*self._index_keys()).agg(F.count(F.lit(1)).alias("rows"))
        if carried is not None:
            races = carried.select("race_id").distinct().join(races, "race_id", "left").fillna(0, ["rows"])
        storage.overwrite_path(races.withColumn("loaded_at", audit_time(clock())), f"{self.path}/races/file_date={file_date}")
        return n

    def withdraw(self, file_date: str) -> None:
        """Take a delivery back: its races show what the deliveries before it say. Loading it again brings it back."""
        self._note_withdrawn([(file_date, clock())])

    def _note_withdrawn(self, rows: list[tuple[str, dt.datetime]]) -> None:
        self.spark.createDataFrame(rows, WITHDRAWN_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/withdrawn")

    def clear(self) -> None:
        """Leave no rows and no deliveries."""
        for part, ddl in (("races", self._races_ddl()), ("withdrawn", WITHDRAWN_DDL), ("rows", self.ddl)):
            if storage.path_exists(self.spark, f"{self.path}/{part}"):
                storage.overwrite_path(self.spark.createDataFrame([], ddl), f"{self.path}/{part}")

    def _races_ddl(self) -> str:
        return f"{self._ddl_of(self._index_keys())}, rows BIGINT, loaded_at TIMESTAMP, file_date STRING"

    def all_races(self) -> DataFrame:
        """The index: race_id (and the partition column), rows, loaded_at and file_date, of deliveries taken back too."""
        return storage.read_table(self.spark, f"{self.path}/races", self._races_ddl())

    def races(self) -> DataFrame:
        """The index without deliveries that were taken back."""
        races = self.all_races()
        if not storage.table_exists(self.spark, f"{self.path}/withdrawn"):
            return races
        gone = storage.read_table(self.spark, f"{self.path}/withdrawn", WITHDRAWN_DDL)
        gone = gone.groupBy("file_date").agg(F.max("withdrawn_at").alias("withdrawn_at"))
        return races.join(gone, "file_date", "left").where(
            F.col("withdrawn_at").isNull() | (F.col("loaded_at") > F.col("withdrawn_at"))).drop("withdrawn_at")

    def sequence(self) -> DataFrame:
        """race_id, file_date and the delivery before it that carried the race (``before``) and after it (``after``), if any."""
        # A race comes in few deliveries, so these lists are short.
        order = F.array_sort(F.collect_set(F.struct("loaded_at", "file_date")))
        lists = self.races().groupBy("race_id").agg(order.alias("all"))
        one = lists.select("race_id", "all", F.posexplode("all").alias("at", "own"))
        return one.select("race_id", F.col("own.file_date").alias("file_date"),
                          F.when(F.col("at") > 0, F.get("all", F.col("at") - 1)["file_date"]).alias("before"),
                          F.get("all", F.col("at") + 1)["file_date"].alias("after"))

    def replaced(self) -> DataFrame:
        """race_id and file_date of copies that a later load replaced."""
        return self.sequence().where("after is not null").select("race_id", "file_date")

    def copies(self) -> DataFrame:
        """The rows of all deliveries, those of races that were sent again included."""
        return storage.read_table(self.spark, f"{self.path}/rows", self.ddl).select(*ddl_columns(self.ddl))

    def current(self) -> DataFrame:
        """The rows as they stand: each race once."""
        if not self.exists():
            return self.spark.createDataFrame([], self.ddl)
        # A few dates, and the few races that came again: the rows themselves need no shuffle.
        there = self.races().select("file_date").distinct()
        return self.copies().join(F.broadcast(there), "file_date", "left_semi").join(
            F.broadcast(self.replaced()), ["race_id", "file_date"], "left_anti").select(*ddl_columns(self.ddl))

    def counts(self, file_date: str | None = None) -> DataFrame:
        """``rows`` and ``delivery_rows`` (those of one delivery) as they stand, from the index alone."""
        if not self.exists():
            return self.spark.createDataFrame([(0, 0)], "rows BIGINT, delivery_rows BIGINT")
        races = self.races().join(self.replaced(), ["race_id", "file_date"], "left_anti")
        return races.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum(F.when(F.col("file_date") == F.lit(file_date), F.col("rows"))), F.lit(0)).alias("delivery_rows"))

    def query(self) -> str:
        """SQL for the rows as they stand, also after later loads: a query in brackets for views."""
        if not storage.table_exists(self.spark, f"{self.path}/withdrawn"):
            self._note_withdrawn([])
        return f"""(
            WITH races AS (
              SELECT r.race_id, r.loaded_at, CAST(r.file_date AS STRING) AS file_date
              FROM parquet.`{self.path}/races` r
              LEFT JOIN (SELECT file_date, MAX(withdrawn_at) AS withdrawn_at FROM parquet.`{self.path}/withdrawn` GROUP BY file_date) w
                ON CAST(r.file_date AS STRING) = w.file_date
              WHERE w.withdrawn_at IS NULL OR r.loaded_at > w.withdrawn_at),
            latest AS (SELECT race_id, MAX(STRUCT(loaded_at, file_date)).file_date AS file_date FROM races GROUP BY race_id)
            SELECT s.* FROM parquet.`{self.path}/rows` s
            LEFT SEMI JOIN latest l ON s.race_id = l.race_id AND CAST(s.file_date AS STRING) = l.file_date)"""
